"""Rule-based reading of invoice text in English, French, German and Dutch.

Each field is found by its printed label (in any of the four languages) at the start of a
line, with the value after the colon. Everything is a regular-expression column, so the
extraction runs in the JVM over any number of documents. The results can be turned into
a reply text (``to_reply_json``) that feeds the same cleaning chain as a model's reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import parse_invoice_date, parse_period
from wattledger.functions.text import utrim
from wattledger.operators.conversion import broadcast_if_small

# Printed labels per field, English, French, German and Dutch, as they appear before ':'.
LABELS = {
    "invoice_number": [
        "Invoice No.", "Invoice Number", "Invoice #", "N° de facture", "Numéro de facture",
        "Rechnungs-Nr.", "Rechnungsnummer", "Factuurnr.", "Factuurnummer",
    ],
    "invoice_date": [
        "Date of issue", "Invoice Date", "Date d'émission", "Date de facture",
        "Ausgestellt am", "Rechnungsdatum", "Datum", "Datum uitgifte", "Factuurdatum",
    ],
    "period": [
        "Supply period", "Billing Period", "Service Period", "Période facturée", "Période de facturation",
        "Leistungszeitraum", "Abrechnungszeitraum", "Abrechnungsperiode", "Verbruiksperiode", "Factureringsperiode",
    ],
    "total_volume_kwh": ["Energy consumed (kWh)", "Énergie consommée (kWh)", "Verbrauch (kWh)", "Verbruik (kWh)"],
    "base_rate": ["Unit rate per kWh", "Prix unitaire kWh", "Arbeitspreis je kWh", "Tarief per kWh"],
    "current_pue": ["Measured PUE", "Actual PUE", "PUE mesuré", "PUE Réel", "PUE (gemessen)", "Gemessener PUE", "Gemeten PUE"],
    "pue_cap": [
        "Contract PUE ceiling", "Contracted PUE Cap", "PUE plafond contractuel", "PUE Maximum Contractuel",
        "PUE-Obergrenze lt. Vertrag", "Vertraglicher PUE-Cap", "Maximale PUE volgens contract", "Contractuele PUE-cap",
    ],
    "net_amount": [
        "Charges before tax", "Net Amount", "Subtotal (excl. VAT)", "Subtotal", "Montant HT", "Sous-total HT",
        "Nettosumme", "Nettobetrag", "Bedrag excl. btw", "Subtotaal excl. BTW",
    ],
    "total_amount": [
        "Amount payable", "Total Due", "Net à payer TTC", "TOTAL TTC", "Gesamtbetrag", "Rechnungsbetrag",
        "Rechnungstotal", "Te betalen", "Totaal te betalen",
    ],
    "vat_number": ["VAT Reg. No.", "VAT No.", "N° TVA intracom.", "USt-IdNr.", "Btw-nummer"],
    "due_date": ["Due Date", "Échéance", "Fällig am", "Vervaldatum"],
    "payment_terms": ["Payment terms", "Conditions", "Zahlungsbedingungen", "Zahlungsziel", "Betalingstermijn"],
    "purchase_order_number": ["PO Number", "Purchase Order", "Bon de commande", "Bestellnummer", "Inkoopordernummer"],
}

# Tax line labels; the rate in percent may follow the label.
TAX_LABELS = ["Sales tax", "VAT", "TVA", "USt.", "MwSt.", "MWST", "btw", "BTW"]

# Month names of the four languages, lower case, mapped to month numbers.
MONTH_NAMES = {
    "fr": ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre", "octobre", "novembre", "décembre"],
    "de": ["januar", "februar", "märz", "april", "mai", "juni", "juli", "august", "september", "oktober", "november", "dezember"],
    "nl": ["januari", "februari", "maart", "april", "mei", "juni", "juli", "augustus", "september", "oktober", "november", "december"],
}
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]

# Payment status keywords, in priority order: overdue, then unpaid, then paid.
STATUS_KEYWORDS = [
    ("OVERDUE", ["OVERDUE", "PAST DUE", "EN RETARD", "ÜBERFÄLLIG", "ACHTERSTALLIG"]),
    ("UNPAID", ["UNPAID", "NOT PAID", "IMPAYÉ", "NON PAYÉ", "UNBEZAHLT", "OFFEN", "ONBETAALD"]),
    ("PAID", ["PAID", "PAYÉ", "ACQUITTÉ", "BEZAHLT", "BETAALD"]),
]

# Labels of the amount still to be paid, upper case.
BALANCE_LABELS = ["BALANCE", "BALANCE DUE", "OUTSTANDING BALANCE", "SOLDE", "SOLDE À PAYER", "RESTBETRAG", "OFFENER BETRAG", "OPENSTAAND SALDO", "SALDO"]

# Currency symbols, in the form they are matched, and the currency they stand for.
CURRENCY_SYMBOLS = [("€", "EUR"), ("$", "USD"), ("£", "GBP"), ("¥", "JPY"), ("CHF", "CHF"), ("Fr.", "CHF")]

_NOT_LETTER_BEFORE = r"(?<!\p{L})"
_NOT_LETTER_AFTER = r"(?!\p{L})"
_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
_WORD_AFTER = r"(?![\p{L}\p{N}_])"

# A date with a four-digit year, its month in digits or in English.
_DATE = r"\d{4}-\d{1,2}-\d{1,2}|\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{1,2} \p{L}+\.? \d{4}|\p{L}+ \d{1,2}, \d{4}"

# Words, and what stands between them.
_RUN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-/'#" else ch for ch in text)


def word_runs(text: Column) -> Column:
    """``text`` cut into words and the stretches between them."""
    return F.regexp_extract_all(text, F.lit(_RUN), 0)


def labelled_value(text: Column, field: str) -> Column:
    """Text after '<label>:' on the first line carrying one of the field's labels (null if none)."""
    labels = "|".join(_escape(lbl) for lbl in sorted(LABELS[field], key=len, reverse=True))
    pattern = rf"(?im)^[ \t]*(?:{labels})[ \t]*:[ \t]*(.*?)[ \t]*$"
    # No match and an empty value both come back as '', so one scan of the text suffices.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def printed_amount(value: Column) -> Column:
    """A printed amount: a '.' or ',' before one or two final digits is the decimal mark, others group."""
    digits = F.regexp_extract(value, r"(-?[0-9][0-9.,' \x{A0}]*[0-9]|[0-9])", 1)
    compact = F.regexp_replace(digits, r"[' \x{A0}]", "")
    dec = F.regexp_extract(compact, r"[.,](\d{1,2})$", 1)
    whole = F.regexp_replace(F.regexp_replace(compact, r"[.,]\d{1,2}$", ""), r"[.,]", "")
    number = F.when(dec != "", F.concat(whole, F.lit("."), dec)).otherwise(whole)
    return F.when(digits != "", number.try_cast("double"))


def _integer_volume(value: Column) -> Column:
    """A printed volume such as 1,036,756 or 1.036.756 (grouping marks dropped)."""
    return printed_amount(value)


def printed_decimal(value: Column) -> Column:
    """A printed decimal such as 1.336, 0,1893 or € 0.0948."""
    digits = F.regexp_extract(value, r"([0-9]+(?:[.,][0-9]+)?)", 1)
    return F.when(digits != "", F.translate(digits, ",", ".").try_cast("double"))


def _english_dates(text: Column) -> Column:
    """Replace French, German and Dutch month names by English ones, and '31.' day marks by '31'."""
    english = {name: ENGLISH_MONTHS[i] for names in MONTH_NAMES.values() for i, name in enumerate(names)}
    months = F.create_map(*[F.lit(x) for pair in english.items() for x in pair])
    runs = word_runs(F.regexp_replace(text, r"(\d{1,2})\.\s+(?=\p{L})", "$1 "))
    return F.array_join(F.transform(runs, lambda run: F.coalesce(F.try_element_at(months, F.lower(run)), run)), "")


def english_date_text(value: Column) -> Column:
    """The printed text with foreign month names in English, trimmed (stage it as a column)."""
    return utrim(_english_dates(value))


def resolve_date(t: Column) -> Column:
    """yyyy-MM-dd of a printed date, from its :func:`english_date_text` column; null if none."""
    iso = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.when(iso != "", F.date_format(F.try_to_date(iso, "yyyy-MM-dd"), "yyyy-MM-dd")).otherwise(
        F.date_format(parse_invoice_date(t), "yyyy-MM-dd")
    )


def period_start_text(t: Column) -> Column:
    """The start of a printed date range or quarter, or the text itself.

    Any words may stand before and between two dates ('du 1 July 2023 au 31 July 2023'). Dates with
    slashes have the month first if the other order gives no month in one of them.
    """
    dates = F.regexp_extract_all(t, F.lit(_DATE), 0)
    start = F.get(dates, F.lit(0))
    month_first = F.exists(dates, lambda d: d.rlike(r"^\d{1,2}/(1[3-9]|[23]\d)/"))
    swapped = F.regexp_replace(start, r"^(\d{1,2})/(\d{1,2})/", "$2/$1/")
    padded = F.regexp_replace(F.when(month_first, swapped).otherwise(start), r"(?<!\d)(\d)(?=[/.-])", "0$1")
    quarter = F.regexp_extract(t, r"^(?i:Q|T|K)([1-4])[ /-]+(\d{4})$", 1).try_cast("int")
    return (
        F.when(F.size(dates) >= 2, padded)
        .when(quarter.isNotNull(), F.format_string("%s-%02d", F.right(t, F.lit(4)), quarter * 3 - 2))
        .otherwise(t)
    )


def resolve_period(t: Column) -> Column:
    """yyyy-MM of a printed period, from its staged :func:`period_start_text` column."""
    iso = t.rlike(r"^\d{4}-\d{1,2}(-\d{1,2})?$")
    parts = F.split(t, "-")
    return F.coalesce(
        F.when(iso, F.format_string("%04d-%02d", parts[0].cast("int"), parts[1].cast("int"))),
        parse_period(t),
        F.date_format(parse_invoice_date(t), "yyyy-MM"),
    )


def with_resolved_dates(df: DataFrame, date_col: str | None, period_col: str | None) -> DataFrame:
    """Add ``invoice_date`` and/or ``period`` resolved from printed text columns, stage by stage."""
    out = df
    if date_col:
        out = out.withColumn("_date_en", english_date_text(F.col(date_col)))
    if period_col:
        out = out.withColumn("_period_en", english_date_text(F.col(period_col)))
        out = out.withColumn("_period_en", period_start_text(F.col("_period_en")))
    if date_col:
        out = out.withColumn("invoice_date", resolve_date(F.col("_date_en")))
    if period_col:
        out = out.withColumn("period", resolve_period(F.col("_period_en")))
    return out.drop("_date_en", "_period_en")


def vendor_line(text: Column) -> Column:
    """The first line that is mostly letters: scanner junk above the letterhead is skipped."""
    letters = lambda line: F.length(F.regexp_replace(line, r"\P{L}", ""))
    return utrim(F.get(F.filter(F.split(text, "\n"), lambda x: letters(x) * 2 > F.length(F.regexp_replace(x, r"\s", ""))), F.lit(0)))


def vendor_address(text: Column) -> Column:
    """The parts of the letterhead that may name the vendor's place, one per line.

    The address ends at the first blank or labelled line; the buyer's address follows. The vendor's name and
    streets (parts with a house number) are left out, as streets are named after other places.
    """
    head = F.get(F.split(text, r"\n[ \t\r]*\n|(?:^|\n)[^\n:]*:", 2), F.lit(0))
    lines = F.filter(F.split(head, "\n"), lambda line: utrim(line) != vendor_line(text))
    parts = F.transform(F.flatten(F.transform(lines, lambda line: F.split(line, ","))), utrim)
    return F.array_join(F.filter(parts, lambda part: ~part.rlike(r"^\d{1,3}\p{L}?\s|\s\d{1,3}\p{L}?$")), "\n")


def tax_lines(text: Column) -> Column:
    """Printed tax lines (label, rate and amount text), in order of appearance.

    They are read up to the first total, so that a repeated page doesn't count twice while two
    equal lines of one page do. A text without a total, or with no tax before it, gives each distinct line once.
    """
    labels = "|".join(_escape(lbl) for lbl in TAX_LABELS)
    totals = "|".join(_escape(lbl) for lbl in LABELS["total_amount"])
    pattern = F.lit(rf"(?im)^[ \t]*((?:{labels})(?:[ \t]*\d+(?:[.,]\d+)?[ \t]*%)?[ \t]*:[ \t]*.*?)[ \t]*$")
    parts = F.split(text, rf"(?im)^[ \t]*(?:{totals})[ \t]*:", 2)
    found = F.regexp_extract_all(F.when(F.size(parts) > 1, F.get(parts, F.lit(0))), pattern, 1)
    lines = F.when(F.size(found) > 0, found).otherwise(F.array_distinct(F.regexp_extract_all(text, pattern, 1)))
    # The same labels introduce registration numbers such as DE123456789.
    return F.filter(lines, lambda line: ~line.rlike(r":\s*[A-Z]{2}[0-9A-Z]*[0-9]{5}"))


def default_tax(lines: Column, net: Column, total: Column) -> Column:
    """Sum of the tax lines' amounts; 0.0 when net and total are shown without tax; null without tax information.

    ``lines`` is the result of ``tax_lines``, kept as its own column so the text is scanned once.
    """
    amounts = F.transform(lines, lambda line: F.coalesce(printed_amount(F.regexp_extract(line, r":(.*)$", 1)), F.lit(0.0)))
    summed = F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x)
    return (
        F.when(F.size(lines) > 0, summed)
        .when(net.isNotNull() & total.isNotNull(), F.lit(0.0))
    )


def _first_match(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def currency_from_symbols(text: Column) -> Column:
    """Currency of the first printed symbol that no letter directly precedes or follows."""
    alts = "|".join(_escape(sym) for sym, _ in CURRENCY_SYMBOLS)
    symbol = _first_match(text, rf"{_NOT_LETTER_BEFORE}({alts}){_NOT_LETTER_AFTER}")
    lookup = F.create_map(*[x for sym, ccy in CURRENCY_SYMBOLS for x in (F.lit(sym), F.lit(ccy))])
    return F.element_at(lookup, symbol)


def with_first_place(texts: DataFrame, places: DataFrame, text: str = "text", needed: Column | None = None) -> DataFrame:
    """``texts`` with ``place``, the first place that the column ``text`` names, or null.

    An alias counts where it stands as whole words in the same case; of several that begin at one
    word the longest wins. Punctuation around an alias is ignored, and an alias without a letter or
    digit names nothing. Every stretch of as many words as some alias has is joined with the
    aliases, so their number has no limit. Rows for which ``needed`` is false are not searched.
    """
    name = F.regexp_extract("alias", r"(?s)[\p{L}\p{N}_](?:.*[\p{L}\p{N}_])?", 0)
    place = F.struct("city", "country", "country_code", "currency").alias("place")
    names = places.select(name.alias("_name"), place).where("_name <> ''").groupBy("_name").agg(F.min("place").alias("place"))
    lengths = sorted(r[0] for r in names.select(F.size(word_runs(F.col("_name")))).distinct().collect())
    # Equal texts name the same place, so a text's digest stands for it; ids may be repeated.
    digest = F.sha2(F.col(text), 256).alias("_digest")
    runs = (texts if needed is None else texts.where(needed)).select(digest, word_runs(F.col(text)).alias("_runs")).where(F.size("_runs") > 0)
    starts = F.filter(F.sequence(F.lit(1), F.size("_runs")), lambda i: F.element_at("_runs", i).rlike(r"^[\p{L}\p{N}_]"))
    stretch = lambda i, n: F.struct(i.alias("_start"), F.array_join(F.slice("_runs", i, n), "").alias("_name"))
    stretches = F.flatten(F.transform(starts, lambda i: F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: stretch(i, n))))
    found = runs.select("_digest", F.inline(stretches)).join(broadcast_if_small(names), "_name")
    first = found.groupBy("_digest").agg(F.min(F.struct("_start", -F.length("_name"), "place")).alias("_first"))
    return texts.withColumn("_digest", digest).join(first.select("_digest", "_first.place"), "_digest", "left").drop("_digest")


def infer_currency(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Billing currency from printed symbols, else from the first country named in the text."""
    staged = texts.select("doc_id", "text", currency_from_symbols(F.col("text")).alias("_sym"))
    found = with_first_place(staged, places, needed=F.col("_sym").isNull())
    named = F.when(F.col("_sym").isNull(), F.col("place.currency"))
    return found.select(
        "doc_id",
        F.coalesce("_sym", named).alias("currency"),
        F.when(F.col("_sym").isNotNull(), "symbol").when(named.isNotNull(), "country").alias("source"),
    )


def infer_location(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Data-centre city and country (English) with ISO code, from the vendor address or VAT prefix.

    The first known place name of the vendor's address gives city, country and code; without one,
    the two-letter prefix of the VAT number gives the country.
    """
    staged = texts.select(
        "doc_id",
        vendor_address(F.col("text")).alias("_header"),
        F.upper(F.regexp_extract(labelled_value(F.col("text"), "vat_number"), r"^\s*([A-Za-z]{2})", 1)).alias("_vat"),
    )
    located = with_first_place(staged, places, "_header")
    countries = (
        places.where(F.col("city").isNull())
        .groupBy(F.col("country_code").alias("_vcode"))
        .agg(F.min("country").alias("_vcountry"))
    )
    out = located.join(broadcast_if_small(countries), F.col("_vat") == F.col("_vcode"), "left")
    found = F.col("place").isNotNull()
    return out.select(
        "doc_id",
        F.when(found, F.col("place.city")).alias("city"),
        F.when(found, F.col("place.country")).otherwise(F.col("_vcountry")).alias("country"),
        F.when(found, F.col("place.country_code")).otherwise(F.when(F.col("_vcountry").isNotNull(), F.col("_vat"))).alias("country_code"),
        F.when(found, "address").when(F.col("_vcountry").isNotNull(), "vat_number").alias("source"),
    )


def extract_energy_fields(texts: DataFrame) -> DataFrame:
    """Vendor, number, dates, period, amounts, kWh, unit rate, PUE and cap of each energy invoice text."""
    t = F.col("text")
    staged = texts.select(
        "doc_id", "source_file", "text",
        vendor_line(t).alias("vendor"),
        labelled_value(t, "invoice_number").alias("invoice_number"),
        labelled_value(t, "invoice_date").alias("_date_text"),
        labelled_value(t, "period").alias("_period_text"),
        labelled_value(t, "total_volume_kwh").alias("_kwh"),
        labelled_value(t, "base_rate").alias("_rate"),
        labelled_value(t, "current_pue").alias("_pue"),
        labelled_value(t, "pue_cap").alias("_cap"),
        labelled_value(t, "net_amount").alias("_net"),
        labelled_value(t, "total_amount").alias("_total"),
    )
    staged = staged.select(
        "*",
        printed_amount(F.col("_net")).alias("net_amount"),
        printed_amount(F.col("_total")).alias("total_amount"),
    )
    staged = with_resolved_dates(staged, "_date_text", "_period_text").withColumn("_tax_lines", tax_lines(t))
    return staged.select(
        "doc_id", "source_file", "vendor", "invoice_number", "invoice_date", "period",
        "net_amount",
        default_tax(F.col("_tax_lines"), F.col("net_amount"), F.col("total_amount")).alias("tax_amount"),
        "total_amount",
        _integer_volume(F.col("_kwh")).alias("total_volume_kwh"),
        printed_decimal(F.col("_rate")).alias("base_rate"),
        printed_decimal(F.col("_pue")).alias("current_pue"),
        printed_decimal(F.col("_cap")).alias("pue_cap"),
    )


def to_reply_json(fields: DataFrame, currency: Column | None = None) -> Column:
    """The extracted energy fields as a JSON object text, in the shape of a model reply."""
    cols = [
        "vendor", "invoice_number", "invoice_date", "period", "total_amount", "tax_amount",
        "total_volume_kwh", "base_rate", "current_pue", "pue_cap",
    ]
    members = [F.col(c) for c in cols if c in fields.columns]
    if currency is not None:
        members.append(currency.alias("currency"))
    for c in ("city", "country", "country_code"):
        if c in fields.columns:
            members.append(F.col(c))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def resolve_document_dates(texts: DataFrame) -> DataFrame:
    """Printed invoice date and billing period of each document as ISO date and year-month."""
    t = F.col("text")
    staged = texts.select(
        "doc_id", labelled_value(t, "invoice_date").alias("printed_date"), labelled_value(t, "period").alias("printed_period")
    )
    return with_resolved_dates(staged, "printed_date", "printed_period").select(
        "doc_id", "printed_date", "invoice_date", "printed_period", "period"
    )


def document_tax(texts: DataFrame) -> DataFrame:
    t = F.col("text")
    staged = texts.select(
        "doc_id",
        printed_amount(labelled_value(t, "net_amount")).alias("net_amount"),
        printed_amount(labelled_value(t, "total_amount")).alias("total_amount"),
        tax_lines(t).alias("_lines"),
    )
    return staged.select(
        "doc_id", "net_amount", "total_amount",
        F.size("_lines").cast("int").alias("tax_lines"),
        default_tax(F.col("_lines"), F.col("net_amount"), F.col("total_amount")).alias("tax_amount"),
    )


LINE_ITEMS_TYPE = "array<struct<description:string,quantity:double,unit_price:double,line_total:double>>"

# Position, description, quantity, unit price and total of an item; quantity and unit price may be missing.
_LINE_ITEM = (
    r"(?m)^[ \t]*(\d+)[ \t]{2,}(.+?)(?:[ \t]{2,}(\d+(?:[.,]\d+)?))?(?:[ \t]{2,}([0-9](?:[0-9.,']| (?! ))*))?"
    r"[ \t]{2,}([0-9](?:[0-9.,']| (?! ))*?)[ \t]*$"
)


def general_fields(texts: DataFrame) -> DataFrame:
    """Header of general invoices: id, seller, dates, subtotal, total, purchase order number."""
    t = F.col("text")
    labelled_id = labelled_value(t, "invoice_number")
    fallback_id = F.regexp_extract(t, r"(?i)invoice[^\n:]*:\s*([A-Z0-9][A-Z0-9/\-_.]+)", 1)
    staged = texts.select(
        "doc_id", "text",
        F.coalesce(labelled_id, F.nullif(fallback_id, F.lit(""))).alias("invoice_id"),
        vendor_line(t).alias("vendor_name"),
        labelled_value(t, "invoice_date").alias("_d"),
        labelled_value(t, "due_date").alias("_due"),
        labelled_value(t, "payment_terms").alias("payment_terms"),
        printed_amount(labelled_value(t, "net_amount")).alias("subtotal"),
        printed_amount(labelled_value(t, "total_amount")).alias("total_amount"),
        labelled_value(t, "purchase_order_number").alias("purchase_order_number"),
    )
    staged = with_resolved_dates(staged, "_d", None)
    staged = staged.withColumn("_due_en", english_date_text(F.col("_due")))
    return staged.select(
        "doc_id", "text", "invoice_id", "vendor_name", "invoice_date",
        resolve_date(F.col("_due_en")).alias("printed_due_date"),
        "payment_terms", "subtotal", "total_amount", "purchase_order_number",
    )


def derive_due_dates(general: DataFrame) -> DataFrame:
    """The printed due date, else invoice date plus N days for 'N days net' style terms."""
    terms = F.col("payment_terms")
    days = F.coalesce(
        F.nullif(F.regexp_extract(terms, r"(?i)net\s*(\d{1,3})", 1), F.lit("")),
        F.nullif(F.regexp_extract(terms, r"(?i)(\d{1,3})\s*(?:days?|jours?|tage|dagen)", 1), F.lit("")),
    ).try_cast("int")
    derived = F.date_format(F.date_add(F.to_date("invoice_date"), days), "yyyy-MM-dd")
    return general.select(
        "doc_id", "invoice_date", "payment_terms", "printed_due_date",
        F.coalesce("printed_due_date", F.when(days.isNotNull() & F.col("invoice_date").isNotNull(), derived)).alias("due_date"),
        F.when(F.col("printed_due_date").isNotNull(), "printed").when(days.isNotNull() & F.col("invoice_date").isNotNull(), "terms").alias("due_date_source"),
    )


def classify_payment_status(texts: DataFrame) -> DataFrame:
    """PAID, UNPAID or OVERDUE from stamps and keywords (whole words, any case), else null.

    A balance of zero means PAID, whatever else is printed.
    """
    t = F.upper(F.col("text"))
    status = F.lit(None).cast("string")
    for label, words in reversed(STATUS_KEYWORDS):
        pattern = rf"{_WORD_BEFORE}(?:{'|'.join(_escape(w) for w in words)}){_WORD_AFTER}"
        status = F.when(t.rlike(pattern), F.lit(label)).otherwise(status)
    settled = rf"(?m)^[ \t]*(?:{'|'.join(_escape(w) for w in BALANCE_LABELS)})[ \t]*:[^\n\d-]*0+(?:[.,]0+)?[^\n\d]*$"
    status = F.when(t.rlike(settled), F.lit("PAID")).otherwise(status)
    return texts.select("doc_id", status.alias("payment_status"))


def complete_line_items(general: DataFrame) -> DataFrame:
    """Line-item tables of general invoices with quantity defaulting to 1 and unit price to total/quantity.

    Without a table but with a description line, one item carries the invoice total; otherwise [].
    """
    t = F.col("text")
    desc = F.regexp_extract_all(t, F.lit(_LINE_ITEM), 2)
    qty = F.regexp_extract_all(t, F.lit(_LINE_ITEM), 3)
    unit = F.regexp_extract_all(t, F.lit(_LINE_ITEM), 4)
    line_total = F.regexp_extract_all(t, F.lit(_LINE_ITEM), 5)
    zipped = F.arrays_zip(desc.alias("d"), qty.alias("q"), unit.alias("u"), line_total.alias("t"))
    items = F.transform(
        zipped,
        lambda z: F.struct(
            z["d"].alias("description"),
            F.coalesce(printed_decimal(z["q"]), F.lit(1.0)).alias("quantity"),
            F.coalesce(printed_amount(z["u"]), F.try_divide(printed_amount(z["t"]), F.coalesce(printed_decimal(z["q"]), F.lit(1.0)))).alias("unit_price"),
            printed_amount(z["t"]).alias("line_total"),
        ),
    )
    description = F.regexp_extract(t, r"(?im)^[ \t]*(?:Description|Désignation|Beschreibung|Omschrijving)[ \t]*:[ \t]*(.+?)[ \t]*$", 1)
    single = F.array(
        F.struct(
            description.alias("description"), F.lit(1.0).alias("quantity"),
            F.col("total_amount").alias("unit_price"), F.col("total_amount").alias("line_total"),
        )
    )
    return general.select(
        "doc_id",
        F.when(F.size(items) > 0, items)
        .when((description != "") & F.col("total_amount").isNotNull(), single)
        .otherwise(F.array().cast(LINE_ITEMS_TYPE))
        .alias("line_items"),
    )
