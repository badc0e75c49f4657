"""Dashboard statistics, the invoice list and its search, sort and detail panel.

Unlike the SQL reports, the dashboard counts unconverted invoices with 0 USD, puts null or
empty group keys into an 'Unknown' group and does not round group totals. The invoice
list is ordered by period, then invoice date, each as text with null as '', descending,
ties by storage key ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.config import Thresholds
from wattledger.functions.rounding import exact, round_decimal
from wattledger.functions.text import unknown_if_blank
from wattledger.operators.current import list_order, list_rank
from wattledger.operators.ordering import with_position

USD = "total_amount_usd"
KWH = "total_volume_kwh"
PUE = "current_pue"

def _sum0(col: str):
    """Exact sum with null counted as 0 (0 for an empty group)."""
    return F.coalesce(F.sum(exact(col)), F.lit(0).cast("decimal(38,10)"))


def list_invoices(current: DataFrame) -> DataFrame:
    """Every current invoice in list order with its 1-based position."""
    cols = current.select("record_key", "vendor", "invoice_number", "invoice_date", "period", USD)
    positioned = with_position(cols, list_order())
    return positioned.select("position", "record_key", "vendor", "invoice_number", "invoice_date", "period", USD)


def lookup_invoices(lookups: DataFrame, current: DataFrame) -> DataFrame:
    """Answer each request by storage id; the id is used exactly as given."""
    wanted = lookups.select(
        "lookup_id", "requested_id",
        F.concat(F.lit("processed/invoices/"), F.col("requested_id"), F.lit(".json")).alias("_key"),
    )
    found = current.select(
        F.col("record_key").alias("_key"), "record_key", "vendor", "invoice_number", USD
    )
    joined = wanted.join(found, "_key", "left")
    return joined.select(
        "lookup_id", "requested_id",
        F.col("record_key").isNotNull().alias("found"),
        "record_key", "vendor", "invoice_number", USD,
    )


def dashboard_kpis(current: DataFrame) -> DataFrame:
    """Headline cards over all current invoices; unconverted invoices count with 0 USD."""
    usd = _sum0(USD)
    kwh = _sum0(KWH)
    return current.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        round_decimal(usd, 2).alias("total_spend_usd"),
        round_decimal(kwh, 2).alias("total_kwh"),
        round_decimal(F.avg(exact(F.when(F.col(PUE) != 0, F.col(PUE)))), 4).alias("avg_pue"),
        F.when(kwh > 0, round_decimal(F.try_divide(usd, kwh), 6)).alias("effective_usd_per_kwh"),
    )


_LOCATION = ["city", "country", "country_code"]


def stats_by_vendor(current: DataFrame) -> DataFrame:
    """Per vendor ('Unknown' for null or ''): count, USD and kWh totals, location of its first listed row."""
    first = F.max(F.struct(list_rank().alias("rank"), *_LOCATION)).alias("first")
    totals = current.groupBy(unknown_if_blank(F.col("vendor")).alias("vendor")).agg(
        F.count(F.lit(1)).alias("invoice_count"), _sum0(USD).cast("double").alias("total_usd"), _sum0(KWH).cast("double").alias("total_kwh"), first
    )
    return totals.select("vendor", "invoice_count", "total_usd", "total_kwh", *[f"first.{c}" for c in _LOCATION]).orderBy(
        F.col("total_usd").desc(), F.col("vendor")
    )


def stats_by_period(current: DataFrame) -> DataFrame:
    """Per period text ('Unknown' for null or ''): unrounded USD total and count, in period order."""
    return (
        current.groupBy(unknown_if_blank(F.col("period")).alias("period"))
        .agg(_sum0(USD).cast("double").alias("total_usd"), F.count(F.lit(1)).alias("invoice_count"))
        .orderBy("period")
    )


def _currency_totals(current: DataFrame) -> DataFrame:
    return current.groupBy(unknown_if_blank(F.col("currency")).alias("currency")).agg(
        _sum0(USD).alias("_usd"), F.count(F.lit(1)).alias("invoice_count")
    )


def stats_by_currency(current: DataFrame) -> DataFrame:
    """Per currency ('Unknown' for null or ''): unrounded USD total and count, largest first."""
    return (
        _currency_totals(current)
        .select("currency", F.col("_usd").cast("double").alias("total_usd"), "invoice_count")
        .orderBy(F.col("total_usd").desc(), F.col("currency"))
    )


def currency_share(current: DataFrame) -> DataFrame:
    """Each currency's whole-number percentage of USD spend (0 when the total is not positive).

    The share window runs over one row per currency, after aggregation.
    """
    totals = _currency_totals(current)
    grand = F.sum("_usd").over(Window.partitionBy())
    pct = F.round(F.try_divide(F.col("_usd") * 100, grand), 0).cast("int")
    return totals.select(
        "currency",
        F.col("_usd").cast("double").alias("total_usd"),
        F.when(grand > 0, pct).otherwise(F.lit(0)).alias("share_pct"),
    ).orderBy(F.col("total_usd").desc(), F.col("currency"))


def _group_statistics(current: DataFrame) -> DataFrame:
    """Totals by vendor, by period, by currency and of all invoices, from one pass over ``current``.

    ``kind`` names the column that a row's ``value`` belongs to; it is ``all`` for the total. ``first`` has the
    place of the group's first row in the invoice list, greatest first, and that row's location.
    """
    groups = ["vendor", "period", "currency"]
    keyed = current.select(
        *[unknown_if_blank(F.col(c)).alias(c) for c in groups], USD, KWH, PUE, F.struct(list_rank().alias("rank"), *_LOCATION).alias("first")
    )
    kind = F.element_at(F.array(*map(F.lit, [*groups, "all"])), F.when(F.grouping("vendor") == 0, 1).when(F.grouping("period") == 0, 2).when(F.grouping("currency") == 0, 3).otherwise(4))
    return keyed.groupingSets([[c] for c in groups] + [[]], *groups).agg(
        kind.alias("kind"), F.coalesce(*groups).alias("value"), F.count(F.lit(1)).alias("n"), _sum0(USD).alias("usd"), _sum0(KWH).alias("kwh"),
        F.avg(exact(F.when(F.col(PUE) != 0, F.col(PUE)))).alias("pue"), F.max("first").alias("first"),
    )


def _list_of(kind: str, order: list, fields: list, descending: bool = True) -> Column:
    """All groups of one kind as a list of ``fields``, sorted by ``order``."""
    item = F.struct(F.struct(*order).alias("order"), F.struct(*fields).alias("item"))
    items = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, item)), asc=not descending)
    return F.transform(items, lambda x: x["item"])


def distinct_dimensions(current: DataFrame) -> DataFrame:
    """Distinct vendors and currencies for the filters, in the order they first appear in the list."""
    seen = _group_statistics(current)
    names = lambda kind: F.transform(_list_of(kind, ["first.rank"], ["value"]), lambda x: x["value"]).alias(kind)
    found = seen.agg(names("vendor"), names("currency"))
    return found.select(F.col("vendor").alias("vendors"), F.col("currency").alias("currencies"), F.size("currency").cast("int").alias("currency_count"))


def statistics_document(current: DataFrame, pue_limit: float = Thresholds().pue_warning) -> DataFrame:
    """One row with everything the dashboard shows: headline figures, filter lists and three breakdowns.

    The values are those of the separate statistics; the current invoices are read once.
    """
    usd, kwh, n = F.col("usd").cast("double").alias("total_usd"), F.col("kwh").cast("double").alias("total_kwh"), F.col("n").alias("invoice_count")
    value = lambda name: F.col("value").alias(name)
    names = lambda kind: F.transform(_list_of(kind, ["first.rank"], ["value"]), lambda x: x["value"])
    whole = F.max(F.when(F.col("kind") == "all", F.struct("n", "usd", "kwh", "pue")))
    found = _group_statistics(current).agg(
        whole.alias("all"), names("vendor").alias("vendors"), names("currency").alias("currencies"),
        _list_of("vendor", [usd, "first.rank"], [value("vendor"), n, usd, kwh, *[f"first.{c}" for c in _LOCATION]]).alias("by_vendor"),
        _list_of("period", ["value"], [value("period"), usd, n], descending=False).alias("by_period"),
        _list_of("currency", [usd, "first.rank"], [value("currency"), usd, n]).alias("by_currency"),
    )
    pue = round_decimal(F.col("all.pue"), 4)
    return found.select(
        F.coalesce("all.n", F.lit(0)).cast("bigint").alias("total_invoices"),
        F.coalesce(round_decimal(F.col("all.usd"), 2), F.lit(0.0)).alias("total_spend_usd"),
        F.coalesce(round_decimal(F.col("all.kwh"), 2), F.lit(0.0)).alias("total_kwh"),
        pue.alias("avg_pue"),
        F.when(F.col("all.kwh") > 0, round_decimal(F.try_divide("all.usd", "all.kwh"), 6)).alias("effective_usd_per_kwh"),
        F.coalesce(pue < pue_limit, F.lit(False)).alias("avg_pue_under_limit"),
        "vendors", "currencies", "by_vendor", "by_period", "by_currency",
    )


def search_invoices(current: DataFrame, q: str) -> DataFrame:
    """Literal, case-insensitive search on vendor and number; period as is; currency upper-cased."""
    cols = current.select("record_key", "vendor", "invoice_number", "period", "currency")
    if q == "":
        return cols
    lq, uq = F.lit(q.lower()), F.lit(q.upper())
    match = (
        F.lower(F.col("vendor")).contains(lq)
        | F.lower(F.col("invoice_number")).contains(lq)
        | F.col("period").contains(lq)
        | F.col("currency").contains(uq)
    )
    return cols.where(F.coalesce(match, F.lit(False)))


# Columns the invoice table can be sorted on.
SORTABLE_COLUMNS = (
    "invoice_date", "vendor", "invoice_number", "period", "currency",
    "total_amount_usd", "total_volume_kwh", "current_pue",
)


def sort_invoices(current: DataFrame, column: str = "period", descending: bool = True) -> DataFrame:
    """The invoice table sorted on one column compared as text (null as '') by Unicode root collation.

    Ties keep list order. Numbers compare as text too, so 9 follows 10.
    """
    if column not in SORTABLE_COLUMNS:
        raise ValueError(f"cannot sort on {column!r}; choose one of {SORTABLE_COLUMNS}")
    value = F.coalesce(F.col(column).cast("string"), F.lit(""))
    keyed = current.select("record_key", "period", "invoice_date", value.alias("value"))
    collated = F.collate(F.col("value"), "UNICODE")
    primary = collated.desc() if descending else collated.asc()
    positioned = with_position(keyed, [primary, *list_order()])
    return positioned.select("position", "record_key", "value")


def invoice_detail(current: DataFrame) -> DataFrame:
    """The detail panel: location text, PUE and cap to three places, cap status and warnings."""
    city, country = F.col("city"), F.col("country")
    has_loc = city.isNotNull() & (city != "") & country.isNotNull() & (country != "")

    def three_places(c: str):
        return F.round(exact(c), 3).cast("decimal(38,3)").cast("string")

    pue, cap = F.col(PUE), F.col("pue_cap")
    comparable = pue.isNotNull() & cap.isNotNull() & (pue != 0) & (cap != 0)
    return current.select(
        "record_key",
        F.when(has_loc, F.concat(city, F.lit(", "), country)).alias("location"),
        three_places(PUE).alias("pue_text"),
        three_places("pue_cap").alias("cap_text"),
        F.when(comparable, F.when(pue > cap, "EXCEEDS_CAP").otherwise("WITHIN_CAP")).alias("cap_status"),
        F.col("data_quality_warnings").alias("warnings"),
    )


def threshold_flags(current: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Flags against the business thresholds; strictly above flags, equal does not."""

    def above(c: str, limit: float):
        col = F.col(c)
        return F.when(col.isNotNull(), (col > limit) & ~F.isnan(col))

    return current.select(
        "record_key",
        above(USD, thresholds.high_value_invoice_usd).alias("high_value"),
        above(PUE, thresholds.pue_warning).alias("pue_warning"),
    )
