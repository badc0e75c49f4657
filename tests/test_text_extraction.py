"""Fields read from printed invoices; the invoices here are made up for the test."""

import pytest

from wattledger.operators import extraction

LETTERHEAD = "Example Hosting GmbH\nHafenstr. 1, 60314 Frankfurt\nVAT: DE123456789\n\n"
AMOUNTS = "Net Amount: 1,000.00\nVAT 10%: 100.00\nVAT 10%: 100.00\nTotal Due: 1,200.00\n"


def read(spark, *texts):
    rows = spark.createDataFrame([(i, "a.pdf", t) for i, t in enumerate(texts)], "doc_id int, source_file string, text string")
    return {r.doc_id: r for r in extraction.extract_energy_fields(rows).collect()}


def test_scanner_junk_is_not_the_vendor(spark):
    found = read(spark, LETTERHEAD + AMOUNTS, "~~ |l1 0O ,,.  ##\n" + LETTERHEAD + AMOUNTS, "12 34\n--", "")
    assert [found[i].vendor for i in range(4)] == ["Example Hosting GmbH", "Example Hosting GmbH", None, None]


def test_equal_tax_lines_count_once_each_and_repeated_pages_do_not(spark):
    page = LETTERHEAD + AMOUNTS
    found = read(spark, page, page + page, page.replace("VAT 10%: 100.00\n", ""))
    assert [found[i].tax_amount for i in range(3)] == [200.0, 200.0, 0.0]


def test_line_items_without_quantity_or_unit_price(spark):
    text = "1  Rack space  2  250.00  500.00\n2  Remote hands  4  100.00\n3  Set-up fee  1,250.00\n"
    rows = spark.createDataFrame([(1, text, 1850.0), (2, "no table", 5.0)], "doc_id int, text string, total_amount double")
    found = {r.doc_id: [tuple(i) for i in r.line_items] for r in extraction.complete_line_items(rows).collect()}
    assert found[1] == [("Rack space", 2.0, 250.0, 500.0), ("Remote hands", 4.0, 25.0, 100.0), ("Set-up fee", 1.0, 1250.0, 1250.0)]
    assert found[2] == []


PLACES = [
    ("Frankfurt", "Frankfurt", "Germany", "DE", "EUR"),
    ("Frankfurt am Main", "Frankfurt", "Germany", "DE", "EUR"),
    ("Zürich", "Zurich", "Switzerland", "CH", "CHF"),
    ("St. Gallen", "St. Gallen", "Switzerland", "CH", "CHF"),
    ("York", "York", "United Kingdom", "GB", "GBP"),
    ("New York", "New York", "United States", "US", "USD"),
    ("Switzerland", None, "Switzerland", "CH", "CHF"),
]


def texts_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")


@pytest.fixture(scope="module", params=[0, 100_001])
def places(spark, request):
    """The places above, alone and among more aliases than are broadcast."""
    kind = "alias string, city string, country string, country_code string, currency string"
    others = spark.range(request.param).selectExpr("concat('Site ', id) alias", "'x' city", "'X' country", "'XX' country_code", "'XXX' currency")
    return spark.createDataFrame(PLACES, kind).unionByName(others)


def test_currency_by_symbol_then_by_first_place(spark, places):
    cases = [
        ("12.00 € for racks in Zürich", "EUR", "symbol"),
        ("Racks in Zürich, billed from Frankfurt", "CHF", "country"),
        ("Racks in Zürich, billed from Frankfurt", "CHF", "country"),
        ("Office in New York", "USD", "country"),
        ("(St. Gallen)", "CHF", "country"),
        ("Frankfurter Allee, zürich", None, None),
        ("", None, None),
        (None, None, None),
    ]
    found = {r.doc_id: (r.currency, r.source) for r in extraction.infer_currency(texts_of(spark, [c[0] for c in cases]), places).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}


def test_location_by_address_then_by_vat_number(spark, places):
    cases = [
        ("Example Hosting\nHafenstr. 1, 60314 Frankfurt am Main\nUSt-IdNr.: DE123456789\nZürich", "Frankfurt", "Germany", "DE", "address"),
        ("Example Hosting\nLong Lane 5\nVAT No.: CH123456789\nFrankfurt", None, "Switzerland", "CH", "vat_number"),
        ("Example Hosting\nLong Lane 5", None, None, None, None),
    ]
    rows = extraction.infer_location(texts_of(spark, [c[0] for c in cases]), places).collect()
    assert {r.doc_id: (r.city, r.country, r.country_code, r.source) for r in rows} == {i: c[1:] for i, c in enumerate(cases)}


def test_printed_dates_in_four_languages(spark):
    cases = [
        ("Rechnungsdatum: 31. Oktober 2024\nLeistungszeitraum: 01.10.2024 - 31.10.2024", "2024-10-31", "2024-10"),
        ("Date de facture: 3 août 2024\nPériode facturée: août 2024", "2024-08-03", "2024-08"),
        ("Factuurdatum: 5 MEI 2024\nVerbruiksperiode: mei 2024", "2024-05-05", "2024-05"),
        ("Invoice Date: March 4, 2024\nBilling Period: 2024-03", "2024-03-04", "2024-03"),
        ("Invoice Date: soon", None, None),
        (None, None, None),
    ]
    rows = extraction.resolve_document_dates(texts_of(spark, [c[0] for c in cases])).collect()
    assert {r.doc_id: (r.invoice_date, r.period) for r in rows} == {i: c[1:] for i, c in enumerate(cases)}


def test_general_invoices(spark):
    head = "Example Ltd\nInvoice Number: A-17\nInvoice Date: 2024-01-15\nPO Number: 991\nSubtotal: 1,000.00\nTotal Due: 1,200.00\n"
    general = extraction.general_fields(texts_of(spark, [head + "Payment terms: 30 days net", head + "Due Date: 2024-03-01", head]))
    first = general.where("doc_id = 0").first()
    assert (first.invoice_id, first.vendor_name, first.invoice_date) == ("A-17", "Example Ltd", "2024-01-15")
    assert (first.subtotal, first.total_amount, first.purchase_order_number) == (1000.0, 1200.0, "991")
    due = {r.doc_id: (r.due_date, r.due_date_source) for r in extraction.derive_due_dates(general).collect()}
    assert due == {0: ("2024-02-14", "terms"), 1: ("2024-03-01", "printed"), 2: (None, None)}


def test_payment_status(spark):
    cases = [("PAST DUE: not paid", "OVERDUE"), ("Not paid yet", "UNPAID"), ("Paid in full", "PAID"), ("prepaid card", None)]
    rows = extraction.classify_payment_status(texts_of(spark, [c[0] for c in cases])).collect()
    assert {r.doc_id: r.payment_status for r in rows} == {i: c[1] for i, c in enumerate(cases)}
