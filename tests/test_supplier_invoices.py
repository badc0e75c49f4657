"""Invoices read by a table of labels, and PDFs ingested as they land. All invoices are made up for the test."""

import os
import zlib

import pytest

from wattledger.operators import extraction, supplier_invoices
from wattledger.operators.inference import pdf_text
from wattledger.sources.documents import scan_raw_documents, stream_raw_documents
from wattledger.sources.tables import read_table, table_path
from wattledger.streaming import jobs

LABELS = [
    ("Bill no", "invoice_number"), ("Dated", "invoice_date"), ("Für", "period"), ("Sum", "net_amount"), ("Levy", "tax_amount"),
    ("To pay", "total_amount"), ("Power", "total_volume_kwh"), ("Per unit", "base_rate"), ("PUE", "current_pue"), ("Limit", "pue_cap"), ("Tax ID", "vat_number"),
]
PLACES = [
    ("Lyon", "Lyon", "France", "FR", "EUR"), ("London", "London", "United Kingdom", "GB", "GBP"), ("Dublin", "Dublin", "Ireland", "IE", "EUR"),
    ("France", None, "France", "FR", "EUR"), ("Stockholm", "Stockholm", "Sweden", "SE", "SEK"),
]
BODY = "\n\nBuyer: Somebody, 3 Quay, Dublin\nBILL NO: A/1\nDated: 2. März 2024\nFür: {period}\nPower: 1.234.567\nPer unit: 0,12\nPUE: 1.2\nLimit: 1,30\nSum: SEK 1.000,50\nLevy 20%: 200,10\nLevy 20%: 200,10\nTo pay: 1.400,70\n"


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(LABELS, "label string, field string"),
        spark.createDataFrame(PLACES, "alias string, city string, country string, country_code string, currency string"),
    )


def read(spark, tables, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r for r in supplier_invoices.read_supplier_invoices(rows, *tables).collect()}


def test_every_labelled_field_is_read(spark, tables):
    body = BODY.format(period="du 15 juillet 2023 au 14 août 2023")
    page = "Acme Hosting SA\n141 London Road\n48589 Lyon\nFrance\nTax ID: FR 12" + body
    found = read(spark, tables, page, page + body, "Acme AB\nTax ID: SE99" + body, "Acme\nLondon" + body.replace("SEK", "€"), "", None)
    one = found[0]
    assert (one.vendor, one.invoice_number, one.invoice_date, one.period) == ("Acme Hosting SA", "A/1", "2024-03-02", "2023-07")
    assert (one.total_volume_kwh, one.base_rate, one.current_pue, one.pue_cap) == (1234567, 0.12, 1.2, 1.3)
    assert (one.net_amount, one.tax_amount, one.total_amount, one.currency) == (1000.5, 400.2, 1400.7, "SEK")
    assert (one.city, one.country, one.country_code) == ("Lyon", "France", "FR")
    assert found[1][1:] == one[1:]
    assert (found[2].city, found[2].country, found[2].country_code) == (None, "Sweden", "SE")
    assert (found[3].city, found[3].currency) == ("London", "EUR")
    assert set(found[4][1:]) == set(found[5][1:]) == {None}


@pytest.mark.parametrize("printed, period", [
    ("du 01/07/2023 au 31/07/2023", "2023-07"), ("3/1/2023 - 3/31/2023", "2023-03"), ("4/15/2025 - 5/14/2025", "2025-04"),
    ("1. Februar 2023 – 28. Februar 2023", "2023-02"), ("01-09-2025 t/m 30-09-2025", "2025-09"), ("from 1 Dec 2024 to 31 Dec 2024", "2024-12"),
    ("2024-07-01 to 2024-07-31", "2024-07"), ("Q3 2025", "2025-07"), ("juli 2025", "2025-07"), ("05/2025", "2025-05"), ("no period", None),
])
def test_printed_periods(spark, printed, period):
    row = spark.createDataFrame([(printed,)], "p string")
    assert extraction.with_resolved_dates(row, None, "p").first().period == period


def test_no_listed_label_is_missed(spark, data_dir):
    texts, labels, places = (read_table(spark, data_dir, n) for n in ("supplier_texts", "document_labels", "place_aliases"))
    found = supplier_invoices.read_supplier_invoices(texts, labels, places)
    both = supplier_invoices.labelled_lines(texts, labels).join(found, "doc_id")
    assert found.count() == texts.count()
    for field in {f for _, f in LABELS} - {"vat_number"}:
        assert both.where(both[field].isNull() & supplier_invoices.first_value(field).isNotNull()).count() == 0, field
    assert found.where("city = 'Dublin' AND country_code <> 'IE'").count() == 0


def test_zero_balance_is_paid(spark):
    texts = ["Please pay.\nUNPAID\nBalance due: € 0,00", "Balance due: 10.00\nunpaid", "Saldo: 0.50", "Hello"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.payment_status for r in extraction.classify_payment_status(rows).collect()} == {0: "PAID", 1: "UNPAID", 2: None, 3: None}


def pdf(*pages, compress=False):
    """A PDF with one content stream per page, listed in the order of ``pages`` but written in reverse."""
    objects = [b"1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj"]
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(len(pages)))
    objects.append(b"2 0 obj\n<< /Type /Pages /Kids [" + kids + b"] >>\nendobj")
    for i, page in reversed(list(enumerate(pages))):
        lines = [line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)").encode("cp1252") for line in page.split("\n")] if page else []
        data = b"BT " + b" ".join(b"(" + line + b") Tj T*" for line in lines) + b" ET"
        kind = b"/Filter /FlateDecode " if compress else b""
        data = zlib.compress(data) if compress else data
        objects.append(b"%d 0 obj\n<< /Type /Page /Contents %d 0 R >>\nendobj" % (10 + 2 * i, 11 + 2 * i))
        objects.append(b"%d 0 obj\n<< %s/Length %d >>\nstream\n" % (11 + 2 * i, kind, len(data)) + data + b"\nendstream\nendobj")
    return b"%PDF-1.4\n" + b"\n".join(objects)


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_text_layer(compress):
    assert pdf_text(pdf("Total (net): € 5\nC:\\x – é", "", "Page 3", compress=compress)) == "Total (net): € 5\nC:\\x – é\nPage 3"
    assert pdf_text(b"") == pdf_text(b"%PDF-1.4 nothing") == pdf_text(pdf("")) == ""


def test_files_are_ingested_once_as_they_land(spark, data_dir, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path)
    text = "Acme Hosting SA\n48589 Lyon\n\nInvoice No.: A-{}\nDate of issue: 2024-04-02\nSupply period: March 2024\nAmount payable: € 100,00"
    files = {"a.pdf": pdf(text.format(1), compress=True), "b.pdf": pdf("", text.format(2)), "c.pdf": pdf(""), "d.png": b"no text"}
    fixed = [table_path(data_dir, n) for n in ("fx_rate_entries", "place_aliases", "document_labels")]
    for wave, names in enumerate([["a.pdf", "c.pdf"], ["b.pdf", "d.png"], []]):
        os.makedirs(landing / str(wave))
        for name in names:
            (landing / str(wave) / name).write_bytes(files[name])
        out = jobs.stream_ingest_files(stream_raw_documents(spark, str(landing)), *fixed, f"{root}/store", f"{root}/checkpoint")
    assert sorted((r.path[-5:], r.status) for r in out.collect()) == [("a.pdf", "accepted"), ("b.pdf", "accepted"), ("c.pdf", "rejected"), ("d.png", "rejected")]
    assert scan_raw_documents(spark, str(landing)).count() == 4
    from wattledger.sources import store

    current = {r.invoice_number: (r.total_amount, r.currency, r.period, r.city) for r in store.read_current(spark, f"{root}/store").collect()}
    assert current == {"A-1": (100.0, "EUR", "2024-03", "Lyon"), "A-2": (100.0, "EUR", "2024-03", "Lyon")}
