"""Properties of the building blocks: rounding, the current view, decoding, sources and plans."""

import random
import urllib.parse

from pyspark.sql import functions as F

from row_forms import rows_of
from wattledger.functions.payload import is_object, kind, parse_json_strict
from wattledger.functions.rounding import round_binary_half_even
from wattledger.functions.text import TRIM_CHARACTERS, url_form_decode, utrim
from wattledger.operators import current, reports
from wattledger.plans import cleaning, dashboard, intake
from wattledger.schemas import INVOICE_COLUMNS
from wattledger.sources.tables import read_table


def test_binary_rounding_matches_round(spark):
    rng = random.Random(7)
    values = [2.675, 1.005, 0.125, 0.375, -2.675, 1e-9, 0.0, 123456789.125, 5e15 + 0.5]
    values += [rng.uniform(0, 2e6) for _ in range(3000)]
    values += [rng.randint(0, 10**8) / 1000 for _ in range(3000)]
    values += [rng.randint(0, 10**7) / 100 / rng.choice([0.88, 0.92, 1.36, 149.5, 7.82]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_binary_half_even(F.col("x"), 2).alias("y")).collect()]
    assert got == [round(v, 2) for v in values]


def test_url_form_decoding_matches_unquote_plus(spark):
    # Keys made up for the test: spaces, escapes, a stray '%', invalid UTF-8 and non-ASCII text.
    keys = ["raw/invoices/a+b%20c.pdf", "raw/invoices/50%25_off.pdf", "raw/invoices/bad%zz.pdf",
            "raw/invoices/%C3%A9t%C3%A9.pdf", "raw/invoices/%FF%FE.pdf", "raw/invoices/%E2%82", "plain", "%", "%%41"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").select(url_form_decode(F.col("k")).alias("d"))
    assert [r.d for r in df.collect()] == [urllib.parse.unquote_plus(k) for k in keys]


def test_unicode_trim(spark):
    vals = ["  a  ", " b　", "\tc\n", "  d  ", "e", "", "   "]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(utrim(F.col("s")).alias("t"))
    assert [r.t for r in df.collect()] == [v.strip() for v in vals]


def test_unicode_trim_matches_python_strip(spark):
    # Random strings over every trimmed character, letters, braces, an emoji and two
    # characters that look blank but are not white space (zero-width space, BOM).
    rng = random.Random(11)
    pool = list(TRIM_CHARACTERS) + list("ab{}\"é\U0001F600\u200b\ufeff")
    vals = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 10))) for _ in range(3000)]
    assert set(TRIM_CHARACTERS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", utrim(F.col("s")).alias("t")).collect()}
    assert [got[i] for i in range(len(vals))] == [v.strip() for v in vals]


def test_current_view_laws(spark, data_dir):
    log = read_table(spark, data_dir, "invoice_records")
    view = current.current_view(log)
    once = rows_of(view)
    # One row per key.
    assert view.count() == log.select("record_key").distinct().count()
    # Idempotent: the log plus its own current view gives the same view.
    assert rows_of(current.current_view(log.unionByName(view.select(*INVOICE_COLUMNS)))) == once
    # Independent of how the log is split and ordered.
    assert rows_of(current.current_view(log.repartition(7).orderBy(F.rand(3)))) == once
    # Older versions never change a kept row.
    older = view.withColumn("processed_at", F.col("processed_at") - F.expr("interval 400 days")).withColumn(
        "version_id", F.col("version_id") + 10**12
    )
    assert rows_of(current.current_view(log.unionByName(older.select(*INVOICE_COLUMNS)))) == once


def test_upload_keys_match_python(spark, data_dir):
    import pandas as pd

    req = pd.read_parquet(f"{data_dir}/upload_requests.parquet")
    expected = {}
    for r in req.itertuples():
        name = r.filename if r.filename is not None else "upload.pdf"
        ctype = r.content_type if r.content_type is not None else "application/pdf"
        admitted = ctype in ("application/pdf", "image/png", "image/jpeg") or name.lower().endswith((".pdf", ".png", ".jpg", ".jpeg"))
        key = "raw/invoices/" + "".join(c for c in name if c.isalnum() or c in "._-")
        expected[r.request_id] = (admitted, key)
    got = {r.request_id: (r.admitted, r.key) for r in intake.stage_upload_manifest(spark, data_dir).collect()}
    assert got == expected


def test_arrival_events_once_per_event(spark, data_dir):
    import pandas as pd

    ev = pd.read_parquet(f"{data_dir}/arrival_events.parquet").drop_duplicates("event_id")
    expected = set()
    for e in ev.itertuples():
        for i, rec in enumerate(e.records if e.records is not None else []):
            key = urllib.parse.unquote_plus(rec["s3"]["object"]["key"])
            expected.add((e.event_id, i, key, key.startswith("raw/invoices/")))
    got = {(r.event_id, r.position, r.key, r.in_raw_prefix) for r in intake.decode_arrival_events(spark, data_dir).collect()}
    assert got == expected


def test_json_folder_round_trip(spark, data_dir, tmp_path):
    from wattledger.sources.store import write_invoice_json

    log = read_table(spark, data_dir, "invoice_records")
    folder = str(tmp_path / "json")
    write_invoice_json(log.repartition(3), f"{folder}/records")
    # Decoy files made up for the test: a non-JSON name, and a .json file of broken lines.
    (tmp_path / "json" / "records" / "notes.txt").write_text("not a record\n")
    (tmp_path / "json" / "records" / "broken.json").write_text('{"version_id": 1,\nnot json\n')
    records, skipped = intake.read_invoice_json_folder(spark, folder)
    assert skipped == 2
    assert rows_of(records) == rows_of(log)


def test_plans_stay_in_the_jvm(spark, data_dir):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    # The cleaning chain has no Python evaluation.
    cleaned = plan(cleaning.clean_reply_records(spark, data_dir))
    assert "BatchEvalPython" not in cleaned and "ArrowEvalPython" not in cleaned
    # The top ten is a bounded top-k, not a global sort.
    assert "TakeOrderedAndProject" in plan(reports.top_invoices(current.current_view(read_table(spark, data_dir, "invoice_records"))))
    # The current view keeps only each key's newest row before the shuffle.
    assert "WindowGroupLimit" in plan(current.current_view(read_table(spark, data_dir, "invoice_records")))
    # Scans read only the columns a report needs.
    scan = plan(dashboard.dashboard_kpis(spark, data_dir))
    assert "extra_fields" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_object_test_agrees_with_json_kind(spark):
    vals = ['{}', '{"a": 1}', '{"a": {"b": [1, 2]}}', '[]', '[{}]', '1', '-0.5', 'NaN', '"{}"', '"s"',
            'null', 'true', 'false', 'not json', None]
    df = spark.createDataFrame([(v,) for v in vals], "s string").withColumn("v", parse_json_strict(F.col("s")))
    rows = df.select("s", kind(F.col("v")).alias("k"), is_object(F.col("v")).alias("o")).collect()
    for r in rows:
        assert r.o == (None if r.k is None else r.k == "object"), r

