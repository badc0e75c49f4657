"""The invoice store keeps every run's rows, and a failed upsert changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_forms import rows_of
from wattledger.operators.conversion import attach_version_in_force
from wattledger.plans import cleaning
from wattledger.plans.reports import current_invoices
from wattledger.schemas import FX_RATE_ENTRY
from wattledger.sources import store
from wattledger.sources.tables import read_table


def test_two_runs_keep_both_logs(spark, data_dir, tmp_path):
    folder = str(tmp_path / "store")
    accepted = cleaning.process_extraction_replies(spark, data_dir, folder).where("status = 'accepted'").count()
    assert store.read_log(spark, folder).count() == accepted
    cleaning.process_extraction_replies(spark, data_dir, folder)
    assert store.read_log(spark, folder).count() == 2 * accepted
    batches = spark.read.parquet(f"{folder}/batch_summary").select("batch_id").distinct().count()
    assert batches == read_table(spark, data_dir, "extraction_replies").select("batch_id").distinct().count()


def test_a_rejected_reply_fails_the_job_only_on_request(spark, data_dir, tmp_path):
    with pytest.raises(RuntimeError):
        cleaning.process_extraction_replies(spark, data_dir, str(tmp_path / "store"), fail_on_error=True)
    assert store.read_log(spark, str(tmp_path / "store")).count()


def test_upserts_survive_a_failure_and_touch_only_their_buckets(spark, data_dir, tmp_path, monkeypatch):
    folder, log = str(tmp_path / "store"), read_table(spark, data_dir, "invoice_records")
    store.upsert_current(folder, log)
    before, manifest = rows_of(store.read_current(spark, folder)), store.read_manifest(spark, folder)
    assert before == rows_of(current_invoices(spark, data_dir))

    later = log.limit(1).withColumn("processed_at", F.lit(dt.datetime(2030, 1, 1))).withColumn("version_id", F.lit(10**15))
    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", lambda *a: (_ for _ in ()).throw(OSError("no disk")))
        with pytest.raises(OSError):
            store.upsert_current(folder, later)
    assert rows_of(store.read_current(spark, folder)) == before

    store.upsert_current(folder, later)
    after = store.read_manifest(spark, folder)
    assert sum(manifest["folders"][k] != f for k, f in after["folders"].items()) == 1
    assert store.read_current(spark, folder).where("version_id = 1000000000000000").count() == 1
    assert store.read_current(spark, folder).count() == len(before)


def test_buckets_double_when_they_are_full(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_BUCKET", 1)
    store.upsert_current(str(tmp_path), read_table(spark, data_dir, "invoice_records"))
    assert store.read_manifest(spark, str(tmp_path))["buckets"] == 2 * store.FIRST_BUCKETS
    assert rows_of(store.read_current(spark, str(tmp_path))) == rows_of(current_invoices(spark, data_dir))


@pytest.mark.parametrize("versions", [3, 1500])
def test_no_row_is_lost_with_any_number_of_rate_versions(spark, versions):
    start = dt.datetime(2024, 1, 15)
    entries = [(v, start + dt.timedelta(hours=v), "EUR", "0.9") for v in range(versions)]
    entries = spark.createDataFrame(entries, "config_version int, published_at timestamp, rate_key string, rate_value string")
    entries = entries.select(*FX_RATE_ENTRY.fieldNames())
    hours = [-400, -1, 0, 1, 2, versions + 5000, None]
    rows = spark.createDataFrame([(i, None if h is None else start + dt.timedelta(hours=h)) for i, h in enumerate(hours)], "i int, at timestamp")
    found = {r.i: r.config_version for r in attach_version_in_force(rows, entries, "at").collect()}
    assert found == {0: None, 1: None, 2: 0, 3: 1, 4: 2, 5: versions - 1, 6: None}
