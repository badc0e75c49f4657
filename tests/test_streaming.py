"""Streaming jobs end where the batch jobs end, after a restart and a full replay."""

from row_forms import rows_of
from wattledger.plans import cleaning, dashboard
from wattledger.plans.reports import current_invoices
from wattledger.sources.tables import read_table, table_path
from wattledger.streaming import jobs


def _land(spark, data_dir, table, landing, wave):
    read_table(spark, data_dir, table).repartition(3).write.mode("overwrite").parquet(f"{landing}/w{wave}")


def test_stream_upsert_and_dashboard_equal_batch(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for wave in (1, 2):  # the second wave replays every row after a restart
        _land(spark, data_dir, "invoice_records", f"{root}/landing", wave)
        table = jobs.stream_upsert_invoices(spark, f"{root}/landing/*", f"{root}/store", f"{root}/ckpt")
        kpis = jobs.stream_refresh_dashboard(spark, f"{root}/landing/*", f"{root}/store2", f"{root}/ckpt2")
    assert rows_of(table) == rows_of(current_invoices(spark, data_dir))
    assert rows_of(kpis) == rows_of(dashboard.dashboard_kpis(spark, data_dir))


def test_stream_replies_equal_batch(spark, data_dir, tmp_path):
    root = str(tmp_path)
    fx = table_path(data_dir, "fx_rate_entries")
    for wave in (1, 2):
        _land(spark, data_dir, "extraction_replies", f"{root}/landing", wave)
        out = jobs.stream_process_replies(
            spark, f"{root}/landing/*", fx, f"{root}/store", f"{root}/ckpt", max_files_per_trigger=2
        )
    assert rows_of(out) == rows_of(cleaning.process_extraction_replies(spark, data_dir))


def test_stream_arrival_keys_once(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for wave in (1, 2):
        _land(spark, data_dir, "arrival_events", f"{root}/landing", wave)
        out = jobs.stream_arrival_keys(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ckpt")
    from wattledger.plans.intake import decode_arrival_events

    batch = decode_arrival_events(spark, data_dir).where("in_raw_prefix").select("event_id", "position", "key")
    assert rows_of(out.select("event_id", "position", "key")) == rows_of(batch)


def test_a_file_listed_after_its_notification_is_still_ingested(spark, data_dir, tmp_path):
    root, files = str(tmp_path), read_table(spark, data_dir, "invoice_files")
    found = []
    for wave, listed in enumerate([files.where("pmod(hash(path), 2) = 0"), files]):
        listed.write.parquet(f"{root}/files{wave}")
        _land(spark, data_dir, "arrival_events", f"{root}/landing", wave)  # the second time, every notification is known
        out = jobs.stream_ingest_documents(
            spark, f"{root}/landing/*", f"{root}/files{wave}", table_path(data_dir, "fx_rate_entries"), f"{root}/store",
            f"{root}/ckpt", places_path=table_path(data_dir, "place_aliases"),
        )
        found.append(sorted(r.path for r in out.select("path").collect()))
    from wattledger.plans.intake import decode_arrival_events

    announced = decode_arrival_events(spark, data_dir).where("in_raw_prefix").selectExpr("concat('s3://', bucket, '/', key) AS path")
    assert found[1] == sorted(r.path for r in files.join(announced, "path", "left_semi").select("path").collect())
    assert len(found[0]) < len(found[1])
