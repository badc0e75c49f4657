"""Older stores, the landing zone and model comparison against plain Python."""

import json
import statistics
from collections import defaultdict

from wattledger.plans import cleaning
from wattledger.operators.landing import reconcile_landing_zone
from wattledger.plans.intake import decode_arrival_events
from wattledger.sources import store
from wattledger.sources.older_store import migrate_older_store
from wattledger.sources.tables import read_table


def test_older_records_lose_no_member(spark, tmp_path):
    """The records are made up for the test."""
    base = {"record_key": "k1", "invoice_date": "31. Oktober 2024", "processed_at": "2024-11-01T10:00:00.123456Z", "total_amount": 5}
    lines = [
        base | {"bedrock_model_used": "reader-1", "zeta": {"a": [1, None]}, "alpha": "x", "data_quality_warnings": []},
        base | {"record_key": "k2", "model_used": "reader-2", "data_quality_warnings": ["odd date"]},
        base | {"record_key": "k2", "model_used": "older", "processed_at": "2023-11-01T10:00:00Z"},
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.json").write_text("\n".join([*map(json.dumps, lines), "", "not json", '{"vendor": "no key"}', "[1]"]))
    found, unreadable = migrate_older_store(spark, str(tmp_path / "old"), str(tmp_path / "store"))
    rows = {r.record_key: r for r in found.collect()}
    assert unreadable == 3 and set(rows) == {"k1", "k2"}
    assert (rows["k1"].model_used, rows["k1"].extra_keys, json.loads(rows["k1"].extra_fields)) == ("reader-1", ["alpha", "zeta"], {"alpha": "x", "zeta": {"a": [1, None]}})
    assert (rows["k1"].invoice_date, rows["k1"].processed_at.microsecond, rows["k1"].data_quality_warnings) == ("31. Oktober 2024", 123456, [])
    assert (rows["k2"].model_used, rows["k2"].extra_keys, rows["k2"].extra_fields, rows["k2"].data_quality_warnings) == ("reader-2", [], None, ["odd date"])
    assert {r.record_key for r in store.read_current(spark, str(tmp_path / "store")).collect()} == {"k1", "k2"}


def test_landing_zone_equals_plain_python(spark, data_dir):
    files, events = (read_table(spark, data_dir, n) for n in ("invoice_files", "arrival_events"))
    received = {r.event_id: r.received_at for r in events.collect()}
    announced = defaultdict(set)
    for r in decode_arrival_events(spark, data_dir).collect():
        if r.in_raw_prefix and r.bucket is not None:
            announced[f"s3://{r.bucket}/{r.key}"].add(r.event_id)
    listed = {r.path for r in files.select("path").collect()}
    expected = {}
    for path in listed | set(announced):
        ids = announced.get(path, set())
        status = "file_missing" if path not in listed else "ok" if ids else "never_announced"
        supported = "." in path and path.rsplit(".", 1)[1].lower() in ("pdf", "png", "jpg", "jpeg")
        expected[path] = (status, len(ids), min((received[i] for i in ids), default=None), status == "never_announced" and supported)
    assert {r.path: tuple(r)[1:] for r in reconcile_landing_zone(files, events).collect()} == expected


def test_model_comparison_equals_plain_python(spark, data_dir):
    accepted = {r.reply_id for r in cleaning.process_extraction_replies(spark, data_dir).where("status = 'accepted'").collect()}
    clean = {r.reply_id for r in cleaning.collect_reply_warnings(spark, data_dir).collect() if not r.warning_codes}
    groups = defaultdict(list)
    for r in read_table(spark, data_dir, "extraction_replies").collect():
        try:
            usage = json.loads(r.envelope)["usage"]
            tokens = [usage.get(k) if isinstance(usage.get(k), (int, float)) else 0 for k in ("inputTokens", "outputTokens")]
        except (ValueError, KeyError, TypeError):
            tokens = [0, 0]
        groups[r.prompt_version or "unknown", r.model_used or "unknown"].append((r.reply_id, *tokens, r.duration_ms))
    expected = {
        key: (len(g), sum(r[0] in accepted for r in g), sum(r[0] in accepted & clean for r in g), sum(r[0] in accepted for r in g) / len(g),
              sum(r[1] for r in g), sum(r[2] for r in g), statistics.median(r[3] for r in g))
        for key, g in groups.items()
    }
    assert {(r.prompt_version, r.model_used): tuple(r)[2:] for r in cleaning.compare_extraction_models(spark, data_dir).collect()} == expected
