"""The statistics document holds what the separate statistics give."""

import json

from row_forms import norm
from wattledger.operators import dashboard
from wattledger.plans import dashboard as jobs
from wattledger.plans.reports import current_invoices


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def test_one_document_equals_the_separate_statistics(spark, data_dir, tmp_path):
    found = jobs.publish_statistics(spark, data_dir, str(tmp_path / "out")).first()
    current = current_invoices(spark, data_dir)
    assert norm(found[:5]) == rows(jobs.dashboard_kpis(spark, data_dir))[0]
    assert found.avg_pue_under_limit == (found.avg_pue is not None and found.avg_pue < 1.5)
    names = dashboard.distinct_dimensions(current).first()
    assert (found.vendors, found.currencies) == (names.vendors, names.currencies)
    for part, separate, order in [
        (found.by_vendor, dashboard.stats_by_vendor(current), lambda r: (-r.total_usd, found.vendors.index(r.vendor))),
        (found.by_period, dashboard.stats_by_period(current), lambda r: r.period),
        (found.by_currency, dashboard.stats_by_currency(current), lambda r: (-r.total_usd, found.currencies.index(r.currency))),
    ]:
        assert [norm(r) for r in part] == [norm(r) for r in sorted(separate.collect(), key=order)]
    written = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert len(written) == 1 and json.loads(written[0])["total_invoices"] == found.total_invoices


def test_no_invoices(spark, data_dir):
    found = dashboard.statistics_document(current_invoices(spark, data_dir).limit(0)).collect()
    assert [tuple(r) for r in found] == [(0, 0.0, 0.0, None, None, False, [], [], [], [], [])]
