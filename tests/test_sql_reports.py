"""Reports, dashboard statistics and intake jobs against their SQL statements (DuckDB)."""

import duckdb
import pytest

from row_forms import norm, rows_of
from wattledger.plans import dashboard, intake, reports

TABLES = [
    "invoice_records", "extraction_replies", "invoice_texts", "invoice_files", "arrival_events",
    "upload_requests", "invoice_lookups", "fx_rate_entries", "place_aliases",
]

CASES = [
    (reports.invoice_count, reports.INVOICE_COUNT_SQL),
    (reports.invoice_overview, reports.INVOICE_OVERVIEW_SQL),
    (reports.summary_kpis, reports.SUMMARY_KPIS_SQL),
    (reports.spend_by_vendor, reports.SPEND_BY_VENDOR_SQL),
    (reports.vendor_identity_report, reports.VENDOR_IDENTITY_REPORT_SQL),
    (reports.monthly_spend, reports.MONTHLY_SPEND_SQL),
    (reports.spend_by_currency, reports.SPEND_BY_CURRENCY_SQL),
    (reports.pue_compliance, reports.PUE_COMPLIANCE_SQL),
    (reports.effective_rate, reports.EFFECTIVE_RATE_SQL),
    (reports.vendor_pue_trend, reports.VENDOR_PUE_TREND_SQL),
    (reports.top_invoices, reports.TOP_INVOICES_SQL),
    (reports.missing_field_report, reports.MISSING_FIELD_REPORT_SQL),
    (reports.period_over_period, reports.PERIOD_OVER_PERIOD_SQL),
    (reports.pue_breach_by_vendor_month, reports.PUE_BREACH_BY_VENDOR_MONTH_SQL),
    (reports.vendor_monthly_spend, reports.VENDOR_MONTHLY_SPEND_SQL),
    (reports.restate_periods_after_corrections, reports.RESTATE_PERIODS_AFTER_CORRECTIONS_SQL),
    (reports.detect_record_key_collisions, reports.DETECT_RECORD_KEY_COLLISIONS_SQL),
    (reports.check_tax_over_total, reports.CHECK_TAX_OVER_TOTAL_SQL),
    (reports.check_period_year, reports.CHECK_PERIOD_YEAR_SQL),
    (dashboard.list_invoices, dashboard.LIST_INVOICES_SQL),
    (dashboard.lookup_invoices, dashboard.LOOKUP_INVOICES_SQL),
    (dashboard.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    (dashboard.stats_by_vendor, dashboard.STATS_BY_VENDOR_SQL),
    (dashboard.stats_by_period, dashboard.STATS_BY_PERIOD_SQL),
    (dashboard.stats_by_currency, dashboard.STATS_BY_CURRENCY_SQL),
    (dashboard.currency_share, dashboard.CURRENCY_SHARE_SQL),
    (dashboard.distinct_dimensions, dashboard.DISTINCT_DIMENSIONS_SQL),
    (dashboard.search_invoices, dashboard.SEARCH_INVOICES_SQL),
    (dashboard.sort_invoices, dashboard.SORT_INVOICES_SQL),
    (dashboard.invoice_detail, dashboard.INVOICE_DETAIL_SQL),
    (dashboard.threshold_flags, dashboard.THRESHOLD_FLAGS_SQL),
    (intake.scan_invoice_files, intake.SCAN_INVOICE_FILES_SQL),
    (intake.stage_upload_manifest, intake.STAGE_UPLOAD_MANIFEST_SQL),
    (intake.load_fx_rates, intake.LOAD_FX_RATES_SQL),
    (intake.upsert_invoice_store, intake.CURRENT_TABLE_SQL),
]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, job, sql):
    df = job(spark, data_dir)
    expected = duck.execute(sql).fetchall()
    columns = [d[0] for d in duck.description]
    assert df.columns == columns
    assert rows_of(df) == sorted(repr(tuple(norm(x) for x in r)) for r in expected)
