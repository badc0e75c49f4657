"""Dashboard jobs, each runnable as ``job(spark, data_dir)``, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.config import Thresholds
from wattledger.operators import dashboard
from wattledger.plans.reports import CURRENT_VIEW_SQL, _dec, current_invoices
from wattledger.session import materialize, work_path
from wattledger.sources.tables import read_table

# The invoice list order as SQL.
LIST_ORDER_SQL = "COALESCE(period, '') DESC, COALESCE(invoice_date, '') DESC, record_key ASC"

# Search term the search job is run with by default.
DEFAULT_SEARCH = "Ost"


def _exact_sum0(col: str) -> str:
    return f"COALESCE(SUM({_dec(col)}), 0)"


def list_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice list: every current invoice, latest period and date first, with its position."""
    return dashboard.list_invoices(current_invoices(spark, data_dir))


LIST_INVOICES_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT CAST(row_number() OVER (ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS position,
       record_key, vendor, invoice_number, invoice_date, period, total_amount_usd
FROM cur ORDER BY position"""


def lookup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer single-invoice requests by storage id, reporting misses as not found."""
    lookups = read_table(spark, data_dir, "invoice_lookups")
    return dashboard.lookup_invoices(lookups, current_invoices(spark, data_dir))


LOOKUP_INVOICES_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT l.lookup_id, l.requested_id, c.record_key IS NOT NULL AS found, c.record_key, c.vendor,
       c.invoice_number, c.total_amount_usd
FROM invoice_lookups l LEFT JOIN cur c ON c.record_key = 'processed/invoices/' || l.requested_id || '.json'"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline cards over all current invoices."""
    return dashboard.dashboard_kpis(current_invoices(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""WITH {CURRENT_VIEW_SQL},
a AS (SELECT COUNT(*) AS n, {_exact_sum0('total_amount_usd')} AS u, {_exact_sum0('total_volume_kwh')} AS k,
             SUM({_dec('current_pue')}) FILTER (WHERE current_pue <> 0) AS ps,
             COUNT(current_pue) FILTER (WHERE current_pue <> 0) AS pn FROM cur)
SELECT n::BIGINT AS total_invoices, CAST(ROUND(u, 2) AS DOUBLE) AS total_spend_usd,
       CAST(ROUND(k, 2) AS DOUBLE) AS total_kwh,
       CASE WHEN pn > 0 THEN CAST(sign(ps) * ((2 * abs(CAST(ps * 10000000000 AS HUGEINT)) * 10000 + pn * 10000000000)
            // (2 * pn * 10000000000)) / 10000 AS DOUBLE) END AS avg_pue,
       CASE WHEN k > 0 THEN CAST(((2 * CAST(u * 10000000000 AS HUGEINT) * 1000000 + CAST(k * 10000000000 AS HUGEINT))
            // (2 * CAST(k * 10000000000 AS HUGEINT))) / 1000000 AS DOUBLE) END AS effective_usd_per_kwh
FROM a"""


def stats_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: count, unrounded USD and kWh totals and the location shown for it."""
    return dashboard.stats_by_vendor(current_invoices(spark, data_dir))


STATS_BY_VENDOR_SQL = f"""WITH {CURRENT_VIEW_SQL},
k AS (SELECT *, CASE WHEN vendor IS NULL OR vendor = '' THEN 'Unknown' ELSE vendor END AS v,
             row_number() OVER (PARTITION BY CASE WHEN vendor IS NULL OR vendor = '' THEN 'Unknown' ELSE vendor END
                                ORDER BY {LIST_ORDER_SQL}) AS r FROM cur)
SELECT v AS vendor, COUNT(*)::BIGINT AS invoice_count,
       CAST({_exact_sum0('total_amount_usd')} AS DOUBLE) AS total_usd,
       CAST({_exact_sum0('total_volume_kwh')} AS DOUBLE) AS total_kwh,
       any_value(city) FILTER (WHERE r = 1) AS city, any_value(country) FILTER (WHERE r = 1) AS country,
       any_value(country_code) FILTER (WHERE r = 1) AS country_code
FROM k GROUP BY v ORDER BY total_usd DESC, vendor"""


def stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing period: unrounded USD total and count, including an Unknown bucket."""
    return dashboard.stats_by_period(current_invoices(spark, data_dir))


STATS_BY_PERIOD_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT CASE WHEN period IS NULL OR period = '' THEN 'Unknown' ELSE period END AS period,
       CAST({_exact_sum0('total_amount_usd')} AS DOUBLE) AS total_usd, COUNT(*)::BIGINT AS invoice_count
FROM cur GROUP BY 1 ORDER BY 1"""


def stats_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing currency: unrounded USD total and count, including an Unknown bucket."""
    return dashboard.stats_by_currency(current_invoices(spark, data_dir))


STATS_BY_CURRENCY_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT CASE WHEN currency IS NULL OR currency = '' THEN 'Unknown' ELSE currency END AS currency,
       CAST({_exact_sum0('total_amount_usd')} AS DOUBLE) AS total_usd, COUNT(*)::BIGINT AS invoice_count
FROM cur GROUP BY 1 ORDER BY total_usd DESC, currency"""


def currency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's whole-number percentage of total USD spend."""
    return dashboard.currency_share(current_invoices(spark, data_dir))


CURRENCY_SHARE_SQL = f"""WITH {CURRENT_VIEW_SQL},
g AS (SELECT CASE WHEN currency IS NULL OR currency = '' THEN 'Unknown' ELSE currency END AS currency,
             {_exact_sum0('total_amount_usd')} AS u FROM cur GROUP BY 1),
t AS (SELECT *, SUM(u) OVER () AS total FROM g)
SELECT currency, CAST(u AS DOUBLE) AS total_usd,
       CASE WHEN total > 0 THEN CAST((2 * CAST(u * 10000000000 AS HUGEINT) * 100 + CAST(total * 10000000000 AS HUGEINT))
            // (2 * CAST(total * 10000000000 AS HUGEINT)) AS INTEGER) ELSE 0 END AS share_pct
FROM t ORDER BY total_usd DESC, currency"""


def distinct_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendors and currencies in the order they first appear in the invoice list."""
    return dashboard.distinct_dimensions(current_invoices(spark, data_dir))


DISTINCT_DIMENSIONS_SQL = f"""WITH {CURRENT_VIEW_SQL},
o AS (SELECT *, row_number() OVER (ORDER BY {LIST_ORDER_SQL}) AS pos,
             CASE WHEN vendor IS NULL OR vendor = '' THEN 'Unknown' ELSE vendor END AS v,
             CASE WHEN currency IS NULL OR currency = '' THEN 'Unknown' ELSE currency END AS c FROM cur),
fv AS (SELECT v, MIN(pos) AS p FROM o GROUP BY v),
fc AS (SELECT c, MIN(pos) AS p FROM o GROUP BY c)
SELECT (SELECT COALESCE(list(v ORDER BY p), []) FROM fv) AS vendors,
       (SELECT COALESCE(list(c ORDER BY p), []) FROM fc) AS currencies,
       CAST((SELECT COUNT(*) FROM fc) AS INTEGER) AS currency_count"""


def search_invoices(spark: SparkSession, data_dir: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Free-text search over the invoice list by vendor, invoice number, period or currency."""
    return dashboard.search_invoices(current_invoices(spark, data_dir), q)


SEARCH_INVOICES_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, invoice_number, period, currency FROM cur
WHERE COALESCE(contains(lower(vendor), lower('{DEFAULT_SEARCH}')) OR contains(lower(invoice_number), lower('{DEFAULT_SEARCH}'))
      OR contains(period, lower('{DEFAULT_SEARCH}')) OR contains(currency, upper('{DEFAULT_SEARCH}')), false)"""


def sort_invoices(spark: SparkSession, data_dir: str, column: str = "period", descending: bool = True) -> DataFrame:
    """The invoice table sorted on a chosen column as text, by default period descending."""
    return dashboard.sort_invoices(current_invoices(spark, data_dir), column, descending)


# With the default column, period, root collation order equals code-point order.
SORT_INVOICES_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT CAST(row_number() OVER (ORDER BY COALESCE(period, '') DESC, {LIST_ORDER_SQL}) AS INTEGER) AS position,
       record_key, COALESCE(period, '') AS value
FROM cur ORDER BY position"""


def invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail panel of each current invoice."""
    return dashboard.invoice_detail(current_invoices(spark, data_dir))


INVOICE_DETAIL_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key,
       CASE WHEN city IS NOT NULL AND city <> '' AND country IS NOT NULL AND country <> '' THEN city || ', ' || country END AS location,
       CAST(CAST(ROUND({_dec('current_pue')}, 3) AS DECIMAL(38,3)) AS VARCHAR) AS pue_text,
       CAST(CAST(ROUND({_dec('pue_cap')}, 3) AS DECIMAL(38,3)) AS VARCHAR) AS cap_text,
       CASE WHEN current_pue IS NOT NULL AND pue_cap IS NOT NULL AND current_pue <> 0 AND pue_cap <> 0
            THEN CASE WHEN current_pue > pue_cap THEN 'EXCEEDS_CAP' ELSE 'WITHIN_CAP' END END AS cap_status,
       data_quality_warnings AS warnings
FROM cur"""


def threshold_flags(spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Flag high-value invoices and high PUE against the configured thresholds."""
    return dashboard.threshold_flags(current_invoices(spark, data_dir), thresholds)


THRESHOLD_FLAGS_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, total_amount_usd > 50000 AS high_value, current_pue > 1.5 AS pue_warning FROM cur"""


def publish_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write everything the dashboard shows as one JSON object, and return it.

    The object is the only line of the text file in the new folder ``out_dir``.
    """
    document = materialize(dashboard.statistics_document(current_invoices(spark, data_dir)), "statistics")
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")
    document.select(text).coalesce(1).write.text(out_dir or work_path(spark, "statistics"))
    return document
