"""Report jobs over the current invoice view, each runnable as ``job(spark, data_dir)``.

Each job reads ``invoice_records`` from ``data_dir``, derives the current view and runs one
report operator. Beside each job is the same report in plain SQL (DuckDB dialect, tables
as views under their own names), used by the tests as an independent statement of what
the report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import checks, conversion, current, reports
from wattledger.session import work_path
from wattledger.sources.catalog import export_csv
from wattledger.sources.tables import read_table


def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current invoice view of the log stored in ``data_dir``."""
    return current.current_view(read_table(spark, data_dir, "invoice_records"))


# --- SQL building blocks -------------------------------------------------------------------

# The current view: latest processed_at per record_key, ties to the greatest version_id.
CURRENT_VIEW_SQL = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY processed_at DESC, version_id DESC) AS rn
    FROM invoice_records) WHERE rn = 1)"""


def _dec(col: str) -> str:
    """A double at its shortest decimal form (a direct cast can be off in the last digit)."""
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,10))"


def _sum_round(col: str, places: int) -> str:
    """Exact sum rounded half away from zero, as DOUBLE."""
    return f"CAST(ROUND(SUM({_dec(col)}), {places}) AS DOUBLE)"


def _mean_round(col: str, places: int) -> str:
    """Exact mean rounded half away from zero, in integer arithmetic (decimal division is inexact)."""
    scaled = f"CAST(SUM({_dec(col)}) * 10000000000 AS HUGEINT)"
    n = f"NULLIF(COUNT({col}), 0)"
    return (
        f"CAST(sign({scaled}) * ((2 * abs({scaled}) * {10 ** places} + {n} * 10000000000)"
        f" // (2 * {n} * 10000000000)) / {10 ** places} AS DOUBLE)"
    )


# --- jobs and their SQL ----------------------------------------------------------------------------

def invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices currently stored."""
    return reports.invoice_count(current_invoices(spark, data_dir))


INVOICE_COUNT_SQL = f"WITH {CURRENT_VIEW_SQL} SELECT COUNT(*)::BIGINT AS total_invoices FROM cur"


def invoice_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current invoice with its headline figures, newest invoice date first."""
    return reports.invoice_overview(current_invoices(spark, data_dir))


INVOICE_OVERVIEW_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, invoice_number, invoice_date, period, currency, total_amount,
       total_amount_usd, total_volume_kwh, current_pue, pue_cap
FROM cur ORDER BY invoice_date DESC NULLS LAST, record_key"""


def summary_kpis(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Headline figures over converted invoices; also saved as CSV with a header (in a new work folder by default)."""
    result = reports.summary_kpis(current_invoices(spark, data_dir))
    export_csv(result, csv_path or work_path(spark, "csv", "summary_kpis"))
    return result


SUMMARY_KPIS_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT COUNT(*)::BIGINT AS total_invoices,
       {_sum_round('total_amount_usd', 2)} AS total_spend_usd,
       {_mean_round('total_amount_usd', 2)} AS avg_invoice_usd,
       {_sum_round('total_volume_kwh', 2)} AS total_kwh_consumed,
       {_mean_round('current_pue', 4)} AS avg_pue
FROM cur WHERE total_amount_usd IS NOT NULL"""


def spend_by_vendor(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """USD spend, count, energy and average PUE per vendor; also saved as CSV with a header."""
    result = reports.spend_by_vendor(current_invoices(spark, data_dir))
    export_csv(result, csv_path or work_path(spark, "csv", "spend_by_vendor"))
    return result


SPEND_BY_VENDOR_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT vendor, COUNT(*)::BIGINT AS invoice_count,
       {_sum_round('total_amount_usd', 2)} AS total_spend_usd,
       {_mean_round('total_amount_usd', 2)} AS avg_invoice_usd,
       {_sum_round('total_volume_kwh', 2)} AS total_kwh,
       {_mean_round('current_pue', 4)} AS avg_pue
FROM cur WHERE vendor IS NOT NULL GROUP BY vendor
ORDER BY total_spend_usd DESC NULLS LAST, vendor"""


def vendor_identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per issuer, with all spellings of its name."""
    return reports.vendor_identity_report(current_invoices(spark, data_dir))


VENDOR_IDENTITY_REPORT_SQL = f"""WITH {CURRENT_VIEW_SQL},
s AS (SELECT regexp_replace(lower(vendor), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS issuer, vendor, COUNT(*) AS n,
             SUM({_dec('total_amount_usd')}) AS u, SUM({_dec('total_volume_kwh')}) AS k
      FROM cur WHERE vendor IS NOT NULL GROUP BY ALL)
SELECT first(vendor ORDER BY n DESC, vendor) AS vendor, list(vendor ORDER BY vendor) AS spellings,
       SUM(n)::BIGINT AS invoice_count, CAST(ROUND(SUM(u), 2) AS DOUBLE) AS total_spend_usd,
       CAST(ROUND(SUM(k), 2) AS DOUBLE) AS total_kwh
FROM s WHERE issuer <> '' GROUP BY issuer"""


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted spend, count and energy per billing period."""
    return reports.monthly_spend(current_invoices(spark, data_dir))


MONTHLY_SPEND_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT period, COUNT(*)::BIGINT AS invoice_count,
       {_sum_round('total_amount_usd', 2)} AS total_spend_usd,
       {_sum_round('total_volume_kwh', 2)} AS total_kwh
FROM cur WHERE period IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY period ORDER BY period"""


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per billing currency in local units and USD, with the lowest rate used."""
    return reports.spend_by_currency(current_invoices(spark, data_dir))


SPEND_BY_CURRENCY_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT currency, COUNT(*)::BIGINT AS invoice_count,
       {_sum_round('total_amount', 2)} AS total_local,
       {_sum_round('total_amount_usd', 2)} AS total_usd,
       MIN(usd_rate) AS usd_rate_used
FROM cur WHERE currency IS NOT NULL GROUP BY currency ORDER BY total_usd DESC NULLS LAST, currency"""


def pue_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured PUE against the contractual cap, exceedances first."""
    return reports.pue_compliance(current_invoices(spark, data_dir))


PUE_COMPLIANCE_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, invoice_number, period, current_pue, pue_cap,
       CAST(ROUND({_dec('current_pue')} - {_dec('pue_cap')}, 4) AS DOUBLE) AS pue_over_cap,
       CASE WHEN pue_cap IS NULL THEN 'NO_CAP_DATA' WHEN current_pue > pue_cap THEN 'EXCEEDED' ELSE 'OK' END AS pue_status
FROM cur WHERE current_pue IS NOT NULL ORDER BY pue_over_cap DESC NULLS LAST, record_key"""


def effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-in USD per kWh of each converted invoice with energy data."""
    return reports.effective_rate(current_invoices(spark, data_dir))


# Exact quotient rounded half away from zero to 6 places, in integer arithmetic.
_EFFECTIVE_RATE_EXPR = (
    "CAST(((2 * CAST({u} * 10000000000 AS HUGEINT) * 1000000 + CAST({k} * 10000000000 AS HUGEINT))"
    " // (2 * CAST({k} * 10000000000 AS HUGEINT))) / 1000000 AS DOUBLE)"
).format(u=_dec("total_amount_usd"), k=_dec("total_volume_kwh"))

EFFECTIVE_RATE_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, period, total_volume_kwh, base_rate, current_pue, total_amount_usd,
       CASE WHEN total_volume_kwh > 0 THEN {_EFFECTIVE_RATE_EXPR} END AS effective_usd_per_kwh
FROM cur WHERE total_volume_kwh IS NOT NULL AND total_amount_usd IS NOT NULL
ORDER BY period DESC NULLS LAST, record_key"""


def vendor_pue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's PUE, cap, energy and spend per invoice, by vendor and period."""
    return reports.vendor_pue_trend(current_invoices(spark, data_dir))


VENDOR_PUE_TREND_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, period, current_pue, pue_cap, total_volume_kwh,
       CAST(ROUND({_dec('total_amount_usd')}, 2) AS DOUBLE) AS total_usd
FROM cur WHERE vendor IS NOT NULL AND period IS NOT NULL AND current_pue IS NOT NULL
ORDER BY vendor, period, record_key"""


def top_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten current invoices with the highest USD totals."""
    return reports.top_invoices(current_invoices(spark, data_dir), 10)


TOP_INVOICES_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_amount_usd DESC NULLS LAST, invoice_number ASC NULLS LAST, record_key) AS INTEGER) AS rank,
       record_key, vendor, invoice_number, invoice_date, period, currency, total_amount,
       total_amount_usd, total_volume_kwh, current_pue
FROM cur ORDER BY total_amount_usd DESC NULLS LAST, invoice_number ASC NULLS LAST, record_key LIMIT 10"""


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices lacking kWh, unit rate, PUE or USD total."""
    return reports.missing_field_report(current_invoices(spark, data_dir))


MISSING_FIELD_REPORT_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, invoice_number, vendor, period, source_file, processed_at,
       (CASE WHEN total_volume_kwh IS NULL THEN 'missing_kwh ' ELSE '' END ||
        CASE WHEN base_rate IS NULL THEN 'missing_rate ' ELSE '' END ||
        CASE WHEN current_pue IS NULL THEN 'missing_pue ' ELSE '' END ||
        CASE WHEN total_amount_usd IS NULL THEN 'missing_usd ' ELSE '' END) AS missing_fields,
       CAST(len(data_quality_warnings) AS INTEGER) AS warning_count
FROM cur WHERE total_volume_kwh IS NULL OR base_rate IS NULL OR current_pue IS NULL OR total_amount_usd IS NULL"""


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in converted USD spend."""
    return reports.period_over_period(current_invoices(spark, data_dir))


PERIOD_OVER_PERIOD_SQL = f"""WITH {CURRENT_VIEW_SQL},
m AS (SELECT period, ROUND(SUM({_dec('total_amount_usd')}), 2) AS t FROM cur
      WHERE period IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY period),
l AS (SELECT period, t, lag(t) OVER (ORDER BY period) AS p FROM m)
SELECT period, CAST(t AS DOUBLE) AS total_usd, CAST(p AS DOUBLE) AS prev_month_usd,
       CAST(ROUND(t - p, 2) AS DOUBLE) AS change_usd,
       CASE WHEN p <> 0 THEN CAST(sign(t - p) * sign(p) * ((2 * abs(CAST((t - p) * 100 AS HUGEINT)) * 1000 + abs(CAST(p * 100 AS HUGEINT)))
            // (2 * abs(CAST(p * 100 AS HUGEINT)))) / 10 AS DOUBLE) END AS change_pct
FROM l ORDER BY period"""


def pue_breach_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and period: invoices over the PUE cap and the largest excess."""
    return reports.pue_breach_by_vendor_month(current_invoices(spark, data_dir))


PUE_BREACH_BY_VENDOR_MONTH_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT vendor, period, COUNT(*)::BIGINT AS invoices,
       COUNT(*) FILTER (WHERE current_pue > pue_cap)::BIGINT AS exceeded,
       CAST(ROUND(MAX({_dec('current_pue')} - {_dec('pue_cap')}), 4) AS DOUBLE) AS max_excess,
       (COUNT(*) FILTER (WHERE current_pue > pue_cap))::DOUBLE / COUNT(*) AS exceeded_share
FROM cur WHERE vendor IS NOT NULL AND period IS NOT NULL AND current_pue IS NOT NULL AND pue_cap IS NOT NULL
GROUP BY vendor, period ORDER BY vendor, period"""


def vendor_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted spend and energy per vendor and period, with the share of the period."""
    return reports.vendor_monthly_spend(current_invoices(spark, data_dir))


VENDOR_MONTHLY_SPEND_SQL = f"""WITH {CURRENT_VIEW_SQL},
g AS (SELECT vendor, period, COUNT(*) AS n, SUM({_dec('total_amount_usd')}) AS u, SUM({_dec('total_volume_kwh')}) AS k
      FROM cur WHERE vendor IS NOT NULL AND period IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY vendor, period)
SELECT vendor, period, n::BIGINT AS invoice_count, CAST(ROUND(u, 2) AS DOUBLE) AS total_spend_usd,
       CAST(ROUND(k, 2) AS DOUBLE) AS total_kwh,
       CASE WHEN SUM(u) OVER (PARTITION BY period) <> 0 THEN CAST(u AS DOUBLE) / CAST(SUM(u) OVER (PARTITION BY period) AS DOUBLE) END AS share_of_month
FROM g ORDER BY vendor, period"""


def restate_periods_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted spend per period in first stored versions against current ones."""
    log = read_table(spark, data_dir, "invoice_records")
    return reports.restate_periods_after_corrections(
        current.earliest_per_key(log), current.latest_per_key(log), reports.keys_with_several_versions(log)
    )


RESTATE_PERIODS_AFTER_CORRECTIONS_SQL = f"""WITH {CURRENT_VIEW_SQL},
orig AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY processed_at ASC, version_id ASC) AS rn
    FROM invoice_records) WHERE rn = 1),
o AS (SELECT period, SUM({_dec('total_amount_usd')}) AS s FROM orig WHERE period IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY period),
c AS (SELECT period, SUM({_dec('total_amount_usd')}) AS s FROM cur WHERE period IS NOT NULL AND total_amount_usd IS NOT NULL GROUP BY period),
multi AS (SELECT record_key FROM invoice_records GROUP BY record_key HAVING COUNT(DISTINCT version_id) >= 2),
k AS (SELECT period, COUNT(*) AS n FROM cur WHERE period IS NOT NULL AND record_key IN (SELECT record_key FROM multi) GROUP BY period),
p AS (SELECT period, ROUND(COALESCE(o.s, 0), 2) AS ou, ROUND(COALESCE(c.s, 0), 2) AS cu FROM o FULL OUTER JOIN c USING (period))
SELECT p.period, CAST(ou AS DOUBLE) AS original_usd, CAST(cu AS DOUBLE) AS current_usd,
       CAST(cu - ou AS DOUBLE) AS delta_usd, COALESCE(k.n, 0)::BIGINT AS corrected_invoices
FROM p LEFT JOIN k USING (period) ORDER BY p.period"""


def detect_record_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage keys shared by different vendors or invoice numbers, over every stored version."""
    return reports.detect_record_key_collisions(read_table(spark, data_dir, "invoice_records"))


DETECT_RECORD_KEY_COLLISIONS_SQL = """SELECT record_key, COUNT(DISTINCT version_id)::BIGINT AS versions,
       list_sort(list_distinct(list(vendor) FILTER (WHERE vendor IS NOT NULL))) AS vendors,
       list_sort(list_distinct(list(invoice_number) FILTER (WHERE invoice_number IS NOT NULL))) AS invoice_numbers
FROM invoice_records GROUP BY record_key
HAVING COUNT(DISTINCT vendor) >= 2 OR COUNT(DISTINCT invoice_number) >= 2 ORDER BY record_key"""


def check_tax_over_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices whose tax exceeds their total."""
    return checks.check_tax_over_total(current_invoices(spark, data_dir))


CHECK_TAX_OVER_TOTAL_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, vendor, invoice_number, tax_amount, total_amount FROM cur
WHERE tax_amount IS NOT NULL AND total_amount IS NOT NULL AND tax_amount > total_amount
  AND NOT isnan(tax_amount) AND NOT isnan(total_amount)"""


def check_energy_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh x unit rate x measured PUE against the net amount of each current invoice."""
    return checks.check_energy_charge(current_invoices(spark, data_dir))


def check_period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices whose period does not begin with the invoice date's year."""
    return checks.check_period_year(current_invoices(spark, data_dir))


CHECK_PERIOD_YEAR_SQL = f"""WITH {CURRENT_VIEW_SQL}
SELECT record_key, period, invoice_date, NOT starts_with(period, substring(invoice_date, 1, 4)) AS mismatch
FROM cur WHERE period IS NOT NULL AND invoice_date IS NOT NULL"""


def convert_totals_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current invoice's USD total recomputed with the latest rate configuration."""
    entries = read_table(spark, data_dir, "fx_rate_entries")
    converted = conversion.convert_with_latest_rates(current_invoices(spark, data_dir), entries)
    return converted.select("record_key", "currency", "total_amount", "fx_status", "usd_rate", "total_amount_usd")


def revalidate_stored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warning codes each current invoice would receive under today's rules and rates."""
    entries = read_table(spark, data_dir, "fx_rate_entries")
    converted = conversion.convert_with_latest_rates(current_invoices(spark, data_dir), entries)
    return checks.revalidate(converted)
