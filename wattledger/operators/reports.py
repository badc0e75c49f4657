"""Reports over the current invoice view.

Every function takes the current view (see :mod:`wattledger.operators.current`) and returns
a small, aggregated or filtered DataFrame. Money and energy are summed as exact decimals
and rounded half away from zero, so results do not depend on partitioning. Aggregations
are plain ``groupBy().agg()``: Spark combines partial sums on the map side, so a vendor
or month holding a large share of the rows costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.rounding import exact, exact_sum, round_decimal, round_half_up

USD = "total_amount_usd"
KWH = "total_volume_kwh"
PUE = "current_pue"


def _avg(col: str):
    return F.avg(exact(col))


def invoice_count(current: DataFrame) -> DataFrame:
    """Number of invoices currently stored."""
    return current.agg(F.count(F.lit(1)).alias("total_invoices"))


def invoice_overview(current: DataFrame) -> DataFrame:
    """Every current invoice with its headline figures, newest invoice date first."""
    return current.select(
        "record_key", "vendor", "invoice_number", "invoice_date", "period", "currency",
        "total_amount", USD, KWH, PUE, "pue_cap",
    ).orderBy(F.col("invoice_date").desc_nulls_last(), F.col("record_key").asc())


def summary_kpis(current: DataFrame) -> DataFrame:
    """Headline figures over converted invoices only."""
    converted = current.where(F.col(USD).isNotNull())
    return converted.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        round_decimal(exact_sum(USD), 2).alias("total_spend_usd"),
        round_decimal(_avg(USD), 2).alias("avg_invoice_usd"),
        round_decimal(exact_sum(KWH), 2).alias("total_kwh_consumed"),
        round_decimal(_avg(PUE), 4).alias("avg_pue"),
    )


def spend_by_vendor(current: DataFrame) -> DataFrame:
    """USD spend, count, energy and average PUE per vendor (exact text), largest spend first."""
    return (
        current.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            round_decimal(exact_sum(USD), 2).alias("total_spend_usd"),
            round_decimal(_avg(USD), 2).alias("avg_invoice_usd"),
            round_decimal(exact_sum(KWH), 2).alias("total_kwh"),
            round_decimal(_avg(PUE), 4).alias("avg_pue"),
        )
        .orderBy(F.col("total_spend_usd").desc_nulls_last(), F.col("vendor"))
    )


def vendor_identity_report(current: DataFrame) -> DataFrame:
    """Spend per issuer: vendors that differ only in case, punctuation or spaces count as one.

    Rows are summed per spelling first, so the second grouping sees one row of each. An issuer
    goes by its most frequent spelling, ties to the smallest.
    """
    issuer = F.regexp_replace(F.lower("vendor"), r"[^\p{L}\p{Nd}]", "")
    spellings = current.groupBy(issuer.alias("issuer"), "vendor").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(USD).alias("usd"), exact_sum(KWH).alias("kwh")
    )
    return (
        spellings.where(F.col("issuer") != "")
        .groupBy("issuer")
        .agg(
            F.min(F.struct(-F.col("n"), "vendor"))["vendor"].alias("name"),
            F.array_sort(F.collect_list("vendor")).alias("spellings"),
            F.sum("n").alias("invoice_count"),
            round_decimal(F.sum("usd"), 2).alias("total_spend_usd"),
            round_decimal(F.sum("kwh"), 2).alias("total_kwh"),
        )
        .select(F.col("name").alias("vendor"), "spellings", "invoice_count", "total_spend_usd", "total_kwh")
    )


def monthly_spend(current: DataFrame) -> DataFrame:
    """Converted spend, count and energy per billing period text."""
    return (
        current.where(F.col("period").isNotNull() & F.col(USD).isNotNull())
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            round_decimal(exact_sum(USD), 2).alias("total_spend_usd"),
            round_decimal(exact_sum(KWH), 2).alias("total_kwh"),
        )
        .orderBy("period")
    )


def spend_by_currency(current: DataFrame) -> DataFrame:
    """Spend per billing currency in local units and USD, with the lowest rate used."""
    return (
        current.where(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            round_decimal(exact_sum("total_amount"), 2).alias("total_local"),
            round_decimal(exact_sum(USD), 2).alias("total_usd"),
            F.min("usd_rate").alias("usd_rate_used"),
        )
        .orderBy(F.col("total_usd").desc_nulls_last(), F.col("currency"))
    )


def pue_compliance(current: DataFrame) -> DataFrame:
    """Measured PUE against the contractual cap; exceedances are potential billing disputes."""
    cap = F.col("pue_cap")
    return (
        current.where(F.col(PUE).isNotNull())
        .select(
            "record_key", "vendor", "invoice_number", "period", PUE, "pue_cap",
            round_decimal(exact(PUE) - exact("pue_cap"), 4).alias("pue_over_cap"),
            F.when(cap.isNull(), "NO_CAP_DATA")
            .when(F.col(PUE) > cap, "EXCEEDED")
            .otherwise("OK")
            .alias("pue_status"),
        )
        .orderBy(F.col("pue_over_cap").desc_nulls_last(), F.col("record_key"))
    )


def effective_rate(current: DataFrame) -> DataFrame:
    """All-in USD per kWh of each converted invoice with energy data."""
    return (
        current.where(F.col(KWH).isNotNull() & F.col(USD).isNotNull())
        .select(
            "record_key", "vendor", "period", KWH, "base_rate", PUE, USD,
            F.when(F.col(KWH) > 0, round_decimal(F.try_divide(exact(USD), exact(KWH)), 6)).alias(
                "effective_usd_per_kwh"
            ),
        )
        .orderBy(F.col("period").desc_nulls_last(), F.col("record_key"))
    )


def vendor_pue_trend(current: DataFrame) -> DataFrame:
    """Each vendor's PUE, cap, energy and spend per invoice, by vendor and period."""
    return (
        current.where(F.col("vendor").isNotNull() & F.col("period").isNotNull() & F.col(PUE).isNotNull())
        .select(
            "record_key", "vendor", "period", PUE, "pue_cap", KWH,
            round_half_up(USD, 2).alias("total_usd"),
        )
        .orderBy("vendor", "period", "record_key")
    )


def top_invoices(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` current invoices with the highest USD totals, ranked 1..n.

    ``orderBy().limit()`` runs as a per-partition top-n plus a merge of n rows per
    partition; no global sort of the table happens.
    """
    order = [F.col(USD).desc_nulls_last(), F.col("invoice_number").asc_nulls_last(), F.col("record_key").asc()]
    top = current.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "record_key", "vendor", "invoice_number", "invoice_date", "period", "currency",
        "total_amount", USD, KWH, PUE,
    )


def missing_field_report(current: DataFrame) -> DataFrame:
    """Current invoices lacking kWh, unit rate, PUE or USD, naming what is missing."""
    checks = [(KWH, "missing_kwh "), ("base_rate", "missing_rate "), (PUE, "missing_pue "), (USD, "missing_usd ")]
    any_missing = F.lit(False)
    for col, _ in checks:
        any_missing = any_missing | F.col(col).isNull()
    return current.where(any_missing).select(
        "record_key", "invoice_number", "vendor", "period", "source_file", "processed_at",
        F.concat(*[F.when(F.col(c).isNull(), F.lit(label)).otherwise(F.lit("")) for c, label in checks]).alias(
            "missing_fields"
        ),
        F.size("data_quality_warnings").cast("int").alias("warning_count"),
    )


def period_over_period(current: DataFrame) -> DataFrame:
    """Month-over-month change of converted USD spend.

    The previous period is the preceding period text that has a total. The ordered window
    runs on one row per period, after aggregation.
    """
    monthly = (
        current.where(F.col("period").isNotNull() & F.col(USD).isNotNull())
        .groupBy("period")
        .agg(F.round(exact_sum(USD), 2).alias("total"))
    )
    prev = F.lag("total").over(Window.orderBy("period"))
    with_prev = monthly.withColumn("prev", prev)
    change = F.col("total") - F.col("prev")
    return with_prev.select(
        "period",
        F.col("total").cast("double").alias("total_usd"),
        F.col("prev").cast("double").alias("prev_month_usd"),
        round_decimal(change, 2).alias("change_usd"),
        F.when(F.col("prev") != 0, round_decimal(F.try_divide(change * 100, F.col("prev")), 1)).alias("change_pct"),
    ).orderBy("period")


def pue_breach_by_vendor_month(current: DataFrame) -> DataFrame:
    """Per vendor and period: invoices over the PUE cap and the largest excess."""
    rows = current.where(
        F.col("vendor").isNotNull() & F.col("period").isNotNull() & F.col(PUE).isNotNull() & F.col("pue_cap").isNotNull()
    )
    return (
        rows.groupBy("vendor", "period")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(F.col(PUE) > F.col("pue_cap")).alias("exceeded"),
            F.max(exact(PUE) - exact("pue_cap")).alias("_max_excess"),
        )
        .select(
            "vendor", "period", "invoices", "exceeded",
            round_decimal(F.col("_max_excess"), 4).alias("max_excess"),
            (F.col("exceeded") / F.col("invoices")).alias("exceeded_share"),
        )
        .orderBy("vendor", "period")
    )


def vendor_monthly_spend(current: DataFrame) -> DataFrame:
    """Converted spend and energy per vendor and period, with the vendor's share of the period."""
    rows = current.where(F.col("vendor").isNotNull() & F.col("period").isNotNull() & F.col(USD).isNotNull())
    grid = rows.groupBy("vendor", "period").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        exact_sum(USD).alias("_usd"),
        exact_sum(KWH).alias("_kwh"),
    )
    # Partitioned by period, after aggregation: one row per vendor of that period.
    period_total = F.sum("_usd").over(Window.partitionBy("period"))
    return grid.select(
        "vendor", "period", "invoice_count",
        round_decimal(F.col("_usd"), 2).alias("total_spend_usd"),
        round_decimal(F.col("_kwh"), 2).alias("total_kwh"),
        F.try_divide(F.col("_usd").cast("double"), period_total.cast("double")).alias("share_of_month"),
    ).orderBy("vendor", "period")


def restate_periods_after_corrections(original: DataFrame, current: DataFrame, corrected_keys: DataFrame) -> DataFrame:
    """Converted spend per period in the first stored versions against the current ones.

    ``corrected_keys`` holds the record keys with at least two distinct versions.
    """

    def per_period(view: DataFrame, name: str) -> DataFrame:
        return (
            view.where(F.col("period").isNotNull() & F.col(USD).isNotNull())
            .groupBy("period")
            .agg(exact_sum(USD).alias(name))
        )

    corrected = (
        current.where(F.col("period").isNotNull())
        .join(corrected_keys, "record_key", "left_semi")
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("corrected_invoices"))
    )
    both = per_period(original, "_orig").join(per_period(current, "_cur"), "period", "full_outer")
    orig = F.round(F.coalesce(F.col("_orig"), F.lit(0).cast("decimal(38,10)")), 2)
    cur = F.round(F.coalesce(F.col("_cur"), F.lit(0).cast("decimal(38,10)")), 2)
    return (
        both.join(corrected, "period", "left")
        .select(
            "period",
            orig.cast("double").alias("original_usd"),
            cur.cast("double").alias("current_usd"),
            (cur - orig).cast("double").alias("delta_usd"),
            F.coalesce(F.col("corrected_invoices"), F.lit(0)).cast("bigint").alias("corrected_invoices"),
        )
        .orderBy("period")
    )


def keys_with_several_versions(log: DataFrame) -> DataFrame:
    """Record keys written under at least two distinct version ids."""
    return (
        log.groupBy("record_key")
        .agg(F.count_distinct("version_id").alias("_versions"))
        .where(F.col("_versions") >= 2)
        .select("record_key")
    )


def detect_record_key_collisions(log: DataFrame) -> DataFrame:
    """Storage keys under which different vendors or invoice numbers overwrite each other.

    ``collect_set`` keeps distinct values only, and partial aggregation removes repeats on
    the map side, so a key shared by many writes of one invoice stays small.
    """
    return (
        log.groupBy("record_key")
        .agg(
            F.count_distinct("version_id").alias("versions"),
            F.array_sort(F.collect_set("vendor")).alias("vendors"),
            F.array_sort(F.collect_set("invoice_number")).alias("invoice_numbers"),
        )
        .where((F.size("vendors") >= 2) | (F.size("invoice_numbers") >= 2))
        .orderBy("record_key")
    )
