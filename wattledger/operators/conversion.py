"""USD conversion with a versioned rate configuration.

The configuration is a list of entries per version: currency code -> units of currency per
1 USD as text, plus comment keys starting with '_'. A version is in force from its
publication until the next version's. Conversion divides: usd = round(total / rate, 2),
rounded at the quotient's exact binary value.

Sizes: the configuration is a hand-maintained dimension. It is broadcast only after its
row count has been checked; beyond the limit the joins fall back to shuffle joins (the
version lookup then uses month buckets, so it stays an equi-join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.rounding import round_binary_half_even
from wattledger.functions.text import utrim

# Most rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000

_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

FX_STATUSES = ("OK", "FX_NO_CURRENCY", "FX_NO_TABLE", "FX_UNKNOWN", "FX_BAD_RATE")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``limit`` (checked), else ``df``."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def rate_versions(entries: DataFrame) -> DataFrame:
    """One row per configuration version with its validity interval [valid_from, valid_until).

    The ordered window runs over the distinct versions only (a handful of rows).
    """
    versions = entries.select("config_version", F.col("published_at").alias("valid_from")).distinct()
    nxt = F.lead("valid_from").over(Window.orderBy("valid_from", "config_version"))
    return versions.withColumn("valid_until", nxt)


def is_rate(key: Column, value: Column) -> Column:
    """Whether an entry is a rate: key not starting with '_', value a decimal number after trimming."""
    return ~key.startswith("_") & utrim(value).rlike(_DECIMAL_TEXT)


def usable_rates(entries: DataFrame) -> DataFrame:
    """The entries that are rates, once per version and currency."""
    value = utrim(F.col("rate_value"))
    return (
        entries.where(is_rate(F.col("rate_key"), F.col("rate_value")))
        .select(
            "config_version",
            F.col("rate_key").alias("currency"),
            value.try_cast("double").alias("usd_rate"),
        )
        .dropDuplicates(["config_version", "currency"])
    )


def load_fx_rates(entries: DataFrame) -> DataFrame:
    """The rate dimension: one usable USD rate per version and currency with its validity."""
    return (
        usable_rates(entries)
        .join(broadcast_if_small(rate_versions(entries)), "config_version")
        .select("config_version", "currency", "usd_rate", "valid_from", "valid_until")
        .orderBy("config_version", "currency")
    )


def require_usable_rates(entries: DataFrame, at=None) -> None:
    """Fail when the version in force (the latest, or the one in force at ``at``) has no usable rate."""
    versions = rate_versions(entries)
    if at is None:
        chosen = versions.orderBy(F.col("valid_from").desc(), F.col("config_version").desc()).limit(1)
    else:
        t = F.lit(at).cast("timestamp")
        chosen = versions.where((F.col("valid_from") <= t) & (F.col("valid_until").isNull() | (t < F.col("valid_until"))))
    n = usable_rates(entries).join(chosen.select("config_version"), "config_version").limit(1).count()
    if n == 0:
        raise ValueError("the rate configuration in force has no usable rate")


def latest_version_rates(entries: DataFrame) -> DataFrame:
    """Usable rates of the version with the latest publication time."""
    latest = rate_versions(entries).orderBy(F.col("valid_from").desc(), F.col("config_version").desc()).limit(1)
    return usable_rates(entries).join(latest.select("config_version"), "config_version")


def fx_status(currency: Column, total: Column, has_table: Column, rate: Column) -> Column:
    """First rule that applies: no currency or total; no usable rates; unknown currency; rate <= 0."""
    return (
        F.when(currency.isNull() | total.isNull(), F.lit("FX_NO_CURRENCY"))
        .when(~F.coalesce(has_table, F.lit(False)), F.lit("FX_NO_TABLE"))
        .when(rate.isNull(), F.lit("FX_UNKNOWN"))
        .when(~(rate > 0) | F.isnan(rate), F.lit("FX_BAD_RATE"))
        .otherwise(F.lit("OK"))
    )


def convert_amount(total: Column, rate: Column) -> Column:
    """round(total / rate, 2) at the quotient's exact binary value; null when rate is not positive."""
    return round_binary_half_even(F.when(rate > 0, total / rate), 2)


def convert_with_latest_rates(df: DataFrame, entries: DataFrame, currency: str = "currency", total: str = "total_amount") -> DataFrame:
    """Add ``fx_status``, ``usd_rate`` and ``total_amount_usd`` using the latest configuration."""
    rates = latest_version_rates(entries)
    has_table = rates.agg((F.count(F.lit(1)) > 0).alias("_has_table"))
    joined = (
        df.join(broadcast_if_small(rates.select(F.col("currency").alias("_ccy"), F.col("usd_rate").alias("_rate"))),
                F.col(currency) == F.col("_ccy"), "left")
        .crossJoin(F.broadcast(has_table))
    )
    status = fx_status(F.col(currency), F.col(total), F.col("_has_table"), F.col("_rate"))
    ok = status == "OK"
    return joined.select(
        *[c for c in df.columns if c not in ("usd_rate", "total_amount_usd", "fx_status")],
        status.alias("fx_status"),
        F.when(ok, F.col("_rate")).alias("usd_rate"),
        F.when(ok, convert_amount(F.col(total), F.col("_rate"))).alias("total_amount_usd"),
    )


def attach_version_in_force(df: DataFrame, entries: DataFrame, ts: str) -> DataFrame:
    """Add ``config_version``, the configuration in force at ``ts``; null before the first one.

    Each version is listed under every month it covers, so a row joins on its own month and the
    time range picks the one version. The last version has no end: later rows join on its month.
    """
    versions = rate_versions(entries)
    t = F.col(ts)
    months = F.sequence(
        F.date_trunc("month", "valid_from"), F.date_trunc("month", F.coalesce("valid_until", "valid_from")), F.expr("interval 1 month")
    )
    last_start = versions.agg(F.max(F.date_trunc("month", "valid_from")).alias("_last_month"))
    in_force = (t >= F.col("valid_from")) & (F.col("valid_until").isNull() | (t < F.col("valid_until")))
    keyed = df.crossJoin(F.broadcast(last_start)).withColumn("_month", F.least(F.date_trunc("month", t), F.col("_last_month")))
    listed = broadcast_if_small(versions.withColumn("_covered", F.explode(months)))
    joined = keyed.join(listed, (F.col("_month") == F.col("_covered")) & in_force, "left")
    return joined.drop("_month", "_covered", "_last_month", "valid_from", "valid_until")


def convert_with_rates_in_force(
    df: DataFrame, entries: DataFrame, ts: str, currency: str = "currency", total: str = "total_amount"
) -> DataFrame:
    """Add ``config_version``, ``fx_status``, ``usd_rate`` and ``usd_total`` with the rates in force at ``ts``."""
    with_version = attach_version_in_force(df, entries, ts)
    rates = usable_rates(entries).select(
        F.col("config_version").alias("_rv"), F.col("currency").alias("_ccy"), F.col("usd_rate").alias("_rate")
    )
    joined = with_version.join(
        broadcast_if_small(rates),
        (F.col("config_version") == F.col("_rv")) & (F.col(currency) == F.col("_ccy")),
        "left",
    )
    has_table = F.col("config_version").isNotNull()
    status = fx_status(F.col(currency), F.col(total), has_table, F.col("_rate"))
    ok = status == "OK"
    return joined.withColumn("fx_status", status).withColumn(
        "fx_rate", F.when(ok, F.col("_rate"))
    ).withColumn("fx_usd_total", F.when(ok, convert_amount(F.col(total), F.col("_rate")))).drop(
        "_rv", "_ccy", "_rate"
    )
