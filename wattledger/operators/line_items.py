"""Line items of general-format replies: one row per item, and reconciliation of the sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.payload import field, json_number_or_null, kind

# Tolerance for the reconciliation of line totals, subtotal, tax and total (inclusive).
RECONCILE_TOLERANCE = 0.50


def _items(parsed: DataFrame) -> DataFrame:
    """Parsed replies whose ``line_items`` member is a list, with that list as ``_items``."""
    li = field(F.col("payload"), "line_items")
    return parsed.where((F.col("outcome") == "ok") & (kind(li) == "array")).withColumn(
        "_items", F.try_variant_get(li, "$", "array<variant>")
    )


def unnest_line_items(parsed: DataFrame) -> DataFrame:
    """One row per list element; members count only with their JSON type, nothing is defaulted."""
    exploded = _items(parsed).select("reply_id", F.posexplode("_items").alias("line_no", "_item"))
    item = F.col("_item")
    description = field(item, "description")
    return exploded.select(
        "reply_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.when(kind(description) == "string", F.try_variant_get(description, "$", "string")).alias("description"),
        json_number_or_null(field(item, "quantity")).alias("quantity"),
        json_number_or_null(field(item, "unit_price")).alias("unit_price"),
        json_number_or_null(field(item, "line_total")).alias("line_total"),
    )


def reconcile_line_items(parsed: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Line totals against the subtotal, and subtotal plus tax against the total, within ``tolerance``."""
    rows = _items(parsed)
    p = F.col("payload")
    line_totals = F.transform(
        F.col("_items"), lambda e: F.coalesce(json_number_or_null(F.try_variant_get(e, "$.line_total", "variant")), F.lit(0.0))
    )
    out = rows.select(
        "reply_id",
        F.size("_items").cast("int").alias("line_count"),
        F.aggregate(line_totals, F.lit(0.0), lambda acc, x: acc + x).alias("lines_sum"),
        json_number_or_null(field(p, "subtotal")).alias("subtotal"),
        json_number_or_null(field(p, "tax_amount")).alias("tax_amount"),
        json_number_or_null(field(p, "total_amount")).alias("total_amount"),
    )
    sub, tax, tot = F.col("subtotal"), F.col("tax_amount"), F.col("total_amount")
    return out.withColumn(
        "lines_ok",
        F.when(sub.isNotNull() & (F.col("line_count") > 0), F.abs(F.col("lines_sum") - sub) <= tolerance),
    ).withColumn(
        "totals_ok",
        F.when(sub.isNotNull() & tax.isNotNull() & tot.isNotNull(), F.abs(sub + tax - tot) <= tolerance),
    )
