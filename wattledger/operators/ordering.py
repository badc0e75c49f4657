"""Dense 1-based positions over a globally sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned and sorted by Spark's global sort, each row gets
``monotonically_increasing_id`` (partition index in the high bits, place within the
partition in the low bits), and the per-partition row counts — one small row per
partition — are turned into offsets. The sorted, numbered rows are saved once so that both
uses see the same numbers, and a lost executor recomputes nothing before the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.session import materialize

_LOW_BITS = 33


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a dense 1-based int column ``name`` in that order.

    ``order`` must be a total order (end with a unique key) for positions to be repeatable.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()), "positions")
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_row_id"), _LOW_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND((1 << _LOW_BITS) - 1)
    )
    # One row per partition: the number of partitions is bounded by the shuffle settings.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    return positioned.drop("_row_id", "_part", "_local", "_offset")
