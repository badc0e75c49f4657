"""The current invoice view: the latest stored version of each storage key.

The invoice log is append-only; a key is rewritten when an invoice is corrected or sent
again, and a replayed write repeats a whole row. The current view keeps, per key, the row
with the latest ``processed_at``, ties to the greatest ``version_id``.

Plan: ``row_number() == 1`` over a window partitioned by the key. Spark turns that filter
into a partial per-key top-1 before the shuffle (``WindowGroupLimit``), so however many
versions one hot key has, each map task sends at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.schemas import INVOICE_COLUMNS

KEY = "record_key"


def latest_per_key(log: DataFrame, key: str = KEY, time_col: str = "processed_at", id_col: str = "version_id") -> DataFrame:
    """Per key, the row with the latest time, ties to the greatest id."""
    w = Window.partitionBy(key).orderBy(F.col(time_col).desc(), F.col(id_col).desc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def earliest_per_key(log: DataFrame, key: str = KEY, time_col: str = "processed_at", id_col: str = "version_id") -> DataFrame:
    """Per key, the first stored version: earliest time, ties to the smallest id."""
    w = Window.partitionBy(key).orderBy(F.col(time_col).asc(), F.col(id_col).asc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_view(log: DataFrame) -> DataFrame:
    """The current invoice table that every report reads (all stored columns, unchanged)."""
    return latest_per_key(log.select(*INVOICE_COLUMNS))


def list_order(period: str = "period", invoice_date: str = "invoice_date", key: str = KEY) -> list:
    """Order of the invoice list: period, then invoice date, each as text with null as ''
    compared by code point, descending; ties by storage key ascending."""
    return [
        F.coalesce(F.col(period), F.lit("")).desc(),
        F.coalesce(F.col(invoice_date), F.lit("")).desc(),
        F.col(key).asc(),
    ]


def list_rank(period: str = "period", invoice_date: str = "invoice_date", key: str = KEY) -> Column:
    """A struct that is greatest for the first row in invoice-list order, so that ``max`` finds that row.

    The ascending storage key is given by the complement of its hexadecimal digits, closed by a greater character.
    """
    complement = F.concat(F.translate(F.hex(F.col(key).cast("binary")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    return F.struct(text(period).alias("p"), text(invoice_date).alias("d"), complement.alias("k"))
