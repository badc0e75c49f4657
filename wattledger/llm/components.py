"""Connected components of a large link table, by distributed star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones and the node) to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = both.join(smallest, "a")
    if large:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    tied = tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(smallest.select("a", F.col("m").alias("b")))


def component_roots(links: DataFrame, saved: SavedTables, label: str) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every linked node that isn't its own root.

    ``links`` has the columns ``a`` and ``b``. Large and small stars alternate until nothing
    changes; a node with many links is aggregated before the shuffle, and its join is split
    by Spark's skew handling. The links themselves stay distributed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, last, turn = None, None, 0
    while True:
        name = f"{label}-{turn}"
        links = saved.save(links, name)
        # Equal counts and equal sums of row hashes: the table no longer changes.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last:
            saved.remove(last)
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, last, turn = state, name, turn + 1
        links = _star(_star(links, large=True), large=False).distinct()
