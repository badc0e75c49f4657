"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all document rates that meet a source's
target and lie between 0 and ``most``, the ones closest to 1 in relative entropy have the form
``min(most, exp(tilt * size))``: the solution of a convex dual problem with one unknown tilt per
source. Newton steps find all tilts at once; each step is one aggregation over a histogram of
document sizes. The rates are then rounded to whole copies, each document taking over the
rounding error of the ones before it, so that a source's words stay near its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

# Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words.
SHARE = 1.5
# Copies of a document at most, and words of a source at most as a multiple of its size.
MOST = 2
# Documents whose rates one task rounds together.
ROUNDED_TOGETHER = 20_000
STEPS = 40
NEAR = 1e-6


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``source, source_size, n_docs, target``: each source's words in the mix.

    Sources are ordered by code point, null last, and take ``weights`` in turn. Targets are in
    proportion to the weights, except that none exceeds ``most`` times its source's size; what
    is above goes to the others. The windows run over one small row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    # Sources reach their limit in the order of limit over weight. From some place in that order on,
    # the level (words per weight) that uses up the rest is within all limits.
    by_limit = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(Window.partitionBy()) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(Window.partitionBy()).getField("level"))
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
        .select("source", "source_size", "n_docs", "target")
    )


def _tilts(sizes: DataFrame, targets: DataFrame, most: int, saved: SavedTables) -> DataFrame:
    """``targets`` with each source's ``tilt``; null where every document takes ``most`` copies."""
    histogram = saved.save(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "histogram")
    free = F.col("target") < F.col("source_size") * (most * (1 - NEAR))
    mean = F.col("source_size") / F.col("n_docs")
    state = targets.where(free & (F.col("source_size") > 0)).select(
        "source", "target", mean.alias("mean"), F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.lit(1.0).alias("off")
    )
    for step in range(STEPS):
        state = saved.save(state, f"tilts-{step}")
        if step:
            saved.remove(f"tilts-{step - 1}")
        if not state.where(F.abs("off") > NEAR).limit(1).count():
            break
        z = F.col("size") / F.col("mean")
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * z))
        words = F.col("n") * F.col("size") * rate
        sums = histogram.alias("h").join(state.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
        sums = sums.groupBy("s.source", "target", "mean", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * z).otherwise(0.0)).alias("slope")
        )
        off = F.col("words") - F.col("target")
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - off / F.nullif("slope", F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        done = F.abs(off) <= F.col("target") * NEAR
        state = (
            sums.withColumn("off", off / F.greatest("target", F.lit(1.0)))
            .withColumn("low", low)
            .withColumn("high", high)
            .withColumn("tilt", F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "mean", "tilt", "low", "high", "off")
        )
    tilts = state.select(F.col("source").alias("_s"), (F.col("tilt") / F.col("mean")).alias("tilt"))
    return targets.join(tilts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")


def _rounding(most: int):
    def copies_of(table: pa.Table) -> pa.Table:
        """Whole copies of one block of documents, from large to small ones."""
        order = np.lexsort((table.column("draw").to_numpy(), -table.column("size").to_numpy()))
        size, rate = table.column("size").to_numpy()[order], table.column("rate").to_numpy()[order]
        copies, owed = np.rint(rate).astype(np.int64), 0.0
        for i in np.flatnonzero(size).tolist():
            words = float(size[i])
            owed += words * float(rate[i])
            copies[i] = min(most, max(0, int(owed / words + 0.5)))
            owed -= copies[i] * words
        return table.take(pa.array(order)).drop_columns(["draw", "rate", "block"]).append_column("copies", pa.array(copies))

    return copies_of


def mix_sources(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of each row of ``sizes`` (``doc_id, source, size``).

    ``size`` counts a document's words. A document without words costs nothing and gets one
    copy, or none if no word of its source is wanted. Null sources are one source. Repeated rows
    are documents of their own. Equal inputs give equal results.
    """
    saved = SavedTables(sizes.sparkSession, "mixing")
    sizes = saved.save(sizes.select("doc_id", "source", "size"), "sizes")
    targets = saved.save(source_targets(sizes, weights, share, most), "targets")
    targets = _tilts(sizes, targets, most, saved)
    blocks = F.ceil(F.col("n_docs") / ROUNDED_TOGETHER)
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
    rate = F.when(F.col("target") <= 0, 0.0).when(F.col("tilt").isNull(), float(most)).otherwise(rate)
    placed = (
        sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("draw", F.xxhash64("doc_id"))
        .select("doc_id", "source", "size", "source_size", "target", rate.alias("rate"), "draw", F.pmod("draw", blocks).alias("block"))
    )
    kinds = dict(sizes.dtypes)
    schema = f"doc_id {kinds['doc_id']}, source {kinds['source']}, size bigint, source_size bigint, target double, copies bigint"
    return placed.groupBy("source", "block").applyInArrow(_rounding(most), schema)


def repeat_documents(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as ``copies`` (``doc_id, copies``) says; rows with equal ids take the most of them."""
    copies = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0").select(*docs.columns, times).drop("_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(docs.select("doc_id", "source", word_count().alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
