"""Boilerplate lines: lines that many sites share.

Every line gets a HyperLogLog sketch of the sites it stands on, merged by aggregation, so a
line on millions of pages costs one small row per task. Lines whose estimate lies near the
threshold are counted exactly. Lines on enough sites are then removed.

Where such lines make up most of a text, it is either a short page with a header and a footer or
a copy of another document. Lines of headers and footers also stand in texts that are mostly their
own, or alone between other lines. Lines of copies stand next to each other and in copies only;
they are left, for the stage that removes near duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

MIN_SITES = 10
# A text with a larger share of widespread lines may be a copy.
MOST_SHARED = 0.5
LG_K = 10
# Three standard errors of a sketch with 2**10 registers.
NEAR = 3 * 1.04 / 2 ** (LG_K / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: ``site, line`` (a hash)."""
    line = F.explode(F.split("text", "\n")).alias("line")
    return docs.select("site", line).where(_has_word(F.col("line"))).select("site", _line_hash(F.col("line")).alias("line"))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (a hash) and ``sites`` of the lines of ``docs`` (``site``, ``text``) that stand on ``min_sites`` sites or more.

    A null site counts as no site.
    """
    lines = _lines(docs)
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", LG_K).alias("sketch")).select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    candidates = spread.where(F.col("sites") >= F.floor(F.lit(min_sites * (1 - NEAR))))
    sure = F.col("sites") > F.ceil(F.lit(min_sites * (1 + NEAR)))
    saved = SavedTables(docs.sparkSession, "widespread-lines")
    candidates = saved.save(candidates, "candidates")
    near = lines.join(candidates.where(~sure).select("line"), "line", "left_semi")
    exact = near.distinct().groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return saved.save(candidates.where(sure).unionByName(exact), "found")


def _lines_to_remove(docs: DataFrame, spread: DataFrame, min_texts: int) -> DataFrame:
    """``_a, _b, _lines``: the widespread lines (hashes) that each text loses, a text named by ``_a`` and ``_b``."""
    saved = SavedTables(docs.sparkSession, "lines-to-remove")
    lines = docs.select("_a", "_b", F.length("text").alias("size"), F.posexplode(F.filter(F.split("text", "\n"), _has_word)).alias("place", "line"))
    lines = lines.select("_a", "_b", "size", "place", _line_hash(F.col("line")).alias("line"), (F.length("line") + 1).alias("length"))
    found = F.collect_set(F.struct("place", "line", "length")).alias("found")
    texts = lines.join(spread.select("line"), "line").groupBy("_a", "_b").agg(F.max("size").alias("size"), found)
    shared = F.aggregate("found", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x["length"])
    texts = saved.save(texts.select("_a", "_b", "found", (shared > F.col("size") * MOST_SHARED).alias("mostly")), "texts")
    own = texts.where("NOT mostly").select("_a", "_b", F.array_distinct("found.line").alias("_lines"))
    framing = own.select(F.explode("_lines").alias("line")).groupBy("line").count().where(F.col("count") >= min_texts)
    framing = framing.select(F.col("line").alias("_framing"))
    # In texts that may be copies, two neighbouring lines that frame no other texts stay.
    rows = texts.where("mostly").select("_a", "_b", F.explode("found").alias("x")).select("_a", "_b", "x.place", "x.line")
    rows = rows.join(framing, F.col("line") == F.col("_framing"), "left")
    rows = rows.groupBy("_a", "_b").agg(
        F.collect_list(F.struct("place", "line")).alias("all"),
        F.array_sort(F.collect_list(F.when(F.col("_framing").isNull(), F.struct("place", "line")))).alias("rest"),
    )
    beside = lambda x, i, step: F.coalesce(F.when(i + step >= 0, F.get("rest", i + step)["place"]) == x["place"] + step, F.lit(False))
    copied = F.filter("rest", lambda x, i: beside(x, i, -1) | beside(x, i, 1))
    mostly = rows.select("_a", "_b", "all", copied.alias("copied")).select("_a", "_b", F.array_except("all.line", "copied.line").alias("_lines"))
    return own.unionByName(mostly)


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` sites or more, and ``n_removed``, how many lines went.

    ``text`` is the only other column that changes, and ``n_chars``, if there is one, follows it.
    No row goes. A text that is mostly made of such lines keeps those that are copied together: two
    or more in a row that stand in fewer than ``min_sites`` texts of another kind. A text that would
    be left without a word stays whole, as does a null or empty one. The count of sites takes
    repeated rows as one site, and rows with a null site as none.
    """
    spread = widespread_lines(docs.select(F.col(site).cast("string").alias("site"), "text"), min_sites)
    # A text is named by its hashes: equal texts lose the same lines, and ids may be null or repeated.
    name = [F.xxhash64("text").alias("_a"), F.xxhash64(F.lit(1), F.col("text")).alias("_b")]
    hit = _lines_to_remove(docs.select("text", *name), spread, min_sites)
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", _line_hash(x)))
    marked = docs.select("*", *name).join(hit, ["_a", "_b"], "left").withColumn("_rest", F.when(F.size("_lines") > 0, F.array_join(kept, "\n")))
    enough = F.coalesce(_has_word(F.col("_rest")), F.lit(False))
    count = lambda text: F.length(text) - F.length(F.replace(F.col(text), F.lit("\n")))
    cleaned = marked.withColumn("n_removed", F.when(enough, count("text") - count("_rest")).otherwise(0)).withColumn(
        "text", F.when(enough, F.col("_rest")).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(enough, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cleaned.drop("_a", "_b", "_lines", "_rest")


def document_lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_widespread_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
