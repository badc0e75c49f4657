"""Shards of equal size by sampled splitters.

Rows are ordered by a digest of their key, so that equal keys lie side by side. A sample, drawn
in proportion to size, gives the splitters: digests that cut the order into many ranges of about
the same weight. Ranges that turn out overfull hold one very frequent key; they are divided by
row. Every range then fits one task, which finds the exact place of its rows, and the places
decide on the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

SHARDS = 8
RANGES = 2048
SAMPLES_PER_RANGE = 16
# A range with more than this many times its share of the weight is divided.
OVERFULL = 4
# Splitters are looked up by the leading bits of a digest.
LOOKUP_BITS = 11


def _sum_before(value: str, *order: str, within: tuple = ()) -> Column:
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _lookup(rows: DataFrame, weight: float) -> DataFrame:
    """Splitters by the leading bits of a digest: ``lead``, how many lie ``before``, and those ``inside``.

    The sample holds about ``RANGES * SAMPLES_PER_RANGE`` rows whatever the input, so its windows are small.
    """
    rate = F.col("weight") * (RANGES * SAMPLES_PER_RANGE / weight)
    chance = F.pmod(F.xxhash64("digest", "place", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.where(chance < rate).groupBy("digest").agg(F.sum(F.greatest(rate, F.lit(1.0))).alias("share"))
    sample = sample.withColumn("start", _sum_before("share", "digest"))
    number = lambda at: F.floor(at / SAMPLES_PER_RANGE)
    cut = sample.where(number(F.col("start") + F.col("share")) > number(F.col("start")))
    # A key that fills a range gets one of its own, which ends just behind it.
    own = F.when(F.col("share") >= SAMPLES_PER_RANGE, F.array("digest", F.col("digest") + 1)).otherwise(F.array("digest"))
    inside = cut.select(F.explode(own).alias("splitter")).distinct().groupBy(F.shiftright("splitter", 64 - LOOKUP_BITS).alias("lead"))
    leads = rows.sparkSession.range(-(1 << LOOKUP_BITS - 1), 1 << LOOKUP_BITS - 1).withColumnRenamed("id", "lead")
    table = leads.join(inside.agg(F.collect_list("splitter").alias("inside")), "lead", "left")
    table = table.withColumn("inside", F.coalesce("inside", F.array().cast("array<bigint>"))).withColumn("n", F.size("inside"))
    return table.select("lead", "inside", _sum_before("n", "lead").alias("before"))


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS, row_id: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    The sums of ``size`` (a positive whole number) differ between shards by no more than a few thousandths
    of the whole. Rows of equal ``key`` are in one shard, side by side, unless they hold more than a
    range; null is a key like any other. Order and shards depend on keys and ids alone; repeated
    rows each have a slot. Columns named ``shard`` or ``slot`` are replaced.
    """
    saved = SavedTables(rows.sparkSession, "shards")
    # Rows without an id are told apart by where they are read.
    place = F.when(F.col(row_id).isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64(row_id))
    whole = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])
    keyed = saved.save(
        rows.select(whole.alias("row"), F.xxhash64(key).alias("digest"), place.alias("place"), size.cast("bigint").alias("size")), "keyed"
    )
    n, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    # Half of the weight is the number of rows, so that no range holds too many small ones.
    keyed = keyed.withColumn("weight", F.col("size") + total / max(n, 1))
    full = 2.0 * total / RANGES

    lead = F.shiftright("digest", 64 - LOOKUP_BITS)
    ranged = keyed.withColumn("lead", lead).join(F.broadcast(_lookup(keyed, 2.0 * total)), "lead")
    ranged = ranged.withColumn("range", F.col("before") + F.size(F.filter("inside", lambda s: s <= F.col("digest"))))
    ranged = ranged.select("row", "digest", "place", "size", "weight", "range")
    parts = F.when(F.sum("weight") > OVERFULL * full, F.ceil(F.sum("weight") / full)).otherwise(1)
    parts = ranged.groupBy("range").agg(parts.alias("parts"))
    part = F.floor((F.col("place") / float(1 << 64) + 0.5) * F.col("parts"))
    divided = saved.save(ranged.join(F.broadcast(parts), "range").withColumn("part", F.least(part, F.col("parts") - 1)).drop("weight"), "divided")

    starts = divided.groupBy("range", "part").agg(F.sum("size").alias("sum"))
    starts = starts.select("range", "part", _sum_before("sum", "range", "part").alias("start"))
    ordered = Window.partitionBy("range", "part").orderBy("digest", "place")
    up_to = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    placed = divided.withColumn("number", F.row_number().over(ordered)).withColumn("end", up_to)
    # A row's shard is the one its middle lies in. Equal keys count as one row, except in a divided range.
    begin, equal = F.col("end") - F.col("size"), Window.partitionBy("range", "part", "digest")
    middle = F.when(F.col("parts") == 1, F.min(begin).over(equal) + F.max("end").over(equal)).otherwise(begin + F.col("end")) / 2
    placed = placed.withColumn("middle", middle).join(F.broadcast(starts), ["range", "part"])
    shard = F.floor((F.col("start") + F.col("middle")) * F.lit(shards) / F.lit(total))
    placed = saved.save(placed.select("row", "range", "part", "number", F.least(shard, F.lit(shards - 1)).cast("int").alias("shard")), "placed")
    saved.remove("keyed", "divided")

    counts = placed.groupBy("range", "part", "shard").agg(F.count("*").alias("n"))
    first = _sum_before("n", "range", "part", within=("shard",)) - _sum_before("n", "shard", within=("range", "part"))
    counts = counts.select("range", "part", "shard", first.alias("first"))
    return placed.join(F.broadcast(counts), ["range", "part", "shard"]).select(
        "row.*", "shard", (F.col("first") + F.col("number") - 1).cast("bigint").alias("slot")
    )


def text_size(text: str = "text") -> Column:
    """Bytes of the UTF-8 text plus 1; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write ``docs`` (``doc_id``, ``text`` and any others) as Parquet, one folder ``shard=<n>`` per shard of equal bytes.

    Equal texts go to one shard. Each shard is written by as many tasks as there are cores, in the order of ``slot``.
    """
    placed = assign_shards(docs, F.col("text"), text_size(), shards)
    tasks = max(shards, docs.sparkSession.sparkContext.defaultParallelism)
    placed.repartitionByRange(tasks, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 8 shards of equal bytes, with size and checksum of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", text_size().alias("size"), checksum.alias("text_crc32"), F.sha2("text", 256).alias("key"))
    return assign_shards(rows, F.col("key"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
