"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

The terms of a text are its pairs of neighbouring words, weighted by how often they occur. In each
of ``SAMPLES`` samples a term draws r and c from a gamma distribution with shape 2 and b evenly from
0 to 1, all from its hash. With t = floor(ln(weight) / r + b), the term of smallest
c * exp(-r * (t - b + 1)) is the sample, together with its t. Two texts have the same sample with a
probability equal to the generalised Jaccard similarity of their weights.

The draws are taken in another order with the same distribution. With independent exponential draws
x, y and z, let c = x + y, r = ln(c / x) + z and b = z / r. The value to compare is then
x * exp(-r * t), which is x alone for terms that occur once. As x grows with the hash it is drawn from, most
terms need no logarithm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.operators.ordering import with_position

SAMPLES = 128
# Samples that one row draws, each in a column: more columns take longer to plan, fewer make more rows.
COLUMNS = 16
# Documents with neighbouring ids that one window holds.
NEIGHBOURS = 1000
# Rows of two numbers that are broadcast at most; more are joined by a shuffle.
MOST_BROADCAST = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_SCALE = float(1 << 62)


def weighted_terms(text: Column) -> Column:
    """The distinct pairs of neighbouring words of a text, as an array of ``term`` (a hash) and ``weight``.

    The last word counts as a pair with the end of the text. A null text has no terms.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    # A lambda over an array of one names its element, so that it is computed once.
    named = lambda value, then: F.transform(F.array(value), then)[0]

    def count(hashes: Column) -> Column:
        """A term's weight is the length of its run among the sorted hashes."""
        first = lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1))
        places = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1)).otherwise(F.array().cast("array<int>"))
        weight = lambda runs, start, i: F.coalesce(F.get(runs, i + 1), F.size(hashes)) - start
        term = lambda runs: lambda start, i: F.struct(F.get(hashes, start).alias("term"), weight(runs, start, i).alias("weight"))
        return named(F.filter(places, first), lambda runs: F.transform(runs, term(runs)))

    pairs = lambda w: F.sort_array(F.zip_with(w, F.slice(w, 2, 1 << 30), lambda a, b: F.xxhash64(a, b)))
    return named(named(words, pairs), count)


def drawn_value(column: int) -> Column:
    """What ``mixed`` (a hash of a term and a part of the samples) and ``weight`` draw in one column; a text's smallest is its sample.

    The value x * exp(-r * t) is given by its place in the exponential distribution, from 0 to 2**62. It
    differs for each term and t, so it names them as well.
    """
    bits = lambda draw: F.shiftrightunsigned(F.xxhash64(F.col("mixed").bitwiseXOR(F.lit(3 * column + draw))), 2)
    exponential = lambda draw: -F.log1p(-(bits(draw) + F.lit(0.5)) / F.lit(_SCALE))
    x, y, z = exponential(0), exponential(1), exponential(2)
    r = F.log1p(y / x) + z
    t = F.floor((F.ln("weight") + z) / r)
    heavier = (-F.expm1(-x * F.exp(-r * t)) * F.lit(_SCALE)).cast("bigint")
    # t is above 0 only where ln(weight) reaches ln(c / x).
    return F.when((F.col("weight") > 1) & (y <= (F.col("weight") - 1) * x), heavier).otherwise(bits(0))


def with_samples(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``samples`` (16 bits of each) for each row of ``df``, whose ``keys`` tell its rows apart.

    A text without words has no samples.
    """
    terms = df.select(*keys, F.explode_outer(weighted_terms(F.col(text))).alias("_term")).select(*keys, "_term.term", "_term.weight")
    drawing = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // COLUMNS - 1))).alias("part"))
    drawing = drawing.withColumn("mixed", F.xxhash64("term", "part"))
    names = [f"_{i}" for i in range(COLUMNS)]
    drawn = drawing.groupBy(*keys, "part").agg(*[F.min(F.when(F.col("term").isNotNull(), drawn_value(i))).alias(n) for i, n in enumerate(names)])
    parts = drawn.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("part", F.array(*names).alias("values")))).alias("parts"))
    drawn_by_any = F.filter(F.flatten("parts.values"), lambda x: x.isNotNull())
    return parts.select(*keys, F.transform(drawn_by_any, lambda x: F.xxhash64(x).bitwiseAND(F.lit(0xFFFF)).cast("int")).alias("samples"))


def fingerprint(samples: str) -> Column:
    """Samples as text: four hexadecimal digits each."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def likeness(one: str, other: str) -> Column:
    """Estimated generalised Jaccard similarity, 0 to 1, from two columns of samples; 1 if both are empty."""
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).otherwise(equal / F.lit(SAMPLES))


def with_guests(docs: DataFrame) -> DataFrame:
    """``docs`` dealt into ranges of ``doc_id``, each with the first document of the next range as a guest.

    Ids are unique whole numbers, so a range holds a bounded number of rows. The next range is
    the one below; after the lowest comes the highest. Rows without an id are spread by their text.
    """
    range_ = F.floor(F.col("doc_id") / NEIGHBOURS)
    heads = docs.where("doc_id IS NOT NULL").groupBy(range_.alias("range")).agg(F.max("doc_id").alias("head"))
    heads = with_position(heads, [F.desc("range")])
    count = heads.count()
    before = (F.pmod(F.col("position") - 2, F.lit(max(count, 1))) + 1).alias("position")
    follows = heads.select("position", F.col("range").alias("_range")).join(heads.select(before, F.col("head").alias("_head")), "position")
    if count <= MOST_BROADCAST:
        follows = F.broadcast(follows)
    own = docs.select("*", F.coalesce(range_, F.xxhash64("text")).alias("_range"), F.lit(0).alias("_guest"))
    guests = docs.join(follows, F.col("doc_id") == F.col("_head")).select(*docs.columns, "_range", F.lit(1).alias("_guest"))
    return own.unionByName(guests)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts of ``docs`` (``doc_id, text``) and of edited ones, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document, by
    descending ``doc_id``. A null text is an empty one. To a row without a ``doc_id``, the next
    document is an empty one. Rows with equal ids follow each other in any order.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # All steps keep the rows of a range together, so texts are shuffled once and samples never.
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("doc_id"))
    following = F.when(F.col("doc_id").isNotNull(), F.lead("text").over(order))
    rows = with_guests(docs).select("*", F.row_number().over(order).alias("_place"), F.coalesce(following, F.lit("")).alias("_next"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("_next", F.lit(1), third))
    both = F.posexplode(F.array("text", edited)).alias("_edited", "_text")
    texts = rows.select("_range", "_guest", "_place", "doc_id", both)
    texts = texts.select("*", F.length("_text").cast("bigint").alias("n_chars"), F.sha2("_text", 256).alias("_sha256"))
    sampled = with_samples(texts, "_text", ["_range", "_guest", "_place", "doc_id", "_edited", "n_chars", "_sha256"])
    # Each text is followed by its edited form, and that by the next text.
    order = Window.partitionBy("_range").orderBy("_place", "_edited")
    ahead = {"_edited_sha256": F.lead("_sha256"), "_edited_samples": F.lead("samples"), "_next_samples": F.lead("samples", 2)}
    sampled = sampled.select("*", *[value.over(order).alias(name) for name, value in ahead.items()])
    return sampled.where("_edited = 0 AND _guest = 0").select(
        "doc_id",
        "n_chars",
        F.col("_edited_sha256").alias("edited_sha256"),
        fingerprint("samples").alias("fingerprint"),
        fingerprint("_edited_samples").alias("edited_fingerprint"),
        likeness("samples", "_edited_samples").alias("near_edited"),
        F.when(F.col("doc_id").isNull(), 0.0).otherwise(F.coalesce(likeness("samples", "_next_samples"), F.lit(0.0))).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, tried on an edited copy and on its neighbour."""
    return fingerprint_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
