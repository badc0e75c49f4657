"""Near-duplicate documents: an inverted join over the coordinates of MinHash signatures.

Each distinct set of word shingles gets a signature of ``COORDINATES`` minimum hashes. Two
sets of similarity s agree in a coordinate with probability s. Documents are posted under
their (coordinate, value) pairs, and pairs of documents that agree in at least ``matches``
coordinates are candidates; their similarity is then computed on the full sets.

* Prefix: two signatures with that many equal coordinates must share one among the
  ``COORDINATES - matches + 1`` rarest of each, so only these are posted. Values that no other
  document has come first, which leaves most unique documents without any posting.
* Skip: a posting list whose documents are all linked already is not looked at again. First,
  each document is compared with the most central one of each of its lists. Lists that still
  hold several components are then compared in full: short ones as pairs across components,
  long ones in blocks inside tasks, which return a spanning star instead of all their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.components import component_roots
from wattledger.llm.saving import SavedTables
from wattledger.llm.text_arrays import LOWER, find_words, span_hashes, text_blocks, windows

WORDS = 5
SIMILARITY_PERCENT = 85
COORDINATES = 32
# At a similarity of 0.85, fewer equal coordinates than this have a probability of 2 in 100,000.
MATCHES = 18
PIVOT_TURNS = 1
# Lists of more documents than this are compared in blocks.
LONG_LIST = 40
BLOCK = 500

_SKETCH = "n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>, members binary"
_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, COORDINATES, np.uint64)


def _sketch(shingles: np.ndarray) -> tuple:
    """Size, 128-bit digest, signature and members (5 bytes each, ascending) of one set of shingles."""
    found = np.unique(shingles)
    if not len(found):
        return 0, 0, 0, None, None
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 4096):
        np.minimum(lowest, (found[i : i + 4096, None] * _FACTORS + _SHIFTS).min(0), out=lowest)
    # A posting key holds the coordinate in its low bits, the value above.
    keys = (lowest >> np.uint64(32)) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)
    digest = (found.sum(), (found * (found >> np.uint64(7))).sum())
    members = found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
    return len(found), *np.array(digest, np.uint64).view(np.int64).tolist(), keys.astype(np.int64), members


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            data = LOWER[data]
            starts, ends, bounds = find_words(data, offsets)
            shingles, at = windows(span_hashes(data, starts, ends), bounds, WORDS)
            cuts = np.searchsorted(at, bounds)
            rows = [_sketch(shingles[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            size, set_a, set_b, signature, members = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(rows)),
                    pa.array(size, pa.int64()),
                    pa.array(set_a, pa.int64()),
                    pa.array(set_b, pa.int64()),
                    pa.array(signature, pa.list_(pa.int64())),
                    pa.array(members, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "members"],
            )


def _numbers(members: np.ndarray) -> np.ndarray:
    """Five-byte members as numbers."""
    wide = np.zeros((len(members), 8), np.uint8)
    wide[:, 3:] = members
    return wide.view(">u8").ravel().astype(np.uint64)


def _similar(percent: int):
    """An Arrow function that keeps the pairs whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("members_a"), batch.column("members_b"), strict=True):
                one, other = (_numbers(np.frombuffer(x.as_py(), np.uint8).reshape(-1, 5)) for x in (one, other))
                both = np.sort(np.concatenate((one, other)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _postings(sets: DataFrame, matches: int) -> DataFrame:
    """Each set under the rarest of its signature's values, as ``key, doc, n, central``.

    ``central`` tells how many documents the set's values are shared with, all in all.
    """
    keys = sets.select("doc", "n", F.explode("signature").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("used")).where("used > 1")
    # A document's values that are its own come first in the order; they fill the prefix but need no posting.
    room = F.lit(COORDINATES - matches + 1) - (F.lit(COORDINATES) - F.size("found"))
    return (
        keys.join(shared, "key")
        .groupBy("doc", "n")
        .agg(F.array_sort(F.collect_list(F.struct("used", "key"))).alias("found"), F.sum("used").alias("central"))
        .where(room > 0)
        .select("doc", "n", "central", F.explode(F.slice("found", F.lit(1), room)).alias("at"))
        .select("at.key", "doc", "n", "central")
    )


def _pivot_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the most central one of each of its lists, unless both are linked already."""
    pivots = lists.groupBy("key").agg(F.max(F.struct("central", "doc", "n", "root")).alias("p"))
    return lists.join(pivots, "key").where("root <> p.root").select("doc", "n", F.col("p.doc").alias("other"), F.col("p.n").alias("m"))


def _cross_pairs(lists: DataFrame) -> DataFrame:
    """All pairs of documents of one list that are in different components."""
    one, other = lists.alias("x"), lists.alias("y")
    return one.join(other, F.expr("x.key = y.key AND x.doc < y.doc AND x.root <> y.root")).select(
        "x.doc", "x.n", F.col("y.doc").alias("other"), F.col("y.n").alias("m")
    )


def _link_long_lists(lists: DataFrame, members: DataFrame, percent: int, kind: str) -> DataFrame:
    """Links that join the components of long lists, found by comparing blocks of documents inside tasks.

    Each pair of blocks is one group of at most about ``2 * BLOCK`` documents. Only the links of a
    spanning star leave it, so a list of n documents gives in the order of n rows, not n * n.
    """
    sizes = lists.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = (
        lists.join(sizes, "key")
        .select("key", "doc", "root", block.alias("one"), F.explode(others).alias("two"))
        .select("key", "doc", "root", F.least("one", "two").alias("i"), F.greatest("one", "two").alias("j"))
    )

    def link(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(m.as_py(), np.uint8).reshape(-1, 5) for m in table.column("members")]
        sizes = np.array([len(r) for r in rows])
        number, used = np.unique(_numbers(np.concatenate(rows)), return_inverse=True, return_counts=True)[1:]
        owner = np.repeat(np.arange(len(rows)), sizes)
        shared = used[number] > 1
        order = np.argsort(number[shared], kind="stable")
        number, owner = np.unique(number[shared][order], return_inverse=True)[1], owner[shared][order]
        common = np.zeros((len(rows), len(rows)), np.float32)
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            i, j = np.searchsorted(number, (first, first + 4096))
            has = np.zeros((len(rows), 4096), np.float32)
            has[owner[i:j], number[i:j] - first] = 1
            common += has @ has.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        docs, roots = table.column("doc").to_numpy(), table.column("root").to_numpy()
        linked |= roots[:, None] == roots
        least, before = np.arange(len(rows)), None
        while before is None or (before != least).any():
            before, least = least, np.where(linked, least, len(rows)).min(1)
        ends = {"a": pa.array(docs[least]), "b": pa.array(docs)}
        return pa.table(ends).filter(pa.array(least != np.arange(len(rows))))

    return placed.join(members, "doc").groupBy("key", "i", "j").applyInArrow(link, f"a {kind}, b {kind}").distinct()


def find_near_duplicates(
    docs: DataFrame, similarity_percent: int = SIMILARITY_PERCENT, matches: int = MATCHES
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Documents are linked if the sets of their lower-cased five-word shingles have a Jaccard
    similarity of at least ``similarity_percent``; ``component_id`` is the smallest ``doc_id`` that
    links reach, and ``kept`` marks the document that has it. A text of one to four words is
    one shingle. A null text, or one without words, is linked with nothing. Repeated rows give
    repeated results. A null ``doc_id`` joins the group of its text but never names it; alone,
    it has a null ``component_id`` and is kept.
    """
    saved = SavedTables(docs.sparkSession, "near-duplicates")
    sketches = saved.save(
        docs.select("doc_id", "text").mapInArrow(_sketch_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SKETCH}"),
        "sketches",
    )
    # Equal sets are one node from here on, named by their smallest document.
    sets = saved.save(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("doc"), F.max("n_shingles").alias("n"), F.any_value("signature").alias("signature")),
        "sets",
    )
    postings = saved.save(_postings(sets, matches), "postings")
    signatures = sets.select("doc", "signature").join(postings.select("doc").distinct(), "doc", "left_semi")
    signatures = saved.save(signatures, "signatures")
    members = sketches.where("n_shingles > 0").select(F.col("doc_id").alias("doc"), "members")
    members = saved.save(members.join(signatures, "doc", "left_semi").dropDuplicates(["doc"]), "members")

    kind = docs.schema["doc_id"].dataType.simpleString()
    side = lambda table, value, end: table.select(F.col("doc").alias(end), F.col(value).alias(f"{value}_{end}"))
    agreeing = F.size(F.array_intersect("signature_a", "signature_b"))
    roots, links = None, None
    for turn in range(PIVOT_TURNS + 1):
        lists = postings.withColumn("root", F.col("doc"))
        if roots is not None:
            lists = postings.join(roots, postings.doc == roots.node, "left").select(
                "key", "doc", "n", "central", F.coalesce("root", "doc").alias("root")
            )
        # Only lists that hold more than one component are looked at again.
        sizes = lists.groupBy("key").agg(F.count("*").alias("length"), F.min("root").alias("x"), F.max("root").alias("y"))
        lists = saved.save(lists.join(sizes.where("x <> y").select("key", "length"), "key"), f"lists-{turn}")
        pairs = _pivot_pairs(lists) if turn < PIVOT_TURNS else _cross_pairs(lists.where(F.col("length") <= LONG_LIST))
        fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * similarity_percent
        pairs = pairs.where(fits).select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
        pairs = pairs.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b")
        pairs = pairs.where(agreeing >= matches).select("a", "b")
        pairs = pairs.join(side(members, "members", "a"), "a").join(side(members, "members", "b"), "b")
        found = pairs.mapInArrow(_similar(similarity_percent), f"a {kind}, b {kind}")
        if turn == PIVOT_TURNS:
            long = lists.where(F.col("length") > LONG_LIST)
            found = found.unionByName(_link_long_lists(long, members, similarity_percent, kind))
        found = saved.save(found, f"links-{turn}")
        links = found if links is None else links.unionByName(found)
        roots = component_roots(links, saved, f"roots-{turn}")

    names = sets.select("set_a", "set_b", "doc")
    names = names.join(roots, names.doc == roots.node, "left").select("set_a", "set_b", F.coalesce("root", "doc").alias("doc"))
    groups = (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(names, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("doc", "doc_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
    # The sketches hold all shingles and take as much room as the texts; they must not stay for as long as the result.
    return saved.save_result(groups, "groups")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
