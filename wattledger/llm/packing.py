"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces that fit, and pieces are packed by patterns: lengths of up to
three pieces that fill a sequence exactly. How often each pattern is used is fitted to the
histogram of piece lengths by non-negative least squares and rounded; what is left is packed
best fit first, group by group. The driver only sees the histogram, so its work doesn't grow with
the corpus. Each piece then finds its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

CAPACITY = 2048
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Tokens of this vocabulary that the file of ranks doesn't hold; a text may spell them out.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIT_STEPS = 300
# Pieces that one window ranks and holds in memory: 16 MB of ids if all are full sequences.
RANKED_TOGETHER = 2_000


@cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's pieces (``docs``: ``doc_id, text``).

    A document is its text's token ids, then ``END_ID``. One that is longer than ``capacity`` is cut
    into pieces of that length, the first of which may be shorter. ``ids`` holds them as
    little-endian unsigned 32-bit numbers. A null text is an empty one. ``ranks_path``, a file of
    token ranks, must be readable on the executors.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row in range(first, min(first + 500, batch.num_rows)):
                    found = encoding.encode_to_numpy(batch.column(1)[row].as_py() or "", allowed_special="all")
                    found = np.append(found, END_ID).astype("<u4")
                    cuts = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)]
                    for piece, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row), pieces.append(piece), starts.append(i), lengths.append(j - i)
                        ids.append(found[i:j].tobytes())
                names = batch.column(0).take(pa.array(rows, pa.int64()))
                columns = [names, pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of two or three lengths that fill a sequence, and how often to use each.

    ``histogram[n]`` counts the pieces of length n; its last entry is the capacity. Accelerated
    projected gradient steps minimise the squared distance between the histogram and the
    lengths that the patterns use.
    """
    capacity = len(histogram) - 1
    # Small numbers keep the table of all pairs small.
    there = np.flatnonzero(histogram[:capacity]).astype(np.int16 if capacity < 1 << 14 else np.int64)
    one, two = (x.ravel() for x in np.meshgrid(there, np.concatenate((there[:1] * 0, there)), indexing="ij"))
    three = there.dtype.type(capacity) - one - two
    fits = (one >= three) & (three >= two) & (three > 0)
    fits[fits] = histogram[three[fits]] > 0
    patterns = np.stack([one[fits], three[fits], two[fits]], 1).astype(np.int64)
    if not len(patterns):
        return patterns, np.zeros(0)
    wanted = histogram.astype(float)
    wanted[[0, capacity]] = 0

    def used(times: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.T.ravel(), np.tile(times, 3), capacity + 1)
        total[0] = 0
        return total

    def pull(lengths: np.ndarray) -> np.ndarray:
        return lengths[patterns].sum(1)

    direction = np.ones(len(patterns))
    for _ in range(20):
        direction = pull(used(direction))
        steepest = np.linalg.norm(direction)
        direction /= steepest
    times = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0, ahead - pull(used(ahead) - wanted) / (1.05 * steepest))
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, times, pace = new + (pace - 1) / faster * (new - times), new, faster
    return patterns, times


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that go into one sequence together, and how many such sequences; uses every piece once."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns, times = fit_patterns(left)
    for i in np.argsort(-times, kind="stable"):
        repeat = int(times[i] + 0.5)
        if not repeat:
            break
        need = Counter(x for x in patterns[i].tolist() if x)
        repeat = min(repeat, *(int(left[x]) // n for x, n in need.items()))
        if repeat:
            plan.append((tuple(need.elements()), repeat))
            for x, n in need.items():
                left[x] -= n * repeat
    # Best fit for the rest, from long to short. Sequences with equal contents are one entry.
    spaces: dict[int, dict[tuple[int, ...], int]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = min((s for s in spaces if s >= length), default=None)
            if space is None:
                fit = min(capacity // length, count)
                inside, many = (), count // fit
                space = capacity
            else:
                inside, many = spaces[space].popitem()
                fit = min(space // length, count)
                taken = min(many, count // fit)
                if many > taken:
                    spaces[space][inside] = many - taken
                if not spaces[space]:
                    del spaces[space]
                many = taken
            count -= many * fit
            group = spaces.setdefault(space - fit * length, {})
            inside += (length,) * fit
            group[inside] = group.get(inside, 0) + many
    return plan + [entry for group in spaces.values() for entry in group.items()]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """For each slot, by length: first rank that takes it, first sequence, and offset."""
    slots, sequence = [], 0
    for lengths, repeat in plan:
        offset = 0
        for length in lengths:
            slots.append((length, repeat, sequence, offset))
            offset += length
        sequence += repeat
    length, repeat, sequence, offset = np.array(slots, np.int64).reshape(-1, 4).T
    order = np.argsort(length, kind="stable")
    length, repeat, sequence, offset = (x[order] for x in (length, repeat, sequence, offset))
    first = np.searchsorted(length, np.arange(capacity + 2))
    before = np.cumsum(repeat) - repeat
    return first, before, sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and any others) with ``sequence_id`` and ``offset``.

    Lengths lie between 1 and ``capacity``. Each sequence is filled from offset 0 without gaps.
    Repeated rows are pieces of their own. ``pieces`` is read twice: pass a written table.
    """
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["n"]
    first, before, sequences, offsets = _places(plan_sequences(histogram), capacity)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        # Slots of all lengths lie in a row; a length's ranks count from its first slot.
        at = before[first[length]] + rank
        slot = np.searchsorted(before, at, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[slot] + at - before[slot]), pa.array(offsets[slot])], ["sequence_id", "offset"])

    # Ranks within a length: places within buckets of bounded size, and the sizes of the buckets before.
    # A frequent length has many buckets, a rare one a single one, so there are few sizes.
    buckets = F.element_at(F.lit(histogram[1:] // RANKED_TOGETHER + 1), F.col("length").cast("int"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), buckets))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_rank", inside - 1).join(sizes, ["length", "_bucket"])
    return ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = cut_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(SavedTables(spark, "packing").save(pieces, "pieces"))
