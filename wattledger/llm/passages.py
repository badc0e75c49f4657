"""Repeated passages: runs of content-defined chunks that stand in more than one document.

A gear hash rolls over the text, and where it meets a condition at the start of a word, a chunk
ends. Cuts depend on the bytes just before them alone, so text inserted earlier shifts nothing.
Neighbouring chunks that together are long enough to be a passage get one digest, as short
chunks alone stand in many texts by chance. Runs with equal digests are copies, removed
everywhere but in their first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.bit_table import is_marked, mark_hashes
from wattledger.llm.saving import SavedTables
from wattledger.llm.text_arrays import find_words, span_hashes, text_blocks

# Bytes that decide on a cut: two words or three.
HASHED_BYTES = 16
# One word in so many starts a chunk.
CHUNK_WORDS = 5
LONGEST_CHUNK = 64
# Chunks at both ends of a copied passage are cut elsewhere, so a passage of 50 words shows about 40.
MIN_COPIED_WORDS = 12
# Bits that mark the repeated digests: 16 MB.
REPEATED_BITS = 27

_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, 256, np.uint32)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, text number, start and end of each chunk, with the block's words."""
    starts, ends, bounds = find_words(data, offsets)
    rolled, width = _GEAR[data], 1
    # Sums over 2, 4, 8 and 16 bytes, each byte shifted by its age.
    while width < HASHED_BYTES:
        older = np.concatenate((np.zeros(width, np.uint32), rolled[:-width]))[: len(rolled)]
        rolled, width = rolled + (older << np.uint32(width)), 2 * width
    before = rolled[np.maximum(starts - 1, 0)]
    # Only the upper half of a sum over 16 bytes depends on all of them; spread it before dividing.
    cut = (before & np.uint32(0xFFFF)) * np.uint32(0x9E3779B1) >> np.uint32(16) < 65536 // CHUNK_WORDS
    cut[bounds[:-1][bounds[:-1] < len(starts)]] = True
    first = np.flatnonzero(cut)
    # Longer chunks are cut at regular distances from their start.
    size = np.diff(np.append(first, len(starts)))
    parts = (size - 1) // LONGEST_CHUNK + 1
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + number * LONGEST_CHUNK
    last = np.append(first[1:], len(starts)) - 1
    return first, np.searchsorted(bounds, first, side="right") - 1, starts[first], ends[last] if len(first) else first, last - first + 1


def _runs(first: np.ndarray, text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of each shortest run of at least ``MIN_COPIED_WORDS`` words from or up to a chunk.

    Runs that begin at each chunk alone would miss the last chunks of a passage.
    """
    number, after = np.arange(len(first)), first + words
    last = np.searchsorted(after, first + MIN_COPIED_WORDS)
    begin = np.searchsorted(first, after - MIN_COPIED_WORDS, side="right") - 1
    onward = (last < len(first)) & (text[np.minimum(last, len(first) - 1)] == text)
    back = (begin >= 0) & (text[begin] == text) & (last[begin] != number)
    return np.concatenate((number[onward], begin[back])), np.concatenate((last[onward], number[back]))


def cut_runs(docs: DataFrame, wanted=None) -> DataFrame:
    """``doc_id, start, length, digest`` of all runs of chunks; places count bytes of the UTF-8 text.

    ``wanted``, a broadcast table of bits, leaves out most runs whose digest isn't marked in it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                first, text, start, end, words = _chunks(data, offsets)
                if not len(first):
                    continue
                one, last = _runs(first, text, words)
                text, start, end = text[one], start[one], end[last]
                digests = span_hashes(data, start, end)
                if wanted:
                    kept = is_marked(wanted.value, digests)
                    text, start, end, digests = text[kept], start[kept], end[kept], digests[kept]
                columns = [
                    batch.column(0).take(pa.array(text + row)), pa.array((start - offsets[text]).astype(np.int32)),
                    pa.array((end - start).astype(np.int32)), pa.array(digests.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start int, length int, digest bigint")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the copied runs out of each text; those that overlap or have only white space between them are one."""
    for batch in batches:
        texts, spans = [], []
        for text, copied in zip(batch.column("text").to_pylist(), batch.column("copied").to_pylist(), strict=True):
            found: list[list[int]] = []
            if copied:
                whole, at, parts = text.encode(), 0, []
                for x in copied:
                    i, j = x["start"], x["start"] + x["length"]
                    if found and (i <= found[-1][1] or whole[found[-1][1] : i].isspace()):
                        found[-1][1] = max(found[-1][1], j)
                    else:
                        found.append([i, j])
                for i, j in found:
                    parts.append(whole[at:i])
                    at = j
                text = b"".join([*parts, whole[at:]]).decode()
            texts.append(text)
            spans.append([{"start": i, "length": j - i} for i, j in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, kind)], ["doc_id", "text", "removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, removed`` of all rows of ``docs`` (``doc_id, text``; others are ignored).

    ``text`` lacks the passages that a document with a smaller ``doc_id`` holds; what a text repeats
    of itself stays. ``removed`` lists them as ``start`` and ``length`` in bytes of the old
    text. Nothing else changes, white space included; a null text stays null. Rows with a null
    ``doc_id`` are left as they are, and rows with equal ids count as one document.
    """
    # Runs are cut twice, for their digests and for their places: that costs less than keeping them. The second
    # time, a table of the repeated digests keeps most others from being shuffled.
    named, saved = docs.where("doc_id IS NOT NULL"), SavedTables(docs.sparkSession, "passages")
    # First document of each digest that two or more hold: one small row per digest and task is shuffled.
    places = cut_runs(named).groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    again = saved.save(places.where("first < last").select("digest", "first"), "repeated")
    wanted = docs.sparkSession.sparkContext.broadcast(mark_hashes(again.withColumnRenamed("digest", "hash"), REPEATED_BITS))
    copies = cut_runs(named, wanted).join(again, "digest").where(F.col("doc_id") > F.col("first"))
    found = F.array_sort(F.collect_set(F.struct("start", "length"))).alias("copied")
    copied = copies.groupBy(F.col("doc_id").alias("_id")).agg(found)
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", "text").join(copied, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "copied")
    return marked.mapInArrow(_without, f"doc_id {kind}, text string, removed array<struct<start: int, length: int>>")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
