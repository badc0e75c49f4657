"""Phrase collocations, counted in stripes.

A stripe belongs to a prefix of words and counts which word comes next, and how often. Tasks build
the stripes of their texts; merging them element by element gives the frequency of every
phrase, and the largest count of a stripe tells whether its prefix ever stands without that
extension. Phrases grow by one word at a time: a word is counted behind a prefix only where both
parts of the longer phrase are frequent, as no other can be.

The frequent phrases of one length are known to the tasks as bits of a table of fixed size. Rare
phrases that share a bit with a frequent one are counted for nothing, never the reverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.llm.bit_table import is_marked, mark_hashes
from wattledger.llm.saving import SavedTables
from wattledger.llm.text_arrays import LOWER, find_words, mix, span_hashes, text_blocks

LONGEST = 5
LEAST_OCCURRENCES = 100
# A phrase goes if a longer one that holds it is at least this frequent, in percent.
SUBSUMED_PERCENT = 100
LISTED = 2000
NO_LANGUAGE = "und"

# Stripes of prefixes with at least this share of all words are merged in parts, dealt by the next word,
# and so is the stripe of the empty prefix, which has them all.
HOT_SHARE = 1e-3
STRIPE_PARTS = 64
PARTS_OF_ALL = 4096
# Bytes of text whose stripes a task merges before they are shuffled.
MERGED_BYTES = 1 << 20

# Marks that end a piece of text, as line feeds; A-Z in lower case.
_PIECES = LOWER.copy()
_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = 10

_STRIPES = "lang string, prefix string, part int, next string, counts array<int>"


def _phrase_hashes(words: np.ndarray, at: np.ndarray, width: int, languages: np.ndarray) -> np.ndarray:
    """A hash of the language and the ``width`` words from each place ``at``."""
    total = languages.copy()
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[at + k])
    return total


def _language_hashes(column: pa.Array) -> np.ndarray:
    found = [span_hashes(np.frombuffer(x, np.uint8), np.array([0]), np.array([len(x)]))[0] for x in (v.encode() or b"\0" for v in column.dictionary.to_pylist())]
    return np.array(found, np.uint64)[column.indices.to_numpy()] if found else np.zeros(0, np.uint64)


def _word_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of a block as strings; the gaps between them are the other elements of one array."""
    cuts = np.stack((starts, ends), 1).ravel().astype(np.int32)
    spans = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    return spans.take(pa.array(np.arange(0, len(cuts), 2))).cast(pa.string())


def _stripes(width: int, frequent=None, hot: np.ndarray | None = None):
    """An Arrow function that builds the stripes of prefixes of ``width - 1`` words from ``lang, text``.

    ``frequent`` marks the frequent phrases one word shorter, and ``hot`` has the hashes of the most frequent ones.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value if frequent else None
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            known = _language_hashes(names)
            for row, data, offsets in text_blocks(batch.column(1), MERGED_BYTES):
                data = _PIECES[data]
                starts, ends, bounds = find_words(data, offsets)
                if not len(starts):
                    continue
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                piece = np.searchsorted(np.flatnonzero(data == 10), starts) + text
                at = np.arange(max(0, len(starts) - width + 1))
                at = at[piece[at] == piece[at + width - 1]]
                words, languages = span_hashes(data, starts, ends), known[row + text]
                prefix = _phrase_hashes(words, at, width - 1, languages[at])
                if table is not None:
                    known_too = is_marked(table, prefix)
                    at, prefix = at[known_too], prefix[known_too]
                    known_too = is_marked(table, _phrase_hashes(words, at + 1, width - 1, languages[at]))
                    at, prefix = at[known_too], prefix[known_too]
                if not len(at):
                    continue
                # Equal phrases lie side by side, those of one prefix and part too.
                last = words[at + width - 1]
                part = last % np.uint64(PARTS_OF_ALL) if hot is None else np.where(np.isin(prefix, hot), last % np.uint64(STRIPE_PARTS), np.uint64(0))
                prefix = mix(prefix + part)
                order = np.lexsort((last, prefix))
                at, last, part, prefix = at[order], last[order], part[order], prefix[order]
                stripe = np.append(True, prefix[1:] != prefix[:-1])
                first = np.flatnonzero(stripe | np.append(True, last[1:] != last[:-1]))
                counts = np.diff(np.append(first, len(at))).astype(np.int32)
                stripes = np.flatnonzero(stripe[first])
                lists = pa.array(np.append(stripes, len(first)).astype(np.int32))
                at, head = at[first], first[stripes]
                shown = _word_array(data, starts, ends)
                begin = at[stripes]
                before = [shown.take(pa.array(begin + k)) for k in range(width - 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        names.dictionary.take(names.indices.take(pa.array(row + text[begin]))),
                        pc.binary_join_element_wise(*before, " ") if before else pa.array([""] * len(begin)),
                        pa.array(part[head].astype(np.int32)),
                        pc.binary_join(pa.ListArray.from_arrays(lists, shown.take(pa.array(at + width - 1))), " "),
                        pa.ListArray.from_arrays(lists, pa.array(counts)),
                    ],
                    ["lang", "prefix", "part", "next", "counts"],
                )

    return build


def _merged(stripes: DataFrame) -> DataFrame:
    """``lang, prefix, next, n``: the stripes of each prefix merged element by element, where one task has all of a part."""
    both = F.arrays_zip(F.split("next", " ").alias("word"), F.col("counts").alias("n"))
    dealt = stripes.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.explode(both).alias("e"))
    return dealt.groupBy("lang", "prefix", "part", F.col("e.word").alias("next")).agg(F.sum("e.n").alias("n"))


def _with_hashes(phrases: DataFrame, width: int) -> DataFrame:
    """``hash, n`` of phrases, the hash being the one that tasks find in texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _language_hashes(batch.column(0).dictionary_encode())
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, bounds = find_words(data, offsets)
                hashes = _phrase_hashes(span_hashes(data, starts, ends), bounds[:-1], width, known[row : row + len(bounds) - 1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(2).slice(row, len(hashes))], ["hash", "n"])

    return phrases.select("lang", "phrase", "n").mapInArrow(find, "hash bigint, n bigint")


def count_phrases(docs: DataFrame, saved: SavedTables, least: int = LEAST_OCCURRENCES, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur at least ``least`` times as ``lang, phrase, width, n, extended``, and ``lang, n_words``.

    ``extended`` is the largest count of a phrase that is one word longer, at either end; 0 if none is frequent.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = saved.save(_merged(texts.mapInArrow(_stripes(1), _STRIPES)), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n_words"))
    many = HOT_SHARE * (words.agg(F.sum("n")).first()[0] or 0)
    found = [saved.save(words.where(F.col("n") >= least).select("lang", F.col("next").alias("phrase"), "prefix", "n"), "phrases-1")]
    for width in range(2, longest + 1):
        hashes = _with_hashes(found[-1], width - 1)
        frequent = spark.sparkContext.broadcast(mark_hashes(hashes))
        # At most 1 / HOT_SHARE phrases, as each word starts one phrase of a length.
        hot = hashes.where(F.col("n") >= many).toArrow()["hash"].to_numpy().view(np.uint64)
        merged = _merged(texts.mapInArrow(_stripes(width, frequent, hot), _STRIPES)).where(F.col("n") >= least)
        found.append(saved.save(merged.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "prefix", "n"), f"phrases-{width}"))
        frequent.unpersist()
    counted = []
    for width, (phrases, longer) in enumerate(zip(found, [*found[1:], None], strict=True), 1):
        phrases = phrases.select("lang", "phrase", F.lit(width).alias("width"), "n")
        if longer is None:
            counted.append(phrases.withColumn("extended", F.lit(0).cast("bigint")))
            continue
        behind = F.substring("phrase", F.instr("phrase", " ") + 1, F.length("phrase"))
        parts = longer.select("lang", F.explode(F.array("prefix", behind)).alias("phrase"), "n")
        most = parts.groupBy("lang", "phrase").agg(F.max("n").alias("extended"))
        counted.append(phrases.join(most, ["lang", "phrase"], "left").withColumn("extended", F.coalesce("extended", F.lit(0))))
    return saved.save(reduce(DataFrame.unionByName, counted), "phrases"), totals


def score() -> Column:
    """1000 * a * n_words / (l * r), rounded down. The products pass 64 bits, but not 38 digits."""
    return F.expr("1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n_words AS DECIMAL(17, 0)) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")


def find_collocations(
    docs: DataFrame, least: int = LEAST_OCCURRENCES, listed: int = LISTED, longest: int = LONGEST, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: per language, the ``listed`` phrases whose words belong together most.

    Texts end at ``. , ; : ! ?`` and line breaks for this purpose; words are what spaces and tabs separate, A-Z
    lower-cased. A phrase of 2 to ``longest`` words occurs ``a`` times, at least ``least``. Cut in two, its parts
    occur ``l`` and ``r`` times, and with ``n`` words in all, ``score`` is 1000 * a * n / (l * r), rounded down, for
    the cut where that is lowest (ties: the first). Phrases go that a longer one with at least
    ``subsumed_percent`` of their occurrences holds. Null texts have no words; a null ``lang`` is ``und``.
    Repeated rows count each time.
    """
    saved = SavedTables(docs.sparkSession, "collocations")
    phrases, totals = count_phrases(docs, saved, least, longest)
    # If any longer phrase is frequent enough to replace this one, so is one that is a single word longer.
    kept = phrases.where((F.col("width") > 1) & (F.col("extended") * 100 < F.col("n") * subsumed_percent))
    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    counts = lambda phrase, n: phrases.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    lowest = F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("n_words").alias("n")).agg(lowest)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("bigint")
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= listed)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
