"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Words one edit apart are found by pivotal grams. Letter pairs are ordered by how many words hold
them. Of each word, the prefix (its three rarest pairs) is indexed, and two disjoint pairs of the
prefix are its pivots. One edit cannot damage both pivots, so of two near words, one has a pivot
in the other's prefix. What lies on one side of that pivot is untouched as well, and so is half
of the other side; both are part of the index key, which keeps the lists short however many
words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.saving import SavedTables

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Shorter words have too many others near them to tell a variant from another word.
SHORTEST = 5
LEAST_OCCURRENCES = 3
# A variant's form occurs at least this many times as often.
MORE_FREQUENT = 2

_PREFIX = 3


def letter_runs(text: str = "text") -> Column:
    """All runs of letters of a text, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTER_RUN), F.lit(0))


def choose_pivots(prefix: list[tuple[int, str, int]]) -> tuple[int, int]:
    """Starts of the two disjoint pairs of ``prefix`` (``used, pair, start``) that fewest words hold in all.

    ``best[k]`` has the cheapest choice of ``k`` pairs among those that end before the current one.
    """
    by_start = sorted((start, used) for used, _, start in prefix)
    before = []
    chosen = None
    for start, used in by_start:
        single = min(((cost, at) for at, cost in before if at + 2 <= start), default=None)
        if single and (chosen is None or (single[0] + used, single[1], start) < chosen):
            chosen = single[0] + used, single[1], start
        before.append((start, used))
    return chosen[1:]


def gram_keys(word: str, start: int, sizes: range) -> Iterator[str]:
    """What a near word shares with ``word`` if the pair at ``start`` is untouched.

    The edit lies behind the pair or before it. Up to the pair (or from it on) both words are equal;
    of the rest, which has a length of ``sizes`` less the pair's part in the word that asks, the half without the edit is.
    """
    for side, text, at in (("<", word, start), (">", word[::-1], len(word) - start - 2)):
        known, rest = text[: at + 2], text[at + 2 :]
        halves = set()
        for size in sizes:
            length = len(rest) + size
            half = length // 2
            if 0 <= half <= len(rest):
                halves.add(f"{side}{known} {rest[:half]}")
            if 0 <= length - half <= len(rest):
                halves.add(f"{side}{known}  {rest[len(rest) - length + half :]}")
        yield from halves


def _index(used: dict[str, int]):
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                words, keys, pivotal = [], [], []
                for word in batch.column(0).slice(first, 2000).to_pylist():
                    grams = sorted((used[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
                    # Equal pairs count as one place in the order, so all of them are in the prefix.
                    prefix = [g for g in grams if g[:2] <= grams[_PREFIX - 1][:2]]
                    pivots = choose_pivots(prefix)
                    for _, _, start in prefix:
                        found = list(gram_keys(word, start, range(-1, 2)))
                        asked = set(gram_keys(word, start, range(1))) if start in pivots else ()
                        words += [word] * len(found)
                        keys += found
                        pivotal += [key in asked for key in found]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(keys, pa.string()), pa.array(pivotal)], ["word", "key", "pivotal"])

    return keys_of


def near_words(words: DataFrame, saved: SavedTables) -> DataFrame:
    """``word, near``: both directions of each pair of distinct ``words`` (at least 4 letters) one edit apart."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    # One row per pair of letters: the alphabet bounds this table.
    used = {r[0]: r[1] for r in words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").count().collect()}
    keys = words.select("word").mapInArrow(_index(used), "word string, key string, pivotal boolean")
    keys = saved.save(keys.select("word", F.xxhash64("key").alias("key"), "pivotal"), "keys")
    one, other = keys.where("pivotal").alias("x"), keys.alias("y")
    alike = F.expr("x.key = y.key AND x.word <> y.word AND levenshtein(x.word, y.word, 1) = 1")
    found = one.join(other, alike).select(F.explode(F.array(F.struct("x.word", F.col("y.word").alias("near")), F.struct(F.col("y.word").alias("word"), F.col("x.word").alias("near")))).alias("p"))
    return found.select("p.*").distinct()


def _follow_forms(forms: DataFrame, saved: SavedTables) -> DataFrame:
    """``word, root`` of each word with a form: the last form reached. Steps double, and each form occurs twice as often as its word."""
    step, last = forms.select("word", F.col("form").alias("root")), None
    while True:
        name = f"roots-{len(saved.written)}"
        step = saved.save(step, name)
        if last:
            saved.remove(last)
        onward = step.select(F.col("word").alias("_w"), F.col("root").alias("_r"))
        joined = step.join(onward, F.col("root") == F.col("_w"), "left")
        if not joined.where("_r IS NOT NULL").limit(1).count():
            return step
        step, last = joined.select("word", F.coalesce("_r", "root").alias("root")), name


def group_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct ``word`` of ``occurrences`` that is long and frequent enough.

    ``n`` counts its rows. ``n_near`` counts the other such words that differ by one inserted, deleted or
    replaced code point. ``form`` is the most frequent of them (ties: the smallest in code-point order) if
    it occurs at least twice as often, else null; ``root`` is where following forms ends. Null words
    count as none; other columns are ignored.
    """
    saved = SavedTables(occurrences.sparkSession, "spelling")
    long = occurrences.where(F.length("word") >= SHORTEST)
    words = saved.save(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES), "words")
    pairs = near_words(words, saved).join(words.select(F.col("word").alias("near"), F.col("n").alias("m")), "near")
    # The largest count first, then the smallest word.
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    fits = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    found = saved.save(found.select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n"),
    ), "forms")
    saved.remove("keys")
    roots = _follow_forms(found.where("form IS NOT NULL"), saved)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
