"""Cleaning documents line by line, then judging what is left.

Each line is held against three rules: punctuation (three marks for two words or more, or a few words
without a full stop at the end), navigation (words set apart by bars and arrows) and boilerplate
(stock phrases of site owners). Lines that fail go. A document that loses too much of its text
that way is rejected, as is one that is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.text_arrays import LOWER, SPACE, find_lines, find_words, span_hashes, text_blocks, windows

MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST = 0.4
WINDOW = 5

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|<>"
SENTENCE_ENDS = b".!?:;\"')]"
# Phrases that site owners put on their pages, in lower case.
STOCK_PHRASES = [
    b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of service", b"terms of use", b"accept cookies",
    b"uses cookies", b"enable javascript", b"sign up for our", b"subscribe to our", b"click here", b"lorem ipsum",
]
# A line without a full stop is a heading or a menu entry up to this many words.
FRAGMENT_WORDS = 3


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL, _SEPARATOR, _END = _marks(SYMBOLS), _marks(SEPARATORS), _marks(SENTENCE_ENDS)
_PUNCTUATION = _marks(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
# Bytes of other alphabets may end a sentence, too.
_END[128:] = True


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[ends] - total[starts]


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the words in windows that it holds more than once."""
    found, at = windows(hashes, bounds, WINDOW, short=False)
    text = np.searchsorted(bounds, at, side="right").astype(np.uint64)
    _, number, times = np.unique(found + text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    again = at[times[number] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    return _sums(np.cumsum(cover[:-1]) > 0, bounds[:-1], bounds[1:])


def _judge(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The figures of each text of a block, and which bytes belong to lines that stay."""
    starts, ends, bounds = find_words(data, offsets)
    first, last, lines = find_lines(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(lines))
    words = np.searchsorted(starts, last) - np.searchsorted(starts, first)
    of_text = lambda flags: _sums(flags, lines[:-1], lines[1:])

    hashes = span_hashes(data, first, last) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    filled = np.flatnonzero(words)
    again = np.ones(len(first), bool)
    again[filled[np.unique(hashes[filled], return_index=True)[1]]] = False
    again[words == 0] = False

    # The last byte of each line's last word.
    final = ends[np.searchsorted(starts, last)[filled] - 1] - 1
    ended = np.ones(len(first), bool)
    ended[filled] = _END[data[final]]
    punctuation = (2 * _sums(_PUNCTUATION[data], first, last) >= 3 * words) & (words > 1) | ~ended & (words <= FRAGMENT_WORDS)
    navigation = 3 * _sums(_SEPARATOR[data], first, last) >= words
    boilerplate = np.zeros(len(first), bool)
    lowered = LOWER[data].tobytes()
    for phrase in STOCK_PHRASES:
        at = lowered.find(phrase)
        while at >= 0:
            boilerplate[np.searchsorted(first, at, side="right") - 1] = True
            at = lowered.find(phrase, at + 1)
    failed = (punctuation | navigation | boilerplate) & (words > 0)

    letters = ((data & 0xC0) != 0x80) & ~SPACE[data]
    in_line = _sums(letters, first, last)
    figures = {
        "n_words": np.diff(bounds),
        "word_chars": _sums(letters, offsets[:-1], offsets[1:]),
        "n_symbols": _sums(_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": of_text(again),
        "n_repeat_words": _repeated_words(span_hashes(data, starts, ends), bounds),
        "n_failed_lines": of_text(failed),
        "lost_chars": of_text(np.where(failed, in_line, 0)),
    }
    # A line goes with the line break after it.
    change = np.zeros(len(data) + 2, np.int64)
    np.add.at(change, first[failed], 1)
    np.add.at(change, np.minimum(last[failed] + 1, offsets[owner[failed] + 1]), -1)
    return figures, np.cumsum(change[: len(data)]) == 0


def judge_documents(docs: DataFrame, cleaned_text: bool = True) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``; others are ignored) with its figures and the verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in five-word windows that occur twice or more),
    ``n_failed_lines``, ``lost_chars`` (code points in words of the failed lines), ``base_failed``
    (too short or too repetitive) and ``kept``. With ``cleaned_text``, ``text`` holds the lines that
    passed. A null or empty text has no words: it is rejected, and its cleaned text is empty.
    """
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines", "lost_chars"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                found, stays = _judge(data, offsets)
                base = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
                kept = ~base & (found["lost_chars"] <= MOST_LOST * found["word_chars"])
                columns = [batch.column(0).slice(row, len(offsets) - 1), *(pa.array(found[x], pa.int64()) for x in figures), pa.array(base), pa.array(kept)]
                if cleaned_text:
                    ends = np.concatenate(([0], np.cumsum(stays)))[offsets]
                    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[stays].tobytes())]
                    columns.append(pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2]).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *figures, "base_failed", "kept", *["text"] * cleaned_text])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{x} bigint' for x in figures)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema + ", text string" * cleaned_text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict for every document."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), cleaned_text=False)
