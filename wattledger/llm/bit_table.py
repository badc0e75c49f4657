"""A set of 64-bit hashes as bits of a table of fixed size, small enough to be sent to every task.

Hashes that are not in the set may share a bit with one that is, never the reverse. The more there are, the
fewer others the table keeps out; nothing is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 4 MB.
TABLE_BITS = 25


def mark_hashes(hashes: DataFrame, bits: int = TABLE_BITS) -> bytes:
    """A table with the bits of the column ``hash`` set. Only words with a bit set reach the driver, at most the whole table."""
    word, bit = F.shiftrightunsigned("hash", 64 - bits + 6), F.expr(f"CAST(shiftrightunsigned(hash, {64 - bits}) & 63 AS INT)")
    found = hashes.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("set")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)
    table[found["word"].to_numpy()] = found["set"].to_numpy()
    return table.tobytes()


def is_marked(table: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    words = np.frombuffer(table, np.uint64)
    bit = hashes >> np.uint64(64 - (len(words) * 64).bit_length() + 1)
    return words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
