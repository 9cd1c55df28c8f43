"""Words of a text, as columns and as byte arrays.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def words(text: Column) -> Column:
    """All words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Cut an Arrow batch into runs of rows whose texts hold about max_bytes (at least one row)."""
    sizes = np.array(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    part = np.cumsum(sizes) // max_bytes
    start = 0
    while start < len(sizes):
        end = int(np.searchsorted(part, part[start], side="right"))
        yield batch.slice(start, end - start)
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser without collisions)."""
    x = x.copy()
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & _MASK), dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(1 << 12, _BASE)
_DOWN = _powers(1 << 12, pow(_BASE, -1, 1 << 64))


def _power_at(table: np.ndarray, base: int, at: np.ndarray) -> np.ndarray:
    """base ** at for many exponents, from two tables of 4,096 powers (exponents below 2 ** 24) and beyond them by squaring."""
    step = pow(base, 1 << 12, 1 << 64)
    high = _powers((int(at.max()) >> 12) + 1 if len(at) else 1, step)
    return table[at & 0xFFF] * high[at >> 12]


def word_hashes(texts: pa.Array, is_space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row of each word, hash of each word, its first byte, its end byte) over a string array; offsets count from the row's start.

    is_space tells for each byte value whether it parts words.

    Hashes come from a prefix sum of byte * base ** position, so the work is a few array
    operations over all bytes, whatever the number of words or rows.
    """
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    inside = ~is_space[data]
    first = np.zeros(len(data), dtype=bool)
    first[edges[:-1][edges[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & (first | np.concatenate(([True], ~inside[:-1]))))
    last = np.zeros(len(data), dtype=bool)
    last[edges[1:][edges[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & (last | np.concatenate((~inside[1:], [True])))) + 1
    at = np.arange(len(data), dtype=np.int64)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_at(_UP, _BASE, at), dtype=np.uint64)))
    hashes = (total[ends] - total[starts]) * _power_at(_DOWN, pow(_BASE, -1, 1 << 64), starts)
    row = np.searchsorted(edges, starts, side="right") - 1
    return row, mixed(hashes ^ (ends - starts).astype(np.uint64)), starts - edges[row], ends - edges[row]
