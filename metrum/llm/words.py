"""Word hashing for whole Arrow columns of texts.

Words are maximal runs of bytes other than ASCII white space (space and
``\\t`` to ``\\r``), with A-Z lower-cased.  All texts of a chunk are split and
hashed together with NumPy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection for every salt)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters() -> np.ndarray:
    table = mix(np.arange(256, dtype=np.uint64), 7)
    table[65:91] = table[97:123]
    return table


_LETTER = _letters()
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the bytes of the run and the offsets of its rows in
    them.  A null text counts as empty.  A longer text is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of a run of texts.

    Returns each word's 64-bit hash, the index of each text's first word
    (with the number of words at the end), and each word's first byte.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = inside[1:] != inside[:-1]
    # A word also ends where its text ends, even if the next text starts with a letter.
    joins = offsets[1:-1]
    joins = joins[(joins > 0) & (joins < len(data))]
    joins = np.unique(joins[inside[joins] & inside[joins + 1]])
    at = np.flatnonzero(edge)
    if len(joins):
        at = np.sort(np.concatenate([at, joins, joins]))
    starts, ends = at[::2], at[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, offsets), starts


def shingles_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a shorter, not empty text is one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    rolled = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[i:len(words) - n + 1 + i]
    return mix(rolled, n)


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words, at the same cost for every ``n``; none if there are fewer."""
    if len(words) < n:
        return words[:0]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return (sums[n:] - sums[:-n]) * _power(pow(_BASE, -1, 2**64), len(words))[:len(words) - n + 1]
