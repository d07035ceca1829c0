"""NumPy helpers over Arrow batches of texts: bytes, words, rolling hashes and runs of windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: A fixed odd random number for each byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes handled at once, so that intermediate arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 18


def binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else column.type)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer text is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble hashes so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(units: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every ``length`` consecutive units, built by doubling."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    result, covered, power, size = None, 0, units, 1
    while length:
        if length & 1:
            if result is None:
                result, covered = power, size
            else:
                kept = len(power) - covered
                result = result[:kept] * np.uint64(pow(BASE, size, 1 << 64)) + power[covered:]
                covered += size
        length >>= 1
        if length:
            power = power[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + power[size:]
            size *= 2
    return result


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def runs(units: np.ndarray, bounds: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows that share their seed, the least-hashed gram of ``seed`` units in each.

    Equal windows have equal seeds wherever they stand. Returns for each run its text (row of
    ``bounds``), first window within it, number of windows, seed hash, a hash of all its units, and
    whether its seed occurs in it again, without which no two of its windows are equal.
    """
    whole = mixed(rolling(units, window))
    rows = np.flatnonzero(np.diff(bounds) >= window)
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    width = window - seed + 1
    grams = mixed(rolling(units, seed))
    least = lowest(grams, width)
    first, last = bounds[rows], bounds[rows + 1] - window + 1
    change = np.zeros(len(least) + 1, bool)
    change[1:-1] = least[1:] != least[:-1]
    change[first] = change[last] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(least)))
    row = np.searchsorted(first, starts, side="right") - 1
    own = (row >= 0) & (starts < last[row])
    starts, counts, row = starts[own], counts[own], row[own]
    if len(counts) and counts.max() > width:  # periodic text: cut, so that a run's end windows cover it
        parts = -(-counts // width)
        index = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, counts, row = np.repeat(starts, parts) + index * width, np.repeat(counts, parts) - index * width, np.repeat(row, parts)
        counts = np.minimum(counts, width)
    body = mixed(whole[starts] * np.uint64(BASE) + (whole[starts + counts - 1] ^ counts.astype(np.uint64)))
    ends = np.append(0, np.cumsum(grams[: len(least)] == least))  # windows that start with their seed
    again = ends[starts + counts - 1] > ends[starts]  # the run goes on after such a window
    return rows[row], starts - first[row], counts, least[starts], body, again


@lru_cache(4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of adjoining texts, and the first word of each text (with the total last)."""
    begin, end = int(offsets[0]), int(offsets[-1])
    inside = np.zeros(end - begin + 2, bool)
    inside[1:-1] = ~SEPARATOR[data[begin:end]]
    starts_word = inside[1:] & ~inside[:-1]
    ends_word = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1] - begin
    cut = cut[(cut > 0) & (cut < end - begin)]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])  # a word may not run from one text into the next
    starts_word[cut] = ends_word[cut] = True
    starts, ends = np.flatnonzero(starts_word), np.flatnonzero(ends_word)
    return starts + begin, ends + begin, np.searchsorted(starts, offsets - begin)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    begin, end = int(starts[0]), int(ends[-1])
    up, down = powers(max(2 * BLOCK_BYTES, 1 << (end - begin).bit_length()))
    total = np.zeros(end - begin + 1, np.uint64)
    np.cumsum(BYTE_CODES[data[begin:end]] * up[: end - begin], out=total[1:])
    return mixed((total[ends - begin] - total[starts - begin]) * down[starts - begin])
