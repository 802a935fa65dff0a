"""Array views of text columns and hashes of runs of symbols.

The functions work on the bytes of many documents at once, so that a task
spends its time in NumPy and not in a loop over words. A run's hash depends on
the run alone and not on where it stands, hence equal runs in different tasks
have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer document is handled alone.
PIECE_BYTES = 1 << 20

LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_symbols() -> np.ndarray:
    """A fixed 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: ASCII blanks: space, and tab to carriage return.
BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))


def text_pieces(
    column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into pieces of about ``limit`` bytes.

    Yields the first row, the row after the last, the bytes of those rows, and
    where each row begins in them (with the end of the last). NULL reads as
    empty.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if chunk.null_count:
            chunk = chunk.fill_null(b"" if pa.types.is_binary(chunk.type) else "")
        n = len(chunk)
        if n:
            _, places, content = chunk.buffers()
            offsets = np.frombuffer(places, dtype=np.int32)[chunk.offset : chunk.offset + n + 1].astype(np.int64)
            data = np.frombuffer(content or b"", dtype=np.uint8)
            lo = 0
            while lo < n:
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
                yield row + lo, row + hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                lo = hi
        row += n


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes that are not ``outside``; rows bound words."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class RunHasher:
    """Hashes of runs in a sequence of 64-bit symbols, from one running sum.

    With an odd multiplier ``m``, the sum of ``symbol[i] * m**i`` over a run,
    times ``m**-start``, is a polynomial hash of the run modulo 2**64.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        n = len(symbols)
        if len(self.up) <= n:
            size = max(2 * n, 1 << 16)
            m = 0xD1342543DE82EF95
            for name, factor in (("up", m), ("down", pow(m, -1, 1 << 64))):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        out = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * self.up[:n], out=out[1:], dtype=np.uint64)
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run from ``starts`` to before ``ends``."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hash of every run of ``length`` symbols, by its start."""
        n = len(sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((sums[length:] - sums[:-length]) * self.down[:n])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[: len(out) - step], out[step:])
        have += step
    return out


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``width`` neighbouring hashes: by window, and a mask of the places chosen.

    Two equal stretches of text choose the same places, so a passage that
    recurs shares at least one anchor with each of its other places.
    """
    low = sliding(hashes, width, np.minimum)
    if not len(low):
        return low, np.zeros(len(hashes), dtype=bool)
    rest = np.zeros(width - 1, dtype=np.uint64)
    return low, sliding(np.concatenate((rest, low, rest)), width, np.maximum) == hashes


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mask of the ``size`` places covered by runs of ``length`` from each of ``starts``."""
    ends = np.minimum(starts + length, size)
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:-1]) > 0


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is among ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(sorted_values, values)
    return sorted_values[np.minimum(at, len(sorted_values) - 1)] == values
