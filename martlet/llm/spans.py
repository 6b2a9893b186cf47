"""Vectorised words, span hashes and content-chosen anchors of texts.

Texts are handled in slices of a few megabytes, laid out in one byte array in
which every text ends with a newline. All hashes are 64-bit polynomials over
prefix sums, so the hash of any span costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte, so that a zero byte counts too.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
#: For words: a random value for each two bytes, and an odd factor for the byte before them.
PAIR_VALUES = np.random.default_rng(21).integers(1, 2**64, 1 << 16, np.uint64)
FACTORS = np.random.default_rng(22).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a few megabytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.binary_length(batch.column(column))).astype(np.int64)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        _powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, BASE, np.uint64)])
        _inverses = np.multiply.accumulate(
            np.r_[np.uint64(1), np.full(size - 1, pow(BASE, -1, 2**64), np.uint64)])
    return _powers, _inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times powers of the base."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of the value spans [start, end)."""
    return mixed((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


@dataclass
class Layout:
    """Texts as one sequence of units (bytes or words) with hashable values."""

    values: np.ndarray  # one 64-bit value per unit
    first: np.ndarray  # index of each text's first unit, and the end
    last: np.ndarray  # index after each text's last unit


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, each followed by a newline, and their offsets."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, np.cumsum([0, *(len(t) + 1 for t in texts)])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the white-space separated words of a byte array that ends in white space."""
    white = WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True))
    return edges[0::2], edges[1::2]


def word_values(data: np.ndarray) -> np.ndarray:
    """A value for each byte that also depends on the two before it in its word.

    Values of single bytes would let long words of few letters, such as a
    Thue-Morse word and its mirror image, share a polynomial hash.
    """
    here = np.where(WHITE[data], np.uint8(0), data)
    before = np.r_[np.uint8(0), here[:-1]]
    first = np.r_[np.uint8(0), before[:-1]] * (before > 0)
    return PAIR_VALUES[before.astype(np.uint16) << 8 | here] * FACTORS[first]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of a byte array, wherever they stand."""
    return span_hashes(prefix_sums(word_values(data)), starts, ends)


def word_layout(texts: list[bytes]) -> Layout:
    data, offsets = joined(texts)
    starts, ends = word_bounds(data)
    bounds = np.searchsorted(starts, offsets)
    return Layout(word_hashes(data, starts, ends), bounds[:-1], bounds[1:])


def byte_layout(texts: list[bytes]) -> Layout:
    data, offsets = joined(texts)
    return Layout(BYTE_VALUES[data], offsets[:-1], offsets[1:] - 1)


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    done = 1
    while 2 * done <= width:
        a = np.minimum(a[:-done], a[done:])
        done *= 2
    return np.minimum(a[:len(a) - (width - done)], a[width - done:]) if done < width else a


def anchored_runs(layout: Layout, sums: np.ndarray, window: int, gram: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor: (first window, windows, anchor hash).

    The anchor of a window is its gram of `gram` units with the smallest hash,
    the leftmost of equals. It depends on the window's content alone, so equal
    windows have equal anchor hashes wherever they are.
    """
    n = len(layout.values)
    if n < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    at = np.arange(n - gram + 1)
    grams = span_hashes(sums, at, at + gram)
    low = np.uint64(0xFFFFFFFF)
    anchor = sliding_min((grams & ~low) | at.astype(np.uint64), window - gram + 1) & low
    change = np.zeros(n + 1, np.int32)
    long = layout.last - layout.first >= window
    np.add.at(change, layout.first[long], 1)
    np.add.at(change, layout.last[long] - window + 1, -1)
    windows = np.flatnonzero(np.cumsum(change)[:len(anchor)])
    anchor = anchor[windows].astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    return windows[new], np.diff(np.r_[new, len(windows)]), grams[anchor[new]]
