"""Word hashes of whole text columns, computed on Arrow buffers without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space, and tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: White space and ASCII punctuation, for jobs in which "word," equals "word".
NON_WORD = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Text handled at once in a task, in bytes; one longer text is handled alone.
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Places in a word that have byte values of their own.
_PLACES = 256


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte and place in a word; A-Z share those of a-z."""
    values = mix(np.arange(1, 256 * _PLACES + 1, dtype=np.uint64) * _BASE).reshape(_PLACES, 256)
    values[:, ord("A") : ord("Z") + 1] = values[:, ord("a") : ord("z") + 1]
    return values.ravel()


_VALUES = _byte_values()


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept by the worker."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling hash of ``values[start:end]`` for each span; spans may overlap.

    Long runs built from few values on purpose can share a hash, so callers
    compare the values where that matters.
    """
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def places(n: int, starts: np.ndarray) -> np.ndarray:
    """For each of ``n`` letters, its distance from the last start before it."""
    begin = np.zeros(n, np.int64)
    begin[starts] = starts
    return np.arange(n) - np.maximum.accumulate(begin)


def sum_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span from values that already depend on their place in it."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a piece of a text column. ``first[r]:first[r + 1]`` are those of row ``r``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word of a string column, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    outside = np.zeros(256, bool)
    outside[list(separators)] = True
    inside = ~outside[data]
    new_row = np.zeros(len(data) + 1, bool)
    new_row[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~new_row[:-1]
    after = np.concatenate((inside[1:], [False])) & ~new_row[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    place = places(len(data), starts)
    values = _VALUES[(place % _PLACES) << 8 | data]
    far = np.flatnonzero(place >= _PLACES)
    values[far] = mix(values[far] + (place[far] // _PLACES).astype(np.uint64) * _BASE)
    return Words(sum_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every row as sorted hashes, and where each row begins.

    A row with fewer words than ``width`` has its whole sequence as its only
    shingle; one without words has none.
    """
    counts, grams = np.diff(words.first), words.hashes[:0]
    if len(words.hashes) >= width:
        grams = np.zeros(len(words.hashes) - width + 1, np.uint64)
        for k in range(width):
            grams = mix(grams * _BASE + words.hashes[k : k + len(grams)])
    found = []
    for first, count in zip(words.first[:-1].tolist(), counts.tolist()):
        if count >= width:
            own = np.sort(grams[first : first + count - width + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif count:
            whole = np.full(1, count, np.uint64)
            for word in words.hashes[first : first + count]:
                whole = mix(whole * _INVERSE + word)
            found.append(whole)
        else:
            found.append(words.hashes[:0])
    return np.concatenate(found or [grams]), np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
