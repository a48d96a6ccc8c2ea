"""Simple-8b coding: as many equally wide numbers per 64-bit word as fit.

The upper 4 bits of a word, its selector, say how many numbers follow and how
wide they are. Every word takes the most numbers that its place allows. The
first two selectors stand for runs of zeros; the last one is the escape: one
number of up to 60 bits fills the word.
"""

from __future__ import annotations

import numpy as np

#: Numbers per word by selector; a number has 60 // count bits.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)


def _most_that_fit(padded: np.ndarray) -> np.ndarray:
    """For every place, the selector of a word that would start there."""
    most = int(padded.max())
    widest = next(s for s, count in enumerate(COUNTS) if most < 1 << 60 // count)
    selectors = np.full(len(padded), widest, np.uint8)
    small = np.arange(len(padded))
    for selector in range(widest - 1, -1, -1):
        count = COUNTS[selector]
        small = small[padded[small] < 1 << 60 // count]  # narrower numbers are among the wider ones
        first = small[: len(small) - count + 1]
        selectors[first[small[count - 1 :] - first == count - 1]] = selector
    return selectors


def encode(numbers: np.ndarray) -> np.ndarray:
    """The words for an array of numbers below 2**60; the caller keeps their count."""
    if numbers.max(initial=0) >= 1 << 60:
        raise ValueError("numbers must be below 2**60")
    # The last word may reach beyond the end.
    padded = np.concatenate((numbers, np.zeros(COUNTS[0], numbers.dtype)))
    selectors = _most_that_fit(padded)
    steps, starts, place = np.array(COUNTS, np.uint8)[selectors].tobytes(), [], 0
    while place < len(numbers):
        starts.append(place)
        place += steps[place]
    starts = np.array(starts, np.int64)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors).tolist():
        own, count = np.flatnonzero(selectors == selector), COUNTS[selector]
        first, packed = starts[own], words[own]
        for k in range(count if 60 // count else 0):
            packed |= padded[first + k].astype(np.uint64) << np.uint64(k * (60 // count))
        words[own] = packed
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` numbers of an encoded array."""
    counts = np.array(COUNTS)[(words >> np.uint64(60)).astype(np.int64)]
    starts = np.cumsum(counts) - counts
    numbers = np.empty(counts.sum(), np.uint64)
    for count in COUNTS:
        own = np.flatnonzero(counts == count)
        width = np.uint64(60 // count)
        shifts = np.arange(count, dtype=np.uint64) * width
        mask = (np.uint64(1) << width) - np.uint64(1)
        numbers[starts[own, None] + np.arange(count)] = (words[own, None] >> shifts) & mask
    return numbers[:n]
