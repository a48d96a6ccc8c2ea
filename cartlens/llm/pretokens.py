"""Split whole batches of text into the pieces that a byte-level BPE tokenizer encodes one by one.

The split works on code-point arrays. The class of each code point (letter,
number, white space, other) is learned from the tokenizer file itself, so its
Unicode version is the right one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartlens.llm.words import mix, places, sum_hashes

UNKNOWN, LETTER, NUMBER, OTHER, WHITE, SPACE, NONE = range(7)
#: What may follow an apostrophe as a piece of its own.
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


class Split(NamedTuple):
    """The distinct pieces of a batch, and which of them each text consists of."""

    hashes: np.ndarray  #: of the distinct pieces
    pieces: list[tuple[int, int]]  #: where each distinct piece stands in ``text``
    codes: np.ndarray  #: the distinct piece at each place, in text order
    first: np.ndarray  #: row r has codes[first[r]:first[r + 1]]
    text: str


def distinct_pieces(text: str, points: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> Split:
    """Name the pieces of ``text``, which begin at ``begins`` and leave nothing out."""
    ends = np.append(begins[1:], len(points))[: len(begins)]
    place = places(len(points), begins).astype(np.uint64)
    codes, hashes = pd.factorize(sum_hashes(mix((place << np.uint64(21) | points) + np.uint64(1)), begins, ends))
    where = np.empty(len(hashes), np.int64)
    where[codes[::-1]] = np.arange(len(codes))[::-1]
    return Split(hashes, list(zip(begins[where].tolist(), ends[where].tolist(), strict=True)), codes,
                 np.searchsorted(begins, rows), text)


def code_points(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one, its code points, and where each text begins; the end follows."""
    text = "".join(texts)
    rows = np.concatenate(([0], np.cumsum([len(x) for x in texts], dtype=np.int64)))
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), rows


class Splitter:
    """Splits texts as the tokenizer's own pre-tokenizer does."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.classes = np.zeros(0x110000, np.uint8)
        self.classes[ord(" ")] = SPACE
        self.special = [] if tokenizer.encode_special_tokens else [
            token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def _learn(self, points: np.ndarray) -> None:
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for point in np.unique(points).tolist():
            self.classes[point] = next(
                (kind for kind, beside in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                 if len(split(beside + chr(point))) == 1), WHITE)

    def split(self, texts: list[str]) -> Split:
        text, points, rows = code_points(texts)
        kinds = self.classes[points]
        if not kinds.all():
            self._learn(points[kinds == UNKNOWN])
            kinds = self.classes[points]
        cut = np.zeros(len(points) + 3, bool)  # where a text or a special token begins or ends
        cut[rows] = True
        cut[len(points):] = True
        inside = np.zeros(len(points), bool)
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                if not cut[at + 1 : at + len(special)].any():
                    cut[[at, at + len(special)]] = True
                    inside[at + 1 : at + len(special)] = True
                at = text.find(special, at + len(special))
        before = np.where(cut[: len(points)], NONE, np.concatenate(([NONE], kinds[:-1]))[: len(points)])
        white = kinds >= WHITE
        word_next = ~cut[1 : len(points) + 1] & ~np.concatenate((white[1:], [True]))[: len(points)]
        starts = np.where(white, (before < WHITE) | (before == NONE) | word_next, (before != kinds) & (before != SPACE))
        self._suffixes(points, starts, cut)
        starts &= ~inside
        return distinct_pieces(text, points, np.flatnonzero(starts), rows)

    @staticmethod
    def _suffixes(points: np.ndarray, starts: np.ndarray, cut: np.ndarray) -> None:
        """An apostrophe that starts a piece takes one of ``SUFFIXES`` with it, and nothing more."""
        marks = np.flatnonzero((points == ord("'")) & starts)
        padded = np.concatenate((points, np.zeros(3, np.uint32)))
        for suffix in SUFFIXES:
            found = marks
            for k, letter in enumerate(suffix, 1):
                found = found[(padded[found + k] == ord(letter)) & ~cut[found + k]]
            starts[found + 1] = False
            after = found + len(suffix) + 1
            starts[after[after < len(points)]] = True


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer file; a path with a scheme is read by Spark."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()
