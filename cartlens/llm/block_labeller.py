"""Extract the main text of web pages with a bidirectional LSTM over their blocks.

Each block is a vector of its tag path, its hashed words and its length. The
network reads all blocks of a page in both directions, so that each is judged
with the whole page in view, and says which belong to the main text.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.html_blocks import Block, blocks
from cartlens.llm.page_layouts import page
from cartlens.llm.words import NON_WORD, hash_words, pieces

PATH, WORDS, OTHER = 96, 32, 3
INPUTS = PATH + WORDS + OTHER
HIDDEN = 16
#: Blocks times pages that the network reads at once.
MOST_CELLS = 20_000


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH, np.float32)
    for word in set(path):
        code = zlib.crc32(word.encode())
        for at in (code % PATH, (code >> 8) % PATH):
            vector[at] += 1 if code >> 31 else -1
    return vector


def block_vectors(found: list[Block]) -> np.ndarray:
    """A row per block."""
    out = np.zeros((len(found), INPUTS), np.float32)
    words = hash_words(pa.array([block.text for block in found], pa.string()), NON_WORD)
    places = words.rows * WORDS + (words.hashes >> np.uint64(40)).astype(np.int64) % WORDS
    signs = np.where(words.hashes >> np.uint64(63), 1.0, -1.0)
    counts = np.maximum(np.diff(words.first), 1)
    out[:, PATH : PATH + WORDS] = (
        np.bincount(places, signs, len(found) * WORDS).reshape(-1, WORDS) / counts[:, None])
    for k, block in enumerate(found):
        out[k, :PATH] = _path_vector(block.path)
        out[k, PATH + WORDS :] = np.log1p(counts[k]) / 5, block.linked, block.text[-1] in ".!?"
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """An LSTM that reads (step, page, input); ``there`` masks the steps that a page has."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.w = (rng.standard_normal((INPUTS + HIDDEN + 1, 4 * HIDDEN)) * 0.1).astype(np.float32)
        self.w[-1, :HIDDEN] = 1  # forget little at first

    def read(self, x: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        given = x @ self.w[:INPUTS] + self.w[-1]
        for t in range(len(x)):
            gates = given[t] + h @ self.w[INPUTS:-1]
            f, i, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), there[t][:, None]
            new_c = f * c + i * g
            new_h = o * np.tanh(new_c)
            if keep:
                kept.append((h, c, f, i, o, g, new_c, m))
            h, c = m * new_h, m * new_c
            states[t] = h
        return states, kept

    def slope(self, x: np.ndarray, kept: list, d_states: np.ndarray) -> np.ndarray:
        """Gradient of the weights by backpropagation through all steps."""
        d_w, d_h, d_c = np.zeros_like(self.w), 0, 0
        for t in range(len(x) - 1, -1, -1):
            h, c, f, i, o, g, new_c, m = kept[t]
            d_h, tanh_c = m * (d_states[t] + d_h), np.tanh(new_c)
            d_c = m * d_c + d_h * o * (1 - tanh_c**2)
            d_gates = np.concatenate(
                (d_c * c * f * (1 - f), d_c * g * i * (1 - i), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)), axis=1)
            d_w += np.concatenate((x[t], h, np.ones((len(h), 1), np.float32)), axis=1).T @ d_gates
            d_h, d_c = d_gates @ self.w[INPUTS:-1].T, d_c * f
        return d_w


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in pages])
    x = np.zeros((lengths.max(), len(pages), INPUTS), np.float32)
    for k, vectors in enumerate(pages):
        x[: len(vectors), k] = vectors
    return x, (np.arange(len(x))[:, None] < lengths).astype(np.float32)


class Labeller:
    """Probability of every block to be main text."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = np.zeros(2 * HIDDEN + 1, np.float32)

    def _forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple:
        ahead, kept_ahead = self.ahead.read(x, there, keep)
        back, kept_back = self.back.read(x[::-1], there[::-1], keep)
        states = np.concatenate((ahead, back[::-1]), axis=2)
        return _sigmoid(states @ self.out[:-1] + self.out[-1]), states, kept_ahead, kept_back

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 8, rate: float = 0.01) -> None:
        """Learn from (block vectors, labels) per page, with Adam."""
        weights = (self.ahead.w, self.back.w, self.out)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for start in [k for _ in range(passes) for k in range(0, len(pages), 32)]:
            step += 1
            some = pages[start : start + 32]
            x, there = _padded([vectors for vectors, _ in some])
            wanted = np.zeros(there.shape, np.float32)
            for k, (_, labels) in enumerate(some):
                wanted[: len(labels), k] = labels
            scores, states, kept_ahead, kept_back = self._forward(x, there, keep=True)
            error = (scores - wanted) * there / there.sum()
            d_states = error[:, :, None] * self.out[:-1]
            slopes = (
                self.ahead.slope(x, kept_ahead, d_states[:, :, :HIDDEN]),
                self.back.slope(x[::-1], kept_back, d_states[::-1, :, HIDDEN:]),
                np.append(np.einsum("tp,tph->h", error, states), error.sum()))
            for w, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Per page, the probability of each block. Pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            most = max(1, MOST_CELLS // len(pages[order[-1]]))
            some, order = order[-most:], order[:-most]
            found = self._forward(*_padded([pages[k] for k in some]))[0]
            for column, k in enumerate(some):
                out[k] = found[: len(pages[k]), column]
        return out


def trained_labeller(n_pages: int = 800, seed: int = 5) -> Labeller:
    """A labeller that has learned from made-up layouts."""
    rng, examples = random.Random(seed), []
    for _ in range(n_pages):
        whole, wanted = page(rng)
        found, left = blocks(whole), blocks(wanted)
        labels = np.zeros(len(found), np.float32)
        for k, block in enumerate(found):
            if left and (block.path, block.text) == (left[0].path, left[0].text):
                labels[k] = 1
                left.pop(0)
        examples.append((block_vectors(found), labels))
    labeller = Labeller(seed)
    labeller.fit(examples)
    return labeller


def main_text(pages_table: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks
    of the main text are joined by single spaces, in page order. Null and empty
    pages, and those without main text, have an empty text. Repeated rows stay.
    """
    shipped = labeller or trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found = [blocks(text) for text in pc.fill_null(batch.column("html"), "").to_pylist()]
            vectors = block_vectors([block for own in found for block in own])
            cuts = np.cumsum([len(own) for own in found])[:-1]
            scores = shipped.scores(np.split(vectors, cuts))
            texts = [" ".join(block.text for block, score in zip(own, s, strict=True) if score >= 0.5)
                     for own, s in zip(found, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (
        pages_table.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInArrow(run, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long")))
