"""Find documents that contain benchmark items, even with their passages in another order.

Documents and items are compared by greedy string tiling: the longest run of
words that both still have free is marked as a tile, again and again, down to a
shortest length. An item counts as contained if tiles cover enough of its words.

Only pairs that can reach this are compared. Tiles that cover n words of an item
hold at least n / 3 of its runs of three words, the shortest tile; so a document
must have that many of them, and one at least of the item's rarest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import NON_WORD, hash_words, pieces, run_hashes

SHORTEST_TILE = 3
#: Benchmark text that is shipped to the tasks at once, in bytes; more is compared in several passes.
BLOCK_BYTES = 16 << 20


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return run_hashes(words, starts, starts + length)


def covered_words(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST_TILE) -> int:
    """Words of ``item`` that greedy string tiling finds in ``text``."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    for length in range(min(len(item), len(text)), shortest - 1, -1):
        ours, theirs = windows(item, length), windows(text, length)
        for start in np.flatnonzero(np.isin(ours, theirs)).tolist():
            if not free_item[start : start + length].all():
                continue
            for at in np.flatnonzero(theirs == ours[start]).tolist():
                if free_text[at : at + length].all() and (text[at : at + length] == item[start : start + length]).all():
                    free_item[start : start + length] = False
                    free_text[at : at + length] = False
                    break
    return int((~free_item).sum())


def _seeds(runs: list[np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs, and the item of each, of which a text has one at least if it has ``least`` runs of the item."""
    sizes = np.array([len(own) for own in runs])
    found, items = np.concatenate(runs), np.repeat(np.arange(len(runs)), sizes)
    _, which, often = np.unique(found, return_inverse=True, return_counts=True)
    rarest_first = np.lexsort((often[which], items))
    place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = rarest_first[place <= (sizes - least)[items]]
    chosen = chosen[np.argsort(found[chosen], kind="stable")]
    return found[chosen], items[chosen]


class Block:
    """A part of the benchmark, and what tells which texts can contain its items."""

    def __init__(self, items: list[tuple[int, str]], coverage: float) -> None:
        words = hash_words(pa.array([text for _, text in items], pa.string()), NON_WORD)
        self.ids, self.coverage = [item_id for item_id, _ in items], coverage
        self.words = np.split(words.hashes, words.first[1:-1])
        self.runs = [windows(item, SHORTEST_TILE) for item in self.words]
        self.least = np.array(
            [max(1, math.ceil(math.ceil(coverage * len(item)) / SHORTEST_TILE)) for item in self.words])
        self.seeds, self.seed_items = _seeds(self.runs, self.least)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.seeds >> np.uint64(44)] = True

    def contained(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, covered words) of the items that a column of texts contains."""
        text = hash_words(texts, NON_WORD)
        grams = windows(text.hashes, SHORTEST_TILE)
        at = np.flatnonzero(self.likely[grams >> np.uint64(44)])
        low, high = (np.searchsorted(self.seeds, grams[at], side) for side in ("left", "right"))
        rows = np.searchsorted(text.first, at, "right") - 1
        inside = (high > low) & (at + SHORTEST_TILE <= text.first[rows + 1])
        pairs = {(row, item) for row, a, b in zip(rows[inside].tolist(), low[inside], high[inside], strict=True)
                 for item in self.seed_items[a:b].tolist()}
        for row, item in sorted(pairs):
            start, end = text.first[row : row + 2]
            if np.isin(self.runs[item], grams[start : end - SHORTEST_TILE + 1]).sum() < self.least[item]:
                continue
            found = covered_words(self.words[item], text.hashes[start:end])
            if found >= self.coverage * len(self.words[item]):
                yield row, item, found


def _blocks(benchmark: DataFrame, coverage: float) -> Iterator[Block]:
    """The benchmark in parts of a bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if own:
            yield Block([tuple(row) for row in own], coverage)


def _compared(docs: DataFrame, block: Block) -> DataFrame:
    """The contained items of one block of the benchmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            out: dict[str, list] = {"doc_id": [], "item_id": [], "item_words": [], "covered_words": []}
            for row, item, found in block.contained(batch.column("text")):
                for name, value in zip(out, (batch.column("doc_id")[row].as_py(), block.ids[item],
                                             len(block.words[item]), found), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([(name, pa.int64()) for name in out]))

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, item_id long, item_words long, covered_words long"))


def contained_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.75) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, item_words, covered_words, coverage.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Words are lower-cased and free of
    punctuation. Items of fewer than three words, the shortest tile, are never
    found; the same holds for null texts. Repeated rows of documents and items
    give repeated results. A benchmark of any size is compared in full, block
    by block.
    """
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, item_words long, covered_words long")
    found = reduce(DataFrame.union, (_compared(docs, block) for block in _blocks(benchmark, coverage)), none)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.75) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item, as ``contained_items`` finds them."""
    def filtered(rows: DataFrame, block: Block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in block.contained(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))
        return rows.mapInArrow(run, rows.schema)

    return reduce(filtered, _blocks(benchmark, coverage), docs)
