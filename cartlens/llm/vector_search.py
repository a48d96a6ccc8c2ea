"""Exact top-k search by inner product with MaxScore.

Vectors are postings: each component is a term, with the vectors' values as its
list. Per shard and query, terms are split by their score bounds. Vectors that
have nothing above the minimum in the essential terms can't reach the k best so
far, so only the lists of the essential terms are read in full. The other terms
are probed for those vectors that can still compete. The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
#: Vectors after which the k best so far are updated, and terms that are probed at once.
STEP_ROWS, STEP_TERMS = 2_048, 8


class Shard:
    """Vectors in ascending order of their ids, stored by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.steps = ids, []
        for start in range(0, len(ids), STEP_ROWS):
            lists = np.ascontiguousarray(vectors[start : start + STEP_ROWS].T)
            self.steps.append((start, lists, lists.min(axis=1), lists.max(axis=1)))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to the smaller id."""
        best_ids, best = self.ids[:0], query[:0]
        for start, lists, low, high in self.steps:
            bar = best[-1] if len(best) == k else None
            lower, upper = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
            order = np.argsort(lower - upper, kind="stable")  # the terms that tell most come first
            essential = len(order)
            if bar is not None:
                gains = np.cumsum((upper - lower)[order[::-1]])
                essential -= int(np.searchsorted(gains, bar - lower.sum(), "right"))
            scores = query[order[:essential]] @ lists[order[:essential]]
            rows = np.arange(lists.shape[1])
            rest = upper[order[essential:]].sum()
            for at in range(essential, len(order) + 1, STEP_TERMS):
                if bar is not None:  # a later row with an equal score has a larger id and loses
                    competes = scores + rest > bar
                    rows, scores = rows[competes], scores[competes]
                terms = order[at : at + STEP_TERMS]
                scores = scores + query[terms] @ lists[np.ix_(terms, rows)]
                rest -= upper[terms].sum()
            ids = self.ids[start + rows]
            scores, ids = scores[ids != query_id], ids[ids != query_id]
            best, best_ids = np.concatenate((best, scores)), np.concatenate((best_ids, ids))
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        return best_ids, best


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(lengths.max(initial=0), width or 0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _searcher(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, shard, width = None, [], None, 0
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                rows = batch.slice(start, stop - start)
                if numbers[start] != number:
                    number, waiting, shard = numbers[start], [], None
                if not asks[start]:
                    waiting.append(rows)
                    continue
                if shard is None and waiting:
                    stored = pa.Table.from_batches(waiting).combine_chunks()
                    vectors = _matrix(stored.column("vector").combine_chunks())
                    width, shard, waiting = vectors.shape[1], Shard(stored.column("vec_id").to_numpy(), vectors), []
                if shard is None:
                    continue
                out = [(query_id, *shard.search(query_id, query[:width], k)) for query_id, query in zip(
                    rows.column("vec_id").to_pylist(), _matrix(rows.column("vector"), width), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([x[0] for x in out], [len(x[1]) for x in out])),
                     pa.array(np.concatenate([x[1] for x in out])), pa.array(np.concatenate([x[2] for x in out]))],
                    ["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. ``queries``
    says which rows are queries; each is compared with every row but those of
    its own id. Components x count as floor(scale * x), and scores are whole
    numbers. Rows without id or vector, or with a null or non-finite component,
    take no part; a shorter vector counts as filled with zeros. Of queries with
    the same id the smallest vector asks.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    Every shard of vectors goes to one task, bounded in rows, to which the
    queries are streamed.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
    whole = valid.select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    shards = whole.count() // SHARD_ROWS + 1
    stored = whole.select(
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"), "vec_id", "vector", F.lit(False).alias("asks"))
    asked = (
        whole.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                "vec_id", "vector", F.lit(True).alias("asks")))
    found = (
        stored.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "vec_id")
        .mapInArrow(_searcher(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
