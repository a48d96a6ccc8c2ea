"""Rank all documents for each query text, scoring documents with equal relevant content once.

A document's score depends on its length class and on how often it has each
term of the query. So documents are restricted to the terms of all queries, and
those with the same length class and the same counts form one class (a bag).
Classes are scored, and the best ones are expanded to their documents.

Scores are BM25-like and in whole numbers, so that they don't depend on the
order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.words import hash_words, pieces
from cartlens.plans.workspace import materialize, run_folder

#: Terms are made of ASCII letters and digits, and of all that isn't ASCII.
BETWEEN_TERMS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Query texts that are searched for at once, in bytes and rows; more are searched for in several passes.
BLOCK_BYTES, BLOCK_ROWS = 128 << 10, 1000
#: Scores up to this bound are exact in the products of floating-point matrices.
EXACT = 1 << 53
#: Counts of terms, class by class, that a task holds at once.
MOST_COUNTS = 4 << 20


def _bags(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms of each document, and how often it has those of the sorted vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = hash_words(batch.column("text"), BETWEEN_TERMS)
            at = np.searchsorted(vocabulary, words.hashes)
            known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes
            keys, counts = np.unique(words.rows[known] * len(vocabulary) + at[known], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            terms = pa.array((keys % len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(offsets, terms),
                 pa.ListArray.from_arrays(offsets, pa.array(counts))], ["doc_id", "n", "terms", "counts"])
    return run


def _best_classes(
    weights: np.ndarray, k: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the k best classes of each query; ``weights`` has a row per query and a column per term."""
    exact = weights.sum(axis=1).max(initial=0) * 1e6 < EXACT  # no count of a term gives more than a million
    wide = np.ascontiguousarray(weights.T, np.float64 if exact else np.int64)

    step = max(1, MOST_COUNTS // weights.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in weights]  # (-score, first_doc, m, terms, counts)
        bars = np.zeros(len(weights), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                rows = np.repeat(np.arange(batch.num_rows), sizes)
                terms = batch.column("terms").flatten().to_numpy(zero_copy_only=False)
                counts = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
                m = np.repeat(batch.column("m").to_numpy(), sizes)
                table = np.zeros((batch.num_rows, weights.shape[1]), wide.dtype)
                table[rows, terms] = 1_000_000_000 * counts // (1000 * counts + 8 * m)
                scores = (table @ wide).astype(np.int64)
                # A score that equals the k-th best one so far counts: its documents may come first.
                hits = np.flatnonzero(((scores >= bars) & (scores > 0)).any(axis=0))
                for query in hits.tolist():
                    own = scores[:, query]
                    found = np.flatnonzero((own >= bars[query]) & (own > 0))
                    if len(found) > k:
                        found = found[own[found] >= np.partition(own[found], -k)[-k]]
                    columns = batch.take(pa.array(found)).to_pydict()
                    best[query] = sorted(
                        [*best[query], *zip((-own[found]).tolist(), columns["first_doc"], columns["m"], columns["terms"],
                                            columns["counts"], strict=True)],
                        key=lambda x: x[:2])[:k]
                    if len(best[query]) == k:
                        bars[query] = -best[query][-1][0]
        rows = [(query, -score, *rest) for query, own in enumerate(best) for score, *rest in own]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("query", "score", "first_doc", "m", "terms", "counts"), row, strict=True)) for row in rows],
            pa.schema([("query", pa.int32()), ("score", pa.int64()), ("first_doc", pa.int64()), ("m", pa.int64()),
                       ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]))
    return run


def _ranked(docs: DataFrame, items: list[tuple[int | None, str]], k: int, folder: str) -> DataFrame:
    """The best documents of one block of queries."""
    asked = hash_words(pa.array([text for _, text in items], pa.string()), BETWEEN_TERMS)
    vocabulary, at = np.unique(asked.hashes, return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    bags = materialize(
        docs.mapInArrow(_bags(vocabulary), "doc_id long, n long, terms array<int>, counts array<long>"), f"{folder}/bags")
    n_docs, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    spread = np.zeros(len(vocabulary), np.int64)
    for term, n in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the vocabulary
        spread[term] = n
    value = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread.tolist()]
    weights = np.zeros((len(items), len(vocabulary)), np.int64)
    np.add.at(weights, (asked.rows, at), np.array(value)[at])

    m = F.expr(f"25 + (75 * n * {n_docs}) div {length}").alias("m")
    sized = bags.where(F.size("terms") > 0).select("doc_id", m, "terms", "counts")
    classes = sized.groupBy("m", "terms", "counts").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first_doc"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first_doc")
    best = materialize(
        classes.mapInArrow(
            _best_classes(weights, k),
            "query int, score long, first_doc long, m long, terms array<int>, counts array<long>")
        .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k).drop("place")
        .withColumn("bag", F.xxhash64("m", "terms", "counts")), f"{folder}/best")
    # At most k classes per query of a bounded block; of each the first k documents can be among the best.
    wanted = F.broadcast(best.select("bag", "m", "terms", "counts").distinct())
    by_id = Window.partitionBy("bag", "m", "terms", "counts").orderBy(F.col("doc_id").asc_nulls_first())
    members = (
        sized.withColumn("bag", F.xxhash64("m", "terms", "counts")).join(wanted, ["bag", "m", "terms", "counts"])
        .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k).drop("place"))
    names = F.broadcast(docs.sparkSession.createDataFrame(
        [(query, item_id) for query, (item_id, _) in enumerate(items)], "query int, item_id long"))
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return (
        best.drop("first_doc").join(members, ["bag", "m", "terms", "counts"]).select("query", "score", "doc_id")
        .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
        .join(names, "query").select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each query: item_id, rank, doc_id and score.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    queries; other columns are ignored. Terms are runs of ASCII letters, digits
    and non-ASCII characters; only A-Z are lower-cased. A term of a query counts
    as often as the query has it. Equal scores are ranked by ascending doc_id,
    null first; documents without a term of the query are never listed. Null and
    empty texts have no terms. Rows that repeat a doc_id are ranked one by one;
    of queries that share an item_id the smallest text is asked for.

    Queries are collected block by block, so there may be any number of them;
    every block reads the documents once.
    """
    folder = run_folder(docs.sparkSession, "ranked-search")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = (
        queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
        .groupBy("item_id").agg(F.min("text").alias("text")))
    size, rows = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(size // BLOCK_BYTES, rows // BLOCK_ROWS) + 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        part = _ranked(texts, [tuple(row) for row in own], k, f"{folder}/block-{block}")
        found = part if found is None else found.union(part)
    return found
