"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty keeps most weights at zero, so that the rest is small
enough to ship to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import NON_WORD, hash_words, mix, pieces

BITS = 20
#: Labelled texts that the model is fitted on at most, chosen by hash.
MOST_LABELLED = 20_000
#: Log-odds of every text if there is nothing to learn from: none counts as toxic.
UNLEARNED = -1.0


@dataclass(frozen=True)
class Ftrl:
    """Parameters of the fit."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 4


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word, word pair and pair around one word, and the row of each."""
    words = hash_words(column, NON_WORD)
    rows, hashes = words.rows, words.hashes
    found, places = [hashes], [rows]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        places.append(rows[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(places)


def fit(examples: list[tuple[np.ndarray, int]], how: Ftrl) -> tuple[np.ndarray, float]:
    """Weights per feature, and the intercept. An example is its distinct features and its label."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the last coordinate is the intercept
    penalty = np.full(len(z), how.l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    for _ in range(how.passes):
        for own, label in examples:
            at = np.append(own, len(z) - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / how.alpha * w
            n[at] += slope**2
    found = weights(slice(None))
    return found[:-1], float(found[-1])


def train(labelled: DataFrame, how: Ftrl = Ftrl()) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on a bounded table (text, label, place), in the order of ``place``: features, weights, intercept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in pieces(batches, "text"):
            found, rows = features(batch.column("text"))
            keys = np.unique(rows << BITS | found)
            cuts = np.searchsorted(keys, np.arange(batch.num_rows + 1) << BITS)
            own = (keys & ((1 << BITS) - 1)).astype(np.int32)
            examples += [(own[a:b], y) for a, b, y in
                         zip(cuts[:-1], cuts[1:], batch.column("label").to_pylist(), strict=True)]
        found, intercept = fit(examples, how)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(found[at], intercept if examples else UNLEARNED))],
            ["feature", "weight"])

    model = dict(
        labelled.repartition(1).sortWithinPartitions("place").mapInArrow(run, "feature long, weight double").collect())
    intercept = model.pop(-1, UNLEARNED)
    return np.array(list(model), np.int64), np.array(list(model.values()), float), intercept


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn(
    docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the labelled documents that ``toxicity_scores`` learns from: features, weights, intercept."""
    place = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~_held_out())
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
        .withColumn("place", place).orderBy("place", "doc_id").limit(most_labelled))
    return train(
        docs.where("text is not null").select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label", "place").agg(F.min("text").alias("text"))
        .select("text", "label", "place"))


def _scorer(model: tuple[np.ndarray, np.ndarray, float]) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """Makes, in a task, the function that scores a column of texts."""
    at, weights, intercept = model

    def start() -> Callable[[pa.Array], np.ndarray]:
        table = np.zeros(1 << BITS)
        table[at] = weights

        def score(texts: pa.Array) -> np.ndarray:
            found, rows = features(texts)
            telling = table[found] != 0
            keys = np.unique(rows[telling] << BITS | found[telling])
            sums = np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], len(texts)) + intercept
            return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        return score
    return start


def scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id, score and predicted of every row, from its text alone."""
    start = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(batch.column("text")))], ["doc_id", "score"])

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(run, "doc_id long, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below one half; learned as in ``toxicity_scores``."""
    start = _scorer(learn(docs, labels, most_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Toxicity score of every document by a model learned from labelled ones.

    Takes ``doc_id`` and ``text``, and labels as ``doc_id`` and ``toxic`` (0 or
    1). A fifth of the ids, by CRC-32, is held out: their labels are never
    used. Of the others at most ``most_labelled``, chosen by hash, are learned
    from, each with one text, the smallest; rows without text or label are left out. Every row of ``docs`` gets a
    score from its text alone; null and empty texts get that of a text without
    words. Without any labels all scores are the same and below 0.5.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5 on).
    """
    return scores(docs, learn(docs, labels, most_labelled)).select(
        "doc_id", _held_out().alias("held_out"), "score", "predicted")
