"""Clusters of purchase sets around given centers, scored and compared under all five metrics.

``clusters_by_metric`` puts every customer to the nearest of a few given sets, once per metric.

``purchase_metric_scores`` scores each of these clusterings by its silhouette without comparing all customers:

- Manhattan and cosine distances are linear in the overlap of two sets. A customer's distances to a whole cluster
  add up from one number per product and cluster, so their scores are exact.
- The other three metrics are not linear. The same sums give an approximate score for every customer; a few thousand
  hash-ranked probes, compared with every customer, then tell how the true scores differ from it. Only that small
  difference is estimated (a regression estimator, Cochran 1977), and with at most as many customers as probes the
  result is exact.

``metric_agreement`` counts which pairs of customers two metrics group alike, from the sizes of the joint clusters.

The driver holds the centers, the probes' sets and one number per probe, metric and cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import broadcast_if_bounded
from cartlens.operators import advisor
from cartlens.operators.distances import DEFAULT_ALPHA, METRICS, purchase_whitening
from cartlens.operators.joins import MAX_BROADCAST_ROWS
from cartlens.operators.neighbors import probe_customers
from cartlens.plans.workspace import materialize, run_folder

DEFAULT_PROBES = 4000
PROBE_SEED = 7
#: Metrics whose scores are exact from sums per product.
LINEAR = ["manhattan", "cosine"]
ESTIMATED = ["euclidean", "jaccard", "mahalanobis"]
#: Distances nearer than this count as equal when a customer picks a center.
TIE = 1e-9
#: Customers compared with all probes at once.
_CHUNK = 128


class Sets(NamedTuple):
    """Product sets as one flat array: ``products[i]`` belongs to the set numbered ``owner[i]``."""

    products: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: list[list[int]]) -> Sets:
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        flat = np.array([p for s in sets for p in s], dtype=np.int64)
        return cls(flat, np.repeat(np.arange(len(sets)), sizes), sizes)

    @classmethod
    def of_column(cls, column: pa.ListArray) -> Sets:
        sizes = np.asarray(column.value_lengths(), dtype=np.int64)
        return cls(np.asarray(column.flatten(), dtype=np.int64), np.repeat(np.arange(len(sizes)), sizes), sizes)


class Postings:
    """Which of a bounded number of sets hold each product."""

    def __init__(self, sets: Sets):
        order = np.argsort(sets.products, kind="stable")
        self.owners = sets.owner[order]
        self.products, self.starts, self.counts = np.unique(sets.products[order], return_index=True, return_counts=True)
        self.sets = len(sets.sizes)

    def overlaps(self, other: Sets) -> np.ndarray:
        """Products shared by every set of ``other`` (rows) and every set here (columns)."""
        shape = (len(other.sizes), self.sets)
        if not len(self.products) or not len(other.products):
            return np.zeros(shape)
        at = np.minimum(np.searchsorted(self.products, other.products), len(self.products) - 1)
        known = self.products[at] == other.products
        at, rows = at[known], other.owner[known]
        counts = self.counts[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owners = self.owners[np.repeat(self.starts[at], counts) + within]
        cells = np.repeat(rows, counts) * self.sets + owners
        return np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape).astype(float)


class Whitening(NamedTuple):
    """The 0/1 columns of the most bought products and the matrix that whitens them."""

    ids: list[int]
    matrix: np.ndarray

    def points(self, sets: Sets) -> np.ndarray:
        if not self.ids:
            return np.zeros((len(sets.sizes), 0))
        single = Sets.of([[p] for p in self.ids])
        return Postings(single).overlaps(sets) @ self.matrix.T


def set_distances(metric: str, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Distances from set sizes ``a`` (rows) and ``b`` (columns) and the overlaps between them."""
    a, b = a[:, None].astype(float), b[None, :].astype(float)
    if metric == "manhattan":
        return a + b - 2 * shared
    if metric == "euclidean":
        return np.sqrt(a + b - 2 * shared)
    if metric == "cosine":
        return 1 - shared / np.sqrt(np.maximum(a * b, 1))
    if metric == "jaccard":
        union = a + b - shared
        return np.where(union > 0, 1 - shared / np.maximum(union, 1), 0.0)
    raise ValueError(f"no set formula for metric {metric!r}")


def point_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``x`` and of ``y``."""
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1)[None, :] - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0.0))


# ---------------------------------------------------------------- clusters


def purchase_whitener(sets: DataFrame, alpha: float | None = DEFAULT_ALPHA) -> Whitening:
    """The whitening of ``sets``; without columns if there are fewer than two customers, who have no covariance."""
    if len(sets.select("user_id").limit(2).collect()) < 2:
        return Whitening([], np.zeros((0, 0)))
    return Whitening(*purchase_whitening(sets, alpha=alpha))


def clusters_by_metric(sets: DataFrame, centers: list[list[int]], whitening: Whitening) -> DataFrame:
    """``sets`` (user_id, products) with one column per metric: the number of the nearest center, the lowest of equals."""
    middle = Sets.of(centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, points = Postings(middle), whitening.points(middle)
        for batch in batches:
            if not batch.num_rows:
                continue
            here = Sets.of_column(batch.column("products"))
            shared = postings.overlaps(here)
            columns = []
            for metric in METRICS:
                if metric == "mahalanobis":
                    # Few centers: plain differences keep equal distances equal.
                    x = whitening.points(here)
                    far = np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in points], axis=1)
                else:
                    far = set_distances(metric, here.sizes, middle.sizes, shared)
                columns.append(pa.array((far <= far.min(axis=1, keepdims=True) + TIE).argmax(axis=1), pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_id"), batch.column("products"), *columns], ["user_id", "products", *METRICS])

    schema = "user_id long, products array<long>, " + ", ".join(f"{m} int" for m in METRICS)
    return sets.select("user_id", "products").mapInArrow(assign, schema)


def joint_clusters(clustered: DataFrame) -> list:
    """Customers and summed set sizes for every combination of clusters that occurs."""
    return clustered.groupBy(*METRICS).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(F.size("products")).alias("products")).collect()


# ---------------------------------------------------------------- silhouettes


def silhouette_values(totals: np.ndarray, own: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Scores from each customer's summed distances to the other customers of every cluster."""
    rows = np.arange(len(own))
    others = np.repeat(members[None, :].astype(float), len(own), axis=0)
    others[rows, own] -= 1
    mean = np.divide(totals, others, out=np.full(totals.shape, np.inf), where=others > 0)
    inside = mean[rows, own]
    mean[rows, own] = np.inf
    nearest = mean.min(axis=1)
    larger = np.maximum(inside, nearest)
    usable = np.isfinite(larger) & (larger > 0)
    scores = np.zeros(len(own))
    scores[usable] = (nearest[usable] - inside[usable]) / larger[usable]
    return scores


def _product_sums(clustered: DataFrame, k: int) -> DataFrame:
    """One row per product: its weight in every cluster, for each of the sums that the scores need."""
    pairs = clustered.select(*METRICS, F.size("products").cast("double").alias("n"), F.explode("products").alias("product_id"))
    weights = {"count": ("manhattan", F.lit(1.0)), "angle": ("cosine", 1 / F.sqrt("n")),
               "overlap": ("jaccard", F.lit(1.0)), "size": ("jaccard", F.col("n"))}
    return pairs.groupBy("product_id").agg(*[
        F.sum(F.when(F.col(metric) == c, weight).otherwise(0.0)).alias(f"{name}_{c}")
        for name, (metric, weight) in weights.items() for c in range(k)])


def _approximate_scores(clustered: DataFrame, k: int, members: dict, sizes: np.ndarray, spread: tuple,
                        whitening: Whitening) -> DataFrame:
    """(user_id, one score per metric): exact for the linear metrics, near the truth for the others."""
    sums = broadcast_if_bounded(_product_sums(clustered, k), MAX_BROADCAST_ROWS)
    names = [c for c in sums.columns if c != "product_id"]
    near = (
        clustered.select("user_id", F.explode("products").alias("product_id")).join(sums, "product_id")
        .groupBy("user_id").agg(*[F.sum(c).alias(c) for c in names])
    )
    table = clustered.join(near, "user_id", "left").select(
        "user_id", "products", *METRICS, F.array(*[F.coalesce(c, F.lit(0.0)) for c in names]).alias("sums"))
    centers, squares = spread

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            here = Sets.of_column(batch.column("products"))
            own = {m: np.asarray(batch.column(m)) for m in METRICS}
            is_own = {m: np.eye(k)[own[m]] for m in METRICS}
            count, angle, overlap, size = (
                np.asarray(batch.column("sums").flatten()).reshape(-1, 4, k).transpose(1, 0, 2))
            a = here.sizes[:, None].astype(float)
            totals = {"manhattan": members["manhattan"] * a + sizes - 2 * count}
            totals["cosine"] = members["cosine"] - angle / np.sqrt(np.maximum(a, 1)) - is_own["cosine"] * (a == 0)
            others = np.maximum(members["manhattan"] - is_own["manhattan"], 0)
            totals["euclidean"] = np.sqrt(np.maximum(totals["manhattan"], 0) * others)
            overlap, size = overlap - is_own["jaccard"] * a, size - is_own["jaccard"] * a * a
            alike = np.divide(overlap ** 2, a * overlap + size, out=np.zeros_like(overlap), where=overlap > 0)
            totals["jaccard"] = members["jaccard"] - is_own["jaccard"] - alike
            x = whitening.points(here)
            squared = members["mahalanobis"] * (x * x).sum(axis=1)[:, None] + squares - 2 * x @ centers.T
            others = np.maximum(members["mahalanobis"] - is_own["mahalanobis"], 0)
            totals["mahalanobis"] = np.sqrt(np.maximum(squared, 0) * others)
            scores = [pa.array(silhouette_values(totals[m], own[m], members[m])) for m in METRICS]
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), *scores], ["user_id", *METRICS])

    return table.mapInArrow(score, "user_id long, " + ", ".join(f"{m} double" for m in METRICS))


def _summed(clustered: DataFrame, width: int, add: Callable[[np.ndarray, Sets, dict], None]) -> np.ndarray:
    """``width`` numbers that ``add`` sums up in every task, added over the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(start, _CHUNK)
                add(total, Sets.of_column(part.column("products")), {m: np.asarray(part.column(m)) for m in METRICS})
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    result = np.zeros(width)
    rows = clustered.select("products", *METRICS).mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value"))
    for at, value in rows.collect():
        result[at] = value
    return result


def _whitened_sums(clustered: DataFrame, k: int, whitening: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Per Mahalanobis cluster: the sum of the whitened points and of their squared lengths."""
    d = len(whitening.ids)

    def add(total: np.ndarray, here: Sets, own: dict) -> None:
        x = whitening.points(here)
        both = np.hstack([x, (x * x).sum(axis=1, keepdims=True)])
        total += (np.eye(k)[own["mahalanobis"]].T @ both).ravel()

    sums = _summed(clustered, k * (d + 1), add).reshape(k, d + 1)
    return sums[:, :d], sums[:, d]


def _probe_totals(clustered: DataFrame, k: int, probes: Sets, whitening: Whitening) -> np.ndarray:
    """Summed distances [metric, probe, cluster] of every probe to all customers, for the estimated metrics."""
    shape = (len(ESTIMATED), len(probes.sizes), k)
    shared_probes = clustered.sparkSession.sparkContext.broadcast((Postings(probes), whitening.points(probes), probes.sizes))

    def add(total: np.ndarray, here: Sets, own: dict) -> None:
        postings, points, sizes = shared_probes.value
        overlaps = postings.overlaps(here)
        sums = total.reshape(shape)
        for j, metric in enumerate(ESTIMATED):
            far = (point_distances(whitening.points(here), points) if metric == "mahalanobis"
                   else set_distances(metric, here.sizes, sizes, overlaps))
            sums[j] += far.T @ np.eye(k)[own[metric]]

    return _summed(clustered, int(np.prod(shape)), add).reshape(shape)


def regression_estimate(true: np.ndarray, near: np.ndarray, near_mean: float) -> float:
    """The mean of all true values, from those of a sample, given near values for the sample and their mean for all."""
    spread = near - near.mean()
    slope = float(spread @ (true - true.mean()) / (spread @ spread)) if spread.any() else 0.0
    return float(true.mean() + slope * (near_mean - near.mean()))


def purchase_metric_scores(sets: DataFrame, centers: list[list[int]], probes: int = DEFAULT_PROBES,
                           alpha: float | None = DEFAULT_ALPHA) -> DataFrame:
    """One row per metric: metric, silhouette, customers, clusters (non-empty ones), recommended.

    ``sets`` holds one row per customer (user_id, products without repeats); ``centers`` are product sets. The
    silhouette is null with fewer than two non-empty clusters. An empty table gives no customers and no clusters.
    """
    spark = sets.sparkSession
    whitening, k = purchase_whitener(sets, alpha), len(centers)
    clustered = materialize(clusters_by_metric(sets, centers, whitening), f"{run_folder(spark, 'set_scores')}/clusters")
    joint = joint_clusters(clustered)
    customers = sum(r["customers"] for r in joint)
    members = {m: np.bincount([r[m] for r in joint], [r["customers"] for r in joint], k) for m in METRICS}
    silhouettes = dict.fromkeys(METRICS)
    if customers:
        sizes = np.bincount([r["manhattan"] for r in joint], [r["products"] for r in joint], k)
        near = materialize(
            _approximate_scores(clustered, k, members, sizes, _whitened_sums(clustered, k, whitening), whitening),
            f"{run_folder(spark, 'set_scores')}/scores")
        silhouettes = near.agg(*[F.avg(m).alias(m) for m in METRICS]).first().asDict()
        chosen = probe_customers(clustered, probes, PROBE_SEED).select("user_id")
        rows = clustered.join(F.broadcast(chosen), "user_id").join(
            near.select("user_id", *[F.col(m).alias(f"near_{m}") for m in ESTIMATED]), "user_id").collect()
        totals = _probe_totals(clustered, k, Sets.of([r["products"] for r in rows]), whitening)
        for j, m in enumerate(ESTIMATED):
            # A probe's distance to itself is 0 under these metrics, so its sums need no correction.
            true = silhouette_values(totals[j], np.array([r[m] for r in rows]), members[m])
            silhouettes[m] = regression_estimate(true, np.array([r[f"near_{m}"] for r in rows]), silhouettes[m])
    lines = sets.select("user_id", F.explode_outer("products").alias("product_id"))
    pick = advisor.recommend(advisor.purchase_fingerprint(lines, with_correlation=False)).first()["metric"]
    found = {m: int((members[m] > 0).sum()) for m in METRICS}
    return spark.createDataFrame(
        [(m, float(silhouettes[m]) if found[m] > 1 else None, customers, found[m], m == pick) for m in METRICS],
        "metric string, silhouette double, customers long, clusters long, recommended boolean")


# ---------------------------------------------------------------- agreement


def metric_agreement(sets: DataFrame, centers: list[list[int]], alpha: float | None = DEFAULT_ALPHA) -> DataFrame:
    """How alike two metrics group the customers, for every two metrics in alphabetical order.

    Counts pairs of customers that are together under the first, the second and both; ``agreement`` is the share of
    the last among all pairs that are together under either, null if there are none.
    """
    joint = joint_clusters(clusters_by_metric(sets, centers, purchase_whitener(sets, alpha)))

    def together(*metrics: str) -> int:
        groups: dict[tuple, int] = {}
        for r in joint:
            key = tuple(r[m] for m in metrics)
            groups[key] = groups.get(key, 0) + r["customers"]
        return sum(n * (n - 1) // 2 for n in groups.values())

    rows = []
    for a, b in combinations(sorted(METRICS), 2):
        in_a, in_b, both = together(a), together(b), together(a, b)
        either = in_a + in_b - both
        rows.append((a, b, in_a, in_b, both, both / either if either else None))
    return sets.sparkSession.createDataFrame(
        rows, "metric_a string, metric_b string, together_a long, together_b long, together_both long, agreement double")
