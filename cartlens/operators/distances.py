"""The five distance metrics between given pairs of customers, in both feature spaces.

Behavior space: ten dense doubles per customer. Every metric is written out as
plain column arithmetic over the ten positions (no higher-order array lambdas),
so it stays inside whole-stage code generation.

Purchase space: a sorted set of product ids per customer. With set sizes ``a``
and ``b`` and intersection size ``i`` the 0/1 metrics have closed forms:
euclidean ``sqrt(a + b - 2i)``, manhattan ``a + b - 2i``, cosine
``1 - i / sqrt(a b)`` and jaccard ``1 - i / (a + b - i)``. Mahalanobis uses the
0/1 columns of the most-bought products, whose covariance comes from buyer and
co-buyer counts.

Mahalanobis in either space: with ``S + alpha I = L L'`` (Cholesky, on the
driver, d x d), ``W = L^-1`` whitens a vector and the distance is the
Euclidean distance of the whitened vectors. Only the d x d matrix reaches the
driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schema
from cartlens.operators import advisor
from cartlens.operators.features import covariance_matrix

METRICS = ["euclidean", "manhattan", "cosine", "jaccard", "mahalanobis"]
DEFAULT_ALPHA = 1e-5
# Up to this many dimensions, whitening is written as column arithmetic;
# above it, a vectorized NumPy product per Arrow batch.
INLINE_WHITEN_MAX_DIM = 16


class SingularCovarianceError(ValueError):
    """The covariance matrix is not positive definite and no regularization was asked for."""


# ---------------------------------------------------------------- whitening


def whitening_matrix(cov: list[list[float]] | np.ndarray, alpha: float | None = DEFAULT_ALPHA) -> np.ndarray:
    """``W = L^-1`` where ``cov + alpha I = L L'``; ``alpha=None`` switches regularization off."""
    s = np.asarray(cov, dtype=float)
    if alpha:
        s = s + alpha * np.eye(s.shape[0])
    try:
        lower = np.linalg.cholesky(s)
    except np.linalg.LinAlgError as err:
        raise SingularCovarianceError(
            "covariance matrix is singular or not positive definite; pass alpha > 0 to regularize"
        ) from err
    return np.linalg.solve(lower, np.eye(s.shape[0]))


def whiten(vectors: DataFrame, w: np.ndarray, column: str = "features") -> DataFrame:
    """Replace ``column`` (array<double>) by ``W x``; other columns pass through."""
    d = w.shape[0]
    if d <= INLINE_WHITEN_MAX_DIM:
        x = [F.col(column).getItem(j) for j in range(d)]
        rows = []
        for i in range(d):
            terms = [x[j] * F.lit(float(w[i, j])) for j in range(d) if w[i, j] != 0.0]
            rows.append(_sum(terms) if terms else F.lit(0.0))
        return vectors.withColumn(column, F.array(*rows))
    return _whiten_batches(vectors, w, column)


def _whiten_batches(vectors: DataFrame, w: np.ndarray, column: str) -> DataFrame:
    wt = w.T.copy()
    out_schema = vectors.schema

    def apply(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf
                continue
            x = np.vstack(pdf[column].to_numpy())
            pdf = pdf.copy()
            pdf[column] = list(x @ wt)
            yield pdf

    return vectors.mapInPandas(apply, out_schema)


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


# ---------------------------------------------------------------- behavior space


def _dense_metric(metric: str, d: int) -> Column:
    """Distance between columns ``x`` and ``y`` (array<double> of length d)."""
    x = [F.col("x").getItem(i) for i in range(d)]
    y = [F.col("y").getItem(i) for i in range(d)]
    if metric in ("euclidean", "mahalanobis"):
        return F.sqrt(_sum([(x[i] - y[i]) * (x[i] - y[i]) for i in range(d)]))
    if metric == "manhattan":
        return _sum([F.abs(x[i] - y[i]) for i in range(d)])
    if metric == "cosine":
        dot = _sum([x[i] * y[i] for i in range(d)])
        nx = F.sqrt(_sum([x[i] * x[i] for i in range(d)]))
        ny = F.sqrt(_sum([y[i] * y[i] for i in range(d)]))
        sim = F.try_divide(dot, F.when((nx > 0) & (ny > 0), nx * ny))
        # greatest/least skip nulls, so the zero-vector case is tested first.
        return F.when(sim.isNull(), F.lit(1.0)).otherwise(F.least(F.lit(2.0), F.greatest(F.lit(0.0), F.lit(1.0) - sim)))
    if metric == "jaccard":
        a = _sum([(x[i] != 0.0).cast("int") for i in range(d)])
        b = _sum([(y[i] != 0.0).cast("int") for i in range(d)])
        i_ = _sum([((x[i] != 0.0) & (y[i] != 0.0)).cast("int") for i in range(d)])
        return set_distance("jaccard", a, b, i_)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def attach_vectors(pairs: DataFrame, vectors: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pairs (user_a, user_b) with each vector column of both customers.

    ``columns`` maps a column of ``vectors`` to a name stem: column ``c`` with
    stem ``s`` arrives as ``s_a`` (of user_a) and ``s_b`` (of user_b).
    """
    va = vectors.select(F.col("user_id").alias("user_a"), *[F.col(c).alias(f"{s}_a") for c, s in columns.items()])
    vb = vectors.select(F.col("user_id").alias("user_b"), *[F.col(c).alias(f"{s}_b") for c, s in columns.items()])
    return pairs.select("user_a", "user_b").join(va, "user_a").join(vb, "user_b")


def _euclid(stem: str, d: int) -> Column:
    a = [F.col(f"{stem}_a").getItem(i) for i in range(d)]
    b = [F.col(f"{stem}_b").getItem(i) for i in range(d)]
    return F.sqrt(_sum([(a[i] - b[i]) * (a[i] - b[i]) for i in range(d)])) if d else F.lit(0.0)


def behavior_distances(
    pairs: DataFrame,
    vectors: DataFrame,
    metrics: list[str] = METRICS,
    alpha: float | None = DEFAULT_ALPHA,
    dim: int = len(schema.BEHAVIOR_FEATURES),
) -> DataFrame:
    """(user_a, user_b, one column per metric) for the given pairs in the behavior space.

    The whitened vector is computed by a projection beside the raw one, so the
    pairs meet the vectors in just two joins.
    """
    table = vectors.select("user_id", "features")
    columns = {"features": "x"}
    if "mahalanobis" in metrics:
        w = whitening_matrix(covariance_matrix(vectors, dim), alpha)
        table = whiten(table.withColumn("white", F.col("features")), w, "white")
        columns["white"] = "w"
    joined = attach_vectors(pairs, table, columns).withColumnsRenamed({"x_a": "x", "x_b": "y"})
    cols = [(_euclid("w", dim) if m == "mahalanobis" else _dense_metric(m, dim)).alias(m) for m in metrics]
    return joined.select("user_a", "user_b", *cols)


# ---------------------------------------------------------------- purchase space


def set_distance(metric: str, a: Column, b: Column, i: Column) -> Column:
    """A 0/1 metric from set sizes ``a``, ``b`` and intersection size ``i``."""
    a, b, i = a.cast("double"), b.cast("double"), i.cast("double")
    if metric == "euclidean":
        return F.sqrt(a + b - F.lit(2.0) * i)
    if metric == "manhattan":
        return a + b - F.lit(2.0) * i
    if metric == "cosine":
        return F.coalesce(F.lit(1.0) - F.try_divide(i, F.when((a > 0) & (b > 0), F.sqrt(a * b))), F.lit(1.0))
    if metric == "jaccard":
        union = a + b - i
        return F.when(union > 0, F.lit(1.0) - i / union).otherwise(F.lit(0.0))
    raise ValueError(f"no set formula for metric {metric!r}")


def attach_sets(pairs: DataFrame, sets: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Pairs with set sizes ``a``, ``b`` and intersection size ``i`` (plus ``extra`` columns)."""
    columns = {"products": "p", **(extra or {})}
    joined = attach_vectors(pairs, sets, columns)
    return joined.withColumns({
        "a": F.size("p_a"), "b": F.size("p_b"), "i": F.size(F.array_intersect("p_a", "p_b")),
    })


def purchase_whitening(sets: DataFrame, k: int = advisor.TOP_PRODUCTS,
                       alpha: float | None = DEFAULT_ALPHA) -> tuple[list[int], np.ndarray]:
    """Top-``k`` product ids and the whitening matrix of their 0/1 columns.

    The covariance of two 0/1 columns with ``c_p``, ``c_q`` buyers and ``c_pq``
    co-buyers among ``n`` customers is ``(n c_pq - c_p c_q) / (n (n - 1))``.
    """
    pairs = sets.select("user_id", F.explode("products").alias("product_id"))
    n = float(sets.count())
    top = advisor.top_products(pairs, k).select("product_id", "buyers").collect()
    ids = [int(r["product_id"]) for r in top]
    c = np.array([float(r["buyers"]) for r in top])
    index = {p: j for j, p in enumerate(ids)}
    co = advisor.co_buyer_counts(pairs, advisor.top_products(pairs, k)).collect()
    cab = np.zeros((len(ids), len(ids)))
    for r in co:
        ia, ib = index[int(r["product_a"])], index[int(r["product_b"])]
        cab[ia, ib] = cab[ib, ia] = float(r["co_buyers"])
    np.fill_diagonal(cab, c)
    denom = n * (n - 1.0) if n > 1 else float("nan")
    cov = (n * cab - np.outer(c, c)) / denom
    return ids, whitening_matrix(cov, alpha)


def top_product_indicators(ids: list[int], products: str = "products") -> Column:
    """0/1 doubles: membership of each of ``ids`` in the ``products`` array column."""
    if not ids:
        return F.array().cast(T.ArrayType(T.DoubleType()))
    top = F.array(*[F.lit(p).cast("bigint") for p in ids])
    ind = F.transform(top, lambda p: F.when(F.array_contains(F.col(products), p), F.lit(1.0)).otherwise(F.lit(0.0)))
    return ind.cast(T.ArrayType(T.DoubleType()))


def purchase_distances(
    pairs: DataFrame,
    sets: DataFrame,
    metrics: list[str] = METRICS,
    alpha: float | None = DEFAULT_ALPHA,
    k: int = advisor.TOP_PRODUCTS,
) -> DataFrame:
    """(user_a, user_b, one column per metric) for the given pairs in the purchase space."""
    table = sets.select("user_id", "products")
    extra = {}
    dim = 0
    if "mahalanobis" in metrics:
        ids, w = purchase_whitening(sets, k, alpha)
        dim = len(ids)
        table = table.withColumn("white", top_product_indicators(ids))
        if dim:
            table = whiten(table, w, "white")
        extra = {"white": "w"}
    joined = attach_sets(pairs, table, extra)
    cols = [
        (_euclid("w", dim) if m == "mahalanobis" else set_distance(m, F.col("a"), F.col("b"), F.col("i"))).alias(m)
        for m in metrics
    ]
    return joined.select("user_a", "user_b", *cols)


# ---------------------------------------------------------------- both spaces


def compare_distances(
    pairs: DataFrame,
    vectors: DataFrame,
    sets: DataFrame,
    metrics: list[str] = METRICS,
    alpha: float | None = DEFAULT_ALPHA,
) -> DataFrame:
    """All chosen metrics side by side for each pair, one row per pair and space."""
    b = behavior_distances(pairs, vectors, metrics, alpha).select(F.lit("behavior").alias("space"), "*")
    p = purchase_distances(pairs, sets, metrics, alpha).select(F.lit("purchase").alias("space"), "*")
    return b.unionByName(p)


def metric_distance(
    pairs: DataFrame,
    vectors: DataFrame,
    sets: DataFrame,
    metric: str,
    alpha: float | None = DEFAULT_ALPHA,
) -> DataFrame:
    """(space, user_a, user_b, distance) for one metric in both spaces."""
    both = compare_distances(pairs, vectors, sets, [metric], alpha)
    return both.select("space", "user_a", "user_b", F.col(metric).alias("distance"))
