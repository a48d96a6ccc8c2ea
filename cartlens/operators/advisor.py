"""Dataset fingerprint and the distance-metric advisor.

Four statistics describe a feature space: sparsity (share of zero cells),
scale ratio (largest over smallest deviation among non-constant columns),
binary ratio (share of 0/1 columns) and the largest absolute correlation. The
advisor maps them to one of five metrics with a fixed rule order.

The behavior space is ten dense columns: all its statistics come from one
aggregation over the vectors. The purchase space is a customer x product 0/1
matrix that is never materialized: its statistics come from the long
(user_id, product_id) pairs, per-product buyer counts and the co-purchase
counts of the most-bought products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens import schema
from cartlens.operators.features import BEHAVIOR_VECTORS_CTE
from cartlens.plans.purchase import over_purchase_lines

FEATURES = schema.BEHAVIOR_FEATURES
TOP_PRODUCTS = 64

# Thresholds of the advisor's rules.
SPARSITY_THRESHOLD = 0.95
BINARY_RATIO_THRESHOLD = 0.4
CORRELATION_THRESHOLD = 0.6
SCALE_RATIO_THRESHOLD = 10.0


# ---------------------------------------------------------------- behavior space


def _behavior_stats(vectors: DataFrame, dim: int) -> DataFrame:
    """One row: n, zero cells, per-position 0/1 test, deviation, and pair covariances."""
    x = [F.col("features").getItem(i) for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(x[i] == 0.0).alias(f"z{i}") for i in range(dim)]
    aggs += [F.coalesce(F.bool_and(x[i].isin(0.0, 1.0)), F.lit(False)).alias(f"b{i}") for i in range(dim)]
    aggs += [F.stddev_samp(x[i]).alias(f"s{i}") for i in range(dim)]
    aggs += [F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i + 1, dim)]
    return vectors.agg(*aggs)


def _nonzero_sd(c: F.Column) -> F.Column:
    return F.when(c > 0.0, c)


def behavior_fingerprint(vectors: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """One row for the behavior space: sparsity, binary ratio, scale ratio, max |corr|."""
    d = len(names)
    stats = _behavior_stats(vectors, d)
    zeros = sum((F.col(f"z{i}") for i in range(1, d)), F.col("z0"))
    binary = sum((F.col(f"b{i}").cast("int") for i in range(1, d)), F.col("b0").cast("int"))
    sds = [_nonzero_sd(F.col(f"s{i}")) for i in range(d)]
    corrs = [F.abs(_corr_expr(i, j)) for i in range(d) for j in range(i + 1, d)]
    return stats.select(
        F.lit("behavior").alias("space"),
        F.try_divide(zeros.cast("double"), (F.col("n") * d).cast("double")).alias("sparsity"),
        (binary.cast("double") / d).alias("binary_ratio"),
        F.coalesce(F.greatest(*corrs), F.lit(0.0)).alias("max_abs_correlation") if corrs
        else F.lit(0.0).alias("max_abs_correlation"),
        F.try_divide(F.greatest(*sds), F.least(*sds)).alias("scale_ratio"),
    )


def _corr_expr(i: int, j: int) -> F.Column:
    """Pearson correlation from the stats row; null when either column is constant."""
    denom = _nonzero_sd(F.col(f"s{i}")) * _nonzero_sd(F.col(f"s{j}"))
    raw = F.try_divide(F.col(f"c{i}_{j}"), denom)
    return _clamp_unit(raw)


def _clamp_unit(raw: F.Column) -> F.Column:
    """Clamp to [-1, 1], keeping null (greatest and least would skip it)."""
    return F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def behavior_correlation(vectors: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every pair of non-constant behavior positions."""
    d = len(names)
    stats = _behavior_stats(vectors, d)
    pairs = [
        F.struct(F.lit(names[i]).alias("feature_a"), F.lit(names[j]).alias("feature_b"), _corr_expr(i, j).alias("corr"))
        for i in range(d) for j in range(i + 1, d)
    ]
    return (
        stats.select(F.explode(F.array(*pairs)).alias("r"))
        .select(F.lit("behavior").alias("space"), "r.*")
        .filter(F.col("corr").isNotNull())
    )


# ---------------------------------------------------------------- purchase space


def buyer_counts(pairs: DataFrame) -> DataFrame:
    """Distinct buyers per product from distinct (user_id, product_id) pairs."""
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))


def distinct_pairs(lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Distinct (user_id, product_id) with a non-null product.

    Without ``repeats`` the caller knows that no pair comes twice, which saves a shuffle of all pairs.
    """
    pairs = lines.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).select("user_id", "product_id")
    return pairs.distinct() if repeats else pairs


def top_products(pairs: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with most distinct buyers (ties by smaller id), with 0-based rank."""
    top = buyer_counts(pairs).orderBy(F.desc("buyers"), F.asc("product_id")).limit(k)
    # At most k rows, already merged into one partition by the top-k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("buyers"), F.asc("product_id"))) - 1)


def _ordered_pairs(arr: F.Column, key: str) -> F.Column:
    """Every pair (a, b) of elements of a bounded array with ``a[key] < b[key]``."""
    return F.flatten(
        F.transform(arr, lambda a: F.transform(F.filter(arr, lambda b: b[key] > a[key]),
                                               lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )


def co_buyer_counts(pairs: DataFrame, top: DataFrame) -> DataFrame:
    """For every pair of top products (a < b), customers who bought both.

    Each customer's top products form an array of at most ``k`` entries; the
    customer contributes the pairs among them, at most ``k * (k - 1) / 2``, and
    the counts combine map-side before the shuffle on the pair.
    """
    top_ids = F.broadcast(top.select("product_id"))
    mine = pairs.join(top_ids, "product_id", "left_semi")
    per_user = mine.groupBy("user_id").agg(F.collect_list(F.struct("product_id")).alias("items"))
    return (
        per_user.select(F.explode(_ordered_pairs(F.col("items"), "product_id")).alias("p"))
        .select(F.col("p.a.product_id").alias("product_a"), F.col("p.b.product_id").alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("co_buyers"))
    )


def product_cooccurrence(lines: DataFrame, k: int = TOP_PRODUCTS, repeats: bool = True) -> DataFrame:
    """Co-buyer counts of every pair of the ``k`` most-bought products, zero pairs included."""
    pairs = distinct_pairs(lines, repeats)
    top = top_products(pairs, k).select("product_id", "buyers")
    counts = co_buyer_counts(pairs, top)
    # The grid of all top pairs comes from the one-row array of at most k products.
    grid = (
        top.agg(F.collect_list(F.struct("product_id", "buyers")).alias("items"))
        .select(F.explode(_ordered_pairs(F.col("items"), "product_id")).alias("p"))
        .select(
            F.col("p.a.product_id").alias("product_a"),
            F.col("p.b.product_id").alias("product_b"),
            F.col("p.a.buyers").alias("buyers_a"),
            F.col("p.b.buyers").alias("buyers_b"),
        )
    )
    return (
        grid.join(counts, ["product_a", "product_b"], "left")
        .select(
            "product_a", "product_b",
            F.col("buyers_a").cast("bigint").alias("buyers_a"),
            F.col("buyers_b").cast("bigint").alias("buyers_b"),
            F.coalesce(F.col("co_buyers"), F.lit(0)).cast("bigint").alias("co_buyers"),
        )
    )


def _purchase_corr(n: F.Column, ca: F.Column, cb: F.Column, cab: F.Column) -> F.Column:
    """Pearson correlation of two 0/1 columns from buyer and co-buyer counts."""
    num = n * cab - ca * cb
    den = F.sqrt(ca * (n - ca) * cb * (n - cb))
    return _clamp_unit(F.try_divide(num, F.when(den > 0, den)))


def purchase_correlation(lines: DataFrame, k: int = TOP_PRODUCTS, repeats: bool = True) -> DataFrame:
    """Correlation of every pair of non-constant 0/1 columns among the ``k`` most-bought products."""
    n = float(customer_count(lines))
    co = product_cooccurrence(lines, k, repeats)
    return co.select(
        F.lit("purchase").alias("space"),
        F.col("product_a").cast("string").alias("feature_a"),
        F.col("product_b").cast("string").alias("feature_b"),
        _purchase_corr(F.lit(n), F.col("buyers_a").cast("double"), F.col("buyers_b").cast("double"),
                       F.col("co_buyers").cast("double")).alias("corr"),
    ).filter(F.col("corr").isNotNull())


def customer_count(lines: DataFrame) -> int:
    """Distinct non-null customers of the lines (one small job)."""
    return lines.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()


def merge_one_row_tables(*tables: DataFrame) -> DataFrame:
    """Join one-row tables with disjoint columns into one row, without a join.

    The rows are stacked with nulls for the missing columns and collapsed by
    a global ``max``, so the plan is a union plus one tiny aggregation.
    """
    columns: list[str] = []
    for t in tables:
        columns += [c for c in t.columns if c not in columns]
    types = {f.name: f.dataType for t in tables for f in t.schema.fields}
    stacked = None
    for t in tables:
        part = t.select(*[F.col(c) if c in t.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def purchase_fingerprint(lines: DataFrame, k: int = TOP_PRODUCTS, with_correlation: bool = True,
                         repeats: bool = True) -> DataFrame:
    """One row for the purchase space: sparsity, binary ratio 1.0, max |corr|, scale ratio.

    A product column with ``c`` buyers among ``n`` customers has sample
    deviation ``sqrt(c (n - c) / (n (n - 1)))``; the scale ratio compares the
    non-zero ones. The correlation uses the ``k`` most-bought products.
    """
    n = float(customer_count(lines))
    buyers = buyer_counts(distinct_pairs(lines, repeats))
    sd = F.sqrt(F.try_divide(F.col("buyers") * (F.lit(n) - F.col("buyers")), F.lit(n * (n - 1.0))))
    cells = F.count(F.lit(1)).cast("double") * F.lit(n)
    summary = buyers.select("buyers", F.when(sd > 0.0, sd).alias("sd")).agg(
        F.when(cells > 0, F.lit(1.0) - F.sum("buyers").cast("double") / cells).alias("sparsity"),
        F.try_divide(F.max("sd"), F.min("sd")).alias("scale_ratio"),
    )
    parts = [summary]
    if with_correlation:
        parts.append(purchase_correlation(lines, k, repeats).agg(F.max(F.abs("corr")).alias("max_abs_correlation")))
    row = merge_one_row_tables(*parts)
    mac = F.coalesce(F.col("max_abs_correlation"), F.lit(0.0)) if with_correlation else F.lit(None).cast("double")
    return row.select(
        F.lit("purchase").alias("space"),
        "sparsity",
        F.lit(1.0).alias("binary_ratio"),
        mac.alias("max_abs_correlation"),
        "scale_ratio",
    )


# ---------------------------------------------------------------- the advisor


def choose_metric(
    sparsity: F.Column,
    binary_ratio: F.Column,
    max_abs_correlation: F.Column,
    scale_ratio: F.Column,
    sparsity_threshold: float = SPARSITY_THRESHOLD,
    binary_threshold: float = BINARY_RATIO_THRESHOLD,
    correlation_threshold: float = CORRELATION_THRESHOLD,
    scale_threshold: float = SCALE_RATIO_THRESHOLD,
) -> F.Column:
    """The first rule that holds: jaccard, cosine, mahalanobis, manhattan, else euclidean."""
    sparse = F.coalesce(sparsity >= sparsity_threshold, F.lit(False))
    binary = F.coalesce(binary_ratio >= binary_threshold, F.lit(False))
    all_binary = F.coalesce(binary_ratio == 1.0, F.lit(False))
    return (
        F.when((binary & sparse) | all_binary, F.lit("jaccard"))
        .when(sparse, F.lit("cosine"))
        .when(F.coalesce(max_abs_correlation >= correlation_threshold, F.lit(False)), F.lit("mahalanobis"))
        .when(F.coalesce(scale_ratio >= scale_threshold, F.lit(False)), F.lit("manhattan"))
        .otherwise(F.lit("euclidean"))
    )


def reason_text(metric: F.Column) -> F.Column:
    """A sentence that quotes the four statistics behind the choice."""
    stats = F.format_string(
        "sparsity %s, binary ratio %s, largest |correlation| %s, scale ratio %s",
        F.format_number(F.col("sparsity"), 4),
        F.format_number(F.col("binary_ratio"), 2),
        F.format_number(F.col("max_abs_correlation"), 4),
        F.coalesce(F.format_number(F.col("scale_ratio"), 1), F.lit("undefined")),
    )
    why = (
        F.when(metric == "jaccard", F.lit("mostly binary and sparse columns favour set overlap"))
        .when(metric == "cosine", F.lit("very sparse vectors favour angle over magnitude"))
        .when(metric == "mahalanobis", F.lit("strongly correlated features call for a covariance-aware distance"))
        .when(metric == "manhattan", F.lit("features on very different scales favour absolute differences"))
        .otherwise(F.lit("dense, uncorrelated, similarly scaled features suit straight-line distance"))
    )
    return F.concat(F.initcap(metric), F.lit(": "), why, F.lit(" ("), stats, F.lit(")."))


def recommend(fingerprint: DataFrame, **thresholds) -> DataFrame:
    """Add ``metric`` and ``reason`` to fingerprint rows (space, sparsity, binary_ratio, ...)."""
    metric = choose_metric(F.col("sparsity"), F.col("binary_ratio"), F.col("max_abs_correlation"),
                           F.col("scale_ratio"), **thresholds)
    return fingerprint.withColumn("metric", metric).withColumn("reason", reason_text(F.col("metric")))


def recommend_metric(vectors: DataFrame, lines: DataFrame, k: int = TOP_PRODUCTS, repeats: bool = True,
                     **thresholds) -> DataFrame:
    """One row per space (behavior, purchase): the four statistics, the metric and a reason."""
    return recommend(fingerprint(vectors, lines, k, repeats=repeats), **thresholds)


def fingerprint(vectors: DataFrame, lines: DataFrame, k: int = TOP_PRODUCTS, with_correlation: bool = True,
                repeats: bool = True) -> DataFrame:
    """The fingerprint rows of both spaces; ``repeats`` as in ``distinct_pairs``."""
    return behavior_fingerprint(vectors).unionByName(purchase_fingerprint(lines, k, with_correlation, repeats))


def sparsity(vectors: DataFrame, lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Share of zero cells per space."""
    return fingerprint(vectors, lines, with_correlation=False, repeats=repeats).select("space", "sparsity")


def scale_variance(vectors: DataFrame, lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Largest over smallest non-zero column deviation per space."""
    return fingerprint(vectors, lines, with_correlation=False, repeats=repeats).select("space", "scale_ratio")


def binary_ratio(vectors: DataFrame, lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Share of 0/1 columns per space (1.0 for purchases, whose columns are all binary)."""
    return fingerprint(vectors, lines, with_correlation=False, repeats=repeats).select("space", "binary_ratio")


def feature_correlation(vectors: DataFrame, lines: DataFrame, k: int = TOP_PRODUCTS, repeats: bool = True) -> DataFrame:
    """Pairwise Pearson correlation in both spaces (top-``k`` products for purchase)."""
    return behavior_correlation(vectors).unionByName(purchase_correlation(lines, k, repeats))


# Reference SQL (DuckDB dialect) over the five inputs registered under their
# table names; tests compare the fingerprint and correlations with it.
_D = len(FEATURES)

_PURCHASE_CTES = """pairs AS (SELECT DISTINCT user_id, product_id FROM purchase_lines
                    WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
n_customers AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS n FROM purchase_lines WHERE user_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS c FROM pairs GROUP BY product_id),
top AS (SELECT product_id, c FROM buyers ORDER BY c DESC, product_id LIMIT 64),
co AS (SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS cab
       FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.product_id < b.product_id
       WHERE a.product_id IN (SELECT product_id FROM top) AND b.product_id IN (SELECT product_id FROM top)
       GROUP BY 1, 2),
pcorr AS (
  SELECT CAST(ta.product_id AS VARCHAR) AS feature_a, CAST(tb.product_id AS VARCHAR) AS feature_b,
         greatest(-1.0, least(1.0, (n * coalesce(cab, 0) - CAST(ta.c AS DOUBLE) * tb.c)
           / sqrt(CAST(ta.c AS DOUBLE) * (n - ta.c) * tb.c * (n - tb.c)))) AS corr
  FROM top ta JOIN top tb ON ta.product_id < tb.product_id
  LEFT JOIN co ON co.pa = ta.product_id AND co.pb = tb.product_id, n_customers
  WHERE ta.c < n AND tb.c < n)"""

_BEHAVIOR_STATS_CTE = "bstats AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE features[{i + 1}] = 0) AS z{i}, "
    f"bool_and(features[{i + 1}] IN (0.0, 1.0)) AS b{i}, "
    f"stddev_samp(features[{i + 1}]) AS s{i}" for i in range(_D)
) + ", " + ", ".join(
    f"covar_samp(features[{i + 1}], features[{j + 1}]) AS c{i}_{j}" for i in range(_D) for j in range(i + 1, _D)
) + " FROM behavior_vectors)"

_BCORR_CTE = "bcorr AS (" + " UNION ALL ".join(
    f"SELECT '{FEATURES[i]}' AS feature_a, '{FEATURES[j]}' AS feature_b, "
    f"greatest(-1.0, least(1.0, c{i}_{j} / (s{i} * s{j}))) AS corr FROM bstats WHERE s{i} > 0 AND s{j} > 0"
    for i in range(_D) for j in range(i + 1, _D)
) + ")"

_ALL_CTES = BEHAVIOR_VECTORS_CTE + ", " + _PURCHASE_CTES + ", " + _BEHAVIOR_STATS_CTE + ", " + _BCORR_CTE


def _nz(i: int) -> str:
    return f"CASE WHEN s{i} > 0 THEN s{i} END"


SPARSITY_SQL = over_purchase_lines(
    "SELECT 'behavior' AS space, CAST(" + " + ".join(f"z{i}" for i in range(_D)) + f" AS DOUBLE) / ({_D} * n) "
    "AS sparsity FROM bstats UNION ALL "
    "SELECT 'purchase', 1.0 - (SELECT count(*) FROM pairs) / ((SELECT count(*) FROM buyers) * n) FROM n_customers",
    _ALL_CTES,
)

SCALE_VARIANCE_SQL = over_purchase_lines(
    "SELECT 'behavior' AS space, greatest(" + ", ".join(_nz(i) for i in range(_D)) + ") / least("
    + ", ".join(_nz(i) for i in range(_D)) + ") AS scale_ratio FROM bstats UNION ALL "
    "SELECT 'purchase', max(sd) / min(sd) FROM (SELECT sqrt(c * (n - c) / (n * (n - 1))) AS sd "
    "FROM buyers, n_customers) WHERE sd > 0",
    _ALL_CTES,
)

BINARY_RATIO_SQL = over_purchase_lines(
    "SELECT 'behavior' AS space, CAST(" + " + ".join(f"CAST(b{i} AS INTEGER)" for i in range(_D))
    + f" AS DOUBLE) / {_D} AS binary_ratio FROM bstats UNION ALL SELECT 'purchase', 1.0",
    _ALL_CTES,
)

FEATURE_CORRELATION_SQL = over_purchase_lines(
    "SELECT 'behavior' AS space, * FROM bcorr UNION ALL SELECT 'purchase', * FROM pcorr", _ALL_CTES
)

PRODUCT_COOCCURRENCE_SQL = over_purchase_lines(
    "SELECT ta.product_id AS product_a, tb.product_id AS product_b, ta.c AS buyers_a, tb.c AS buyers_b, "
    "coalesce(cab, 0) AS co_buyers FROM top ta JOIN top tb ON ta.product_id < tb.product_id "
    "LEFT JOIN co ON co.pa = ta.product_id AND co.pb = tb.product_id",
    _ALL_CTES,
)
