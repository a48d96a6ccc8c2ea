"""Customer features: the dense behavior space and the sparse purchase space.

Behavior features are aggregated in two levels in a single pass over the
lines: first one row per order with its sums and its distinct products, then
one row per customer. Right after the header join the lines are partitioned by
``order_id``, which already satisfies the first level, so the only shuffle
carries one narrow row per order.

The purchase space is never pivoted: it stays a long (user_id, product_id)
table or a sorted array of product ids per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens import schema
from cartlens.functions import contains_ci, sum_columns
from cartlens.plans.purchase import over_purchase_lines

FEATURES = schema.BEHAVIOR_FEATURES


def customer_features(
    lines: DataFrame,
    include: list[str] | None = None,
    flags: dict[str, str] | None = None,
    organic_marker: str = schema.ORGANIC_MARKER,
    gap_column: str = "days_since_prior_order",
    name_column: str = "product_name",
    with_products: bool = False,
) -> DataFrame:
    """One row per customer with the behavior features in ``include`` (default: all ten).

    total_orders counts distinct orders with lines; avg_basket_size is lines
    per order; reorder_rate the mean of set ``reordered`` values;
    avg_days_between_orders the mean gap over the customer's orders;
    organic_ratio the share of lines whose name contains ``organic_marker``
    (case-insensitive, a null name is no); each flag is 1 if any line's
    department contains its substring; unique_products_count counts distinct
    products. The flag map and the two text columns are parameters.
    ``with_products`` adds those products, ascending, as ``products``: the
    customer's purchase set without another pass over the lines.
    """
    flags = dict(schema.DEPARTMENT_FLAGS if flags is None else flags)
    include = list(FEATURES if include is None else include)
    # Texts become bits of one number before anything is grouped, so that sorts and shuffles stay narrow:
    # one bit per flag, and one for an organic name.
    tests = [contains_ci("department", needle) for needle in flags.values()] + [contains_ci(name_column, organic_marker)]
    bits = {name: F.lit(1 << i) for i, name in enumerate([*flags, "organic"])}
    items = lines.filter(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", "product_id", "reordered", F.col(gap_column).alias("gap"),
        sum_columns([F.when(test, bit).otherwise(0) for test, bit in zip(tests, bits.values())]).alias("marks"),
    )
    # Level 1, one row per order. After the header join the lines are
    # hash-partitioned by order_id, which already clusters these keys.
    per_order = items.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("reordered").cast("long")).alias("reordered_sum"),
        F.count("reordered").alias("reordered_n"),
        F.count_if(F.col("marks").bitwiseAND(bits["organic"]) != 0).alias("organic_lines"),
        F.max("gap").alias("gap"),
        F.array_distinct(F.collect_list("product_id")).alias("products"),
        F.bit_or("marks").alias("marks"),
    )
    # Level 2, one row per customer: the only shuffle carries orders, not lines.
    joined = per_order.repartition("user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("lines").alias("lines"),
        F.sum("reordered_sum").alias("reordered_sum"),
        F.sum("reordered_n").alias("reordered_n"),
        F.sum("organic_lines").alias("organic_lines"),
        F.avg("gap").alias("avg_days_between_orders"),
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        F.bit_or("marks").alias("marks"),
    )
    columns = {
        "total_orders": F.col("total_orders").cast("bigint"),
        "avg_basket_size": F.col("lines") / F.col("total_orders"),
        "reorder_rate": F.try_divide(F.col("reordered_sum").cast("double"), F.col("reordered_n").cast("double")),
        "avg_days_between_orders": F.col("avg_days_between_orders"),
        "organic_ratio": F.col("organic_lines") / F.col("lines"),
        "unique_products_count": F.size("products").cast("bigint"),
    }
    for flag in flags:
        columns[flag] = (F.col("marks").bitwiseAND(bits[flag]) != 0).cast("int")
    unknown = [c for c in include if c not in columns]
    if unknown:
        raise ValueError(f"unknown behavior feature(s) {unknown}")
    products = [F.sort_array("products").alias("products")] if with_products else []
    return joined.select("user_id", *[columns[c].alias(c) for c in include], *products)


def category_spread(lines: DataFrame) -> DataFrame:
    """Distinct department and aisle texts per customer (0 when all are null)."""
    return (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("department").alias("distinct_departments"),
            F.count_distinct("aisle").alias("distinct_aisles"),
        )
    )


def purchase_sets(lines: DataFrame) -> DataFrame:
    """Per customer, the ascending set of distinct products bought, and its size.

    A set holds at most one entry per catalog product, so its size is bounded
    by the catalog.
    """
    return (
        lines.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .withColumn("n_products", F.size("products").cast("bigint"))
    )


def department_share(lines: DataFrame) -> DataFrame:
    """Per customer and department text: lines, and their share of the customer's lines.

    Lines without a department count in the customer's total but get no row.
    Aggregated per (customer, department) and joined to per-customer totals;
    both sides are keyed by user_id, so the join reuses their partitioning.
    """
    base = lines.filter(F.col("user_id").isNotNull())
    per_dept = base.filter(F.col("department").isNotNull()).groupBy("user_id", "department").agg(
        F.count(F.lit(1)).alias("lines")
    )
    totals = base.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return per_dept.join(totals, "user_id").select(
        "user_id", "department", "lines", (F.col("lines") / F.col("total")).alias("share")
    )


def _order_spread(lines: DataFrame, column: str) -> DataFrame:
    """Per customer and value of an order's ``column``: distinct orders and their share of the customer's orders."""
    orders = lines.filter(F.col("user_id").isNotNull()).select("user_id", "order_id", column).distinct()
    per_value = orders.groupBy("user_id", column).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("user_id"))
    return per_value.select("user_id", column, "orders", (F.col("orders") / total).alias("share"))


def order_rhythm(lines: DataFrame) -> DataFrame:
    """Per customer and weekday: distinct orders placed that day and their share of the customer's orders.

    Only orders with purchase lines count; each order once, however many lines.
    """
    return _order_spread(lines, "order_dow")


def order_hours(lines: DataFrame) -> DataFrame:
    """Per customer and hour of the day: distinct orders placed in it and their share of the customer's orders.

    Only orders with purchase lines count; hours without orders have no row.
    """
    return _order_spread(lines, "order_hour_of_day")


def feature_means(features: DataFrame, names: list[str] = FEATURES) -> dict[str, float]:
    """Mean of each feature over its non-null values (0.0 when all are null); one small job."""
    row = features.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in names]).first()
    return {c: (0.0 if row is None or row[c] is None else float(row[c])) for c in names}


def behavior_vectors(features: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """Per customer, the unscaled features as ``array<double>``; nulls become the feature mean."""
    means = feature_means(features, names)
    values = [F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in names]
    return features.select("user_id", F.array(*values).alias("features"))


def position_stats(vectors: DataFrame, dim: int) -> list[tuple[float, float | None]]:
    """(mean, sample deviation) of each vector position; one small job."""
    aggs = []
    for i in range(dim):
        x = F.col("features").getItem(i)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = vectors.agg(*aggs).first()
    out = []
    for i in range(dim):
        m = row[f"m{i}"] if row is not None else None
        s = row[f"s{i}"] if row is not None else None
        out.append((0.0 if m is None else float(m), None if s is None else float(s)))
    return out


def scaled_behavior_vectors(vectors: DataFrame, dim: int = len(FEATURES)) -> DataFrame:
    """Vectors standardized per position to mean 0 and sample deviation 1.

    A position whose deviation is 0 or undefined becomes 0.0.
    """
    stats = position_stats(vectors, dim)
    values = []
    for i, (mean, sd) in enumerate(stats):
        if sd is None or sd == 0.0:
            values.append(F.lit(0.0))
        else:
            values.append((F.col("features").getItem(i) - F.lit(mean)) / F.lit(sd))
    return vectors.select("user_id", F.array(*values).alias("features"))


def behavior_covariance(vectors: DataFrame, names: list[str] = FEATURES, alpha: float = 1e-5) -> DataFrame:
    """Sample covariance of every ordered pair of positions, ``alpha`` added on the diagonal.

    One aggregation computes the upper triangle; the result has ``d * d`` rows
    and is null when there is a single customer.
    """
    d = len(names)
    x = [F.col("features").getItem(i) for i in range(d)]
    aggs = [F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    wide = vectors.agg(*aggs)
    rows = []
    for i in range(d):
        for j in range(d):
            a, b = min(i, j), max(i, j)
            value = F.col(f"c{a}_{b}") + (F.lit(alpha) if i == j else F.lit(0.0))
            rows.append(F.struct(F.lit(names[i]).alias("feature_a"), F.lit(names[j]).alias("feature_b"),
                                 value.alias("covariance")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def covariance_matrix(vectors: DataFrame, dim: int) -> list[list[float]]:
    """The ``dim`` x ``dim`` sample covariance matrix collected to the driver (bounded by ``dim``)."""
    x = [F.col("features").getItem(i) for i in range(dim)]
    row = vectors.agg(*[F.covar_samp(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]).first()
    m = [[0.0] * dim for _ in range(dim)]
    for i in range(dim):
        for j in range(i, dim):
            v = row[f"c{i}_{j}"]
            v = 0.0 if v is None else float(v)
            m[i][j] = m[j][i] = v
    return m


# Reference SQL (DuckDB dialect) over the five inputs registered under their
# table names; tests compare the feature tables with it.
def _flag_sql(needle: str) -> str:
    return f"max(CASE WHEN contains(lower(department), '{needle}') THEN 1 ELSE 0 END)"


CUSTOMER_FEATURES_CTE = """customer_features AS (
  WITH per_order AS (
    SELECT user_id, order_id, count(*) AS lines, sum(reordered) AS rs, count(reordered) AS rn,
           count(*) FILTER (WHERE coalesce(contains(lower(product_name), 'organic'), false)) AS org,
           max(days_since_prior_order) AS gap, """ + ", ".join(
    f"{_flag_sql(needle)} AS {flag}" for flag, needle in schema.DEPARTMENT_FLAGS.items()) + """
    FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY user_id, order_id),
  cust AS (
    SELECT user_id, count(*) AS total_orders, sum(lines) AS lines, sum(rs) AS rs, sum(rn) AS rn,
           sum(org) AS org, avg(gap) AS gap, """ + ", ".join(f"max({f}) AS {f}" for f in schema.DEPARTMENT_FLAGS) + """
    FROM per_order GROUP BY user_id),
  prods AS (SELECT user_id, count(DISTINCT product_id) AS u FROM purchase_lines
            WHERE user_id IS NOT NULL GROUP BY user_id)
  SELECT c.user_id, CAST(total_orders AS BIGINT) AS total_orders,
         CAST(lines AS DOUBLE) / total_orders AS avg_basket_size,
         CASE WHEN rn > 0 THEN CAST(rs AS DOUBLE) / rn END AS reorder_rate,
         gap AS avg_days_between_orders, CAST(org AS DOUBLE) / lines AS organic_ratio, """ + ", ".join(
    f"CAST({f} AS INTEGER) AS {f}" for f in schema.DEPARTMENT_FLAGS) + """,
         CAST(coalesce(u, 0) AS BIGINT) AS unique_products_count
  FROM cust c LEFT JOIN prods p ON p.user_id = c.user_id)"""

BEHAVIOR_VECTORS_CTE = CUSTOMER_FEATURES_CTE + """,
means AS (SELECT """ + ", ".join(f"coalesce(avg(CAST({f} AS DOUBLE)), 0.0) AS m_{f}" for f in FEATURES) + """
          FROM customer_features),
behavior_vectors AS (
  SELECT user_id, [""" + ", ".join(f"coalesce(CAST({f} AS DOUBLE), m_{f})" for f in FEATURES) + """] AS features
  FROM customer_features, means)"""

CUSTOMER_FEATURES_SQL = over_purchase_lines("SELECT * FROM customer_features", CUSTOMER_FEATURES_CTE)

ORDER_RHYTHM_SQL = over_purchase_lines("""
SELECT d.user_id, d.order_dow, d.orders, CAST(d.orders AS DOUBLE) / t.total AS share
FROM (SELECT user_id, order_dow, count(DISTINCT order_id) AS orders FROM purchase_lines
      WHERE user_id IS NOT NULL GROUP BY 1, 2) d
JOIN (SELECT user_id, count(DISTINCT order_id) AS total FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY 1) t
  ON t.user_id = d.user_id
""")

ORDER_HOURS_SQL = over_purchase_lines("""
SELECT user_id, order_hour_of_day, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER (PARTITION BY user_id) AS share
FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY 1, 2
""")

DEPARTMENT_SHARE_SQL = over_purchase_lines("""
SELECT d.user_id, d.department, d.lines, CAST(d.lines AS DOUBLE) / t.total AS share
FROM (SELECT user_id, department, count(*) AS lines FROM purchase_lines
      WHERE user_id IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2) d
JOIN (SELECT user_id, count(*) AS total FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY 1) t
  ON t.user_id = d.user_id
""")

CATEGORY_SPREAD_SQL = over_purchase_lines("""
SELECT user_id, count(DISTINCT department) AS distinct_departments, count(DISTINCT aisle) AS distinct_aisles
FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY user_id
""")

PURCHASE_SETS_SQL = over_purchase_lines("""
SELECT user_id, list_sort(list_distinct(list(product_id) FILTER (WHERE product_id IS NOT NULL))) AS products,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products
FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY user_id
""")

BEHAVIOR_VECTORS_SQL = over_purchase_lines("SELECT user_id, features FROM behavior_vectors", BEHAVIOR_VECTORS_CTE)

SCALED_BEHAVIOR_VECTORS_SQL = over_purchase_lines(
    "SELECT user_id, [" + ", ".join(
        f"CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE (features[{i + 1}] - m{i}) / s{i} END" for i in range(len(FEATURES))
    ) + "] AS features FROM behavior_vectors, stats",
    BEHAVIOR_VECTORS_CTE + ", stats AS (SELECT " + ", ".join(
        f"avg(features[{i + 1}]) AS m{i}, stddev_samp(features[{i + 1}]) AS s{i}" for i in range(len(FEATURES))
    ) + " FROM behavior_vectors)",
)

BEHAVIOR_COVARIANCE_SQL = over_purchase_lines(
    " UNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_samp(features[{i + 1}], features[{j + 1}])"
        f"{' + 1e-5' if i == j else ''} AS covariance FROM behavior_vectors"
        for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES)
    ),
    BEHAVIOR_VECTORS_CTE,
)
