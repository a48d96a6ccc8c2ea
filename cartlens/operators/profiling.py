"""Table statistics of the inputs and of the purchase lines.

Each report is a small DataFrame computed by one aggregation over the table.
Several statistics share one scan (one ``agg``); counts of distinct
combinations use ``count_distinct(struct(...))`` so that null equals null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schema
from cartlens.plans.purchase import over_purchase_lines, sampled_customers_cte


def _one_row_profile(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs.append(
        F.count_distinct("user_id").alias("distinct_users") if "user_id" in df.columns
        else F.lit(None).cast("bigint").alias("distinct_users")
    )
    aggs.append(
        F.count_distinct("product_id").alias("distinct_products") if "product_id" in df.columns
        else F.lit(None).cast("bigint").alias("distinct_products")
    )
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "distinct_users",
        "distinct_products",
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row and column counts, distinct customers and products.

    ``tables`` maps a table name to its DataFrame as stored; the column count is
    that of the stored DataFrame. A table without ``user_id`` or ``product_id``
    gets a null there.
    """
    parts = [_one_row_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eval_set_counts(orders: DataFrame) -> DataFrame:
    """Headers per exact ``eval_set`` text, most frequent first; null labels left out."""
    return (
        orders.filter(F.col("eval_set").isNotNull())
        .groupBy("eval_set")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc("eval_set"))
    )


def filter_audit(lines_with_headers: DataFrame, label: str = "prior") -> DataFrame:
    """Rows before and after the prior-order filter, and how many it dropped."""
    return lines_with_headers.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("eval_set") == F.lit(label)).alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))


def _by_side(full: DataFrame, sample: DataFrame, aggs: list) -> DataFrame:
    """The same aggregates over ``full`` and ``sample``, as one row per side."""
    tagged = full.withColumn("_side", F.lit("full")).unionByName(sample.withColumn("_side", F.lit("sample")))
    return tagged.groupBy("_side").agg(*aggs)


def _pick(side: str, column: str):
    return F.max(F.when(F.col("_side") == side, F.col(column)))


def sample_retention(full: DataFrame, sample: DataFrame) -> DataFrame:
    """Customers in the sample, rows of each side and the percent of rows kept."""
    sides = _by_side(
        full.select("user_id"),
        sample.select("user_id"),
        [F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("customers")],
    )
    row = sides.agg(
        F.coalesce(_pick("sample", "customers"), F.lit(0)).cast("bigint").alias("customers_sampled"),
        F.coalesce(_pick("full", "rows"), F.lit(0)).cast("bigint").alias("rows_full"),
        F.coalesce(_pick("sample", "rows"), F.lit(0)).cast("bigint").alias("rows_sampled"),
    )
    return row.withColumn(
        "pct_rows_kept", F.try_divide(F.col("rows_sampled") * F.lit(100.0), F.col("rows_full"))
    )


def reorder_rate(lines: DataFrame) -> DataFrame:
    """Mean of ``reordered`` over lines where it is set (a 2 counts as 2)."""
    return lines.agg(F.avg(F.col("reordered").cast("double")).alias("reorder_rate"))


def avg_orders_per_customer(lines: DataFrame) -> DataFrame:
    """Mean over customers of their distinct orders; null without lines."""
    return lines.agg(
        F.try_divide(
            F.count_distinct(F.struct("user_id", "order_id")).cast("double"),
            F.count_distinct("user_id").cast("double"),
        ).alias("avg_orders_per_user")
    )


def department_coverage(lines: DataFrame) -> DataFrame:
    """Distinct non-null department texts, compared exactly."""
    return lines.agg(F.count_distinct("department").alias("dept_coverage"))


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count of every column (NaN counts as null in a double column), one row each."""
    types = {f.name: f.dataType for f in lines.schema.fields}
    aggs = []
    for name in lines.columns:
        missing = F.col(name).isNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(name))
        aggs.append(F.count_if(missing).alias(name))
    wide = lines.agg(*aggs)
    return wide.unpivot([], lines.columns, "column_name", "null_count")


def preview_lines(lines: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` lines by customer, order number, order, product, then the rest."""
    keys = ["user_id", "order_number", "order_id", "product_id"]
    rest = [c for c in lines.columns if c not in keys]
    return lines.orderBy(*[F.col(c).asc_nulls_first() for c in keys + rest]).limit(rows)


def approx_table_profile(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct customers, products, orders.

    ``rsd`` is the relative standard deviation of each estimate; the sketches
    merge map-side, so the cost is one scan with no shuffle of the keys.
    """
    return lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
    )


def product_reach(lines: DataFrame) -> DataFrame:
    """Per product: distinct buyers and orders, lines, and reorder lines.

    Aggregated in three levels (order, customer, product) so that every level
    combines map-side; the popular-product skew is absorbed by partial sums
    before any shuffle on ``product_id``.
    """
    per_order = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_id", "user_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 1).alias("reorder_lines"))
    )
    per_buyer = per_order.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("reorder_lines").alias("reorder_lines")
    )
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("reorder_lines").cast("bigint").alias("reorder_lines"),
    )


def purchase_pairs(lines: DataFrame) -> DataFrame:
    """Long-form purchase matrix: one row per (user_id, product_id) bought, with lines and orders."""
    per_order = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_order.groupBy("user_id", "product_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders")
    )



# Reference SQL (DuckDB dialect) over the five inputs registered under their
# table names; tests compare each report with it.
TABLE_PROFILE_SQL = over_purchase_lines("""
SELECT 'order_products' AS table_name, count(*) AS row_count, 4 AS column_count,
       CAST(NULL AS BIGINT) AS distinct_users, count(DISTINCT product_id) AS distinct_products FROM order_products
UNION ALL SELECT 'shop_orders', count(*), 7, count(DISTINCT user_id), NULL FROM shop_orders
UNION ALL SELECT 'products', count(*), 4, NULL, count(DISTINCT product_id) FROM products
UNION ALL SELECT 'aisles', count(*), 2, NULL, NULL FROM aisles
UNION ALL SELECT 'departments', count(*), 2, NULL, NULL FROM departments
UNION ALL SELECT 'purchase_lines', count(*), 13, count(DISTINCT user_id), count(DISTINCT product_id)
FROM purchase_lines
""")

EVAL_SET_COUNTS_SQL = """
SELECT eval_set, count(*) AS order_count FROM shop_orders WHERE eval_set IS NOT NULL
GROUP BY eval_set ORDER BY order_count DESC, eval_set
"""

FILTER_AUDIT_SQL = """
SELECT count(*) AS rows_before, count(*) FILTER (WHERE o.eval_set = 'prior') AS rows_after,
       count(*) - count(*) FILTER (WHERE o.eval_set = 'prior') AS rows_dropped
FROM order_products l LEFT JOIN shop_orders o ON o.order_id = l.order_id
"""

SAMPLE_RETENTION_SQL = over_purchase_lines("""
SELECT (SELECT count(DISTINCT user_id) FROM sample) AS customers_sampled,
       (SELECT count(*) FROM purchase_lines) AS rows_full,
       (SELECT count(*) FROM sample) AS rows_sampled,
       100.0 * (SELECT count(*) FROM sample) / NULLIF((SELECT count(*) FROM purchase_lines), 0) AS pct_rows_kept
""", sampled_customers_cte() + ", sample AS (SELECT * FROM purchase_lines WHERE user_id IN (SELECT user_id FROM sampled))")

REORDER_RATE_SQL = over_purchase_lines("SELECT avg(CAST(reordered AS DOUBLE)) AS reorder_rate FROM purchase_lines")

AVG_ORDERS_PER_CUSTOMER_SQL = over_purchase_lines("""
SELECT avg(CAST(n AS DOUBLE)) AS avg_orders_per_user
FROM (SELECT user_id, count(DISTINCT order_id) AS n FROM purchase_lines GROUP BY user_id)
""")

DEPARTMENT_COVERAGE_SQL = over_purchase_lines(
    "SELECT count(DISTINCT department) AS dept_coverage FROM purchase_lines"
)

NULL_PROFILE_SQL = over_purchase_lines(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "days_since_prior_order" else "")
    + ") AS null_count FROM purchase_lines"
    for c in schema.PURCHASE_LINE_COLUMNS
))

PREVIEW_LINES_SQL = over_purchase_lines(
    "SELECT * FROM purchase_lines ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in
                ["user_id", "order_number", "order_id", "product_id"]
                + [c for c in schema.PURCHASE_LINE_COLUMNS
                   if c not in ("user_id", "order_number", "order_id", "product_id")])
    + " LIMIT 5"
)

PRODUCT_REACH_SQL = over_purchase_lines("""
SELECT product_id, count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders,
       count(*) AS lines, count(*) FILTER (WHERE reordered = 1) AS reorder_lines
FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY product_id
""")

PURCHASE_PAIRS_SQL = over_purchase_lines("""
SELECT user_id, product_id, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY user_id, product_id
""")
