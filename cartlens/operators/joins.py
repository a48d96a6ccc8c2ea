"""Joins, the prior-order filter and the customer semi join.

Nothing here deduplicates: a header or catalog row listed twice multiplies the
lines it matches, exactly as a plain equi-join does. Null keys match nothing.

Plan shape: order lines and headers are both large, so their join is left to
the planner (sort-merge on ``order_id``, re-planned by AQE). The catalog and its
two lookups have a bounded size, so they are joined together first and reach
the line join as one broadcast, which also makes the popular-product skew on
``product_id`` irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import broadcast_if_bounded

HEADER_COLUMNS = [
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
PRODUCT_ATTRIBUTES = ["product_name", "aisle_id", "department_id"]

# Largest catalog, aisle or department table that is broadcast; above it the
# planner picks a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

# Most order lines in a task, on average, where lines meet their headers: few enough to sort in memory.
LINES_PER_TASK = 3_000_000

PRIOR = "prior"


def partition_by_order(lines: DataFrame, orders: DataFrame,
                       lines_per_task: int = LINES_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Lines and headers partitioned alike by ``order_id``, in at least one task per ``lines_per_task`` lines.

    Spark merges shuffle partitions up to a size in compressed bytes. Narrow order lines compress so well that
    millions of them would meet in one task, and their sorts would spill. Tables that give every core less than
    ``lines_per_task`` lines stay as they are. Counts the lines, which reads no column.
    """
    tasks = -(-lines.count() // lines_per_task)
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines, orders
    return lines.repartition(tasks, "order_id"), orders.repartition(tasks, "order_id")


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join of order lines to their headers on ``order_id``; no filter."""
    headers = orders.select("order_id", *HEADER_COLUMNS)
    return lines.select("order_id", "product_id", "reordered").join(headers, "order_id", "left")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of lines to product attributes on ``product_id``."""
    catalog = broadcast_if_bounded(products.select("product_id", *PRODUCT_ATTRIBUTES), MAX_BROADCAST_ROWS)
    return lines.join(catalog, "product_id", "left").select(*lines.columns, *PRODUCT_ATTRIBUTES)


def join_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Left join of products to department names on ``department_id``."""
    lookup = broadcast_if_bounded(departments.select("department_id", "department"), MAX_BROADCAST_ROWS)
    return products.join(lookup, "department_id", "left").select(*products.columns, "department")


def join_aisles(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Left join of products to aisle names on ``aisle_id``."""
    lookup = broadcast_if_bounded(aisles.select("aisle_id", "aisle"), MAX_BROADCAST_ROWS)
    return products.join(lookup, "aisle_id", "left").select(*products.columns, "aisle")


def filter_prior(lines_with_headers: DataFrame, label: str = PRIOR) -> DataFrame:
    """Keep rows whose ``eval_set`` equals ``label`` exactly, then drop ``eval_set``.

    Case and white space matter; a null label, and so a line without a header,
    is dropped.
    """
    return lines_with_headers.filter(F.col("eval_set") == F.lit(label)).drop("eval_set")


def semi_join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line of a customer in ``customers``, unchanged and with its multiplicity.

    Repeated ids in ``customers`` do not repeat lines (a left semi join).
    """
    return lines.join(customers.select("user_id"), "user_id", "left_semi").select(*lines.columns)


def enriched_catalog(products: DataFrame, departments: DataFrame, aisles: DataFrame) -> DataFrame:
    """Products with their department and aisle names: the bounded side of the line join."""
    catalog = products.select("product_id", *PRODUCT_ATTRIBUTES)
    return join_aisles(join_departments(catalog, departments), aisles)


# Reference SQL (DuckDB dialect) over the inputs registered under their table
# names; tests compare the joins with it.
JOIN_ORDERS_SQL = """
SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.eval_set, o.order_number, o.order_dow,
       o.order_hour_of_day, o.days_since_prior_order
FROM order_products l LEFT JOIN shop_orders o ON o.order_id = l.order_id
"""

JOIN_PRODUCTS_SQL = """
SELECT l.order_id, l.product_id, l.reordered, p.product_name, p.aisle_id, p.department_id
FROM order_products l LEFT JOIN products p ON p.product_id = l.product_id
"""

JOIN_DEPARTMENTS_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, d.department
FROM products p LEFT JOIN departments d ON d.department_id = p.department_id
"""

JOIN_AISLES_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle
FROM products p LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
"""

FILTER_PRIOR_SQL = """
SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number, o.order_dow,
       o.order_hour_of_day, o.days_since_prior_order
FROM order_products l JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.eval_set = 'prior'
"""
