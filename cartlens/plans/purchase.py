"""Purchase lines: the five inputs joined into one denormalized table.

Order lines keep only ``order_id``, ``product_id`` and ``reordered``; they are
left-joined to headers, the prior-order filter is applied, and the catalog with
its department and aisle names is left-joined on ``product_id``. Catalyst turns
the header join plus the filter into an inner join and pushes
``eval_set = 'prior'`` into the header scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens import schema
from cartlens.functions import broadcast_if_bounded
from cartlens.operators.joins import MAX_BROADCAST_ROWS, enriched_catalog, filter_prior, join_orders, partition_by_order
from cartlens.sources import load_csv, load_inputs, scan_aisles, scan_departments, scan_order_products, scan_orders, scan_products


def purchase_lines(
    order_products: DataFrame,
    shop_orders: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    aisles: DataFrame,
) -> DataFrame:
    """Prior-order purchase lines with customer, header, product, department and aisle.

    Inputs may be raw (they are bound by name and typed here). Lines of a
    missing, null or non-prior order go; lines of an unknown product stay with
    null product columns. Nothing is deduplicated.
    """
    lines = scan_order_products(order_products)
    headers = scan_orders(shop_orders)
    catalog = enriched_catalog(scan_products(products), scan_departments(departments), scan_aisles(aisles))
    with_headers = filter_prior(join_orders(lines, headers))
    joined = with_headers.join(broadcast_if_bounded(catalog, MAX_BROADCAST_ROWS), "product_id", "left")
    return joined.select(*schema.PURCHASE_LINE_COLUMNS)


def purchase_lines_from(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Purchase lines from the five inputs stored under ``root`` (``<root>/<name>.<fmt>``)."""
    t = load_inputs(spark, root, fmt)
    lines, headers = partition_by_order(t["order_products"], t["shop_orders"])
    return purchase_lines(lines, headers, t["products"], t["departments"], t["aisles"])


def purchase_lines_from_csv(
    spark: SparkSession, order_products: str, shop_orders: str, products: str, departments: str, aisles: str,
) -> DataFrame:
    """Purchase lines from five CSV files, or folders of files with a header each, at any paths."""
    return purchase_lines(
        load_csv(spark, order_products, "order_products"), load_csv(spark, shop_orders, "shop_orders"),
        load_csv(spark, products, "products"), load_csv(spark, departments, "departments"), load_csv(spark, aisles, "aisles"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


# Reference SQL (DuckDB dialect) over the five inputs registered as views under
# their table names; tests compare ``purchase_lines`` with it.
PURCHASE_LINES_SQL = """
SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number, o.order_dow,
       o.order_hour_of_day, o.days_since_prior_order, p.product_name, p.aisle_id,
       p.department_id, d.department, a.aisle
FROM order_products l
JOIN shop_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN departments d ON d.department_id = p.department_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
"""


def over_purchase_lines(body: str, extra_ctes: str = "") -> str:
    """A full SQL statement: ``purchase_lines`` as a CTE (plus ``extra_ctes``), then ``body``."""
    ctes = f"purchase_lines AS ({PURCHASE_LINES_SQL})"
    if extra_ctes:
        ctes += ", " + extra_ctes
    return f"WITH {ctes} {body}"


def sampled_customers_cte(n: int = 50_000, seed: int = 42) -> str:
    """SQL CTE ``sampled(user_id)``: the ``n`` customers of smallest MD5 key."""
    return (
        "sampled AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM purchase_lines WHERE user_id IS NOT NULL) "
        f"ORDER BY md5('{seed}:' || CAST(user_id AS VARCHAR)), user_id LIMIT {n})"
    )
