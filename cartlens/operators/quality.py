"""Data-quality checks, the drift report and the quarantine of bad order lines.

Every check runs to the end and reports; none raises on bad data. The health
report computes all checks in one aggregation over the purchase lines: null
counts, non-binary flags, distinct departments and surplus duplicates (rows
minus distinct ``(user_id, order_id, product_id)`` structs, so null equals null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import broadcast_if_bounded
from cartlens.operators.joins import MAX_BROADCAST_ROWS
from cartlens.operators.profiling import _by_side, _pick
from cartlens.plans.purchase import over_purchase_lines, sampled_customers_cte
from cartlens.sources import require_columns

CHECKED_COLUMNS = ["user_id", "order_id", "product_id", "reordered"]
DUPLICATE_KEY = ["user_id", "order_id", "product_id"]
DEFAULT_MIN_DEPARTMENTS = 21
REORDER_DRIFT_TOLERANCE = 0.02


def _bad_reordered() -> F.Column:
    return F.col("reordered").isNotNull() & ~F.col("reordered").isin(0, 1)


def check_not_null(lines: DataFrame, columns: list[str] = CHECKED_COLUMNS) -> DataFrame:
    """One row per checked column: its null count and whether it is zero."""
    require_columns(lines, columns, "purchase lines")
    wide = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_count")
    return long.withColumn("passed", F.col("null_count") == 0)


def check_binary(lines: DataFrame) -> DataFrame:
    """Non-null ``reordered`` values outside {0, 1}, and every distinct value seen.

    The value list has at most 256 entries (a byte column), so the set is bounded.
    """
    require_columns(lines, ["reordered"], "purchase lines")
    return lines.agg(
        F.count_if(_bad_reordered()).alias("bad_count"),
        F.sort_array(F.collect_set("reordered")).alias("values_seen"),
    ).withColumn("passed", F.col("bad_count") == 0)


def check_min_departments(lines: DataFrame, min_departments: int = DEFAULT_MIN_DEPARTMENTS) -> DataFrame:
    """Distinct department texts, and whether there are at least ``min_departments``."""
    require_columns(lines, ["department"], "purchase lines")
    return lines.agg(F.count_distinct("department").alias("departments")).select(
        "departments",
        F.lit(min_departments).cast("int").alias("min_departments"),
        (F.col("departments") >= min_departments).alias("passed"),
    )


def check_duplicates(lines: DataFrame, key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Surplus rows per key (three copies count 2); nothing is removed."""
    require_columns(lines, key, "purchase lines")
    return lines.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("surplus_rows")
    ).withColumn("passed", F.col("surplus_rows") == 0)


def health_report(lines: DataFrame, min_departments: int = DEFAULT_MIN_DEPARTMENTS) -> DataFrame:
    """All four checks in one pass, one row per check, plus an overall ``all`` row.

    Fails up front if a checked column is missing. ``observed`` is the null
    count, the non-binary count, the distinct departments or the surplus rows;
    for ``all`` it is the number of failed checks.
    """
    require_columns(lines, CHECKED_COLUMNS + ["department"], "purchase lines")
    stats = lines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in CHECKED_COLUMNS],
        F.count_if(_bad_reordered()).alias("binary_reordered"),
        F.count_distinct("department").alias("min_departments"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*DUPLICATE_KEY))).alias("duplicates"),
    )
    names = [f"not_null_{c}" for c in CHECKED_COLUMNS] + ["binary_reordered", "min_departments", "duplicates"]
    passed = {n: F.col(n) == 0 for n in names}
    passed["min_departments"] = F.col("min_departments") >= min_departments
    failed = sum((F.when(passed[n], 0).otherwise(1) for n in names), F.lit(0))
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("observed"),
                     passed[n].alias("passed")) for n in names]
    rows.append(F.struct(F.lit("all").alias("check_name"), failed.cast("bigint").alias("observed"),
                         (failed == 0).alias("passed")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def representativeness(full: DataFrame, sample: DataFrame) -> DataFrame:
    """Reorder rate, orders per customer and department coverage of both sides, with verdicts.

    Rates are rounded half away from zero (4 and 2 decimals); the reorder-rate
    verdict uses the unrounded difference.
    """
    cols = ["user_id", "order_id", "reordered", "department"]
    sides = _by_side(
        full.select(*cols),
        sample.select(*cols),
        [
            F.avg(F.col("reordered").cast("double")).alias("rr"),
            F.try_divide(
                F.count_distinct(F.struct("user_id", "order_id")).cast("double"),
                F.count_distinct("user_id").cast("double"),
            ).alias("apu"),
            F.count_distinct("department").alias("dc"),
        ],
    )
    row = sides.agg(
        _pick("full", "rr").alias("rr_full"),
        _pick("sample", "rr").alias("rr_sample"),
        _pick("full", "apu").alias("apu_full"),
        _pick("sample", "apu").alias("apu_sample"),
        F.coalesce(_pick("full", "dc"), F.lit(0)).alias("dc_full"),
        F.coalesce(_pick("sample", "dc"), F.lit(0)).alias("dc_sample"),
    )
    return row.select(
        F.round("rr_full", 4).alias("reorder_rate_full"),
        F.round("rr_sample", 4).alias("reorder_rate_sample"),
        F.round("apu_full", 2).alias("avg_orders_per_user_full"),
        F.round("apu_sample", 2).alias("avg_orders_per_user_sample"),
        F.col("dc_full").cast("bigint").alias("dept_coverage_full"),
        F.col("dc_sample").cast("bigint").alias("dept_coverage_sample"),
        F.coalesce(F.abs(F.col("rr_full") - F.col("rr_sample")) < REORDER_DRIFT_TOLERANCE, F.lit(False))
        .alias("reorder_rate_ok"),
        (F.col("dc_full") == F.col("dc_sample")).alias("dept_coverage_ok"),
        (F.col("dc_full") - F.col("dc_sample")).cast("bigint").alias("depts_missing"),
    )


def failed_checks(health: DataFrame, drift: DataFrame | None = None) -> list[str]:
    """Names of failed checks, read from the (small) report rows."""
    names = [r["check_name"] for r in health.filter(~F.col("passed") & (F.col("check_name") != "all")).collect()]
    if drift is not None:
        row = drift.first()
        if row is not None:
            if not row["reorder_rate_ok"]:
                names.append("reorder_rate_drift")
            if not row["dept_coverage_ok"]:
                names.append("dept_coverage_drift")
    return names


QUARANTINE_REASONS = ["null_key", "bad_reordered", "orphan_order", "unknown_product", "duplicate"]


def quarantine_bad_lines(raw_lines: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw order lines into (clean, quarantined); each bad line gets its first reason.

    Reasons, in order: ``null_key`` (null order or product), ``bad_reordered``
    (null or not 0/1), ``orphan_order`` (no header), ``unknown_product`` (not in
    the catalog), ``duplicate`` (all but one row of an (order_id, product_id)
    group among lines that passed the earlier tests; the row with the smallest
    ``add_to_cart_order`` stays clean). Clean plus quarantined equals the input.
    """
    lines = raw_lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    header_ids = orders.select("order_id").distinct().withColumn("_has_header", F.lit(True))
    catalog_ids = broadcast_if_bounded(
        products.select("product_id").distinct().withColumn("_known", F.lit(True)), MAX_BROADCAST_ROWS
    )
    tagged = lines.join(header_ids, "order_id", "left").join(catalog_ids, "product_id", "left")
    early = (
        F.when(F.col("order_id").isNull() | F.col("product_id").isNull(), F.lit("null_key"))
        .when(F.col("reordered").isNull() | ~F.col("reordered").isin(0, 1), F.lit("bad_reordered"))
        .when(F.col("_has_header").isNull(), F.lit("orphan_order"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    tagged = tagged.withColumn("reason", early)
    out_cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*out_cols, "reason")
    # Only lines that passed the earlier tests are ranked; they have both keys,
    # so each window partition holds the few copies of one (order, product) line.
    w = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("add_to_cart_order").asc_nulls_last(), F.col("reordered").asc()
    )
    ranked = (
        tagged.filter(F.col("reason").isNull())
        .withColumn("reason", F.when(F.row_number().over(w) > 1, F.lit("duplicate")))
        .select(*out_cols, "reason")
    )
    clean = ranked.filter(F.col("reason").isNull()).select(*out_cols)
    quarantined = rejected.unionByName(ranked.filter(F.col("reason").isNotNull()))
    return clean, quarantined


# Reference SQL (DuckDB dialect) over the five inputs registered under their
# table names; tests compare each check with it.
CHECK_NOT_NULL_SQL = over_purchase_lines(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM purchase_lines"
    for c in CHECKED_COLUMNS
))

CHECK_BINARY_SQL = over_purchase_lines("""
SELECT count(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS bad_count,
       list_sort(list_distinct(list(reordered) FILTER (WHERE reordered IS NOT NULL))) AS values_seen,
       count(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) = 0 AS passed
FROM purchase_lines
""")

CHECK_MIN_DEPARTMENTS_SQL = over_purchase_lines("""
SELECT count(DISTINCT department) AS departments, 21 AS min_departments,
       count(DISTINCT department) >= 21 AS passed FROM purchase_lines
""")

CHECK_DUPLICATES_SQL = over_purchase_lines("""
SELECT coalesce(sum(n - 1), 0) AS surplus_rows, coalesce(sum(n - 1), 0) = 0 AS passed
FROM (SELECT count(*) AS n FROM purchase_lines GROUP BY user_id, order_id, product_id)
""")

HEALTH_REPORT_SQL = over_purchase_lines("""
SELECT check_name, observed, passed FROM checks
UNION ALL SELECT 'all', count(*) FILTER (WHERE NOT passed), count(*) FILTER (WHERE NOT passed) = 0 FROM checks
""", """stats AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS nu, count(*) FILTER (WHERE order_id IS NULL) AS no,
         count(*) FILTER (WHERE product_id IS NULL) AS np, count(*) FILTER (WHERE reordered IS NULL) AS nr,
         count(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS bad,
         count(DISTINCT department) AS depts FROM purchase_lines),
dups AS (SELECT coalesce(sum(n - 1), 0) AS surplus
         FROM (SELECT count(*) AS n FROM purchase_lines GROUP BY user_id, order_id, product_id)),
checks AS (
  SELECT 'not_null_user_id' AS check_name, nu AS observed, nu = 0 AS passed FROM stats
  UNION ALL SELECT 'not_null_order_id', no, no = 0 FROM stats
  UNION ALL SELECT 'not_null_product_id', np, np = 0 FROM stats
  UNION ALL SELECT 'not_null_reordered', nr, nr = 0 FROM stats
  UNION ALL SELECT 'binary_reordered', bad, bad = 0 FROM stats
  UNION ALL SELECT 'min_departments', depts, depts >= 21 FROM stats
  UNION ALL SELECT 'duplicates', CAST(surplus AS BIGINT), surplus = 0 FROM dups)""")

REPRESENTATIVENESS_SQL = over_purchase_lines("""
SELECT round(f.rr, 4) AS reorder_rate_full, round(s.rr, 4) AS reorder_rate_sample,
       round(f.apu, 2) AS avg_orders_per_user_full, round(s.apu, 2) AS avg_orders_per_user_sample,
       f.dc AS dept_coverage_full, s.dc AS dept_coverage_sample,
       coalesce(abs(f.rr - s.rr) < 0.02, false) AS reorder_rate_ok, f.dc = s.dc AS dept_coverage_ok,
       f.dc - s.dc AS depts_missing
FROM side f, side s WHERE f.side = 'full' AND s.side = 'sample'
""", sampled_customers_cte() + """,
sample AS (SELECT * FROM purchase_lines WHERE user_id IN (SELECT user_id FROM sampled)),
both_sides AS (SELECT 'full' AS side, * FROM purchase_lines UNION ALL SELECT 'sample', * FROM sample),
side AS (
  SELECT s.side, (SELECT avg(CAST(reordered AS DOUBLE)) FROM both_sides b WHERE b.side = s.side) AS rr,
         (SELECT avg(CAST(n AS DOUBLE)) FROM (SELECT count(DISTINCT order_id) AS n FROM both_sides b
           WHERE b.side = s.side GROUP BY user_id)) AS apu,
         (SELECT count(DISTINCT department) FROM both_sides b WHERE b.side = s.side) AS dc
  FROM (VALUES ('full'), ('sample')) s(side))""")

QUARANTINE_BAD_LINES_SQL = """
WITH tagged AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
         CASE WHEN l.order_id IS NULL OR l.product_id IS NULL THEN 'null_key'
              WHEN l.reordered IS NULL OR l.reordered NOT IN (0, 1) THEN 'bad_reordered'
              WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'orphan_order'
              WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
         END AS reason
  FROM order_products l),
ranked AS (
  SELECT order_id, product_id, add_to_cart_order, reordered,
         CASE WHEN row_number() OVER (PARTITION BY order_id, product_id
                                      ORDER BY add_to_cart_order NULLS LAST, reordered) > 1
              THEN 'duplicate' END AS reason
  FROM tagged WHERE reason IS NULL)
SELECT * FROM tagged WHERE reason IS NOT NULL
UNION ALL SELECT * FROM ranked WHERE reason IS NOT NULL
"""
