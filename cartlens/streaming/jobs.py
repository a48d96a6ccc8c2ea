"""Incremental jobs over order lines that arrive as files.

Order lines are read with ``readStream`` and a declared schema; headers and
the catalog are static tables joined to every micro-batch. Each job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off
without losing or repeating lines:

- ``stream_purchase_lines`` appends joined lines through the Parquet file
  sink, whose commit log makes every batch land exactly once.
- ``stream_health_counts`` reads every line once. Each batch writes its
  (order_id, product_id) pairs with their counts beside the stream's progress,
  and looks for them among those of earlier batches by a join, so no memory
  has to hold all pairs. All numbers thus come from the same files. Each
  batch writes what it adds to the counts; their sum is the answer.
- ``stream_customer_features`` keeps one aggregation buffer per customer in
  the state store (sums, flags, and the sets of orders and products, which
  are bounded per customer) and puts every changed customer's new row in place
  of the old one in a table keyed by customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import schema
from cartlens.functions import broadcast_if_bounded, contains_ci
from cartlens.operators.joins import MAX_BROADCAST_ROWS, enriched_catalog
from cartlens.sources import load_table, scan_raw_order_lines
from cartlens.streaming.keyed_table import read_table, upserts

LINE_SCHEMA = schema.struct_of(schema.RAW_ORDER_LINE_COLUMNS)


def read_line_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files under ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.format("parquet").schema(LINE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scan_raw_order_lines(reader.load(folder))


def join_static(lines: DataFrame, headers: DataFrame, products: DataFrame, departments: DataFrame,
                aisles: DataFrame) -> DataFrame:
    """Stream-static joins: prior headers (inner) and the enriched catalog (left)."""
    prior = headers.filter(F.col("eval_set") == "prior").select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"
    )
    catalog = broadcast_if_bounded(enriched_catalog(products, departments, aisles), MAX_BROADCAST_ROWS)
    joined = lines.select("order_id", "product_id", "reordered").join(prior, "order_id").join(catalog, "product_id", "left")
    return joined.select(*schema.PURCHASE_LINE_COLUMNS)


def _static_inputs(spark: SparkSession, root: str):
    return (load_table(spark, root, "shop_orders"), load_table(spark, root, "products"),
            load_table(spark, root, "departments"), load_table(spark, root, "aisles"))


@dataclass
class StreamRun:
    """Where a streaming job writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str


def stream_purchase_lines(spark: SparkSession, line_folder: str, static_root: str, run: StreamRun,
                          pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available order-line file into the purchase-line table at ``run.output``."""
    lines = read_line_stream(spark, line_folder, pattern, max_files_per_trigger)
    joined = join_static(lines, *_static_inputs(spark, static_root))
    query = (
        joined.writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(joined.schema).parquet(run.output)


_LINE_COUNTS = ["line_count", "null_order_id", "null_product_id", "null_reordered", "bad_reordered"]


def _pair_counts(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id), null equal to null, with its counts of lines."""
    return lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("reordered").isNull()).alias("null_reordered"),
        F.count_if(~F.col("reordered").isin(0, 1)).alias("bad_reordered"))


def stream_health_counts(spark: SparkSession, line_folder: str, run: StreamRun, pattern: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line, null, non-binary and surplus-duplicate counts; one row with ``passed``."""
    lines = read_line_stream(spark, line_folder, pattern, max_files_per_trigger)
    seen = f"{run.checkpoint}/pairs"

    def add(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again writes its own folders anew, so nothing counts twice.
        _pair_counts(batch).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        session = batch.sparkSession
        pairs = session.read.parquet(f"{seen}/batch={batch_id}")
        fresh = pairs
        if batch_id > 0:
            earlier = session.read.parquet(seen).filter(F.col("batch") < batch_id)
            fresh = pairs.join(earlier, pairs["order_id"].eqNullSafe(earlier["order_id"])
                               & pairs["product_id"].eqNullSafe(earlier["product_id"]), "left_anti")
        missing = [F.sum(F.when(F.col(c).isNull(), F.col("line_count")).otherwise(0)).alias(f"null_{c}")
                   for c in ("order_id", "product_id")]
        counts = pairs.agg(F.sum("line_count").alias("line_count"), *missing,
                           *[F.sum(name).alias(name) for name in ("null_reordered", "bad_reordered")])
        counts.crossJoin(fresh.agg(F.count(F.lit(1)).alias("distinct_pairs"))) \
            .write.mode("overwrite").parquet(f"{run.output}/batch={batch_id}")

    query = (
        lines.writeStream
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return health_counts_table(spark, run.output)


def health_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """The one-row health counts: the sum of what the batches under ``output`` added."""
    added = spark.read.option("basePath", output).parquet(f"{output}/batch=*")
    row = added.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*_LINE_COUNTS, "distinct_pairs"]])
    surplus = F.col("line_count") - F.col("distinct_pairs")
    faults = [*[F.col(name) for name in _LINE_COUNTS[1:]], surplus]
    return row.select(*_LINE_COUNTS, surplus.alias("surplus_duplicates"), (F.greatest(*faults) == 0).alias("passed"))


def _feature_state(lines: DataFrame) -> DataFrame:
    """Per-customer aggregation buffers that combine across batches."""
    flags = schema.DEPARTMENT_FLAGS
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("reordered").cast("long")).alias("reordered_sum"),
        F.count("reordered").alias("reordered_n"),
        F.count_if(contains_ci("product_name", schema.ORGANIC_MARKER)).alias("organic_lines"),
        F.collect_set(F.struct("order_id", "days_since_prior_order")).alias("orders"),
        F.collect_set("product_id").alias("products"),
        *[F.max(contains_ci("department", needle).cast("int")).alias(flag) for flag, needle in flags.items()],
    )


def features_from_state(state: DataFrame) -> DataFrame:
    """Customer features from the per-customer buffers (same columns as ``customer_features``)."""
    gaps = F.filter(F.transform("orders", lambda o: o["days_since_prior_order"]), lambda g: g.isNotNull())
    gap_sum = F.aggregate(gaps, F.lit(0.0), lambda acc, g: acc + g)
    total = F.size("orders").cast("bigint")
    cols: dict[str, Column] = {
        "total_orders": total,
        "avg_basket_size": F.col("lines") / total,
        "reorder_rate": F.try_divide(F.col("reordered_sum").cast("double"), F.col("reordered_n").cast("double")),
        "avg_days_between_orders": F.when(F.size(gaps) > 0, gap_sum / F.size(gaps)),
        "organic_ratio": F.col("organic_lines") / F.col("lines"),
        "unique_products_count": F.size("products").cast("bigint"),
    }
    for flag in schema.DEPARTMENT_FLAGS:
        cols[flag] = F.coalesce(F.col(flag), F.lit(0)).cast("int")
    return state.select("user_id", *[cols[c].alias(c) for c in schema.BEHAVIOR_FEATURES])


def stream_customer_features(spark: SparkSession, line_folder: str, static_root: str, run: StreamRun,
                             pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer feature table at ``run.output`` up to date and return it."""
    lines = read_line_stream(spark, line_folder, pattern, max_files_per_trigger)
    joined = join_static(lines, *_static_inputs(spark, static_root)).filter(F.col("user_id").isNotNull())
    changes = features_from_state(_feature_state(joined))
    query = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(upserts(run.output, "user_id"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, run.output, changes.schema)


# Reference SQL (DuckDB dialect) of the final health counts over all order lines.
STREAM_HEALTH_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) AS line_count,
         count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         count(*) FILTER (WHERE reordered IS NULL) AS null_reordered,
         count(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS bad_reordered,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_products))
           AS surplus_duplicates
  FROM order_products)
SELECT *, null_order_id = 0 AND null_product_id = 0 AND null_reordered = 0 AND bad_reordered = 0
          AND surplus_duplicates = 0 AS passed
FROM c
"""
