"""Sampling laws, and plan shapes that matter at scale."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.operators import features, profiling, quality
from cartlens.operators.joins import join_orders, partition_by_order
from cartlens.operators.sampling import sample_customer_ids, sample_customers
from cartlens.plans.purchase import purchase_lines_from


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=1, max_value=200), parts=st.integers(min_value=1, max_value=7))
def test_sample_is_exact_whole_and_split_independent(spark, sf0001, n, parts):
    lines = purchase_lines_from(spark, sf0001)
    customers = lines.select("user_id").distinct().count()
    ids = {r["user_id"] for r in sample_customer_ids(lines, n).collect()}
    shuffled = {r["user_id"] for r in sample_customer_ids(lines.repartition(parts), n).collect()}
    assert len(ids) == min(n, customers) and ids == shuffled
    sample = sample_customers(lines, n)
    per_user = dict(sample.groupBy("user_id").count().collect())
    full = dict(lines.filter(F.col("user_id").isin(list(ids))).groupBy("user_id").count().collect())
    assert per_user == full


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_plans_stay_in_the_jvm(spark, sf0001):
    lines = purchase_lines_from(spark, sf0001)
    vectors = features.behavior_vectors(features.customer_features(lines))
    for df in [lines, quality.health_report(lines), profiling.product_reach(lines), vectors,
               features.purchase_sets(lines)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = purchase_lines_from(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(eval_set,prior)" in plan
    assert "add_to_cart_order" not in plan
    assert "BroadcastHashJoin" in plan


def test_lines_meet_their_headers_in_tasks_of_bounded_size(spark):
    lines = spark.range(40_000).selectExpr("id div 4 AS order_id", "id % 50 AS product_id", "cast(id % 2 AS tinyint) AS reordered")
    headers = spark.range(10_000).selectExpr(
        "id AS order_id", "id % 100 AS user_id", "'prior' AS eval_set", "1 AS order_number", "2 AS order_dow",
        "3 AS order_hour_of_day", "4.0D AS days_since_prior_order")
    assert partition_by_order(lines, headers) == (lines, headers)
    spread = join_orders(*partition_by_order(lines, headers, lines_per_task=1_000))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 2_000
    assert spread.exceptAll(join_orders(lines, headers)).isEmpty() and sum(sizes) == 40_000
