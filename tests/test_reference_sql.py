"""Every query with reference SQL returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from cartlens.operators import advisor, features, joins, profiling, quality
from cartlens.plans import jobs, purchase
from cartlens.sources import tables
from cartlens.streaming import jobs as streams
from compare import assert_same, duck_for

SAMPLE_SQL = purchase.over_purchase_lines(
    "SELECT * FROM purchase_lines WHERE user_id IN (SELECT user_id FROM sampled)", purchase.sampled_customers_cte()
)

CASES = {
    "scan_order_products": tables.SCAN_ORDER_PRODUCTS_SQL,
    "scan_orders": tables.SCAN_ORDERS_SQL,
    "scan_products": tables.SCAN_PRODUCTS_SQL,
    "scan_aisles": tables.SCAN_AISLES_SQL,
    "scan_departments": tables.SCAN_DEPARTMENTS_SQL,
    "join_orders": joins.JOIN_ORDERS_SQL,
    "join_products": joins.JOIN_PRODUCTS_SQL,
    "join_departments": joins.JOIN_DEPARTMENTS_SQL,
    "join_aisles": joins.JOIN_AISLES_SQL,
    "filter_prior": joins.FILTER_PRIOR_SQL,
    "purchase_lines": purchase.over_purchase_lines("SELECT * FROM purchase_lines"),
    "distinct_customers": purchase.over_purchase_lines(
        "SELECT DISTINCT user_id FROM purchase_lines WHERE user_id IS NOT NULL"),
    "sample_customers": SAMPLE_SQL,
    "sample_and_validate": SAMPLE_SQL,
    "prepare_sample": SAMPLE_SQL,
    "table_profile": profiling.TABLE_PROFILE_SQL,
    "eval_set_counts": profiling.EVAL_SET_COUNTS_SQL,
    "filter_audit": profiling.FILTER_AUDIT_SQL,
    "sample_retention": profiling.SAMPLE_RETENTION_SQL,
    "reorder_rate": profiling.REORDER_RATE_SQL,
    "avg_orders_per_customer": profiling.AVG_ORDERS_PER_CUSTOMER_SQL,
    "department_coverage": profiling.DEPARTMENT_COVERAGE_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "preview_lines": profiling.PREVIEW_LINES_SQL,
    "product_reach": profiling.PRODUCT_REACH_SQL,
    "purchase_pairs": profiling.PURCHASE_PAIRS_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_binary": quality.CHECK_BINARY_SQL,
    "check_min_departments": quality.CHECK_MIN_DEPARTMENTS_SQL,
    "check_duplicates": quality.CHECK_DUPLICATES_SQL,
    "health_report": quality.HEALTH_REPORT_SQL,
    "representativeness": quality.REPRESENTATIVENESS_SQL,
    "quarantine_bad_lines": quality.QUARANTINE_BAD_LINES_SQL,
    "customer_features": features.CUSTOMER_FEATURES_SQL,
    "category_spread": features.CATEGORY_SPREAD_SQL,
    "department_share": features.DEPARTMENT_SHARE_SQL,
    "order_rhythm": features.ORDER_RHYTHM_SQL,
    "order_hours": features.ORDER_HOURS_SQL,
    "purchase_sets": features.PURCHASE_SETS_SQL,
    "behavior_vectors": features.BEHAVIOR_VECTORS_SQL,
    "scaled_behavior_vectors": features.SCALED_BEHAVIOR_VECTORS_SQL,
    "behavior_covariance": features.BEHAVIOR_COVARIANCE_SQL,
    "sparsity": advisor.SPARSITY_SQL,
    "scale_variance": advisor.SCALE_VARIANCE_SQL,
    "binary_ratio": advisor.BINARY_RATIO_SQL,
    "feature_correlation": advisor.FEATURE_CORRELATION_SQL,
    "product_cooccurrence": advisor.PRODUCT_COOCCURRENCE_SQL,
    "stream_purchase_lines": purchase.over_purchase_lines("SELECT * FROM purchase_lines"),
    "stream_health_counts": streams.STREAM_HEALTH_COUNTS_SQL,
    "stream_customer_features": features.CUSTOMER_FEATURES_SQL,
}

# The small copy with nulls, repeated rows and repeated keys exercises the
# null and multiplicity rules of the relational queries.
ODD_CASES = [
    "join_orders", "join_products", "filter_prior", "purchase_lines", "table_profile", "eval_set_counts",
    "null_profile", "check_not_null", "check_binary", "check_duplicates", "health_report", "representativeness",
    "quarantine_bad_lines", "customer_features", "category_spread", "department_share", "order_rhythm", "purchase_sets", "product_reach",
    "purchase_pairs", "behavior_vectors", "sparsity", "feature_correlation",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf0001, name):
    assert_same(getattr(jobs, name)(spark, sf0001), duck_for(sf0001), CASES[name])


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck_for(odd), CASES[name])
