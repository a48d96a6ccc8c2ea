"""Constant columns leave the correlation and scale statistics."""

from __future__ import annotations

import re

from cartlens.operators import advisor


def test_constant_columns_give_no_correlation(spark):
    vecs = spark.createDataFrame(
        [(i, [float(i), 1.0, float(i % 2)] + [0.0] * 7) for i in range(1, 9)], "user_id long, features array<double>"
    )
    rows = advisor.behavior_correlation(vecs).collect()
    names = {(r["feature_a"], r["feature_b"]) for r in rows}
    assert ("total_orders", "reorder_rate") in names
    assert all("avg_basket_size" not in pair for pair in names)
    fp = advisor.behavior_fingerprint(vecs).first()
    assert fp["max_abs_correlation"] < 1.0
    assert fp["binary_ratio"] == 0.9  # every position but the first is 0/1 or constant 1


def test_purchases_known_to_be_distinct_are_not_shuffled_to_find_repeats(spark):
    vectors = spark.createDataFrame([(u, [float(u % (i + 2)) for i in range(10)]) for u in range(20)],
                                    "user_id long, features array<double>")
    purchases = spark.createDataFrame([(u, p) for u in range(20) for p in range(1, 8) if (u * p) % 5 < 3] + [(20, None)],
                                      "user_id long, product_id long")
    usual = advisor.feature_correlation(vectors, purchases)
    distinct = advisor.feature_correlation(vectors, purchases, repeats=False)
    assert sorted(distinct.collect()) == sorted(usual.collect())
    by_pair = re.compile(r"hashpartitioning\(user_id#\d+L?, product_id#\d+L?")
    assert by_pair.search(usual._jdf.queryExecution().executedPlan().toString())
    assert not by_pair.search(distinct._jdf.queryExecution().executedPlan().toString())
