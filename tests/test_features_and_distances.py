"""Feature goldens, the advisor's rules, and the distances in both spaces."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators import advisor, distances, features
from cartlens.plans import jobs
from cartlens.plans.purchase import purchase_lines_from
from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def lines(spark):
    root = write_fixture(tempfile.mkdtemp(prefix="cartlens-fixture-"))
    return purchase_lines_from(spark, root, fmt="csv").cache()


def test_customer_features_golden(lines):
    rows = {r["user_id"]: r for r in features.customer_features(lines).collect()}
    u1, u2, u3 = rows[1], rows[2], rows[3]
    assert (u1["total_orders"], u1["avg_basket_size"], u1["reorder_rate"]) == (3, 2.0, 0.5)
    assert u1["avg_days_between_orders"] == 7.0
    assert u1["organic_ratio"] == pytest.approx(5 / 6)
    assert (u1["produce_flag"], u1["dairy_flag"], u1["snack_flag"], u1["frozen_flag"]) == (1, 1, 0, 0)
    assert u1["unique_products_count"] == 3
    assert (u2["total_orders"], u2["avg_basket_size"]) == (2, 1.5)
    assert u2["reorder_rate"] == pytest.approx(1 / 3) and u2["avg_days_between_orders"] == 7.0
    assert (u2["produce_flag"], u2["dairy_flag"], u2["snack_flag"], u2["frozen_flag"]) == (1, 0, 1, 0)
    assert u3["avg_days_between_orders"] is None and u3["organic_ratio"] == 0.0
    assert (u3["produce_flag"], u3["frozen_flag"], u3["unique_products_count"]) == (0, 1, 2)


def test_purchase_sparsity_of_fixture(lines):
    fp = advisor.purchase_fingerprint(lines).first()
    assert fp["sparsity"] == pytest.approx(1 - 7 / 18, abs=1e-4)


@pytest.mark.parametrize("sparsity,binary,corr,scale,expected", [
    (0.95, 0.4, 0.9, 50.0, "jaccard"),
    (0.50, 1.0, 0.1, 2.0, "jaccard"),
    (0.99, 0.1, 0.9, 50.0, "cosine"),
    (0.10, 0.4, 0.6, 50.0, "mahalanobis"),
    (0.10, 0.0, 0.2, 10.0, "manhattan"),
    (0.10, 0.0, 0.2, 2.0, "euclidean"),
    (0.10, 0.0, 0.2, None, "euclidean"),
])
def test_advisor_rules(spark, sparsity, binary, corr, scale, expected):
    fp = spark.createDataFrame([("x", sparsity, binary, corr, scale)],
                               "space string, sparsity double, binary_ratio double, max_abs_correlation double, "
                               "scale_ratio double")
    row = advisor.recommend(fp).first()
    assert row["metric"] == expected
    assert f"{sparsity:.4f}" in row["reason"]


def test_purchase_space_distances_golden(spark, lines):
    sets = features.purchase_sets(lines)
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "user_a long, user_b long")
    got = {(r["user_a"], r["user_b"]): r for r in distances.purchase_distances(pairs, sets, ["euclidean", "manhattan",
                                                                                              "cosine", "jaccard"]).collect()}
    assert got[(1, 2)]["euclidean"] == pytest.approx(1.732051, abs=1e-6)
    assert got[(1, 2)]["manhattan"] == 3 and got[(1, 2)]["cosine"] == pytest.approx(0.591752, abs=1e-6)
    assert got[(1, 2)]["jaccard"] == 0.75
    assert got[(1, 3)]["euclidean"] == pytest.approx(2.236068, abs=1e-6) and got[(1, 3)]["manhattan"] == 5
    assert got[(1, 3)]["cosine"] == 1.0 and got[(1, 3)]["jaccard"] == 1.0
    assert got[(2, 3)]["euclidean"] == 2.0 and got[(2, 3)]["manhattan"] == 4


def _points(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "user_id long, features array<double>")


def test_mahalanobis_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    vecs = _points(spark, x)
    pairs = spark.createDataFrame([(i, i + 1) for i in range(59)], "user_a long, user_b long")
    got = {(r["user_a"], r["user_b"]): r["mahalanobis"]
           for r in distances.behavior_distances(pairs, vecs, ["mahalanobis"], dim=3).collect()}
    s_inv = np.linalg.inv(np.cov(x, rowvar=False) + 1e-5 * np.eye(3))
    for (a, b), d in got.items():
        diff = x[a] - x[b]
        assert d == pytest.approx(float(np.sqrt(diff @ s_inv @ diff)), rel=1e-9)


def test_geometry_fixture(spark):
    vecs = _points(spark, [(0, 0), (0, 1), (4, 0), (4, 1)])
    pairs = spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "user_a long, user_b long")
    got = {(r["user_a"], r["user_b"]): r for r in distances.behavior_distances(pairs, vecs, dim=2).collect()}
    assert [round(got[(0, b)]["mahalanobis"], 6) for b in (1, 2, 3)] == [1.732025, 1.732049, 2.44947]
    assert got[(0, 1)]["cosine"] == 1.0  # the origin is a zero vector


def test_singular_covariance_without_regularization():
    with pytest.raises(distances.SingularCovarianceError):
        distances.whitening_matrix([[1.0, 1.0], [1.0, 1.0]], alpha=None)


def test_distances_are_symmetric_and_zero_on_self(spark, lines):
    sets = features.purchase_sets(lines)
    vecs = features.behavior_vectors(features.customer_features(lines))
    fwd = spark.createDataFrame([(1, 2), (2, 3), (1, 1)], "user_a long, user_b long")
    back = fwd.select(F.col("user_b").alias("user_a"), F.col("user_a").alias("user_b"))
    metrics = ["euclidean", "manhattan", "cosine", "jaccard"]
    a = {(r["space"], min(r["user_a"], r["user_b"]), max(r["user_a"], r["user_b"])): tuple(r[m] for m in metrics)
         for r in distances.compare_distances(fwd, vecs, sets, metrics).collect()}
    b = {(r["space"], min(r["user_a"], r["user_b"]), max(r["user_a"], r["user_b"])): tuple(r[m] for m in metrics)
         for r in distances.compare_distances(back, vecs, sets, metrics).collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])
    assert a[("purchase", 1, 1)] == pytest.approx((0.0, 0.0, 0.0, 0.0))


def test_sparse_formulas_equal_dense(spark, lines):
    sets = features.purchase_sets(lines)
    catalog = sorted({p for r in sets.collect() for p in r["products"]})
    dense = sets.select("user_id", distances.top_product_indicators(catalog).alias("features"))
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "user_a long, user_b long")
    metrics = ["euclidean", "manhattan", "cosine", "jaccard"]
    s = {(r["user_a"], r["user_b"]): [r[m] for m in metrics]
         for r in distances.purchase_distances(pairs, sets, metrics).collect()}
    d = {(r["user_a"], r["user_b"]): [r[m] for m in metrics]
         for r in distances.behavior_distances(pairs, dense, metrics, dim=len(catalog)).collect()}
    for key in s:
        assert s[key] == pytest.approx(d[key])


def test_customer_features_shuffle_orders_not_lines(lines):
    plan = features.customer_features(lines.repartition("order_id"))._jdf.queryExecution().sparkPlan()
    physical = lines.sparkSession._jvm.org.apache.spark.sql.execution.QueryExecution.prepareExecutedPlan(lines.sparkSession._jsparkSession, plan)
    assert physical.toString().count("Exchange hashpartitioning(user_id") == 1


def test_vectors_and_sets_read_the_order_lines_once(spark, lines, monkeypatch):
    passes = []
    monkeypatch.setattr(jobs, "_lines", lambda *args: passes.append(args) or lines)
    vectors, sets = jobs.vectors_and_sets(spark, "")
    assert len(passes) == 1
    want = {r["user_id"]: (r["products"], r["n_products"]) for r in features.purchase_sets(lines).collect()}
    assert {r["user_id"]: (r["products"], r["n_products"]) for r in sets.collect()} == want
    assert {r["user_id"] for r in vectors.collect()} == want.keys()
    passes.clear()
    jobs.sparsity(spark, "")
    assert len(passes) == 1
