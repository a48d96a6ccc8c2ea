"""Readers bind by name and type strictly; purchase lines follow the join rules."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.operators import profiling, quality
from cartlens.operators.sampling import sample_customers
from cartlens.plans.purchase import purchase_lines_from
from cartlens.sources import MissingColumnError, load_table
from cartlens.sources.tables import checked_cast
from fixture_tables import write_fixture


@pytest.fixture(scope="module")
def fixture_root():
    return write_fixture(tempfile.mkdtemp(prefix="cartlens-fixture-"))


@pytest.fixture(scope="module")
def lines(spark, fixture_root):
    return purchase_lines_from(spark, fixture_root, fmt="csv").cache()


def test_csv_columns_bind_by_name(spark, fixture_root):
    rows = load_table(spark, fixture_root, "order_products", "csv").orderBy("order_id", "product_id").collect()
    assert rows[0].asDict() == {"order_id": 100, "product_id": 10, "reordered": 0}
    assert [f.dataType.simpleString() for f in load_table(spark, fixture_root, "order_products", "csv").schema] == [
        "bigint", "bigint", "tinyint"]


def test_doubled_quotes_are_one_field(spark, fixture_root):
    names = {r["product_id"]: r["product_name"] for r in load_table(spark, fixture_root, "products", "csv").collect()}
    assert names[40] == '12" Pizza, Thin'


def test_value_that_does_not_fit_fails(spark):
    root = write_fixture(tempfile.mkdtemp(prefix="cartlens-fixture-"), {
        "order_products": "order_id,product_id,reordered\n1,2,300\n"})
    with pytest.raises(Exception, match="does not fit"):
        load_table(spark, root, "order_products", "csv").collect()


def test_missing_column_fails_up_front(spark):
    root = write_fixture(tempfile.mkdtemp(prefix="cartlens-fixture-"), {
        "order_products": "order_id,product_id\n1,2\n"})
    with pytest.raises(MissingColumnError):
        load_table(spark, root, "order_products", "csv")


def test_purchase_lines_drop_orphans_and_keep_unknown_products(lines):
    rows = lines.collect()
    assert len(rows) == 11
    assert {r["user_id"] for r in rows} == {1, 2, 3}
    assert {r["product_id"] for r in rows} == {10, 11, 20, 30, 40, 99}
    unknown = [r for r in rows if r["product_id"] == 99]
    assert unknown and unknown[0]["product_name"] is None and unknown[0]["department"] is None
    assert all(r["order_id"] not in (103, 999) for r in rows)


def test_sample_of_two_and_drift(lines):
    sample = sample_customers(lines, n=2, seed=42)
    assert sorted({r["user_id"] for r in sample.collect()}) == [1, 3]
    assert sample.count() == 8
    everyone = sample_customers(lines, n=3, seed=42)
    assert everyone.count() == 11
    row = quality.representativeness(lines, sample).first()
    assert (row["reorder_rate_full"], row["reorder_rate_sample"]) == (0.3636, 0.375)
    assert (row["avg_orders_per_user_full"], row["avg_orders_per_user_sample"]) == (2.0, 2.0)
    assert (row["dept_coverage_full"], row["dept_coverage_sample"], row["depts_missing"]) == (4, 3, 1)
    assert row["reorder_rate_ok"] and not row["dept_coverage_ok"]


def test_health_report_fails_only_departments(lines):
    report = {r["check_name"]: (r["observed"], r["passed"]) for r in quality.health_report(lines).collect()}
    assert report["min_departments"] == (4, False)
    assert all(passed for name, (_, passed) in report.items() if name not in ("min_departments", "all"))
    assert report["all"] == (1, False)
    relaxed = {r["check_name"]: r["passed"] for r in quality.health_report(lines, min_departments=4).collect()}
    assert relaxed["all"]


def test_health_variations(spark, lines):
    nulled = lines.withColumn("reordered", F.when(F.col("order_id") == 100, None).otherwise(F.col("reordered")))
    assert {r["column_name"]: r["null_count"] for r in quality.check_not_null(nulled).collect()}["reordered"] == 2
    assert quality.check_binary(nulled).first()["passed"]
    two = lines.withColumn("reordered", F.when(F.col("order_id") == 300, F.lit(2).cast("tinyint")).otherwise(F.col("reordered")))
    row = quality.check_binary(two).first()
    assert not row["passed"] and list(row["values_seen"]) == [0, 1, 2]
    copies = lines.unionByName(lines.filter(F.col("order_id") == 300).limit(1)).unionByName(
        lines.filter(F.col("order_id") == 300).limit(1))
    assert quality.check_duplicates(copies).first()["surplus_rows"] == 2
    empty = lines.limit(0)
    checks = {r["check_name"]: r["passed"] for r in quality.health_report(empty).collect()}
    assert not checks["min_departments"] and checks["duplicates"] and checks["binary_reordered"]


def test_duplicated_catalog_row_multiplies_lines(spark):
    root = write_fixture(tempfile.mkdtemp(prefix="cartlens-fixture-"), {
        "products": "product_id,product_name,aisle_id,department_id\n10,Organic Banana,1,1\n10,Organic Banana,1,1\n"
                    "11,Apple,1,1\n20,Organic Milk,2,2\n30,Chips,3,3\n40,Pizza,4,4\n"})
    lines = purchase_lines_from(spark, root, fmt="csv")
    assert lines.count() == 15
    assert quality.check_duplicates(lines).first()["surplus_rows"] == 4


def test_filter_audit_counts_orphans(spark, fixture_root):
    from cartlens.operators.joins import join_orders

    audit = profiling.filter_audit(join_orders(load_table(spark, fixture_root, "order_products", "csv"),
                                               load_table(spark, fixture_root, "shop_orders", "csv"))).first()
    assert (audit["rows_before"], audit["rows_after"], audit["rows_dropped"]) == (13, 11, 2)


@pytest.mark.parametrize(("value", "target"), [(2.7, T.LongType()), (300.0, T.ByteType())])
def test_a_value_that_a_cast_would_change_fails(spark, value, target):
    rows = spark.createDataFrame([(value,), (None,)], "x double")
    with pytest.raises(Exception, match="does not fit"):
        rows.select(checked_cast("x", T.DoubleType(), target)).collect()
    assert rows.selectExpr("floor(x / 1000) * 1.0D as x").select(checked_cast("x", T.DoubleType(), target)).count() == 2
