"""Each bad order line gets the first reason that applies; clean plus bad equals the input."""

from __future__ import annotations

from cartlens.operators.quality import quarantine_bad_lines


def test_reasons_in_order(spark):
    # Made-up order lines: one per reason, a re-sent line and exact copies.
    lines = spark.createDataFrame(
        [
            (None, 10, 1, 0),      # null key
            (100, None, 1, 0),     # null key
            (100, 10, 1, 2),       # bad reordered
            (100, 11, 2, None),    # bad reordered
            (999, 10, 1, 0),       # orphan order
            (100, 99, 3, 0),       # unknown product
            (100, 20, 4, 1),       # kept: smallest cart position
            (100, 20, 6, 1),       # duplicate (re-sent)
            (101, 30, 1, 0),       # kept
            (101, 30, 1, 0),       # duplicate (exact copy)
            (None, 99, 1, 5),      # null key wins over the later reasons
        ],
        "order_id long, product_id long, add_to_cart_order int, reordered tinyint",
    )
    orders = spark.createDataFrame([(100,), (101,), (101,)], "order_id long")
    products = spark.createDataFrame([(10,), (11,), (20,), (30,)], "product_id long")
    clean, bad = quarantine_bad_lines(lines, orders, products)
    reasons = sorted((r["order_id"] or -1, r["product_id"] or -1, r["add_to_cart_order"], r["reason"])
                     for r in bad.collect())
    assert reasons == sorted([
        (-1, 10, 1, "null_key"), (100, -1, 1, "null_key"), (100, 10, 1, "bad_reordered"),
        (100, 11, 2, "bad_reordered"), (999, 10, 1, "orphan_order"), (100, 99, 3, "unknown_product"),
        (100, 20, 6, "duplicate"), (101, 30, 1, "duplicate"), (-1, 99, 1, "null_key"),
    ])
    kept = sorted((r["order_id"], r["product_id"], r["add_to_cart_order"]) for r in clean.collect())
    assert kept == [(100, 20, 4), (101, 30, 1)]
    assert clean.count() + bad.count() == lines.count()
