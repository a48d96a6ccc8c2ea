"""Next orders: products bought again and products new to a customer."""

from __future__ import annotations

import numpy as np
import pytest
from cartlens.plans import jobs

ORDERS = "user_id long, order_id long, order_number int, product_id long"


def _made_up_orders(seed: int = 5, customers: int = 60) -> list[tuple[int, int, int, int]]:
    # Made-up orders of customers who each like one of three groups of products.
    rng = np.random.default_rng(seed)
    rows = []
    for user in range(1, customers + 1):
        liked = np.arange(20) + 20 * (user % 3)
        for number in range(1, 6):
            rows += [(user, user * 10 + number, number, int(p)) for p in rng.choice(liked, 5, replace=False)]
    return rows


def _with_other_last_orders(rows):
    return [r if r[2] < 5 else (*r[:3], 900 + r[3]) for r in rows]


@pytest.mark.parametrize("job, report", [(jobs.recommend_products, "hits"), (jobs.predict_reorders, "losses")])
def test_models_beat_their_plain_rivals(spark, sf001, job, report):
    result = job(spark, sf001)
    folder = result.inputFiles()[0].rsplit("/", 2)[0]
    row = spark.read.parquet(f"{folder}/{report}").first()
    if report == "hits":
        assert row["hits"] >= row["popular_hits"] > 0
        assert result.groupBy("user_id").count().filter("count <> 10").count() == 0
    else:
        assert row["loss"] < row["plain_loss"]
    assert spark.read.parquet(f"{folder}/coming_orders").count() >= result.count()
