"""Customer listing and reproducible, exact-size customer sampling.

Customers are ranked by the MD5 of ``'<seed>:<user_id>'`` (ties by user_id) and
the first ``n`` are kept. The key depends on nothing but the id, so the sample
is the same however the data is split or ordered.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import hash_rank_key
from cartlens.operators.joins import semi_join_customers

DEFAULT_SAMPLE_SIZE = 50_000
DEFAULT_SEED = 42


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Every non-null user_id that has at least one line, once."""
    return lines.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def _candidates(keyed: DataFrame, n: int) -> DataFrame:
    """The customers that can be among the first ``n``, and few others.

    Customers are counted by the first four hex digits of their key (at most
    65,536 counts); those behind the digits that complete ``n`` drop out, so the
    final merge gets little more than ``n`` rows however many customers there are.
    """
    digits = F.substring("rank_key", 1, 4)
    counts = sorted(keyed.groupBy(digits.alias("digits")).count().collect())
    reached = list(accumulate(row["count"] for row in counts))
    last = bisect_left(reached, n)
    return keyed if last >= len(counts) else keyed.filter(digits <= counts[last]["digits"])


def ranked_customers(customers: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``n`` customers with the smallest hash key, with their 0-based rank.

    ``customers`` must hold distinct user_id values. Fewer rows come back only
    when there are fewer customers.
    """
    keyed = customers.select("user_id", hash_rank_key("user_id", seed).alias("rank_key"))
    top = _candidates(keyed, n).orderBy("rank_key", "user_id").limit(n)
    # The window runs over at most n rows, already on one partition after the
    # top-n merge.
    return top.withColumn("sample_rank", F.row_number().over(Window.orderBy("rank_key", "user_id")) - 1)


def sample_customer_ids(lines: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The user_id of the ``n`` sampled customers (all of them if there are ``n`` or fewer)."""
    keyed = distinct_customers(lines).select("user_id", hash_rank_key("user_id", seed).alias("rank_key"))
    return _candidates(keyed, n).orderBy("rank_key", "user_id").limit(n).select("user_id")


def sample_customers(lines: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every line of the ``n`` sampled customers, unchanged, repeats included."""
    return semi_join_customers(lines, sample_customer_ids(lines, n, seed))
