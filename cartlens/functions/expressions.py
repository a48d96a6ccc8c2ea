"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_rank_key(user_col: str | Column = "user_id", seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<user_id>'``.

    Ranking customers by this key (ties by user_id) gives a reproducible sample
    that does not depend on partitioning or row order.
    """
    user = F.col(user_col) if isinstance(user_col, str) else user_col
    return F.md5(F.concat(F.lit(f"{seed}:"), user.cast("string")))


def contains_ci(column: str | Column, needle: str) -> Column:
    """True when the lower-cased text contains ``needle``; a null text is false."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.lower(text).contains(needle.lower()), F.lit(False))


def null_safe_key(*columns: str) -> Column:
    """A struct of the columns, for grouping or counting where null equals null."""
    return F.struct(*[F.col(c) for c in columns])


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than that plus one."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that its row count is bounded.

    Above the bound the hint is left off and the planner (with AQE) chooses a
    shuffle join instead.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def element(array_col: str | Column, i: int) -> Column:
    """The ``i``-th (0-based) element of an array column."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return arr.getItem(i)


def sum_columns(columns: list[Column]) -> Column:
    """Sum of a list of numeric column expressions, as one flat expression."""
    total = columns[0]
    for c in columns[1:]:
        total = total + c
    return total
