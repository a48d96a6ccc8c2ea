"""Built-in column expressions shared by the operators."""

from cartlens.functions.expressions import (
    broadcast_if_bounded,
    contains_ci,
    element,
    hash_rank_key,
    null_safe_key,
    row_count_at_most,
    sum_columns,
)

__all__ = [
    "broadcast_if_bounded",
    "contains_ci",
    "element",
    "hash_rank_key",
    "null_safe_key",
    "row_count_at_most",
    "sum_columns",
]
