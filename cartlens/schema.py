"""Column contracts of the five raw inputs and of the purchase-line table.

Every input is bound by column name, never by position, and cast to the
narrow types below. The purchase-line table is the denormalized join that all
later stages (sampling, quality checks, features, distances, clustering) read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Required columns of each raw input, in output order, with their Spark types.
ORDER_LINE_COLUMNS: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "product_id": T.LongType(),
    "reordered": T.ByteType(),
}

ORDER_HEADER_COLUMNS: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "user_id": T.LongType(),
    "eval_set": T.StringType(),
    "order_number": T.ShortType(),
    "order_dow": T.ByteType(),
    "order_hour_of_day": T.ByteType(),
    "days_since_prior_order": T.DoubleType(),
}

PRODUCT_COLUMNS: dict[str, T.DataType] = {
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "aisle_id": T.ShortType(),
    "department_id": T.ByteType(),
}

AISLE_COLUMNS: dict[str, T.DataType] = {
    "aisle_id": T.ShortType(),
    "aisle": T.StringType(),
}

DEPARTMENT_COLUMNS: dict[str, T.DataType] = {
    "department_id": T.ByteType(),
    "department": T.StringType(),
}

# Raw order lines as they arrive, with the cart position kept (quarantine and
# streaming read this wider shape).
RAW_ORDER_LINE_COLUMNS: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "product_id": T.LongType(),
    "add_to_cart_order": T.IntegerType(),
    "reordered": T.ByteType(),
}

# The five inputs by table name.
INPUTS: dict[str, dict[str, T.DataType]] = {
    "order_products": ORDER_LINE_COLUMNS,
    "shop_orders": ORDER_HEADER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "aisles": AISLE_COLUMNS,
    "departments": DEPARTMENT_COLUMNS,
}

# Denormalized purchase lines, in column order.
PURCHASE_LINE_COLUMNS: list[str] = [
    "order_id",
    "product_id",
    "reordered",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "product_name",
    "aisle_id",
    "department_id",
    "department",
    "aisle",
]

# The ten behavior features, in vector order.
BEHAVIOR_FEATURES: list[str] = [
    "total_orders",
    "avg_basket_size",
    "reorder_rate",
    "avg_days_between_orders",
    "organic_ratio",
    "produce_flag",
    "dairy_flag",
    "snack_flag",
    "frozen_flag",
    "unique_products_count",
]

# Department flag -> lower-case substring of the department name that sets it.
DEPARTMENT_FLAGS: dict[str, str] = {
    "produce_flag": "produce",
    "dairy_flag": "dairy",
    "snack_flag": "snack",
    "frozen_flag": "frozen",
}

# Lower-case substring of a product name that marks an organic item.
ORGANIC_MARKER = "organic"


def struct_of(columns: dict[str, T.DataType]) -> T.StructType:
    """A nullable StructType with the given columns, for declared-schema reads."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns.items()])
