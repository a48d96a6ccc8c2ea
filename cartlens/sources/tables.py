"""Readers for the five raw inputs.

Columns are always bound by header name: a CSV read with a positional schema
silently mislabels columns when a file carries an extra one, so CSV is read as
text and every column is selected and cast by name. A value that does not fit
its type fails the job whatever the session's ANSI setting; a blank stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens import schema


class MissingColumnError(ValueError):
    """An input lacks a column that the job needs."""


def require_columns(df: DataFrame, columns, table: str) -> None:
    """Fail up front, naming every required column that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}; has {df.columns}")


def checked_cast(column: str, source_type: T.DataType, target: T.DataType) -> Column:
    """Cast ``column`` to ``target``; a non-null value that does not fit raises.

    ``try_cast`` plus an explicit ``raise_error`` keeps the failure independent
    of ``spark.sql.ansi.enabled``. Same-type columns pass through untouched.
    """
    src = F.col(column)
    if source_type == target:
        return src.alias(column)
    cast = src.try_cast(target)
    message = F.concat(
        F.lit(f"value does not fit {target.simpleString()} in column {column}: "),
        src.cast("string"),
    )
    misfit = cast.isNull()
    if isinstance(source_type, T.FractionalType) and isinstance(target, T.IntegralType):
        misfit = misfit | (src != F.floor(src))  # a cast would cut the fraction
    return F.when(src.isNotNull() & misfit, F.raise_error(message)).otherwise(cast).alias(column)


def bind_columns(
    df: DataFrame,
    columns: dict[str, T.DataType],
    table: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Select the required columns by name with checked casts.

    With ``keep_extra`` any further columns follow unchanged, after the typed ones.
    """
    require_columns(df, columns, table)
    types = {f.name: f.dataType for f in df.schema.fields}
    typed = [checked_cast(name, types[name], dtype) for name, dtype in columns.items()]
    extra = [F.col(c) for c in df.columns if c not in columns] if keep_extra else []
    return df.select(*typed, *extra)


def read_raw(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read one input file or folder, or several files, without binding types.

    CSV is read with a header, every field as text, and doubled quotes as the
    escape (``"12"" Pizza"``), so that binding by name happens in ``bind_columns``.
    """
    if fmt == "csv":
        return spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False)
    return spark.read.format(fmt).load(path)


def scan_order_products(df: DataFrame) -> DataFrame:
    """Order lines: order_id, product_id and reordered, typed; nothing filtered."""
    return bind_columns(df, schema.ORDER_LINE_COLUMNS, "order_products")


def scan_raw_order_lines(df: DataFrame) -> DataFrame:
    """Order lines with the cart position kept, for quarantine and streams."""
    return bind_columns(df, schema.RAW_ORDER_LINE_COLUMNS, "order_products")


def scan_orders(df: DataFrame) -> DataFrame:
    """Order headers: seven typed columns, then any further columns unchanged."""
    return bind_columns(df, schema.ORDER_HEADER_COLUMNS, "shop_orders", keep_extra=True)


def scan_products(df: DataFrame) -> DataFrame:
    """Product catalog: typed keys and the exact product name, then any extras."""
    return bind_columns(df, schema.PRODUCT_COLUMNS, "products", keep_extra=True)


def scan_aisles(df: DataFrame) -> DataFrame:
    """Aisle lookup with its text kept exactly."""
    return bind_columns(df, schema.AISLE_COLUMNS, "aisles", keep_extra=True)


def scan_departments(df: DataFrame) -> DataFrame:
    """Department lookup with its text kept exactly."""
    return bind_columns(df, schema.DEPARTMENT_COLUMNS, "departments", keep_extra=True)


SCANNERS = {
    "order_products": scan_order_products,
    "shop_orders": scan_orders,
    "products": scan_products,
    "aisles": scan_aisles,
    "departments": scan_departments,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of input ``name`` under ``root``: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read and bind one of the five inputs from ``root``."""
    return SCANNERS[name](read_raw(spark, table_path(root, name, fmt), fmt))


def load_inputs(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read and bind all five inputs from ``root``; lazily, nothing is scanned yet."""
    return {name: load_table(spark, root, name, fmt) for name in SCANNERS}


# Reference SQL (DuckDB dialect) of the scans over the raw inputs.
SCAN_ORDER_PRODUCTS_SQL = "SELECT order_id, product_id, reordered FROM order_products"
SCAN_ORDERS_SQL = (
    "SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order "
    "FROM shop_orders"
)
SCAN_PRODUCTS_SQL = "SELECT product_id, product_name, aisle_id, department_id FROM products"
SCAN_AISLES_SQL = "SELECT aisle_id, aisle FROM aisles"
SCAN_DEPARTMENTS_SQL = "SELECT department_id, department FROM departments"
