"""Typed, name-bound readers for the five raw inputs."""
from cartlens.sources.tables import (
    MissingColumnError,
    bind_columns,
    load_inputs,
    load_table,
    read_raw,
    require_columns,
    scan_aisles,
    scan_departments,
    scan_order_products,
    scan_orders,
    scan_products,
    scan_raw_order_lines,
    table_path,
)

__all__ = [
    "MissingColumnError",
    "bind_columns",
    "load_inputs",
    "load_table",
    "read_raw",
    "require_columns",
    "scan_aisles",
    "scan_departments",
    "scan_order_products",
    "scan_orders",
    "scan_products",
    "scan_raw_order_lines",
    "table_path",
]
