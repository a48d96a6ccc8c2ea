"""Purchase lines from CSV files whose columns differ in order; all rows are made up for the tests."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from cartlens.plans.purchase import purchase_lines_from_csv

FILES = {
    "order_products": {
        "a.csv": "order_id,product_id,add_to_cart_order,reordered\n1,10,1,0\n1,11,2,1\n1,11,2,1\n",
        "b.csv": "reordered,more,product_id,order_id\n1,\"x\ny\",12,1\n,,99,1\n0,,10,2\n",
        "_SUCCESS": "", "empty.csv": "", ".hidden.csv": "nothing\n1\n"},
    "shop_orders": {
        "a.csv": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
                 "1,7,prior,2,6,23,29.125\n2,7,train,3,0,0,\n"},
    "products": {
        "a.csv": "product_id,product_name,aisle_id,department_id\n10,\" 12\"\" Pizza, \\n é \",1,2\n11,NA,,2\n12,\"two\nlines\\\",1,99\n"},
    "departments": {"a.csv": "department,department_id\nnull,2\n"},
    "aisles": {"a.csv": "aisle_id,aisle\n1,\"\"\n"},
}


@pytest.fixture
def paths(tmp_path) -> dict[str, str]:
    for table, files in FILES.items():
        for name, text in files.items():
            (tmp_path / table).mkdir(exist_ok=True)
            (tmp_path / table / name).write_text(text, encoding="utf-8", newline="")
    return {table: os.fspath(tmp_path / table) for table in FILES}


def test_lines_of_files_with_different_headers(spark, paths):
    found = purchase_lines_from_csv(spark, **paths)
    order = (7, 2, 6, 23, 29.125)
    pizza, plain = (' 12" Pizza, \\n é ', 1, 2, "null", None), ("NA", None, 2, "null", None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 10, 0, *order, *pizza), (1, 11, 1, *order, *plain), (1, 11, 1, *order, *plain),
        (1, 12, 1, *order, "two\nlines\\", 1, 99, None, None), (1, 99, None, *order, *[None] * 5)], key=str)
    single = {table: f"{path}/a.csv" for table, path in paths.items()}
    assert purchase_lines_from_csv(spark, **single).count() == 3
