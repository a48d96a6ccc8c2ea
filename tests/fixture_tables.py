"""A hand-sized set of the five inputs, written as CSV files.

The rows are made up for the tests: order 999 has no header, product 99 is not
in the catalog, order 103 is a train order, order 400 a test order with no
lines, and the extra ``position`` column sits between the order-line columns
to catch positional binding.
"""

from __future__ import annotations

import os

ORDERS = """order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order
100,1,prior,1,0,9,
101,1,prior,2,3,10,10
102,1,prior,3,0,9,4
103,1,train,4,1,8,8
200,2,prior,1,5,18,
201,2,prior,2,5,19,7
300,3,prior,1,6,22,
400,4,test,1,2,12,
"""

ORDER_PRODUCTS = """order_id,product_id,position,reordered
100,10,1,0
100,20,2,0
101,10,1,1
101,11,2,0
101,20,3,1
102,10,1,1
103,30,1,0
200,10,1,0
200,30,2,0
201,30,1,1
300,40,1,0
300,99,2,0
999,10,1,0
"""

PRODUCTS = '''product_id,product_name,aisle_id,department_id
10,Organic Banana,1,1
11,Apple,1,1
20,Organic Milk,2,2
30,Chips,3,3
40,"12"" Pizza, Thin",4,4
'''

AISLES = """aisle_id,aisle
1,fruit
2,milk
3,chips
4,pizza
"""

DEPARTMENTS = """department_id,department
1,produce
2,dairy
3,snacks
4,frozen
"""

TABLES = {
    "shop_orders": ORDERS,
    "order_products": ORDER_PRODUCTS,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}


def write_fixture(folder: str, overrides: dict[str, str] | None = None) -> str:
    """Write the five CSV inputs (``<name>.csv``) under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    for name, text in {**TABLES, **(overrides or {})}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
