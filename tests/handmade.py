"""Small hand-made raw tables, written as a source folder the jobs can read.

All names, keys and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerline.session import job_folder
from ledgerline.sources.tables import RAW_SCHEMAS

D = Decimal


def write_source(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table (empty unless given) under a new folder and return it."""
    folder = job_folder(spark, "handmade")
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def shopper(key, segment, balance="1000.00", nation=0):
    return (key, f"Cust-{key:09d}", None, nation, None, D(balance), segment, None)


def order(key, customer, day):
    return (key, customer, "O", D("100.00"), day, "1-URGENT", "clerk-1", 0, None)


def line(order_key, number, price="100.00", discount="0.10", tax="0.08", supplier=17, part=1,
         ship=None, quantity="1.00"):
    ship = ship or dt.date(1996, 9, 1)
    return (order_key, part, supplier, number, D(quantity), D(price), D(discount), D(tax), "N", "O", ship,
            ship, None, "NONE", "MAIL", None)


def star_source(spark: SparkSession) -> str:
    """Customers 42-45 with the boundary cases of the type 2 and status models.

    42 moves from AUTOMOBILE to BUILDING on 1996-08-15 and orders on 08-14 and 08-15;
    43 never changes and buys once on 1996-03-10; 44 never buys; 45 buys but holds a
    balance of exactly -5000.00.
    """
    return write_source(spark, {
        "region": [(0, "AMERICA")],
        "nation": [(0, "BRAZIL", 0)],
        "suppliers": [(17, "Supp-17", "addr", 0, "phone", D("10.00"), "c"),
                      (18, "Supp-18", "addr", 0, "phone", D("10.00"), "c")],
        "products": [(1, "part one", "Maker", "Brand", "TYPE A B", 1, "BOX", D("100.00"), "c")],
        "shoppers": [shopper(42, "AUTOMOBILE"), shopper(43, "BUILDING"), shopper(44, "MACHINERY"),
                     shopper(45, "HOUSEHOLD", balance="-5000.00")],
        "segment_changes": [(42, "AUTOMOBILE", "BUILDING", dt.date(1996, 8, 15), 8,
                             dt.datetime(1996, 9, 1, 2, 0))],
        "purchase_orders": [order(1, 42, dt.date(1996, 8, 15)), order(2, 42, dt.date(1996, 8, 14)),
                            order(3, 43, dt.date(1996, 3, 10)), order(4, 45, dt.date(1996, 3, 10))],
        "order_lines": [line(1, 1), line(2, 1, supplier=18), line(3, 1), line(4, 1)],
    })
