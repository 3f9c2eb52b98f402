"""Declared schemas of the raw extracts and a reader that applies them.

Every raw table is read under its declared schema, so a file whose columns
drift from the declaration fails at read time instead of silently changing a
model.  Money is ``decimal(15,2)``, dates are ``date`` and times are
timestamps without time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("c_custkey", T.LongType()), ("c_name", T.StringType()), ("c_address", T.StringType()),
        ("c_nationkey", T.IntegerType()), ("c_phone", T.StringType()), ("c_acctbal", MONEY),
        ("c_mktsegment", T.StringType()), ("c_comment", T.StringType())),
    "suppliers": _schema(
        ("s_suppkey", T.LongType()), ("s_name", T.StringType()), ("s_address", T.StringType()),
        ("s_nationkey", T.IntegerType()), ("s_phone", T.StringType()), ("s_acctbal", MONEY),
        ("s_comment", T.StringType())),
    "products": _schema(
        ("p_partkey", T.LongType()), ("p_name", T.StringType()), ("p_mfgr", T.StringType()),
        ("p_brand", T.StringType()), ("p_type", T.StringType()), ("p_size", T.IntegerType()),
        ("p_container", T.StringType()), ("p_retailprice", MONEY), ("p_comment", T.StringType())),
    "purchase_orders": _schema(
        ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()), ("o_orderstatus", T.StringType()),
        ("o_totalprice", MONEY), ("o_orderdate", T.DateType()), ("o_orderpriority", T.StringType()),
        ("o_clerk", T.StringType()), ("o_shippriority", T.IntegerType()), ("o_comment", T.StringType())),
    "order_lines": _schema(
        ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()), ("l_quantity", MONEY), ("l_extendedprice", MONEY),
        ("l_discount", MONEY), ("l_tax", MONEY), ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()), ("l_shipdate", T.DateType()), ("l_commitdate", T.DateType()),
        ("l_receiptdate", T.DateType()), ("l_shipinstruct", T.StringType()),
        ("l_shipmode", T.StringType()), ("l_comment", T.StringType())),
    "segment_changes": _schema(
        ("c_custkey", T.LongType()), ("mktsegment_old", T.StringType()),
        ("mktsegment_new", T.StringType()), ("valid_from", T.DateType()),
        ("batch_id", T.IntegerType()), ("loaded_at", T.TimestampNTZType())),
    "web_customers": _schema(
        ("c_customer_sk", T.LongType()), ("c_customer_id", T.StringType()),
        ("c_first_name", T.StringType()), ("c_last_name", T.StringType()),
        ("c_email_address", T.StringType())),
    "web_sales": _schema(
        ("ws_order_number", T.LongType()), ("ws_item_sk", T.LongType()),
        ("ws_quantity", T.IntegerType()), ("ws_sales_price", T.DoubleType()),
        ("ws_warehouse_sk", T.IntegerType()), ("ws_sales_time", T.TimestampNTZType())),
    "web_sales_changes": _schema(
        ("change_seq", T.LongType()), ("operation", T.StringType()),
        ("ws_order_number", T.LongType()), ("ws_item_sk", T.LongType()),
        ("ws_quantity", T.IntegerType()), ("ws_sales_price", T.DoubleType()),
        ("ws_warehouse_sk", T.IntegerType()), ("ws_sales_time", T.TimestampNTZType()),
        ("changed_at", T.TimestampNTZType())),
    "query_log": _schema(
        ("query_id", T.LongType()), ("userid", T.IntegerType()), ("database", T.StringType()),
        ("label", T.StringType()), ("querytxt", T.StringType()),
        ("starttime", T.TimestampNTZType()), ("endtime", T.TimestampNTZType()),
        ("aborted", T.IntegerType())),
    "landing_lines": _schema(
        ("file_name", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())),
    "nation": _schema(
        ("n_nationkey", T.IntegerType()), ("n_name", T.StringType()), ("n_regionkey", T.IntegerType())),
    "region": _schema(("r_regionkey", T.IntegerType()), ("r_name", T.StringType())),
    "events": _schema(
        ("event_id", T.LongType()), ("ts", T.TimestampNTZType()), ("user_id", T.LongType()),
        ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType())),
}

# The eleven extracts of the order system, web shop, query log and landing area.
RAW_TABLES = (
    "shoppers", "suppliers", "products", "purchase_orders", "order_lines", "segment_changes",
    "web_customers", "web_sales", "web_sales_changes", "query_log", "landing_lines",
)


def table_path(folder: str, name: str) -> str:
    """Location of a raw table inside a source folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))

