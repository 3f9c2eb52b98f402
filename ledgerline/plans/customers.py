"""Schema evolution of the web customer table: rename and add columns
without rewriting the files already written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.schema import EvolvingTable
from ..session import job_folder
from ..sources.tables import read_raw


def _customers_table(spark: SparkSession, source: str) -> EvolvingTable:
    table = EvolvingTable(spark, job_folder(spark, "web_customers"))
    table.append(read_raw(spark, source, "web_customers"))
    return table


def customer_column_rename(spark: SparkSession, source: str) -> DataFrame:
    """Rename ``c_email_address`` to ``c_email``; earlier files read under the new name."""
    table = _customers_table(spark, source)
    table.rename_column("c_email_address", "c_email")
    return table.read()


def customer_column_add(spark: SparkSession, source: str) -> DataFrame:
    """Add ``c_loyalty_tier`` (string, no default); earlier rows read null."""
    table = _customers_table(spark, source)
    table.add_column("c_loyalty_tier", "string")
    return table.read()


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

CUSTOMER_COLUMN_RENAME_SQL = """
SELECT c_customer_sk, c_customer_id, c_first_name, c_last_name, c_email_address AS c_email FROM web_customers
"""

CUSTOMER_COLUMN_ADD_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS c_loyalty_tier FROM web_customers"
