"""Loading jobs: staged order files, raw table registration, export and
post-load checks (row counts, declared constraints, column statistics)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.checks import column_statistics, constraint_rules, count_check
from ..session import job_folder
from ..sources.catalog import external_table, namespace_for
from ..sources.delimited import (good_orders, orders_as_delimited, parse_delimited, parse_order_lines,
                                 rejected_lines, export_delimited)
from ..sources.tables import RAW_SCHEMAS, RAW_TABLES, read_raw, table_path


class RejectBudgetExceeded(RuntimeError):
    """More lines were rejected than the load allows."""


def load_orders(spark: SparkSession, lines: DataFrame, out: str, max_errors: int | None = None) -> DataFrame:
    """Load staged order lines into a typed table, quarantining the rest.

    Writes ``orders`` and ``rejects`` under ``out``; fails when rejects
    exceed ``max_errors`` or when loaded plus rejected lines differ from the
    staged lines.  Returns the loaded orders as stored.
    """
    parsed_path = os.path.join(out, "_parsed")
    parse_order_lines(lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    good_orders(parsed).write.parquet(os.path.join(out, "orders"))
    rejected_lines(parsed).write.parquet(os.path.join(out, "rejects"))
    loaded = spark.read.parquet(os.path.join(out, "orders"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    tally = (loaded.select(F.lit(1).alias("g"), F.lit(0).alias("b"), F.lit(0).alias("s"))
             .unionByName(rejects.select(F.lit(0).alias("g"), F.lit(1).alias("b"), F.lit(0).alias("s")))
             .unionByName(lines.select(F.lit(0).alias("g"), F.lit(0).alias("b"), F.lit(1).alias("s")))
             .agg(F.sum("g"), F.sum("b"), F.sum("s")).first())
    good, bad, staged = (int(v or 0) for v in tally)
    if good + bad != staged:
        raise RuntimeError(f"{good} loaded and {bad} rejected lines, but {staged} were staged")
    if max_errors is not None and bad > max_errors:
        raise RejectBudgetExceeded(f"{bad} rejected lines exceed the budget of {max_errors}")
    return loaded


def load_delimited_orders(spark: SparkSession, source: str) -> DataFrame:
    """Typed orders from the staged pipe-delimited lines."""
    return load_orders(spark, read_raw(spark, source, "landing_lines"), job_folder(spark, "order_load"))


def order_load_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Staged lines that fail to load, with the first failing column and the reason."""
    return rejected_lines(parse_order_lines(read_raw(spark, source, "landing_lines")))


def export_orders_delimited(spark: SparkSession, source: str) -> DataFrame:
    """Write purchase orders as headerless pipe-delimited text and return the lines."""
    out = job_folder(spark, "orders_export")
    lines = orders_as_delimited(read_raw(spark, source, "purchase_orders"))
    lines.write.parquet(os.path.join(out, "_lines"))
    stored = spark.read.parquet(os.path.join(out, "_lines"))
    export_delimited(stored, os.path.join(out, "orders"))
    return stored


def register_external_tables(spark: SparkSession, source: str) -> DataFrame:
    """Register each raw table by name over its files, then count rows and columns."""
    database = namespace_for(source)
    counted = None
    for name in RAW_TABLES:
        qualified = external_table(spark, name, table_path(source, name), RAW_SCHEMAS[name], database=database)
        table = spark.table(qualified)
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count"))
        counted = row if counted is None else counted.unionByName(row)
    return counted


class LoadIncomplete(RuntimeError):
    """A loaded table does not have the rows that were sent."""


def load_folders(spark: SparkSession, folder: str, schemas: dict[str, T.StructType], out: str,
                 expected: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Load every table in ``schemas`` from its folder of delimited text, ``folder/<table>``.

    A line is read, parsed and written once: good rows go to ``out/<table>/rejected=false``
    in the types of the schema, the others with their file and reason to
    ``rejected=true``.  ``out`` must be new, so a repeated load never doubles a
    row.  Fails if a table's rows differ from ``expected``.
    """
    tables = {}
    for name, schema in schemas.items():
        path = os.path.join(out, name)
        lines = spark.read.option("lineSep", "\n").text(os.path.join(folder, name)).select(
            F.col("value").alias("__line"), F.col("_metadata.file_name").alias("__file"))
        parsed = parse_delimited(lines, schema, "__line").withColumn("rejected", F.col("reason").isNotNull())
        kept = [F.when(F.col("rejected"), F.col(c)).alias(c) for c in ("__line", "__file", "reason")]
        parsed.select(*schema.fieldNames(), *kept, "rejected").write.mode("error").partitionBy("rejected").parquet(path)
        stored = spark.read.schema(T.StructType(schema.fields + [T.StructField("rejected", T.BooleanType())])).parquet(path)
        tables[name] = stored.where(~F.col("rejected")).drop("rejected")
        if expected is not None and (rows := tables[name].count()) != expected[name]:
            raise LoadIncomplete(f"{name}: {rows} rows loaded, {expected[name]} sent")
    return tables


def rejected_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The lines of a table that did not load: file, reason and line."""
    stored = spark.read.schema("__file string, reason string, __line string, rejected boolean").parquet(os.path.join(out, table))
    return stored.where("rejected").select(F.col("__file").alias("file_name"), "reason", F.col("__line").alias("line"))


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row of figures to compare a loaded table with its source: rows, nulls, characters of text and sum of amounts."""
    def total(kind, value, dtype: str, empty=0) -> Column:
        parts = [F.coalesce(F.sum(value(F.col(f.name))), F.lit(0)) for f in table.schema.fields if isinstance(f.dataType, kind)]
        return sum(parts[1:], parts[0]).cast(dtype) if parts else F.lit(empty).cast(dtype)

    amounts = [F.col(f.name) for f in table.schema.fields if isinstance(f.dataType, T.DecimalType)]
    any_amount = F.count_if(F.coalesce(*amounts).isNotNull()) > 0 if amounts else F.lit(False)
    return table.agg(F.count(F.lit(1)).alias("loaded_rows"),
                     total(T.DataType, lambda c: c.isNull().cast("int"), "bigint").alias("null_values"),
                     total(T.StringType, F.length, "bigint").alias("text_characters"),
                     F.when(any_amount, total(T.DecimalType, lambda c: c, "decimal(38,2)")).alias("amount_total")
                     ).select(F.lit(name).alias("table_name"), "*")


LOADED_TABLES = ("shoppers", "suppliers", "products", "purchase_orders", "order_lines", "segment_changes")


def load_row_count_check(spark: SparkSession, source: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Actual rows of the loaded tables against an optional expectation."""
    actual = None
    for name in LOADED_TABLES:
        row = read_raw(spark, source, name).agg(F.count(F.lit(1)).alias("actual_rows")) \
            .select(F.lit(name).alias("table_name"), "actual_rows")
        actual = row if actual is None else actual.unionByName(row)
    return count_check(actual, expected)


# Declared warehouse keys and maximum byte lengths of the raw extracts.
TABLE_KEYS = {
    "shoppers": ["c_custkey"], "suppliers": ["s_suppkey"], "products": ["p_partkey"],
    "purchase_orders": ["o_orderkey"], "order_lines": ["l_orderkey", "l_linenumber"],
}
MAX_LENGTHS = {
    "shoppers": {"c_name": 25, "c_address": 40, "c_phone": 15, "c_mktsegment": 10, "c_comment": 117},
    "suppliers": {"s_name": 25, "s_address": 40, "s_phone": 15, "s_comment": 101},
    "products": {"p_name": 55, "p_mfgr": 25, "p_brand": 10, "p_type": 25, "p_container": 10, "p_comment": 23},
    "purchase_orders": {"o_orderstatus": 1, "o_orderpriority": 15, "o_clerk": 15, "o_comment": 79},
    "order_lines": {"l_returnflag": 1, "l_linestatus": 1, "l_shipinstruct": 25, "l_shipmode": 10,
                    "l_comment": 44},
}


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Not-null, primary-key and length violations of the raw extracts."""
    out = None
    for name, key in TABLE_KEYS.items():
        rows = constraint_rules(read_raw(spark, source, name), name, key, MAX_LENGTHS[name])
        out = rows if out is None else out.unionByName(rows)
    return out


def order_lines_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Row and per-column statistics of the order lines."""
    return column_statistics(read_raw(spark, source, "order_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_PARSED_LINES_SQL = """
WITH split AS (
    SELECT file_name, line_no, line, string_split(regexp_replace(line, '\\|$', ''), '|') AS parts FROM landing_lines
), fields AS (
    SELECT *, len(parts) AS n,
           trim(parts[1], ' ') AS f1, trim(parts[2], ' ') AS f2, trim(parts[3], ' ') AS f3,
           trim(parts[4], ' ') AS f4, trim(parts[5], ' ') AS f5, trim(parts[6], ' ') AS f6,
           trim(parts[7], ' ') AS f7, trim(parts[8], ' ') AS f8, trim(parts[9], ' ') AS f9
    FROM split
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(f1, '^[+-]?[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS o_orderkey,
           CASE WHEN regexp_matches(f2, '^[+-]?[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS o_custkey,
           CASE WHEN regexp_matches(f4, '^[+-]?[0-9]{1,13}(\\.[0-9]{1,2})?$') THEN TRY_CAST(f4 AS DECIMAL(15,2))
                END AS o_totalprice,
           CASE WHEN regexp_matches(f5, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f5 AS DATE) END AS o_orderdate,
           CASE WHEN regexp_matches(f8, '^[+-]?[0-9]+$') THEN TRY_CAST(f8 AS INTEGER) END AS o_shippriority
    FROM fields
), verdicts AS (
    SELECT *,
           CASE WHEN trim(line, ' ') = '' THEN NULL WHEN n <> 9 THEN NULL
                WHEN f1 = '' OR o_orderkey IS NULL THEN 'o_orderkey'
                WHEN f2 = '' OR o_custkey IS NULL THEN 'o_custkey'
                WHEN f4 = '' OR o_totalprice IS NULL THEN 'o_totalprice'
                WHEN f5 = '' OR o_orderdate IS NULL THEN 'o_orderdate'
                WHEN f8 = '' OR o_shippriority IS NULL THEN 'o_shippriority' END AS column_name,
           CASE WHEN trim(line, ' ') = '' THEN 'empty_line' WHEN n <> 9 THEN 'field_count'
                WHEN f1 = '' THEN 'empty_value' WHEN o_orderkey IS NULL THEN 'not_a_number'
                WHEN f2 = '' THEN 'empty_value' WHEN o_custkey IS NULL THEN 'not_a_number'
                WHEN f4 = '' THEN 'empty_value' WHEN o_totalprice IS NULL THEN 'not_a_number'
                WHEN f5 = '' THEN 'empty_value' WHEN o_orderdate IS NULL THEN 'not_a_date'
                WHEN f8 = '' THEN 'empty_value' WHEN o_shippriority IS NULL THEN 'not_a_number' END AS reason
    FROM typed
)
"""

LOAD_DELIMITED_ORDERS_SQL = _PARSED_LINES_SQL + """
SELECT o_orderkey, o_custkey, f3 AS o_orderstatus, o_totalprice, o_orderdate, f6 AS o_orderpriority,
       f7 AS o_clerk, o_shippriority, f9 AS o_comment, file_name, line_no
FROM verdicts WHERE reason IS NULL
"""

ORDER_LOAD_REJECTS_SQL = _PARSED_LINES_SQL + """
SELECT file_name, line_no, column_name, reason, line FROM verdicts WHERE reason IS NOT NULL
"""

EXPORT_ORDERS_DELIMITED_SQL = """
SELECT o_orderkey,
       concat_ws('|', coalesce(CAST(o_orderkey AS VARCHAR), ''), coalesce(CAST(o_custkey AS VARCHAR), ''),
                 coalesce(o_orderstatus, ''), coalesce(CAST(o_totalprice AS VARCHAR), ''),
                 coalesce(strftime(o_orderdate, '%Y-%m-%d'), ''), coalesce(o_orderpriority, ''),
                 coalesce(o_clerk, ''), coalesce(CAST(o_shippriority AS VARCHAR), ''), coalesce(o_comment, ''))
       || '|' AS line
FROM purchase_orders
"""

REGISTER_EXTERNAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(RAW_SCHEMAS[name].fields)} AS INTEGER) "
    f"AS column_count FROM {name}" for name in RAW_TABLES)

LOAD_ROW_COUNT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(NULL AS BIGINT) AS expected_rows, count(*) AS actual_rows, "
    f"'NO_EXPECTATION' AS status FROM {name}" for name in LOADED_TABLES)


def _constraint_sql() -> str:
    parts = []
    for table, key in TABLE_KEYS.items():
        for f in RAW_SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, 'not_null' AS rule, "
                         f"CAST(NULL AS INTEGER) AS limit_value, count(*) FILTER (WHERE {f.name} IS NULL) "
                         f"AS violations FROM {table}")
        full = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(f"SELECT '{table}', '{','.join(key)}', 'primary_key', CAST(NULL AS INTEGER), "
                     f"count(*) - count(DISTINCT ({', '.join(key)})) FROM {table} WHERE {full}")
        for column, limit in MAX_LENGTHS[table].items():
            parts.append(f"SELECT '{table}', '{column}', 'max_length', CAST({limit} AS INTEGER), "
                         f"count(*) FILTER (WHERE octet_length(encode({column})) > {limit}) FROM {table}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def _statistics_sql() -> str:
    parts = []
    for f in RAW_SCHEMAS["order_lines"].fields:
        c = f.name
        is_text = f.dataType.simpleString() == "string"
        is_date = f.dataType.simpleString() == "date"
        text = (lambda e: f"strftime({e}, '%Y-%m-%d')") if is_date else (lambda e: f"CAST({e} AS VARCHAR)")
        length = f"CAST(max(length({c})) AS INTEGER)" if is_text else "CAST(NULL AS INTEGER)"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) "
                     f"AS null_count, count(DISTINCT {c}) AS distinct_count, {text(f'min({c})')} AS min_value, "
                     f"{text(f'max({c})')} AS max_value, {length} AS max_length FROM order_lines")
    return "\nUNION ALL\n".join(parts)


ORDER_LINES_STATISTICS_SQL = _statistics_sql()
