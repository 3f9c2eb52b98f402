"""Web-shop sales lake: change batches, merge, change feed, merge-on-read,
partition pruning, file inventory, compaction and re-partitioning.

``web_sales`` is keyed by (order number, item) and partitioned by the year
of its sale time.  Every change produces a new table folder; the previous
files stay readable.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import apply_deletes, apply_latest_changes, check_matches, latest_changes, merge_changes
from ..operators.manifest import ManifestTable
from ..operators.layout import (DEFAULT_TARGET_FILE_BYTES, PartitionedTable, compact_partitions,
                                partition_summary, scan_time_range, unique_name, write_time_partitioned)
from ..session import job_folder
from ..sources.tables import RAW_SCHEMAS, read_raw

KEYS = ["ws_order_number", "ws_item_sk"]
SALES_COLUMNS = ["ws_order_number", "ws_item_sk", "ws_quantity", "ws_sales_price", "ws_warehouse_sk",
                 "ws_sales_time"]
YEAR = "sale_year"


def sale_year(ts: str = "ws_sales_time"):
    return F.year(F.col(ts)).cast("int")


# ---------------------------------------------------------------- change batch and merge

def build_change_batch(sales: DataFrame, update_year: int = 2000, update_from: int = 10, update_to: int = 16,
                       insert_year: int = 2001, delete_year: int = 1999, delete_warehouse: int = 9) -> DataFrame:
    """Label rows U (moved to another warehouse), I (a new year) and D (a warehouse's year)."""
    y = sale_year()
    wh = F.col("ws_warehouse_sk")
    updates = (sales.where((y == update_year) & (wh == update_from))
               .withColumn("ws_warehouse_sk", F.lit(update_to).cast("int")).withColumn("operation", F.lit("U")))
    inserts = sales.where(y == insert_year).withColumn("operation", F.lit("I"))
    deletes = sales.where((y == delete_year) & (wh == delete_warehouse)).withColumn("operation", F.lit("D"))
    return updates.unionByName(inserts).unionByName(deletes).select(*SALES_COLUMNS, "operation")


def web_sales_change_batch(spark: SparkSession, source: str) -> DataFrame:
    """The labelled change batch for the lake merge."""
    return build_change_batch(read_raw(spark, source, "web_sales"))


def write_sales_by_year(df: DataFrame, path: str) -> None:
    write_time_partitioned(df.select(*SALES_COLUMNS), path, "ws_sales_time", {YEAR: sale_year()},
                           tie_breakers=tuple(KEYS))


def register_sales(spark: SparkSession, path: str, prefix: str = "web_sales") -> PartitionedTable:
    schema = T.StructType(RAW_SCHEMAS["web_sales"].fields + [T.StructField(YEAR, T.IntegerType())])
    return PartitionedTable.register(spark, unique_name(prefix), path, schema, YEAR)


def sales_versions(spark: SparkSession, folder: str) -> ManifestTable:
    """The versions of a sales table stored by sale year."""
    return ManifestTable(spark, folder, RAW_SCHEMAS["web_sales"], YEAR, write_sales_by_year)


def years_of(rows: DataFrame) -> set:
    """Sale years of some rows, null included."""
    return {row[0] for row in rows.select(sale_year().alias(YEAR)).distinct().collect()}


def merge_sales(table: ManifestTable, batch: DataFrame) -> int:
    """Merge ``batch`` into the latest version; only years in which a row changes, comes or goes are written anew."""
    check_matches(table.read(), batch, KEYS)
    found = table.read().select(*KEYS, sale_year().alias("old_year"), F.lit(True).alias("matched"))
    changes = (batch.join(found, KEYS, "left").where(F.col("matched").isNull() | (F.col("operation") != "I"))
               .select("operation", "matched", "old_year", sale_year().alias("new_year")).distinct().collect())
    touched = {row.old_year for row in changes if row.matched}
    touched |= {row.new_year for row in changes if row.operation != "D" or not row.matched}
    # a matched insert leaves its row alone, in whatever year that is
    kept = batch.where(F.col("operation") != "I").unionByName(
        batch.where(F.col("operation") == "I").join(found.select(*KEYS), KEYS, "left_anti"))
    return table.replace("merge", merge_changes(table.read(parts=touched), kept, KEYS), touched)


def web_sales_merge_run(spark: SparkSession, source: str) -> ManifestTable:
    """Version 1: the sales before 2001; version 2: with the change batch merged in."""
    table = sales_versions(spark, job_folder(spark, "web_sales_merge"))
    sales = read_raw(spark, source, "web_sales")
    table.commit("append", table.store(sales.where(sale_year() < 2001)))
    batch_path = table.log.new_folder("batch")
    build_change_batch(sales).write.parquet(batch_path)
    merge_sales(table, spark.read.parquet(batch_path))
    return table


def web_sales_merge(spark: SparkSession, source: str) -> DataFrame:
    """Load the base sales by year, merge the batch as a new version, return it."""
    return web_sales_merge_run(spark, source).read()


def rows_per_year_and_warehouse(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(sale_year().alias("sale_year"), "ws_warehouse_sk")
            .agg(F.count(F.lit(1)).alias("rows")))


def merge_result_check(spark: SparkSession, source: str) -> DataFrame:
    """Rows per sale year and warehouse after the merge."""
    return rows_per_year_and_warehouse(web_sales_merge_run(spark, source).read())


# ---------------------------------------------------------------- change feed

def prepare_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a change feed into applicable rows (copies once) and null-key rows."""
    once = feed.dropDuplicates(["change_seq"])
    null_key = F.col("ws_order_number").isNull() | F.col("ws_item_sk").isNull()
    return once.where(~null_key), once.where(null_key)


class ChangeFeedTable:
    """A sales table kept current from a change feed, one run at a time.

    Per key the change with the largest sequence number decides (D removes, I
    and U upsert).  A run rewrites only the years it touches: those of the rows
    whose keys change and those of the new rows.  Each version records the
    highest applied sequence number, so a stopped run resumes after the last
    applied change.  Rows with a null key are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = sales_versions(spark, folder)

    def start(self, base: DataFrame) -> None:
        if self.table.latest() is None:
            self.table.commit("append", self.table.store(base.select(*SALES_COLUMNS)))

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)

    def apply(self, feed: DataFrame) -> None:
        applicable, quarantined = prepare_feed(feed)
        last_seq = self.table.latest()["marker"]
        if last_seq is not None:
            applicable = applicable.where(F.col("change_seq") > last_seq)
            quarantined = quarantined.where(F.col("change_seq") > last_seq)
        quarantined.write.parquet(self.table.log.new_folder("quarantine"))
        top = applicable.agg(F.max("change_seq")).first()[0]
        if top is None:
            return
        decided_path = self.table.log.new_folder("decided")
        latest_changes(applicable.select("change_seq", "operation", *SALES_COLUMNS), KEYS).write.parquet(decided_path)
        decided = self.spark.read.parquet(decided_path)
        touched = (years_of(self.read().join(decided.select(*KEYS), KEYS, "left_semi"))
                   | years_of(decided.where(F.col("operation").isin("I", "U"))))
        self.table.replace("upsert", apply_latest_changes(self.table.read(parts=touched), decided, KEYS), touched, top)


def web_sales_cdc_upsert(spark: SparkSession, source: str, state_folder: str | None = None) -> DataFrame:
    """Apply the whole change feed to the sales table and return the new version.

    Called again with the same ``state_folder``, it goes on after the last applied change.
    """
    table = ChangeFeedTable(spark, state_folder or job_folder(spark, "web_sales_cdc"))
    table.start(read_raw(spark, source, "web_sales"))
    table.apply(read_raw(spark, source, "web_sales_changes"))
    return table.read()


def web_sales_merge_on_read(spark: SparkSession, source: str) -> DataFrame:
    """Sales net of pending changes, stored beside the untouched base files."""
    folder = job_folder(spark, "web_sales_pending")
    applicable, _ = prepare_feed(read_raw(spark, source, "web_sales_changes"))
    decided = latest_changes(applicable.select("change_seq", "operation", *SALES_COLUMNS), KEYS)
    decided.select(*KEYS).write.parquet(os.path.join(folder, "delete_keys"))
    decided.where(F.col("operation").isin("I", "U")).select(*SALES_COLUMNS) \
        .write.parquet(os.path.join(folder, "new_rows"))
    return apply_deletes(read_raw(spark, source, "web_sales"),
                         spark.read.parquet(os.path.join(folder, "delete_keys")), KEYS,
                         spark.read.parquet(os.path.join(folder, "new_rows")))


# ---------------------------------------------------------------- views and scans

def orders_by_warehouse_view(spark: SparkSession, source: str,
                             warehouses: tuple[int, ...] = (5, 6, 10, 11)) -> DataFrame:
    """Define the view ``orders_by_warehouse`` (no stored rows) and read it."""
    sales = read_raw(spark, source, "web_sales")
    (sales.where(F.col("ws_warehouse_sk").isin(*warehouses))
     .groupBy("ws_warehouse_sk").agg(F.count_distinct("ws_order_number").alias("num_orders"))
     .createOrReplaceTempView("orders_by_warehouse"))
    return spark.table("orders_by_warehouse")


def web_sales_time_range_scan(spark: SparkSession, source: str,
                              lo: dt.datetime = dt.datetime(2000, 3, 1),
                              hi: dt.datetime = dt.datetime(2000, 4, 1)) -> DataFrame:
    """Sales with ``lo <= sale time < hi``, reading only the touched year folders."""
    path = os.path.join(job_folder(spark, "web_sales_by_year"), "web_sales")
    write_sales_by_year(read_raw(spark, source, "web_sales"), path)
    stored = spark.read.parquet(path)
    return scan_time_range(stored, "ws_sales_time", lo, hi, YEAR).select(*SALES_COLUMNS)


def web_sales_repartition_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite sales into year and month folders; rows per new partition."""
    folder = job_folder(spark, "web_sales_by_month")
    sales = read_raw(spark, source, "web_sales")
    write_time_partitioned(sales, folder, "ws_sales_time",
                           {YEAR: sale_year(), "sale_month": F.month("ws_sales_time").cast("int")},
                           tie_breakers=tuple(KEYS))
    stored = spark.read.parquet(folder)
    return stored.groupBy(YEAR, "sale_month").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- files and compaction

def file_inventory_report(table: PartitionedTable) -> DataFrame:
    """Per partition: data files, rows and bytes."""
    return partition_summary(table.inventory(), [YEAR]).select(
        F.col(YEAR).cast("int").alias(YEAR), "files", "rows", "bytes")


def visible_rows(table: PartitionedTable, deletes: PartitionedTable | None) -> DataFrame:
    data = table.read().select(*SALES_COLUMNS)
    return data if deletes is None else apply_deletes(data, deletes.read(), KEYS)


def compact_selected(spark: SparkSession, table: PartitionedTable, deletes: PartitionedTable, out: str,
                     min_year: int = 2000, min_files: int = 5, min_delete_files: int = 2,
                     target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with year >= ``min_year`` holding at least ``min_files``
    data files or ``min_delete_files`` delete records; report every partition."""
    files = file_inventory_report(table).select(YEAR, F.col("files").alias("files_before"))
    delete_counts = (deletes.read().groupBy(YEAR).agg(F.count(F.lit(1)).alias("delete_records")))
    plan = (files.join(delete_counts, files[YEAR].eqNullSafe(delete_counts[YEAR]), "left")
            .drop(delete_counts[YEAR])
            .withColumn("compacted", F.coalesce(
                (F.col(YEAR) >= min_year) & ((F.col("files_before") >= min_files)
                                             | (F.coalesce(F.col("delete_records"), F.lit(0)) >= min_delete_files)),
                F.lit(False))))
    out_plan = os.path.join(out, "_plan")
    plan.write.parquet(out_plan)
    plan = spark.read.parquet(out_plan)
    selected = [r[0] for r in plan.where(F.col("compacted")).select(YEAR).collect()]
    compact_partitions(table, os.path.join(out, "data"), selected, KEYS, deletes, target_bytes)
    visible = (visible_rows(table, deletes).groupBy(sale_year().alias(YEAR))
               .agg(F.count(F.lit(1)).alias("visible_rows")))
    return (plan.join(visible, plan[YEAR].eqNullSafe(visible[YEAR]), "left").drop(visible[YEAR])
            .select(YEAR, "files_before", "compacted",
                    F.coalesce(F.col("visible_rows"), F.lit(0)).cast("bigint").alias("visible_rows")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_BATCH_SQL = """
batch AS (
    SELECT ws_order_number, ws_item_sk, ws_quantity, ws_sales_price, CAST(16 AS INTEGER) AS ws_warehouse_sk,
           ws_sales_time, 'U' AS operation
    FROM web_sales WHERE year(ws_sales_time) = 2000 AND ws_warehouse_sk = 10
    UNION ALL
    SELECT *, 'I' FROM web_sales WHERE year(ws_sales_time) = 2001
    UNION ALL
    SELECT *, 'D' FROM web_sales WHERE year(ws_sales_time) = 1999 AND ws_warehouse_sk = 9
)
"""

WEB_SALES_CHANGE_BATCH_SQL = "WITH " + _BATCH_SQL + "SELECT * FROM batch"

_MERGED_SQL = "WITH " + _BATCH_SQL + """
, base AS (SELECT * FROM web_sales WHERE year(ws_sales_time) < 2001)
, merged AS (
    SELECT b.* FROM base b WHERE NOT EXISTS (
        SELECT 1 FROM batch c WHERE c.ws_order_number = b.ws_order_number AND c.ws_item_sk = b.ws_item_sk)
    UNION ALL
    SELECT b.ws_order_number, b.ws_item_sk,
           CASE WHEN c.operation = 'U' THEN c.ws_quantity ELSE b.ws_quantity END,
           CASE WHEN c.operation = 'U' THEN c.ws_sales_price ELSE b.ws_sales_price END,
           CASE WHEN c.operation = 'U' THEN c.ws_warehouse_sk ELSE b.ws_warehouse_sk END,
           CASE WHEN c.operation = 'U' THEN c.ws_sales_time ELSE b.ws_sales_time END
    FROM base b JOIN batch c ON c.ws_order_number = b.ws_order_number AND c.ws_item_sk = b.ws_item_sk
    WHERE c.operation <> 'D'
    UNION ALL
    SELECT c.ws_order_number, c.ws_item_sk, c.ws_quantity, c.ws_sales_price, c.ws_warehouse_sk, c.ws_sales_time
    FROM batch c WHERE NOT EXISTS (
        SELECT 1 FROM base b WHERE c.ws_order_number = b.ws_order_number AND c.ws_item_sk = b.ws_item_sk)
)
"""

WEB_SALES_MERGE_SQL = _MERGED_SQL + "SELECT * FROM merged"

MERGE_RESULT_CHECK_SQL = _MERGED_SQL + """
SELECT CAST(year(ws_sales_time) AS INTEGER) AS sale_year, ws_warehouse_sk, count(*) AS rows FROM merged GROUP BY 1, 2
"""

WEB_SALES_CDC_UPSERT_SQL = """
WITH feed AS (
    SELECT DISTINCT * FROM web_sales_changes WHERE ws_order_number IS NOT NULL AND ws_item_sk IS NOT NULL
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ws_order_number, ws_item_sk ORDER BY change_seq DESC)
                   AS pick FROM feed) WHERE pick = 1
)
SELECT s.* FROM web_sales s WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.ws_order_number = s.ws_order_number AND l.ws_item_sk = s.ws_item_sk)
UNION ALL
SELECT ws_order_number, ws_item_sk, ws_quantity, ws_sales_price, ws_warehouse_sk, ws_sales_time
FROM latest WHERE operation IN ('I', 'U')
"""

WEB_SALES_MERGE_ON_READ_SQL = WEB_SALES_CDC_UPSERT_SQL

ORDERS_BY_WAREHOUSE_VIEW_SQL = """
SELECT ws_warehouse_sk, count(DISTINCT ws_order_number) AS num_orders
FROM web_sales WHERE ws_warehouse_sk IN (5, 6, 10, 11) GROUP BY 1
"""

WEB_SALES_TIME_RANGE_SCAN_SQL = """
SELECT * FROM web_sales
WHERE ws_sales_time >= TIMESTAMP '2000-03-01 00:00:00' AND ws_sales_time < TIMESTAMP '2000-04-01 00:00:00'
"""

WEB_SALES_REPARTITION_BY_MONTH_SQL = """
SELECT CAST(year(ws_sales_time) AS INTEGER) AS sale_year, CAST(month(ws_sales_time) AS INTEGER) AS sale_month,
       count(*) AS rows
FROM web_sales GROUP BY 1, 2
"""
