"""Physical layout: time partitioning, file inventories, compaction, clustering.

Tables are registered in the session catalog as external partitioned tables,
so a partition can point at a new folder with ``ALTER TABLE ... PARTITION
... SET LOCATION``.  Compaction writes the merged files of the selected
partitions to a new folder and repoints just those partitions: other
partitions keep their files, and no file is ever deleted or overwritten.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .progress import read_or_default


DEFAULT_TARGET_FILE_BYTES = 512 * 1024 * 1024


def write_time_partitioned(df: DataFrame, path: str, ts: str, columns: dict[str, Column],
                           tie_breakers: tuple[str, ...] = ()) -> None:
    """Write ``df`` in folders of derived time columns (e.g. the year of ``ts``).

    Rows are range-partitioned on the folder values and the time, so each task
    writes few, time-ordered files.  ``tie_breakers`` (usually the key) extend
    the range key so that even a single time value holding a large share of
    the rows is split over several tasks.
    """
    names = list(columns)
    (df.select("*", *[c.alias(n) for n, c in columns.items()])
     .repartitionByRange(*names, ts, *tie_breakers)
     .sortWithinPartitions(*names, ts)
     .write.mode("error").partitionBy(*names).parquet(path))


def year_bounds_filter(column: str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Partition predicate implied by ``lo <= ts < hi`` on a year column."""
    last = (hi - dt.timedelta(microseconds=1)).year
    return F.col(column).between(lo.year, last)


def scan_time_range(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime,
                    partition_column: str | None = None, month_column: str | None = None) -> DataFrame:
    """Rows with ``lo <= ts < hi``; with a year partition column the filter
    also names the years the range touches, and with a month column below it
    the months, so only those folders are read."""
    # bounds without a zone, so that the session's time zone does not move them
    cond = (F.col(ts) >= F.lit(str(lo)).cast("timestamp_ntz")) & (F.col(ts) < F.lit(str(hi)).cast("timestamp_ntz"))
    if partition_column is not None:
        cond = year_bounds_filter(partition_column, lo, hi) & cond
        if month_column is not None:
            last = hi - dt.timedelta(microseconds=1)
            cond = (F.col(partition_column) * 12 + F.col(month_column)).between(
                lo.year * 12 + lo.month, last.year * 12 + last.month) & cond
        return df.where(cond).drop(partition_column, *[month_column] * (month_column is not None))
    return df.where(cond)


def file_inventory(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    """One row per data file: its partition values, rows and bytes."""
    return (df.select(*partition_columns, F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size"))
            .groupBy(*partition_columns, "file_path", "file_size")
            .agg(F.count(F.lit(1)).alias("rows")))


def partition_summary(inventory: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Per partition: number of files, rows and bytes."""
    return inventory.groupBy(*partition_columns).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows"),
        F.sum("file_size").cast("bigint").alias("bytes"))


def _sql_literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


class PartitionedTable:
    """An external Parquet table partitioned by one column, in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, partition_column: str):
        self.spark = spark
        self.name = name
        self.partition_column = partition_column

    @classmethod
    def register(cls, spark: SparkSession, name: str, path: str, schema: T.StructType,
                 partition_column: str) -> "PartitionedTable":
        """Register existing files as a table (if the name is free) and discover partitions."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({partition_column}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return cls(spark, name, partition_column)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partitions(self) -> list:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = []
        for r in rows:
            raw = r[0].split("=", 1)[1]
            values.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else int(raw))
        return values

    def set_location(self, value, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({self.partition_column}={_sql_literal(value)}) "
                       f"SET LOCATION '{path}'")

    def location(self, value) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} "
                                 f"PARTITION ({self.partition_column}={_sql_literal(value)})")
        return details.where(F.col("col_name") == "Location").first()["data_type"]

    def add_partition(self, value, path: str) -> None:
        """Make existing files a partition of this table."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION ({self.partition_column}={_sql_literal(value)}) "
                       f"LOCATION '{path}'")

    def drop_partition(self, value) -> None:
        """Forget a partition in the catalog; its files are left where they are."""
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION "
                       f"({self.partition_column}={_sql_literal(value)})")

    def inventory(self) -> DataFrame:
        return file_inventory(self.read(), [self.partition_column])


def files_needed(bytes_col: Column, target_bytes: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(bytes_col / F.lit(target_bytes))).cast("int")


def compact_partitions(table: PartitionedTable, out: str, selected: list, keys: list[str],
                       deletes: PartitionedTable | None = None,
                       target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> None:
    """Rewrite the selected partitions into ``out`` with pending deletes folded in.

    Each partition gets as many files as its size needs at ``target_bytes``;
    rows are spread over those files by a hash of the key.  The selected
    partitions are then repointed to the new files and their delete records
    are dropped from the catalog.  Visible rows do not change.
    """
    if not selected:
        return
    part = table.partition_column
    data = table.read()
    in_selection = F.col(part).isin([v for v in selected if v is not None])
    if None in selected:
        in_selection = in_selection | F.col(part).isNull()
    chosen = data.where(in_selection)
    if deletes is not None:
        chosen = chosen.join(deletes.read().select(*keys).distinct(), keys, "left_anti")
    sizes = (partition_summary(table.inventory().where(in_selection), [part])
             .select(part, files_needed(F.col("bytes"), target_bytes).alias("__files")))
    total = sizes.agg(F.sum("__files")).first()[0] or 1
    salted = (chosen.join(F.broadcast(sizes), chosen[part].eqNullSafe(sizes[part]), "left")
              .drop(sizes[part])
              .withColumn("__salt", F.pmod(F.xxhash64(*keys), F.col("__files"))))
    (salted.repartition(int(total), part, "__salt")
     .sortWithinPartitions(*keys)
     .drop("__files", "__salt")
     .write.mode("error").partitionBy(part).parquet(out))
    written = _written_partitions(table.spark, out, part)
    for value in selected:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        target = os.path.join(out, f"{part}={folder}")
        if value not in written:
            table.spark.createDataFrame([], data.drop(part).schema).write.parquet(target)
        table.set_location(value, target)
    if deletes is not None:
        _fold_delete_records(table, deletes, out, selected, in_selection, keys)


def _fold_delete_records(table: PartitionedTable, deletes: PartitionedTable, out: str, selected: list,
                         in_selection: Column, keys: list[str]) -> None:
    """Retire the delete records of compacted partitions.

    A record filed under a compacted partition is kept only while it still
    hides a row of a partition that was not compacted.
    """
    part = deletes.partition_column
    others = table.read().where(~F.coalesce(in_selection, F.lit(False))).select(*keys).distinct()
    still_needed = deletes.read().where(in_selection).join(others, keys, "left_semi")
    kept_path = os.path.join(out, "_deletes")
    still_needed.write.mode("error").partitionBy(part).parquet(kept_path)
    kept = _written_partitions(table.spark, kept_path, part)
    for value in selected:
        if value in kept:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            deletes.set_location(value, os.path.join(kept_path, f"{part}={folder}"))
        else:
            deletes.drop_partition(value)


def _written_partitions(spark: SparkSession, path: str, part: str) -> set:
    """Partition values that received files (every row may have been deleted)."""
    return {r[0] for r in read_or_default(lambda: spark.read.parquet(path).select(part).distinct().collect(), [])}


def unique_name(prefix: str) -> str:
    """A catalog name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def recluster(df: DataFrame, dist_key: str, sort_keys: list[str], tie_breakers: tuple[str, ...] = (),
              partitions: int | None = None) -> DataFrame:
    """Distribute rows by ranges of ``dist_key`` and sort each task's rows by ``sort_keys``.

    Rows with the same distribution key stay together, as with a hash
    distribution, but a key holding a large share of the rows is split over
    several tasks by the ``tie_breakers`` instead of landing in one.
    """
    keys = [dist_key] + [k for k in sort_keys if k != dist_key] + list(tie_breakers)
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return spread.sortWithinPartitions(*sort_keys)


def interleaved_bits(ranks: list[Column], bits: int) -> Column:
    """Morton code: the bits of all ranks, taken in turn."""
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for at, rank in enumerate(ranks):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(ranks) + at))
    return z


def recluster_interleaved(df: DataFrame, columns: list[str], tie_breakers: tuple[str, ...] = (), bits: int = 8,
                          partitions: int | None = None) -> DataFrame:
    """Order rows by a Z-order value so each column gets equal weight for skipping.

    A value counts by its rank among ``2 ** bits`` quantiles of its column, so a few
    far-off values do not press all others together.  Rows with one Z-order
    value are split over several tasks by the ``tie_breakers``.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    shares = [at / (1 << bits) for at in range(1, 1 << bits)]
    splits = [[-math.inf, *sorted(set(found)), math.inf]
              for found in numbers.approxQuantile(columns, shares, 0.25 / (1 << bits))]
    ranked = df.select("*", *[F.col(c).cast("double").alias(f"__value_{c}") for c in columns])
    ranked = Bucketizer(splitsArray=splits, inputCols=[f"__value_{c}" for c in columns],
                        outputCols=[f"__rank_{c}" for c in columns], handleInvalid="keep").transform(ranked)
    # a frequent value leaves fewer different quantiles, which are spread over all bits again; nulls come last
    ranks = [F.least(F.floor(F.col(f"__rank_{c}") * F.lit((1 << bits) / (len(found) - 1))), F.lit((1 << bits) - 1)).cast("long")
             for c, found in zip(columns, splits)]
    z = interleaved_bits(ranks, bits)
    spread = ranked.withColumn("z_value", z).drop(*[f"__{kind}_{c}" for c in columns for kind in ("value", "rank")])
    keys = ["z_value", *tie_breakers]
    return (spread.repartitionByRange(partitions, *keys) if partitions else spread.repartitionByRange(*keys)) \
        .sortWithinPartitions(*keys)
