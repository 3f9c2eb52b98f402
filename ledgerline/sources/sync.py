"""Comparing two file stores to plan a one-way sync.

Each store is described by a listing: relative path, size in bytes and a
content checksum.  A full outer join on the path labels every file.  Of two real
folders, sizes are compared first and contents only where the sizes agree.  For
files held as line tables, listings are per-file aggregates that never gather a
file's lines in one place.
"""

from __future__ import annotations

import re
from itertools import islice
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder


#: Files whose contents are compared in one Spark job.
FILES_PER_JOB = 10_000


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Path relative to ``folder``, full ``location`` and size of every file under it; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(_relative(folder).alias("path"), F.col("path").alias("location"), F.col("length").alias("size"))


def _relative(folder: str) -> Column:
    root = re.escape(urlparse(folder).path.rstrip("/"))
    return F.regexp_extract(F.col("path"), f"^(?:[a-z0-9]+:(?://[^/]*)?)?{root}/(.*)$", 1)


def folder_sync_plan(spark: SparkSession, source: str, destination: str, delete: bool = True) -> DataFrame:
    """The sync plan of two folders; contents are read only of files whose path and size agree.

    Their SHA-256 digests are stored block by block, so that a job never
    receives more than ``FILES_PER_JOB`` file names per side.
    """
    listings = [folder_listing(spark, folder) for folder in (source, destination)]
    pairs = (listings[0].join(listings[1].withColumnRenamed("location", "other"), ["path", "size"])
             .select("location", "other").toLocalIterator())
    digests = job_folder(spark, "file_digests")
    spark.createDataFrame([], "location string, checksum string").write.parquet(digests)
    while block := list(islice(pairs, FILES_PER_JOB)):
        (spark.read.format("binaryFile").load([_escaped(path) for pair in block for path in pair])
         .select(F.col("path").alias("location"), F.sha2("content", 256).alias("checksum"))
         .write.mode("append").parquet(digests))
    known = spark.read.parquet(digests).distinct()
    return sync_plan(*[listing.join(known, "location", "left") for listing in listings], delete)


def _escaped(path: str) -> str:
    """A path for a reader that takes patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def line_table_listing(lines: DataFrame, path: str = "file_name", line_no: str = "line_no",
                       text: str = "line") -> DataFrame:
    """Listing of files held as one row per line.

    Size is the byte length of the lines plus one newline each; the checksum
    is a sum of per-line hashes of (line number, text), so it changes when any
    line changes, moves or disappears, and it is computed with partial sums.
    """
    per_line = lines.select(path, (F.octet_length(F.col(text)) + 1).alias("__bytes"),
                            F.xxhash64(F.col(line_no), F.col(text)).cast("decimal(38,0)").alias("__h"))
    return (per_line.groupBy(path)
            .agg(F.sum("__bytes").cast("bigint").alias("size"),
                 F.pmod(F.sum("__h"), F.lit(2 ** 63 - 1).cast("decimal(38,0)")).cast("string").alias("checksum"))
            .withColumnRenamed(path, "path"))


def sync_plan(source: DataFrame, destination: DataFrame, delete: bool = True) -> DataFrame:
    """Label each path ``new``, ``changed``, ``unchanged`` or ``delete``.

    With ``delete`` false, files only in the destination are ``kept``.
    """
    s = source.select("path", F.col("size").alias("source_size"), F.col("checksum").alias("source_checksum"))
    d = destination.select("path", F.col("size").alias("destination_size"),
                           F.col("checksum").alias("destination_checksum"))
    joined = s.join(d, "path", "full_outer")
    action = (F.when(F.col("destination_size").isNull() & F.col("destination_checksum").isNull(), "new")
              .when(F.col("source_size").isNull() & F.col("source_checksum").isNull(),
                    "delete" if delete else "kept")
              .when((F.col("source_size") == F.col("destination_size"))
                    & (F.col("source_checksum") == F.col("destination_checksum")), "unchanged")
              .otherwise("changed"))
    return joined.select("path", action.alias("action"), "source_size", "destination_size")
