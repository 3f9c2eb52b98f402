"""A partitioned table whose versions share files.

A version is one log entry that names the folder or files of each partition.  A
change writes only the partitions it touches, each attempt to a folder of its
own, and its entry names the other partitions' files as they were.  The entry is
written last and in one piece: an attempt that stops before it belongs to no
version, and its files are found again as unneeded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .history import UnknownVersion
from .progress import ProgressLog, read_or_default

LOG = "version int, operation string, marker long, files array<struct<part:int,location:string>>, keep_from int"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Files of at least this share of the target size are not worth writing anew.
LARGE_ENOUGH = 0.75


class ManifestTable:
    """Versions of a table in ``folder``, partitioned by the whole number ``part``.

    ``write`` stores rows below a folder in one subfolder ``<part>=<value>`` per partition.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, part: str,
                 write: Callable[[DataFrame, str], None]):
        self.spark, self.schema, self.part, self.write = spark, schema, part, write
        self.log = ProgressLog(spark, folder, LOG)
        self.data_folder = os.path.join(folder, "data")

    def versions(self) -> list:
        """Readable versions, oldest first."""
        rows = self.log.rows()
        keep_from = max((row["keep_from"] for row in rows if row["keep_from"] is not None), default=0)
        return sorted((row for row in rows if row["files"] is not None and row["version"] >= keep_from),
                      key=lambda row: row["version"])

    def latest(self):
        return self.versions()[-1] if self.versions() else None

    def locations(self, version: int | None = None) -> list[tuple[int | None, str]]:
        """Partition and location of every folder or file of a version, the latest by default."""
        found = [row for row in self.versions() if version in (None, row["version"])]
        if not found:
            raise UnknownVersion(f"no readable version {version}")
        return [(entry["part"], entry["location"]) for entry in found[-1]["files"]]

    def read(self, version: int | None = None, parts: set | None = None) -> DataFrame:
        """The rows of a version, the latest by default, of the given partitions or of all."""
        paths = [location for part, location in self.locations(version) if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def store(self, rows: DataFrame) -> list[tuple[int | None, str]]:
        """Write rows to a new folder; they belong to no version yet."""
        folder = self.log.new_folder(os.path.join("data", "write"))
        self.write(rows, folder)
        return self.stored_parts(folder)

    def stored_parts(self, folder: str) -> list[tuple[int | None, str]]:
        """The partitions stored below ``folder`` and their locations."""
        values = read_or_default(lambda: self.spark.read.parquet(folder).select(self.part).distinct().collect(), [])
        return [(value, os.path.join(folder, f"{self.part}={NULL_FOLDER if value is None else value}")) for value, in values]

    def commit(self, operation: str, files: list[tuple[int | None, str]], marker: int | None = None) -> int:
        """Make ``files`` the next version."""
        version = (self.latest() or {"version": 0})["version"] + 1
        self.log.append(version, operation, marker, files, None)
        return version

    def replace(self, operation: str, rows: DataFrame, parts: set, marker: int | None = None) -> int:
        """A new version in which ``rows`` take the place of the partitions ``parts``; the others keep their files."""
        kept = [entry for entry in self.locations() if entry[0] not in parts]
        return self.commit(operation, kept + self.store(rows), marker)

    # ---------------------------------------------------------------- files

    def _listing(self, paths: list[str]) -> DataFrame:
        """File, partition and size below ``paths``; only the file system is asked."""
        if not paths:
            return self.spark.createDataFrame([], f"file string, {self.part} int, bytes long")
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(paths))
        return found.select(_file().alias("file"), F.regexp_extract(_file(), f"{self.part}=([^/]+)/[^/]*$", 1)
                            .try_cast("int").alias(self.part), F.col("_metadata.file_size").alias("bytes"))

    def expire(self, keep_from: int) -> None:
        """Make the versions before ``keep_from`` unreadable; their files stay until they are removed."""
        if all(row["version"] != keep_from for row in self.versions()):
            raise UnknownVersion(f"no readable version {keep_from}")
        self.log.append(keep_from, "expire", None, None, keep_from)

    def unneeded_files(self) -> DataFrame:
        """Files that no readable version names: file, partition, bytes, rows and ``reason``.

        ``reason`` is ``expired`` if an older version names the file, ``unfinished`` if none ever did.
        """
        kept = self.versions()
        needed = self._listing(sorted({entry["location"] for row in kept for entry in row["files"]}))
        named = [(_plain_path(entry["location"]),) for row in self.log.rows() for entry in row["files"] or ()]
        once = self.spark.createDataFrame(sorted(set(named)), "location string").withColumn("named", F.lit(True))
        rows = (self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.data_folder)
                .groupBy(_file().alias("file")).agg(F.count(F.lit(1)).alias("rows")))
        unneeded = self._listing([self.data_folder]).join(needed.select("file"), "file", "left_anti")
        path = F.regexp_replace("file", "^[a-z0-9]+:/*", "/")
        return (unneeded.join(rows, "file", "left")
                .join(once, (once.location == path) | (once.location == F.regexp_replace(path, "/[^/]*$", "")), "left")
                .groupBy("file", self.part, "bytes", "rows").agg(F.max("named").alias("named"))
                .select("file", self.part, "bytes", F.coalesce("rows", F.lit(0)).alias("rows"),
                        F.when(F.col("named"), "expired").otherwise("unfinished").alias("reason")))

    def remove_unneeded(self) -> int:
        """Remove the unneeded files that this object wrote itself; returns their number."""
        return sum(self.log.remove(row.file) for row in self.unneeded_files().select("file").toLocalIterator())

    def compact(self, keys: list[str], target_bytes: int, deletes: DataFrame | None = None) -> int:
        """A new version with the same visible rows, pending ``deletes`` folded in and small files united.

        The small files of a partition are packed, in order, into groups of about
        ``target_bytes``, and each group becomes one file.  Files near that size stay
        as they are unless they hold a deleted row.
        """
        part, sources = self.part, self.locations()
        rows = self.read().withColumn("file", _file())
        files = self._listing([location for _, location in sources])
        hit = (rows.join(deletes.select(*keys).distinct(), keys, "left_semi") if deletes is not None else rows.limit(0)) \
            .select("file").distinct().withColumn("hit", F.lit(True))
        before = F.sum("bytes").over(Window.partitionBy(part).orderBy("file")) - F.col("bytes")
        group = Window.partitionBy(part, "pack")
        packed = (files.join(hit, "file", "left").where((F.col("bytes") < LARGE_ENOUGH * target_bytes) | F.col("hit"))
                  .withColumn("pack", F.floor(before / F.lit(target_bytes)))
                  .withColumn("worthwhile", (F.count("file").over(group) > 1) | (F.count("hit").over(group) > 0)).where("worthwhile")
                  .select("file", part, F.struct(F.coalesce(F.col(part), F.lit(-1)), "pack").alias("pack")))
        plan_path = self.log.new_folder("compaction")
        packed.write.parquet(plan_path)
        plan = self.spark.read.parquet(plan_path)
        numbers = {row.pack: at for at, row in enumerate(plan.select("pack").distinct().orderBy("pack").collect())}
        if not numbers:
            return self.commit("replace", sources)
        slots = self.spark.createDataFrame([(tuple(pack), at) for pack, at in numbers.items()],
                                           T.StructType([plan.schema["pack"], T.StructField("slot", T.IntegerType())]))
        chosen = rows.join(plan.join(slots, "pack").select("file", part, "slot"), "file")
        if deletes is not None:
            chosen = chosen.join(deletes.select(*keys).distinct(), keys, "left_anti")
        folder = self.log.new_folder(os.path.join("data", "compacted"))
        (chosen.repartitionById(len(numbers), "slot").select(*self.schema.fieldNames(), part).sortWithinPartitions(*keys)
         .write.partitionBy(part).parquet(folder))
        untouched = files.join(plan.select("file"), "file", "left_anti").select(part, "file").collect()
        return self.commit("replace", [tuple(row) for row in untouched] + self.stored_parts(folder))


def _file() -> Column:
    """Path of the file that a row comes from, as it is passed to a reader."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _plain_path(location: str) -> str:
    return re.sub("^[a-z0-9]+:/*", "/", location)
