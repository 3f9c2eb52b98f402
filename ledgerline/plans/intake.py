"""Taking staged order files into the stored order table, each order once.

Staged files lie in one folder as text, each below ``file_name=<name>/``.  A run
takes in the files no earlier run has taken, writes the order table anew and then
records the run; a run stopped before that is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.progress import ProgressLog, read_folders
from ..session import job_folder
from ..sources.delimited import ORDER_FIELDS
from .loading import load_orders

ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]


def staged_lines(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of every staged file, or only of ``files(file_name)``.

    Large files are read in splits.  The lines are stored once with their split
    and their place in it; the splits' line counts then give the number that
    each split begins with, so no file has to fit into one task.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        "file_name", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    stored = job_folder(spark, "staged_lines")
    (lines if files is None else lines.join(files, "file_name", "left_semi")).write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    split = ["file_name", "path", "split"]
    earlier = Window.partitionBy("file_name").orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1)
    begins = (lines.groupBy(*split).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(begins, split).select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


class OrderIntake:
    """The order table in ``folder``, begun with ``orders`` and kept current from staged files."""

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        self.spark = spark
        self.first = orders.select(*ORDER_COLUMNS)
        self.log = ProgressLog(spark, folder, "run int, orders_path string, files_path string, load_path string")

    def table(self) -> DataFrame:
        runs = self.log.rows()
        return self.spark.read.parquet(max(runs, key=lambda run: run["run"])["orders_path"]) if runs else self.first

    def take_in(self, staged: str) -> int:
        """Take in the files of folder ``staged`` that are new; returns their number.

        Of several staged orders with one key the last file's last line counts.  It
        replaces the stored order of that key.  Lines that do not parse are put
        aside in the run's folder of rejects.
        """
        runs = self.log.rows()
        taken = read_folders(self.spark, [run["files_path"] for run in runs], "file_name string")
        files_path, load_path, orders_path = map(self.log.new_folder, ("files", "load", "orders"))
        (self.spark.read.format("binaryFile").load(staged).select("file_name").distinct().join(taken, "file_name", "left_anti")
         .write.parquet(files_path))
        files = self.spark.read.schema("file_name string").parquet(files_path)
        count = files.count()
        if count:
            loaded = load_orders(self.spark, staged_lines(self.spark, staged, files), load_path)
            latest = (loaded.groupBy("o_orderkey")
                      .agg(F.max_by(F.struct(*ORDER_COLUMNS[1:]), F.struct("file_name", "line_no")).alias("last"))
                      .select("o_orderkey", "last.*"))
            self.table().join(latest, "o_orderkey", "left_anti").unionByName(latest).write.parquet(orders_path)
            self.log.append(max((run["run"] for run in runs), default=0) + 1, orders_path, files_path, load_path)
        return count
