"""Schema evolution without rewriting data files.

An evolving table is a set of file batches plus a log of schema changes.
Each batch keeps the schema it was written with; a read maps every batch to
the current schema by replaying the changes made after it was written
(renames, dropped columns, added columns with their default), then unions
the batches by name.  Adding or renaming a column therefore touches no data
file.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .progress import read_or_default


class EvolvingTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _log_path(self) -> str:
        return os.path.join(self.folder, "_schema_log")

    def _log(self) -> list[dict]:
        rows = read_or_default(lambda: self.spark.read.parquet(self._log_path()).orderBy("seq").collect(), [])
        return [dict(json.loads(r["change"]), seq=r["seq"]) for r in rows]

    def _append_log(self, change: dict) -> int:
        seq = len(self._log()) + 1
        self.spark.createDataFrame([(seq, json.dumps(change))], "seq int, change string") \
            .write.mode("append").parquet(self._log_path())
        return seq

    def append(self, df: DataFrame) -> None:
        """Write a new batch of files; it records the schema version it was written at."""
        seq = len(self._log())
        name = f"batch-{len(self._batches()):05d}"
        df.write.parquet(os.path.join(self.folder, name))
        self.spark.createDataFrame([(name, seq)], "name string, written_at int") \
            .write.mode("append").parquet(os.path.join(self.folder, "_batch_log"))

    def _batches(self) -> list[tuple[str, int]]:
        path = os.path.join(self.folder, "_batch_log")
        rows = read_or_default(lambda: self.spark.read.parquet(path).orderBy("name").collect(), [])
        return [(r["name"], r["written_at"]) for r in rows]

    def rename_column(self, old: str, new: str) -> None:
        self._append_log({"op": "rename", "old": old, "new": new})

    def drop_column(self, name: str) -> None:
        self._append_log({"op": "drop", "name": name})

    def add_column(self, name: str, dtype: str, default=None) -> None:
        self._append_log({"op": "add", "name": name, "type": dtype, "default": default})

    def read(self) -> DataFrame:
        log = self._log()
        out = None
        for name, written_at in self._batches():
            df = self.spark.read.parquet(os.path.join(self.folder, name))
            for change in log:
                if change["seq"] <= written_at:
                    continue
                if change["op"] == "rename":
                    df = df.withColumnRenamed(change["old"], change["new"])
                elif change["op"] == "drop":
                    df = df.drop(change["name"])
                elif change["op"] == "add":
                    df = df.withColumn(change["name"], F.lit(change["default"]).cast(change["type"]))
            out = df if out is None else out.unionByName(df, allowMissingColumns=True)
        return out
