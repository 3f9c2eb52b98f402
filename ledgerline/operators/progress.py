"""Append-only progress logs for jobs that run in steps.

Every step writes its output to a folder of its own (never reused, so a
retried step never overwrites or deletes anything) and then appends one
row naming the step and that folder.  The log is the only state a restart
needs: steps found in it are done, and their folders hold the results.
"""

from __future__ import annotations

import os
import uuid

from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

Read = TypeVar("Read")


def read_or_default(read: Callable[[], Read], default: Read) -> Read:
    """What ``read`` returns, or ``default`` where nothing has been written yet.

    Only a missing path and a folder without data files count as nothing
    written; any other failure is raised, so a broken read never looks like an empty table.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return default


class ProgressLog:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.made: list[str] = []

    @property
    def path(self) -> str:
        return os.path.join(self.folder, "_progress")

    def rows(self) -> list[Row]:
        """All recorded steps; the log holds one small row per step."""
        return read_or_default(lambda: self.spark.read.schema(self.schema).parquet(self.path).collect(), [])

    def append(self, *values) -> None:
        self.extend([tuple(values)])

    def extend(self, rows: list[tuple]) -> None:
        """Record several steps in one file: all of them or none."""
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)

    def new_folder(self, label: str) -> str:
        """A folder no earlier attempt has used."""
        self.made.append(os.path.join(self.folder, f"{label}-{uuid.uuid4().hex[:12]}"))
        return self.made[-1]

    def remove(self, path: str) -> bool:
        """Delete a file or folder that this object wrote itself; anything else is left and gives false."""
        jvm = self.spark.sparkContext._jvm
        wanted = jvm.org.apache.hadoop.fs.Path(path)
        own = [jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath() for folder in self.made]
        if not any(f"{wanted.toUri().getPath()}/".startswith(f"{folder}/") for folder in own):
            return False
        return wanted.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(wanted, True)


def read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Union of the Parquet files in ``folders`` under one schema (empty when none)."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
