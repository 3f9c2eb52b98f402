"""Registering existing files as named tables in the session catalog."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def namespace_for(source: str, prefix: str = "raw") -> str:
    """A database name tied to one source folder, so two folders never collide."""
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_{digest}"


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", database: str | None = None) -> str:
    """Make files at ``path`` queryable as ``name`` under a declared schema.

    Safe to repeat: an existing table of that name is left as it is.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}" if database else name
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING {fmt} LOCATION '{path}'")
    return qualified
