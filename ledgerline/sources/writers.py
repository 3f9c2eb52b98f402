"""Writing tables: typed ZSTD Parquet, appends cast to the target, and CTAS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None, codec: str = "zstd") -> None:
    """Create a Parquet table at ``path`` with the declared column types."""
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("error").option("compression", codec).parquet(path)


def insert_select(spark: SparkSession, df: DataFrame, target: str, columns: list[str] | None = None,
                  codec: str = "zstd") -> None:
    """Append a query result to the table at ``target``.

    Without ``columns`` the result binds to the target's columns by position;
    with them, the result's columns fill those target columns in order and
    the others are null.  Values are cast to the target's types.
    """
    schema = spark.read.parquet(target).schema
    names = columns or [f.name for f in schema.fields][:len(df.columns)]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(names)} target columns")
    given = dict(zip(names, df.columns))
    out = df.select(*[(F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])
    out.write.mode("append").option("compression", codec).parquet(target)


def create_table_as(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Store a query result as a new named table at ``path`` and return it."""
    df.write.mode("error").option("path", path).saveAsTable(name)
    return spark.table(name)
