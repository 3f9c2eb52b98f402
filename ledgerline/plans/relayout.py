"""Physical re-layout of the sales fact: rebuild on a new distribution and
sort key under the same table name with a rollback path, and Z-ordering for
multi-column data skipping."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import beside
from ..operators.layout import recluster, recluster_interleaved, unique_name
from ..session import job_folder
from .star import FACT_COLUMNS, star_model


class SwapCheckFailed(RuntimeError):
    """The rebuilt table does not hold the same rows as the one it replaces."""


def fact_totals(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum("net_revenue").alias("net"),
                  F.sum("final_revenue").alias("final"))


def rebuild_and_swap(spark: SparkSession, name: str, rebuild, out: str) -> DataFrame:
    """Rebuild catalog table ``name`` with ``rebuild(df) -> df`` and swap it in.

    The rebuilt rows are written to ``out`` and their count and revenue totals
    compared first.  Only then is the current table renamed to a backup and the
    new one registered under its name; if that fails, the name goes back to
    the old table.  The backup entry is dropped at the end (its files stay).
    """
    backup = f"{name}_backup"
    old = spark.table(name)
    rebuild(old).write.mode("error").parquet(out)
    before = fact_totals(old).select(*[F.col(c).alias(f"old_{c}") for c in ("rows", "net", "final")])
    after = fact_totals(spark.read.parquet(out))
    same = beside(before, after).select(
        (F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("net").eqNullSafe(F.col("old_net"))
         & F.col("final").eqNullSafe(F.col("old_final"))).alias("same")).first()[0]
    if not same:
        raise SwapCheckFailed(f"rebuilt {name} differs from the original, which stays in place")
    spark.sql(f"ALTER TABLE {name} RENAME TO {backup}")
    try:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{out}'")
    except Exception:
        spark.sql(f"ALTER TABLE {backup} RENAME TO {name}")
        raise
    spark.sql(f"DROP TABLE {backup}")
    return spark.table(name)


def fact_recluster_swap(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the fact distributed by date key and sorted by date and geography."""
    model = star_model(spark, source)
    name = unique_name("fact_sales")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{model.path('fact_sales')}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    out = os.path.join(job_folder(spark, "fact_recluster"), "fact_sales")
    table = rebuild_and_swap(
        spark, name, lambda df: recluster(df, "date_key", ["date_key", "geography_key"],
                                          tie_breakers=("order_id", "line_number")), out)
    return table.select(*FACT_COLUMNS)


def interleaved_recluster(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite the fact ordered by a Z-order value over date, customer and product keys."""
    model = star_model(spark, source)
    out = os.path.join(job_folder(spark, "fact_zorder"), "fact_sales")
    recluster_interleaved(model.fact, ["date_key", "customer_key", "product_key"],
                          ("order_id", "line_number")).write.parquet(out)
    return spark.read.parquet(out).select(*FACT_COLUMNS, "z_value")
