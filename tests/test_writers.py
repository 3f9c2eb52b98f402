"""Table writers: declared types, positional and named appends, CTAS."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from ledgerline.operators.layout import unique_name
from ledgerline.session import job_folder
from ledgerline.sources.writers import create_table_as, insert_select, write_table


def test_write_then_insert_by_position_and_by_name(spark):
    folder = job_folder(spark, "writers")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("amount", T.DecimalType(15, 2)),
                           T.StructField("note", T.StringType())])
    path = os.path.join(folder, "t")
    write_table(spark.createDataFrame([(1, "1.50", "a")], "k int, amount string, note string"), path, schema)
    insert_select(spark, spark.createDataFrame([(2, 2.25, "b")], "x int, y double, z string"), path)
    insert_select(spark, spark.createDataFrame([("3.10", 3)], "a string, b int"), path, ["amount", "k"])
    stored = spark.read.parquet(path)
    assert stored.schema == schema
    rows = sorted((r["k"], str(r["amount"]), r["note"]) for r in stored.collect())
    assert rows == [(1, "1.50", "a"), (2, "2.25", "b"), (3, "3.10", None)]
    assert any(name.endswith(".zstd.parquet") for name in os.listdir(path.replace("file:", "")))


def test_create_table_as(spark):
    folder = job_folder(spark, "ctas")
    name = unique_name("ctas")
    table = create_table_as(spark, spark.range(5).selectExpr("id * 2 AS doubled"), name, os.path.join(folder, name))
    assert sorted(r[0] for r in table.collect()) == [0, 2, 4, 6, 8]
