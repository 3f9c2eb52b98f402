"""Z-order layout on made-up rows with far-off values and a key that holds a third of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators.layout import recluster_interleaved


def test_filters_on_each_key_skip_files_despite_outliers_and_a_hot_key(spark):
    draw = random.Random(6)
    rows = [(n, 7 if n % 3 == 0 else draw.randrange(1000), draw.randrange(1000)) for n in range(12000)]
    rows += [(12000, 10 ** 9, -10 ** 9), (12001, None, 5)]
    laid = recluster_interleaved(spark.createDataFrame(rows, "k long, a long, b long"), ["a", "b"], ("k",), partitions=16)
    files = laid.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), *[
        kind(c).alias(f"{name}_{c}") for c in "ab" for name, kind in (("low", F.min), ("high", F.max))]).collect()
    assert sum(file.n for file in files) == len(rows) and max(file.n for file in files) < 3 * len(rows) / 16
    for column in "ab":
        read = [sum(file[f"low_{column}"] <= value <= file[f"high_{column}"] for file in files) for value in range(20, 1000, 20)]
        assert sum(read) / len(read) <= 8  # of 16
