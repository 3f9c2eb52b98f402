"""Batch-by-batch type 2 merge: replays, late changes and batch boundaries (made-up changes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans.scd2 import SCD2_COLUMNS, Scd2BatchMerge, scd2_dimension_from
from ledgerline.session import job_folder
from ledgerline.sources.tables import RAW_SCHEMAS

from .handmade import shopper

SHOPPERS = [shopper(1, "AUTOMOBILE"), shopper(2, "BUILDING"), shopper(3, "FURNITURE")]
CHANGES = [
    # customer 1 changes twice; the second change arrives first, the first change arrives late
    (1, "BUILDING", "HOUSEHOLD", dt.date(1997, 5, 1), 2, dt.datetime(1997, 6, 1)),
    (1, "AUTOMOBILE", "building ", dt.date(1996, 3, 1), 3, dt.datetime(1997, 7, 1)),
    # customer 2 changes to the segment it already has, then really changes
    (2, "BUILDING", "BUILDING", dt.date(1996, 1, 5), 1, dt.datetime(1996, 2, 1)),
    (2, "BUILDING", "MACHINERY", dt.date(1998, 1, 1), 3, dt.datetime(1998, 2, 1)),
    # an exact repeat and a change of an unknown customer
    (2, "BUILDING", "MACHINERY", dt.date(1998, 1, 1), 3, dt.datetime(1998, 2, 1)),
    (99, "BUILDING", "MACHINERY", dt.date(1998, 1, 1), 3, dt.datetime(1998, 2, 1)),
]


def rows(df):
    return sorted(tuple(r) for r in df.select(*SCD2_COLUMNS).collect())


def frames(spark):
    shoppers = spark.createDataFrame(SHOPPERS, RAW_SCHEMAS["shoppers"])
    changes = spark.createDataFrame(CHANGES, RAW_SCHEMAS["segment_changes"])
    return shoppers, changes


def test_batches_equal_one_pass_and_place_late_changes(spark):
    shoppers, changes = frames(spark)
    merge = Scd2BatchMerge(spark, job_folder(spark, "scd2_batches_test"), shoppers)
    result = merge.run(changes, [1, 2, 3])
    assert rows(result) == rows(scd2_dimension_from(shoppers, changes))
    versions = {(r["customer_id"], r["version"]): r for r in result.collect()}
    assert versions[(1, 2)]["segment"] == "BUILDING" and versions[(1, 2)]["valid_from"] == dt.date(1996, 3, 1)
    assert versions[(1, 3)]["segment"] == "HOUSEHOLD" and versions[(1, 3)]["is_current"]
    assert versions[(1, 1)]["valid_to"] == dt.date(1996, 2, 29)
    assert (2, 3) not in versions and versions[(2, 2)]["segment"] == "MACHINERY"
    assert not any(c == 99 for c, _ in versions)


def test_replayed_batch_changes_nothing(spark):
    shoppers, changes = frames(spark)
    merge = Scd2BatchMerge(spark, job_folder(spark, "scd2_replay_test"), shoppers)
    merge.run(changes, [1, 2, 3])
    before = rows(merge.dimension())
    assert not merge.apply(changes.where(F.col("batch_id") == 2), 2)
    assert rows(merge.dimension()) == before
    resumed = Scd2BatchMerge(spark, merge.folder, shoppers).run(changes, [1, 2, 3])
    assert rows(resumed) == before


def test_batch_boundaries_do_not_matter(spark):
    shoppers, changes = frames(spark)
    one = Scd2BatchMerge(spark, job_folder(spark, "scd2_one_batch"), shoppers)
    regrouped = changes.withColumn("batch_id", F.lit(7))
    assert rows(one.run(regrouped, [7])) == rows(scd2_dimension_from(shoppers, changes))
