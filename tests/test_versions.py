"""Versioned tables: stops leave no trace, small changes stay small, unneeded files are found (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import UnknownVersion, VersionedTable
from ledgerline.plans import lake
from ledgerline.session import job_folder
from ledgerline.sources.tables import RAW_SCHEMAS

DAY = [dt.datetime(2026, 1, day) for day in range(1, 9)]
SALES = RAW_SCHEMAS["web_sales"]


def rows(frame):
    return sorted(map(str, frame.collect()))


def sale(order, year, quantity=1):
    return order, 1, quantity, 1.5, 3, None if year is None else dt.datetime(year, 6, 1)


def change(seq, kind, order, year, quantity=2):
    return seq, kind, *sale(order, year, quantity), dt.datetime(2002, 1, 1)


def stop(*_):
    raise KeyboardInterrupt


@pytest.fixture
def customers(spark):
    table = VersionedTable(spark, job_folder(spark, "versions_test"), ["k"])
    table.commit(spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k int, v string"), 1, DAY[0], "append")
    return table


def test_stopped_commit_leaves_no_trace(spark, customers, monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr(customers.log, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            customers.update({"v": F.lit("lost")}, F.col("k") == 1, 2, DAY[1])
    assert customers.latest_version() == 1
    customers.update({"v": F.lit("kept")}, F.col("k") == 2, 2, DAY[1])
    assert {row.k: row.v for row in customers.as_of_version(2).collect()} == {0: "v0", 1: "v1", 2: "kept", 3: "v3", 4: "v4"}


def test_small_changes_write_and_read_few_rows(spark, customers, capsys):
    customers.update({"v": F.lit("v3")}, F.col("k") >= 3, 2, DAY[1])
    assert rows(customers.history(after=1).select("k")) == ["Row(k=4)"]
    customers.delete(F.when(F.col("k") == 4, F.lit(None)).otherwise(F.col("k") == 0), 3, DAY[2])
    assert rows(customers.as_of_version(3).select("k")) == [f"Row(k={k})" for k in (1, 2, 3, 4)]
    customers.as_of_version(3).where("k = 1").explain()
    plan = capsys.readouterr().out
    assert "EqualTo(k,1)" in plan and "Join" not in plan
    customers.restore(1, 4, DAY[3])
    assert rows(customers.as_of_version(4)) == rows(customers.as_of_version(1))
    assert rows(customers.history(after=3).select("k")) == ["Row(k=0)", "Row(k=4)"]
    with pytest.raises(ValueError):
        customers.update({"k": F.lit(1)}, F.col("k") == 2, 5, DAY[4])


def test_expiry_removes_only_what_it_wrote(spark, customers):
    customers.delete(F.col("k") == 4, 2, DAY[1])
    customers.update({"v": F.lit("new")}, F.col("k") == 1, 3, DAY[2])
    before, old = rows(customers.as_of_version(3)), [entry["rows_path"] for entry in customers._entries()]
    other = VersionedTable(spark, customers.log.folder, ["k"])
    assert other.expire(2) == old[:2] and all(spark.read.parquet(path).count() for path in old)
    assert customers.expire(3) and rows(customers.as_of_version(3)) == before
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(old[2])
    with pytest.raises(UnknownVersion):
        customers.as_of_version(2)


def test_change_feed_stopped_before_any_write_resumes(spark, monkeypatch):
    sales = spark.createDataFrame([sale(n, 1998 + n % 3) for n in range(6)] + [sale(9, None)], SALES)
    feed = [change(1, "U", 0, 1998), change(2, "D", 1, 1999), change(3, "I", 7, 2001), change(4, "U", 9, None)]
    longer = feed + [change(5, "D", 0, 1998), change(6, "I", 1, 2000), change(6, "I", 1, 2000), change(7, "D", 8, 1998)]
    schema = RAW_SCHEMAS["web_sales_changes"]
    feed, longer = ([(*row[:2], *row[2:8], row[8]) for row in part] for part in (feed, longer))
    feed, longer = spark.createDataFrame(feed, schema), spark.createDataFrame(longer, schema)
    whole = lake.ChangeFeedTable(spark, job_folder(spark, "feed_whole"))
    whole.start(sales)
    whole.apply(longer)
    for step in ("append", "new_folder"):
        for writes in range(3):
            table = lake.ChangeFeedTable(spark, job_folder(spark, "feed_stopped"))
            table.start(sales)
            done, left = getattr(table.table.log, step), iter(range(writes))
            with monkeypatch.context() as patched:
                patched.setattr(table.table.log, step, lambda *a: stop() if next(left, None) is None else done(*a))
                try:
                    table.apply(feed)
                except KeyboardInterrupt:
                    assert table.table.latest()["version"] == 1
            table.apply(longer)
            assert rows(table.read()) == rows(whole.read())
    before = dict(whole.table.locations())
    whole.apply(spark.createDataFrame([change(8, "U", 2, 2000)], schema))
    assert {year for year, place in whole.table.locations() if before[year] != place} == {2000}


def test_merge_shares_files_and_leftovers_are_found_and_removed(spark):
    table = lake.sales_versions(spark, job_folder(spark, "leftovers"))
    table.commit("append", table.store(spark.createDataFrame([sale(n, 1998 + n % 3) for n in range(9)], SALES)))
    batch = spark.createDataFrame([(*sale(0, 1998), "I"), (*sale(1, 1999, 5), "U"), (*sale(50, 2001), "I")],
                                  SALES.simpleString()[7:-1].replace(":", " ") + ", operation string")
    lake.merge_sales(table, batch)
    first, second = dict(table.locations(1)), dict(table.locations(2))
    assert {year for year in second if second[year] != first.get(year)} == {1999, 2001}
    assert table.read().count() == 10
    table.store(table.read(parts={2000}))  # never committed
    table.expire(2)
    with pytest.raises(UnknownVersion):
        table.read(1)
    kept = rows(table.read())
    found = {(row.sale_year, row.reason): row.rows for row in table.unneeded_files().collect()}
    assert found == {(1999, "expired"): 3, (2000, "unfinished"): 3}
    assert lake.sales_versions(spark, table.log.folder).remove_unneeded() == 0  # not written by that object
    assert table.remove_unneeded() == 2 and table.remove_unneeded() == 0
    assert rows(table.read()) == kept


def test_compaction_leaves_large_files_alone(spark):
    table = lake.sales_versions(spark, job_folder(spark, "packing"))
    folder = os.path.join(table.log.folder, "small")
    made = [sale(n, 1998 + n % 2, n % 7) for n in range(4000)]
    for begin, end in ((0, 3000), (3000, 3010), (3010, 3020), (3020, 3030), (3030, 4000)):
        spark.createDataFrame(made[begin:end], SALES).withColumn("sale_year", lake.sale_year()).coalesce(1) \
            .write.mode("append").partitionBy("sale_year").parquet(folder)
    table.commit("append", table.stored_parts(folder))

    def files():
        found = table.read().groupBy("_metadata.file_path").agg(F.count("*").alias("n"), F.max("_metadata.file_size").alias("size"))
        return {row.file_path: (row.n, row.size) for row in found.collect()}
    before = files()
    target = max(size for _, size in before.values())
    table.compact(lake.KEYS, target)
    after = files()
    large = {path for path, (_, size) in before.items() if size >= 0.75 * target}
    assert large and large <= set(after) and len(after) < len(before)
    assert sum(n for n, _ in after.values()) == 4000
    table.compact(lake.KEYS, target)
    assert set(files()) >= large
    table.compact(lake.KEYS, target, spark.createDataFrame([(0, 1)], "ws_order_number long, ws_item_sk long"))
    assert table.read().count() == 3999 and len(large - set(files())) == 1
