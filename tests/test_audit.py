"""Outcomes of order lines, published revenue that stays as it was, statement shapes and erased keys."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators.history import VersionedTable
from ledgerline.plans import audit
from ledgerline.session import job_folder

from .handmade import D, line, order, shopper, write_source

DAY = dt.date(1996, 5, 5)


def source_with(spark, changes, lines, orders):
    return write_source(spark, {
        "region": [(0, "AMERICA")], "nation": [(0, "BRAZIL", 0)],
        "suppliers": [(17, "Supp-17", "addr", 0, "phone", D("10.00"), "c")],
        "products": [(1, "part one", "Maker", "Brand", "TYPE A B", 1, "BOX", D("100.00"), "c")],
        "shoppers": [shopper(1, "BUILDING"), shopper(2, "BUILDING", nation=9)],
        "segment_changes": changes, "purchase_orders": orders, "order_lines": lines})


def test_each_line_has_one_outcome(spark):
    lines = [line(1, 1), line(1, 1), line(1, 1), line(1, 2), line(1, 2, price="50.00"), line(1, 2, price="50.00"), line(1, 3),
             line(1, 3, part=8), line(2, 1), line(3, 1), line(4, 1), line(5, 1)]
    orders = [order(1, 1, DAY), order(2, 2, DAY), order(3, 77, DAY), order(4, 1, dt.date(1999, 1, 1))]
    found = audit.star_revenue_audit(spark, source_with(spark, [], lines, orders)).collect()
    assert {(row["outcome"], row["order_year"]): (row["line_count"], row["net_revenue"]) for row in found} == {
        ("clean", 1996): (2, D("180")), ("repeated", 1996): (3, D("225")), ("conflicting", 1996): (2, D("135")),
        ("no_master_data", 1996): (2, D("180")), ("no_customer", 1996): (1, D("90")), ("outside_calendar", 1999): (1, D("90")),
        ("no_order", None): (1, D("90"))}


def test_published_years_keep_their_figures(spark):
    folder = job_folder(spark, "published")
    orders, lines = [order(1, 1, DAY)], [line(1, 1)]
    first = audit.revenue_restatement(spark, source_with(spark, [], lines, orders), folder).collect()
    assert [tuple(row) for row in first] == [(1996, "AMERICA", "BUILDING", D("90"), D("0"), D("-9"), D("81"))]
    # the change is dated and loaded within the year, but arrives after its figures were published
    change = (1, "BUILDING", "MACHINERY", dt.date(1996, 6, 1), 6, dt.datetime(1996, 7, 1))
    later = audit.revenue_restatement(spark, source_with(spark, [change], lines, orders), folder).collect()
    assert {row["segment"]: tuple(row)[3:] for row in later} == {
        "BUILDING": (D("90"), D("-90"), D("0"), D("0")), "MACHINERY": (D("0"), D("90"), D("-9"), D("81"))}


def test_erased_keys_leave_every_version_and_file(spark):
    folder = job_folder(spark, "erasure")
    table = VersionedTable(spark, folder, ["k"])
    times = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    table.commit(spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string"), 1, times[0], "append")
    table.update({"v": F.lit("z")}, F.col("k") == 3, 2, times[1])
    table.delete(F.col("k") == 2, 3, times[2])
    gone = spark.createDataFrame([(2,), (9,)], "k int")
    commits = table.commits().collect()
    assert table.erase(gone) == []
    assert table.commits().collect() == commits
    assert [sorted(map(tuple, table.as_of_version(v).collect())) for v in (1, 2, 3)] == [[(1, "a"), (3, "c")], [(1, "a"), (3, "z")], [(1, "a"), (3, "z")]]
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema("k int")
    folders = [os.path.join(folder, name) for name in os.listdir(folder.removeprefix("file:")) if name.startswith("version")]
    assert stored.parquet(*folders).where("k = 2").isEmpty()
    before = table.log.rows()
    assert table.erase(gone) == [] and len(table.log.rows()) == len(before)
