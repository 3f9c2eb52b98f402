"""A star fed load by load: stops, repeats and load boundaries make no difference (made-up orders and changes)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import star, upkeep
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_raw

from .handmade import line, order, shopper, write_source

DAYS = [dt.date(1995, 5, 1), dt.date(1996, 1, 9), dt.date(1996, 1, 9), dt.date(1996, 3, 2), dt.date(1999, 1, 1)]


@pytest.fixture(scope="module")
def source(spark):
    change = [(42, "AUTOMOBILE", to, day, batch, dt.datetime(1996, batch + 1, 1)) for to, day, batch in [
        ("BUILDING", dt.date(1996, 1, 5), 1), ("machinery ", dt.date(1996, 2, 5), 3), ("FURNITURE", dt.date(1996, 1, 20), 4)]]
    return write_source(spark, {
        "region": [(0, "AMERICA")], "nation": [(0, "BRAZIL", 0)], "shoppers": [shopper(42, "AUTOMOBILE"), shopper(43, "BUILDING")],
        "segment_changes": [*change, change[0], (99, "BUILDING", "MACHINERY", dt.date(1996, 1, 1), 7, dt.datetime(1996, 8, 1))],
        "purchase_orders": [order(n, 42 + n % 3, day) for n, day in enumerate(DAYS)],
        "order_lines": [line(n, k, part=1) for n in range(6) for k in (1, 1, 2)]})


def arrivals(spark, source):
    load = F.greatest((F.year("o_orderdate") - 1996) * 12 + F.month("o_orderdate"), F.lit(0))
    return (read_raw(spark, source, "purchase_orders").withColumn("load_no", load), read_raw(spark, source, "order_lines"),
            read_raw(spark, source, "segment_changes").withColumn("load_no", F.col("batch_id")))


def new_star(spark, source, folder=None):
    products = spark.createDataFrame([(1, "p", "m", "b", "t", 1, "c", None, "c")], read_raw(spark, source, "products").schema)
    suppliers = spark.createDataFrame([(17, "s", "a", 0, "p", None, "c")], read_raw(spark, source, "suppliers").schema)
    return upkeep.StarUpkeep(spark, folder or job_folder(spark, "upkeep_test"), read_raw(spark, source, "shoppers"), products,
                             suppliers, read_raw(spark, source, "nation"), read_raw(spark, source, "region"))


def contents(star_):
    return [sorted(map(str, frame.collect())) for frame in (star_.report(), star_.fact(), star_.customers())]


def test_loads_one_by_one_together_or_after_a_stop_give_one_star(spark, source, monkeypatch):
    orders, lines, changes = arrivals(spark, source)
    whole = new_star(spark, source)
    assert whole.take(orders, lines, changes) == 5
    report = {row.load_no: tuple(row)[1:] for row in whole.report().collect()}
    assert {load: (row[0], row[1], row[3]) for load, row in report.items()} == {
        0: (3, 3, 0), 1: (3, 6, 1), 3: (3, 9, 1), 4: (0, 9, 0), 7: (0, 9, 0)}
    steps = new_star(spark, source)
    for load in range(8):
        steps.take(orders.where(F.col("load_no") <= load), lines, changes.where(F.col("load_no") <= load))
    assert contents(steps) == contents(whole)
    assert steps.take(orders, lines, changes) == 0
    stopped = new_star(spark, source)
    stopped.take(orders.where("load_no = 0"), lines, changes.where("load_no = 0"))
    with monkeypatch.context() as patched:
        def stop(rows):
            raise KeyboardInterrupt
        patched.setattr(stopped.log, "extend", stop)
        with pytest.raises(KeyboardInterrupt):
            stopped.take(orders.where("load_no < 4"), lines, changes.where("load_no < 4"))
    resumed = new_star(spark, source, stopped.log.folder)
    resumed.take(orders, lines, changes)
    assert contents(resumed) == contents(whole)
    resumed.check(lines)
    with pytest.raises(upkeep.FactMismatch):
        resumed.check(lines.limit(2))


def test_last_load_gives_the_star_built_at_once(spark, source):
    orders, lines, changes = arrivals(spark, source)
    made = new_star(spark, source)
    made.take(orders, lines, changes)
    expected = star.customer_dimension_from(read_raw(spark, source, "shoppers"), read_raw(spark, source, "segment_changes"))
    assert sorted(map(str, made.customers().collect())) == sorted(map(str, expected.collect()))
    built = star.fact_sales_from(lines, orders, expected, made.products, made.suppliers, made.geography)
    assert sorted(map(str, made.fact().collect())) == sorted(map(str, built.collect()))
