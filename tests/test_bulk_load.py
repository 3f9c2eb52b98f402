"""Tables written as delimited text and loaded again; the values are made up to break lines and fields."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from ledgerline.plans.loading import LoadIncomplete, control_totals, load_folders, rejected_rows
from ledgerline.session import job_folder
from ledgerline.sources.delimited import write_delimited

SCHEMA = "k bigint, s string, t string, m decimal(15,2), d date, x double, at timestamp_ntz"
odd_text = st.none() | st.text(alphabet="ab |\\\n\r\tNnx7c\"'é\x00 ", max_size=9) | st.sampled_from(
    ["", "\\N", "\\\\N", "NULL", "\\n", "\\x7c", " x "])
rows = st.tuples(st.none() | st.integers(-2**63, 2**63 - 1), odd_text, odd_text,
                 st.none() | st.decimals(-10**9, 10**9, places=2), st.none() | st.dates(dt.date(1, 1, 1)),
                 st.none() | st.floats(allow_nan=False), st.none() | st.datetimes(dt.datetime(1600, 1, 1)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=12))
def test_every_value_comes_back(spark, made):
    folder = job_folder(spark, "odd_text")
    table = spark.createDataFrame(made + made[:1], SCHEMA)
    write_delimited(table, os.path.join(folder, "text", "odd"))
    loaded = load_folders(spark, os.path.join(folder, "text"), {"odd": table.schema}, os.path.join(folder, "out"),
                          {"odd": len(made) + 1})["odd"]
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, table.collect()))
    assert rejected_rows(spark, os.path.join(folder, "out"), "odd").count() == 0


def test_bad_lines_are_put_aside_and_missing_rows_fail(spark):
    folder = job_folder(spark, "bad_text")
    schema = T.StructType.fromDDL("k bigint, d date")
    lines = ["1|1996-01-31", "x|1996-01-31", "2|1996-02-30", "3", "4|\\N", ""]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(os.path.join(folder, "text", "t"))
    loaded = load_folders(spark, os.path.join(folder, "text"), {"t": schema}, os.path.join(folder, "one"))["t"]
    assert sorted(map(tuple, loaded.collect())) == [(1, dt.date(1996, 1, 31)), (4, None)]
    rejects = {row.line: row.reason for row in rejected_rows(spark, os.path.join(folder, "one"), "t").collect()}
    assert rejects == {"x|1996-01-31": "k", "2|1996-02-30": "d", "3": "field_count", "": "field_count"}
    with pytest.raises(LoadIncomplete):
        load_folders(spark, os.path.join(folder, "text"), {"t": schema}, os.path.join(folder, "two"), {"t": 6})


def test_control_totals(spark):
    table = spark.createDataFrame([(1, "é|", Decimal("1.50")), (2, None, Decimal("-3.00")), (3, "", None)],
                                  "k int, s string, m decimal(15,2)")
    assert tuple(control_totals(table, "t").first()) == ("t", 3, 2, 2, Decimal("-1.50"))
    assert control_totals(table.select("s"), "t").first().amount_total is None
    assert control_totals(table.where("k = 3"), "t").first().amount_total is None
