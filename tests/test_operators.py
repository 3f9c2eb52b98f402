"""Operator laws on small tables built here; inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerline.functions.money import format_money_br
from ledgerline.operators.changes import (MergeConflict, apply_latest_changes, delete_rows, latest_changes,
                                          merge_changes, update_rows)
from ledgerline.operators.checks import constraint_rules, skew_report
from ledgerline.operators.history import UnknownVersion, VersionedTable
from ledgerline.plans.dashboard import top_n_per_group
from ledgerline.session import job_folder
from ledgerline.sources.delimited import orders_as_delimited, parse_order_lines

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# ---------------------------------------------------------------- row changes

def test_update_sees_old_values_and_delete_keeps_null_condition(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5), (3, 7, 8)], "k int, a int, b int")
    swapped = update_rows(df, {"a": F.col("b"), "b": F.col("a")}, F.col("k") != 2)
    assert sorted_rows(swapped) == [(1, 20, 10), (2, None, 5), (3, 8, 7)]
    kept = delete_rows(df, F.col("a") > 8)
    assert sorted_rows(kept) == [(2, None, 5), (3, 7, 8)]


def test_merge_routing(spark):
    target = spark.createDataFrame([(1, "t1"), (2, "t2"), (3, "t3"), (4, "t4")], "k int, v string")
    batch = spark.createDataFrame(
        [(1, "i1", "I"), (2, "u2", "U"), (3, "d3", "D"), (5, "i5", "I"), (6, "u6", "U"), (7, "d7", "D"),
         (None, "n", "U")], "k int, v string, operation string")
    merged = merge_changes(target, batch, ["k"])
    assert sorted_rows(merged) == sorted([(1, "t1"), (2, "u2"), (4, "t4"), (5, "i5"), (6, "u6"), (7, "d7"),
                                          (None, "n")], key=repr)
    strict = merge_changes(target, batch, ["k"], strict=True)
    assert (6, "u6") not in sorted_rows(strict) and (5, "i5") in sorted_rows(strict)


def test_merge_conflict(spark):
    target = spark.createDataFrame([(1, "t1")], "k int, v string")
    batch = spark.createDataFrame([(1, "a", "U"), (1, "b", "U")], "k int, v string, operation string")
    with pytest.raises(MergeConflict):
        merge_changes(target, batch, ["k"])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from("IUD"), st.integers(0, 99)), min_size=1, max_size=25),
       st.integers(1, 24))
def test_change_feed_split_does_not_matter(spark, feed, cut):
    rows = [(seq, op, key, value) for seq, (key, op, value) in enumerate(feed, start=1)]
    base = spark.createDataFrame([(k, -1) for k in range(0, 7, 2)], "k int, v int")
    schema = "change_seq long, operation string, k int, v int"
    whole = apply_latest_changes(base, latest_changes(spark.createDataFrame(rows, schema), ["k"]), ["k"])
    first = apply_latest_changes(base, latest_changes(spark.createDataFrame(rows[:cut] or [], schema), ["k"]),
                                 ["k"])
    second = apply_latest_changes(first, latest_changes(spark.createDataFrame(rows[cut:] or [], schema), ["k"]),
                                  ["k"])
    assert sorted_rows(whole) == sorted_rows(second)
    expected = {k: -1 for k in range(0, 7, 2)}
    for _, op, k, v in rows:
        if op == "D":
            expected.pop(k, None)
        else:
            expected[k] = v
    assert sorted_rows(whole) == sorted(expected.items(), key=repr)


# ---------------------------------------------------------------- history

@SLOW
@given(st.lists(st.dictionaries(st.integers(0, 5), st.integers(0, 3), max_size=6), min_size=1, max_size=4))
def test_as_of_reads_equal_committed_states(spark, states):
    table = VersionedTable(spark, job_folder(spark, "history_law"), ["k"])
    for version, state in enumerate(states, start=1):
        df = spark.createDataFrame(sorted(state.items()), "k int, v int")
        table.commit(df, version, dt.datetime(2026, 1, version), "overwrite")
    for version, state in enumerate(states, start=1):
        assert sorted_rows(table.as_of_version(version)) == sorted(state.items())
    last = len(states)
    table.expire(last)
    assert sorted_rows(table.as_of_version(last)) == sorted(states[-1].items())
    if last > 1:
        with pytest.raises(UnknownVersion):
            table.as_of_version(1)


def test_version_log_counts(spark):
    table = VersionedTable(spark, job_folder(spark, "history_log"), ["k"])
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 1, dt.datetime(2026, 1, 1), "append")
    table.commit(spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], "k int, v string"), 2,
                 dt.datetime(2026, 1, 2), "overwrite")
    table.commit(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), 3, dt.datetime(2026, 1, 3), "delete")
    log = {r["version"]: (r["rows_inserted"], r["rows_updated"], r["rows_deleted"], r["parent_version"])
           for r in table.version_log().collect()}
    assert log == {1: (2, 0, 0, None), 2: (1, 1, 0, 1), 3: (0, 0, 1, 2)}
    diff = {r["k"]: r["change_type"] for r in table.version_diff(1, 3).collect()}
    assert diff == {1: "deleted", 2: "updated", 3: "inserted"}
    table.restore(1, 4, dt.datetime(2026, 1, 4))
    assert sorted_rows(table.as_of_version(4)) == [(1, "a"), (2, "b")]
    assert table.version_at(dt.datetime(2026, 1, 2, 12)) == 2


# ---------------------------------------------------------------- keys and ranking


@SLOW
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 200), st.integers(-5, 5)), min_size=1, max_size=60,
                unique_by=lambda t: (t[0], t[1])), st.integers(1, 5))
def test_top_n_equals_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], n, spread_by="k", buckets=4)
    expected = []
    for g in "ab":
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:n]
        expected += [(g, k, v, i) for i, (_, k, v) in enumerate(members, start=1)]
    assert sorted_rows(got.select("g", "k", "v", "rank")) == sorted(expected, key=repr)


# ---------------------------------------------------------------- text, JSON and money


def test_brazilian_number_format(spark):
    df = spark.createDataFrame([(Decimal("13134619647.09"),), (Decimal("-0.15"),), (Decimal("0.005"),)],
                               "x decimal(20,3)")
    assert [r[0] for r in df.select(format_money_br(F.col("x"))).collect()] == \
        ["13.134.619.647,09", "-0,15", "0,01"]


order_rows = st.tuples(
    st.integers(1, 10 ** 12), st.integers(1, 10 ** 9), st.sampled_from(["F", "O", "P", ""]),
    st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)), st.sampled_from(["1-URGENT", "5-LOW"]),
    st.text(alphabet="abcxyzçé -", max_size=8), st.integers(-5, 5), st.text(alphabet="abc ãõ.,;", max_size=20))


@SLOW
@given(st.lists(order_rows, min_size=1, max_size=20))
def test_export_then_parse_round_trip(spark, rows):
    schema = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2), "
              "o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority int, o_comment string")
    clean = [r[:6] + (r[6].strip(" "),) + (r[7],) + (r[8].strip(" "),) for r in rows]
    orders = spark.createDataFrame(clean, schema)
    lines = orders_as_delimited(orders).select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "line")
    parsed = parse_order_lines(lines)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    back = parsed.select(*[c.split()[0] for c in schema.split(", ")])
    assert sorted_rows(back) == sorted_rows(orders)


def test_parse_reasons(spark):
    # Staged lines made up for the test, one per failure kind.
    good = "1|2|O|10.50|1996-01-31|1-URGENT|clerk|0|fine|"
    lines = [("", None, "empty_line"), ("   ", None, "empty_line"), ("1|2|O|", None, "field_count"),
             ("x1|2|O|10.50|1996-01-31|1-URGENT|clerk|0|c|", "o_orderkey", "not_a_number"),
             ("1||O|10.50|1996-01-31|1-URGENT|clerk|0|c|", "o_custkey", "empty_value"),
             ("1|2|O|10,50|1996-01-31|1-URGENT|clerk|0|c|", "o_totalprice", "not_a_number"),
             ("1|2|O|10.505|1996-01-31|1-URGENT|clerk|0|c|", "o_totalprice", "not_a_number"),
             ("1|2|O|10.50|1996-02-30|1-URGENT|clerk|0|c|", "o_orderdate", "not_a_date"),
             ("1|2|O|10.50|1996-01-31|1-URGENT|clerk|x|c|", "o_shippriority", "not_a_number"),
             (" 1 | 2 |O|10.50|1996-01-31|1-URGENT|clerk|0|c|x|", None, "field_count"),
             (good, None, None), (" 1 | 2 |O|10.50|1996-01-31|1-URGENT|clerk|0|fine", None, None)]
    df = spark.createDataFrame([("f", i, text) for i, (text, _, _) in enumerate(lines)],
                               "file_name string, line_no int, line string")
    got = {r["line_no"]: (r["column_name"], r["reason"]) for r in parse_order_lines(df).collect()}
    assert got == {i: (c, reason) for i, (_, c, reason) in enumerate(lines)}


# ---------------------------------------------------------------- anti joins and checks


def test_skew_report_counts_empty_buckets(spark):
    df = spark.createDataFrame([(0,), (4,), (8,), (1,), (-3,)], "s long")
    rows = {r["bucket"]: r for r in skew_report(df, "s", 4).collect()}
    assert rows[0]["rows"] == 3 and rows[1]["rows"] == 2 and rows[2]["rows"] == 0
    assert rows[3]["imbalance_ratio"] is None and rows[3]["is_skewed"]


def test_constraint_rules(spark):
    df = spark.createDataFrame([(1, 1, "ab"), (1, 1, "éé"), (1, None, None), (2, 1, "a")],
                               "a long, b int, s string")
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in constraint_rules(df, "t", ["a", "b"], {"s": 3}).collect()}
    assert got == {("a", "not_null"): 0, ("b", "not_null"): 1, ("s", "not_null"): 1,
                   ("a,b", "primary_key"): 1, ("s", "max_length"): 1}


def test_left_range_join_keeps_unmatched_spine_rows(spark):
    from ledgerline.operators.joins import join_left_range
    spine = spark.createDataFrame([(1, 10), (1, 20), (2, 10)], "c int, m int")
    rows = spark.createDataFrame([(1, 8, "a"), (1, 15, "b"), (3, 10, "z")], "rc int, pm int, tag string")
    joined = join_left_range(spine, rows, "c", "rc", rows.pm, spine.m - 5, spine.m)
    got = sorted(((r["c"], r["m"], r["tag"]) for r in joined.collect()), key=repr)
    assert got == sorted([(1, 10, "a"), (1, 20, "b"), (2, 10, None)], key=repr)
