"""Physical plans: pruning reaches the scan and co-located joins move no rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators.layout import scan_time_range, write_time_partitioned
from ledgerline.plans import lake, scd2, star, status
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_raw


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(extended=False)
    return capsys.readouterr().out


def test_time_range_scan_prunes_year_folders(spark, small, capsys):
    df = lake.web_sales_time_range_scan(spark, small)
    text = plan_of(df, capsys)
    assert "PartitionFilters: [isnotnull(sale_year" in text and "(sale_year#" in text
    assert "PushedFilters: [IsNotNull(ws_sales_time), GreaterThanOrEqual(ws_sales_time" in text


def test_year_bounded_fact_read_prunes_folders(spark, small, capsys):
    model = star.star_model(spark, small)
    text = plan_of(model.fact_in_years(1995).select("date_key", "net_revenue"), capsys)
    assert "order_year" in text and "PartitionFilters: [isnotnull(order_year" in text
    assert "ReadSchema: struct<date_key:int,net_revenue:decimal(18,4)>" in text


def test_one_month_filter_reads_one_month_folder(spark, medium, capsys):
    folder = os.path.join(job_folder(spark, "by_month"), "sales")
    write_time_partitioned(read_raw(spark, medium, "web_sales"), folder, "ws_sales_time",
                           {"sale_year": F.year("ws_sales_time"), "sale_month": F.month("ws_sales_time")})
    month = scan_time_range(spark.read.parquet(folder), "ws_sales_time", dt.datetime(2000, 3, 1),
                            dt.datetime(2000, 4, 1), "sale_year", "sale_month")
    filters = [line for line in plan_of(month, capsys).splitlines() if "PartitionFilters" in line]
    assert filters and "sale_month" in filters[0]
    assert {r[0] for r in month.select(F.month("ws_sales_time")).distinct().collect()} == {3}


def test_snapshot_year_moves_no_rows(spark, small, capsys):
    snapshot = status.StatusSnapshot(spark, star.star_model(spark, small), job_folder(spark, "unmoved"))
    assert "Exchange" not in plan_of(snapshot.year_rows(1996), capsys)


def test_check_of_many_parts_moves_no_lines(spark, capsys):
    lines = spark.createDataFrame([(1, 5), (2, 5), (3, 100_001), (4, None)], "l_linenumber int, l_partkey long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        kept = star.lines_with_known(lines, "l_partkey", spark.range(100_000))
        assert "Exchange hashpartitioning" not in plan_of(kept, capsys)
        assert sorted(row.l_linenumber for row in kept.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stored_fact_files_are_sorted_by_date(spark, medium):
    star.write_fact(star.star_model(spark, medium).fact, path := os.path.join(job_folder(spark, "sorted"), "fact"))
    stored = spark.read.parquet(path).select("date_key", F.input_file_name().alias("file"))
    days: dict[str, list[int]] = {}
    for day, file in stored.collect():
        days.setdefault(file, []).append(day)
    assert days and all(found == sorted(found) for found in days.values())


def test_type2_fact_is_derived_without_moving_lines(spark, small, capsys):
    stored = spark.read.parquet(star.star_model(spark, small).path("fact_sales"))
    assert "Exchange" not in plan_of(scd2.point_fact_at_versions(stored), capsys)
