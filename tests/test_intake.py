"""Staged order files are taken in once, the last line of an order counting."""

from __future__ import annotations

import os

from ledgerline.plans.intake import OrderIntake, staged_lines
from ledgerline.session import job_folder
from ledgerline.sources.tables import RAW_SCHEMAS


def order(key: int, clerk: str) -> str:
    return f"{key}|1|O|10.00|1997-01-02|LOW|{clerk}|0||"


def stage(spark, folder: str, name: str, lines: list[str]) -> None:
    spark.createDataFrame([(name, "\n".join(lines))], "file_name string, value string") \
        .write.mode("append").partitionBy("file_name").text(folder)


def test_files_are_taken_in_once_and_later_lines_win(spark):
    # made-up orders
    folder = job_folder(spark, "intake")
    staged = os.path.join(folder, "staged")
    stage(spark, staged, "in/a.tbl", [order(1, "first"), "", order(2, "old"), order(2, "new"), "broken|line"])
    assert [row["line_no"] for row in staged_lines(spark, staged).orderBy("line_no").collect()] == [1, 2, 3, 4, 5]

    def intake():
        return OrderIntake(spark, os.path.join(folder, "orders"),
                           spark.createDataFrame([], RAW_SCHEMAS["purchase_orders"]))

    assert intake().take_in(staged) == 1
    assert intake().take_in(staged) == 0
    stage(spark, staged, "in/b.tbl", [order(1, "second"), order(3, "third")])
    assert intake().take_in(staged) == 1
    rows = intake().table().select("o_orderkey", "o_clerk", "o_comment").collect()
    assert sorted(map(tuple, rows)) == [(1, "second", ""), (2, "new", ""), (3, "third", "")]


def test_lines_are_numbered_across_splits(spark):
    folder = os.path.join(job_folder(spark, "intake"), "staged")
    texts = {name: [f"{name} line {n}" if n % 7 else "" for n in range(1, count)] for name, count in (("a", 900), ("b", 40), ("c", 2))}
    for name, lines in texts.items():
        stage(spark, folder, name, lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 9
        found = {(row["file_name"], row["line_no"]): row["line"] for row in staged_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, n): line for name, lines in texts.items() for n, line in enumerate(lines, 1)}
