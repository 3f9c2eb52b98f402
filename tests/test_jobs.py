"""Job steps: repeatable registration, rebuild-and-swap rollback, column defaults, load budget."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.layout import unique_name
from ledgerline.operators.schema import EvolvingTable
from ledgerline.plans import loading
from ledgerline.plans.relayout import SwapCheckFailed, rebuild_and_swap
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_raw


def test_registration_is_repeatable(spark, small):
    first = sorted(map(tuple, loading.register_external_tables(spark, small).collect()))
    second = sorted(map(tuple, loading.register_external_tables(spark, small).collect()))
    assert first == second and len(first) == 11


def test_swap_rolls_back_when_rows_change(spark):
    folder = job_folder(spark, "swap")
    name = unique_name("facts")
    spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 1.5).cast("decimal(18,4)").alias("net_revenue"),
                           F.lit(1).cast("decimal(18,4)").alias("final_revenue")) \
        .write.parquet(os.path.join(folder, "v1"))
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{os.path.join(folder, 'v1')}'")
    with pytest.raises(SwapCheckFailed):
        rebuild_and_swap(spark, name, lambda df: df.where(F.col("k") > 0), os.path.join(folder, "bad"))
    assert spark.table(name).count() == 10
    kept = rebuild_and_swap(spark, name, lambda df: df.repartition(3, "k").sortWithinPartitions("k"),
                            os.path.join(folder, "good"))
    assert kept.count() == 10
    assert not spark.catalog.tableExists(f"{name}_backup")


def test_added_column_reads_default_for_old_rows(spark, small):
    table = EvolvingTable(spark, job_folder(spark, "evolving"))
    table.append(read_raw(spark, small, "web_customers").limit(5))
    table.add_column("c_loyalty_tier", "string", "BRONZE")
    table.rename_column("c_email_address", "c_email")
    table.append(spark.createDataFrame([(10 ** 9, "X" * 16, "A", "B", "a@b.example", "GOLD")],
                                       "c_customer_sk long, c_customer_id string, c_first_name string, "
                                       "c_last_name string, c_email string, c_loyalty_tier string"))
    rows = table.read().collect()
    assert len(rows) == 6 and "c_email_address" not in table.read().columns
    tiers = sorted(r["c_loyalty_tier"] for r in rows)
    assert tiers == ["BRONZE"] * 5 + ["GOLD"]


def test_load_fails_beyond_reject_budget(spark, small):
    lines = read_raw(spark, small, "landing_lines")
    with pytest.raises(loading.RejectBudgetExceeded):
        loading.load_orders(spark, lines, job_folder(spark, "budget"), max_errors=0)
    loaded = loading.load_orders(spark, lines, job_folder(spark, "budget_ok"))
    rejected = loading.order_load_rejects(spark, small)
    assert loaded.count() + rejected.count() == lines.count()


def test_mart_year_inserted_again_replaces_its_rows(spark, medium):
    from ledgerline.plans.mart import MonthlyMart

    sales = read_raw(spark, medium, "web_sales")
    mart = MonthlyMart(spark, job_folder(spark, "mart"))
    mart.insert(sales, 0, 2000)
    mart.insert(sales, 2001, 9999)
    once = mart.read().select("sale_month", "sales").collect()
    mart.insert(sales, 2000, 2000)
    assert sorted(mart.read().select("sale_month", "sales").collect()) == sorted(once)
    mart.insert(sales.limit(0), 2000, 2000)
    assert not mart.read().where(F.year("sale_month") == 2000).count()
