"""Boundary cases of the star, type 2 and status models on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metrics, scd2, star, status

from .handmade import star_source


@pytest.fixture(scope="module")
def source(spark):
    return star_source(spark)


def test_revenue_measures(spark, source):
    fact = {r["order_id"]: r for r in star.build_star_schema(spark, source).collect()}
    assert fact[1]["net_revenue"] == Decimal("90.0000")
    assert fact[1]["final_revenue"] == Decimal("97.2000")
    assert fact[1]["date_key"] == 19960815
    rollout = metrics.commission_metric_rollout(spark, source).where(F.col("order_id") == 1).collect()
    by_version = {r["formula_version"]: r["net_revenue"] for r in rollout}
    assert by_version == {"v1": Decimal("90"), "v2": Decimal("81")}


def test_commission_of_supplier_17(spark, source):
    rates = {r["supplier_key"]: r["commission"] for r in star.supplier_dimension_commission(spark, source).collect()}
    assert rates[17] == Decimal("0.1000")


def test_type2_boundary(spark, source):
    dim = {r["customer_key"]: r for r in scd2.build_scd2_customer_star(spark, source).collect()}
    assert dim[421]["valid_to"] == dt.date(1996, 8, 14) and not dim[421]["is_current"]
    assert dim[422]["valid_from"] == dt.date(1996, 8, 15) and dim[422]["is_current"]
    assert dim[422]["segment"] == "BUILDING"
    assert dim[431]["valid_from"] == dt.date(1900, 1, 1) and dim[431]["valid_to"] == dt.date(9999, 12, 31)
    fact = {r["order_id"]: r["customer_key"] for r in scd2.scd2_star_model(spark, source).fact.collect()}
    assert fact[1] == 422 and fact[2] == 421


def test_activity_window_and_floor(spark, source):
    rows = status.monthly_customer_activity(spark, source).collect()
    active = {(r["customer_id"], r["month_start"]) for r in rows if r["is_active"]}
    months_43 = sorted(m for c, m in active if c == 43)
    assert months_43[0] == dt.date(1996, 4, 1) and months_43[-1] == dt.date(1997, 3, 1)
    assert len(months_43) == 12
    assert not any(c == 45 for c, _ in active)
    assert len(rows) == 4 * 72


def test_never_bought_customer(spark, source):
    intervals = status.customer_status_intervals(spark, source).where(F.col("customer_id") == 44).collect()
    assert len(intervals) == 1 and not intervals[0]["is_active"] and intervals[0]["is_current"]
    assert intervals[0]["valid_from"] == dt.date(1993, 1, 1)
    snapshot = status.customer_status_snapshot_backfill(spark, source)
    assert snapshot.where(F.col("customer_key") == 44).count() == 0
    assert snapshot.where(F.col("customer_key") == 43).count() == 72


def test_intervals_expand_back_to_months(spark, source):
    intervals = status.customer_status_intervals(spark, source).collect()
    expanded = set()
    for r in intervals:
        d = r["valid_from"]
        while d <= min(r["valid_to"], dt.date(1998, 12, 1)):
            expanded.add((r["customer_id"], d, r["is_active"]))
            d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    monthly = {(r["customer_id"], r["month_start"], r["is_active"])
               for r in status.monthly_customer_activity(spark, source).collect()}
    assert expanded == monthly
    keys = sorted(r["status_key"] for r in intervals)
    assert keys == list(range(1, len(keys) + 1))


def test_snapshot_rerun_replaces_year(spark, source):
    model = star.star_model(spark, source)
    from ledgerline.session import job_folder
    snap = status.StatusSnapshot(spark, model, job_folder(spark, "snapshot_test"))
    snap.backfill(1995, 1996)
    before = sorted(map(tuple, snap.read().collect()))
    snap.load_year(1996)
    assert sorted(map(tuple, snap.read().collect())) == before
    assert snap.finished_years() == {1995, 1996}
    full = status.one_pass_snapshot(model, dt.date(1995, 1, 1), dt.date(1996, 12, 1))
    assert sorted(map(tuple, full.collect())) == before


def test_calendar_first_day(spark, source):
    row = star.calendar_dimension_job(spark, source).where(F.col("date_key") == 19950101).first()
    assert row["weekday"] == 0 and row["is_weekend"] and row["year_quarter"] == "1995-Q1"
    assert row["weekday_name"] == "Sunday" and row["month_name"] == "January"


def test_dashboard_batch_interrupted_before_its_progress_row(spark, source, monkeypatch):
    from ledgerline.functions.dates import year_of_key
    from ledgerline.plans.dashboard import DashboardAggregate, dashboard_rows
    from ledgerline.session import job_folder
    model = star.star_model(spark, source)
    agg = DashboardAggregate(spark, job_folder(spark, "interrupted"), model.table("dim_customer"),
                             model.table("dim_geography"))
    year = year_of_key(F.col("date_key"))
    agg.refresh(model.fact.where(year < 1996), 0)
    original = agg.log.append

    def stop(*values):
        raise RuntimeError("stopped before the progress row")

    monkeypatch.setattr(agg.log, "append", stop)
    with pytest.raises(RuntimeError):
        agg.refresh(model.fact.where(year >= 1996), 1)
    monkeypatch.setattr(agg.log, "append", original)
    assert agg.refresh(model.fact.where(year >= 1996), 1)
    assert not agg.refresh(model.fact.where(year >= 1996), 1)
    expected = sorted(map(tuple, dashboard_rows(model).collect()), key=repr)
    assert sorted(map(tuple, agg.table().collect()), key=repr) == expected


def test_refreshed_dashboard_counts_returning_customers_once(spark, source):
    from ledgerline.plans.dashboard import DashboardAggregate, dashboard_rows
    from ledgerline.session import job_folder
    model = star.star_model(spark, source)
    agg = DashboardAggregate(spark, job_folder(spark, "returning"), model.table("dim_customer"), model.table("dim_geography"))
    agg.rebuild(model.fact, 0)
    for batch in (1, 2):
        agg.refresh(model.fact.where("customer_key = 42"), batch)
    twice = model.fact.where("customer_key = 42")
    expected = dashboard_rows(model, model.fact.unionByName(twice).unionByName(twice))
    assert sorted(map(tuple, agg.table().collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
