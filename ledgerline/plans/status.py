"""Customer status over time: monthly activity, type 2 status intervals and
the periodic monthly snapshot with trailing 12-month orders and revenue.

A customer is *active* in month m when it bought in the 12 months before m
(m itself excluded) and its current balance is strictly above a floor.

Trailing windows are computed without a range join: purchases are first
reduced to one row per customer and month (distinct orders, revenue), so a
customer with very many lines costs no more than one with few.  These rows are
then gathered into one history per customer, which holds at most one entry per
calendar month.  Every reported month of a customer is summed from its history
alone, so the much more numerous customer-month rows are never moved.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import END_OF_TIME, date_from_key, date_key, month_series
from ..operators.joins import join_as_of
from ..operators.keys import surrogate_keys
from ..operators.progress import ProgressLog, read_folders
from ..session import job_folder
from .star import STAR_TABLES_SQL, StarModel, star_model

FIRST_MONTH = dt.date(1993, 1, 1)
LAST_MONTH = dt.date(1998, 12, 1)
LOOKBACK_MONTHS = 12
BALANCE_FLOOR = "-5000.00"


def _month_number(d: Column) -> Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def _month_from_number(n: Column) -> Column:
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def monthly_purchases(fact: DataFrame) -> DataFrame:
    """Per customer and purchase month: distinct orders and net revenue."""
    d = date_from_key(F.col("date_key"))
    return (fact.select("customer_key", "order_id", "net_revenue", _month_number(d).alias("month_no"))
            .groupBy("customer_key", "month_no")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("net_revenue").alias("revenue")))


def purchase_history(monthly: DataFrame) -> DataFrame:
    """One row per customer with its purchase months, at most one entry a month."""
    return monthly.groupBy("customer_key").agg(
        F.collect_list(F.struct("month_no", "orders", "revenue")).alias("purchases"))


def activity_flags(customers: DataFrame, fact: DataFrame, first: dt.date = FIRST_MONTH,
                   last: dt.date = LAST_MONTH, lookback: int = LOOKBACK_MONTHS,
                   floor: str = BALANCE_FLOOR) -> DataFrame:
    """Per customer (``customer_key``, ``balance``) and month: trailing totals and the active flag."""
    history = purchase_history(monthly_purchases(fact))
    return activity_from_history(customers.join(history, "customer_key", "left"), first, last, lookback, floor)


def activity_from_history(customers: DataFrame, first: dt.date, last: dt.date,
                          lookback: int = LOOKBACK_MONTHS, floor: str = BALANCE_FLOOR) -> DataFrame:
    """As :func:`activity_flags`, from customers that carry their ``purchases`` (null: none)."""
    lo, hi = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    near = F.filter(F.coalesce("purchases", F.array()), lambda p: p.month_no.between(lo - lookback, hi - 1))
    none = F.struct(F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(38,4)").alias("revenue"))

    def totals(month: Column) -> Column:
        return F.aggregate(
            F.filter("near", lambda p: p.month_no.between(month - lookback, month - 1)), none,
            lambda total, p: F.struct((total.orders + p.orders).alias("orders"),
                                      (total.revenue + p.revenue).cast("decimal(38,4)").alias("revenue")))

    months = F.transform(F.sequence(F.lit(lo), F.lit(hi)),
                         lambda month: F.struct(month.alias("month_no"), totals(month).alias("total")))
    rows = customers.select("customer_key", "balance", near.alias("near")).select(
        "customer_key", "balance", F.explode(months).alias("at"))
    orders = F.col("at.total.orders").cast("int")
    return rows.select(
        "customer_key", F.col("at.month_no").alias("month_no"),
        _month_from_number(F.col("at.month_no")).alias("month_start"), orders.alias("orders_12m"),
        F.round("at.total.revenue", 2).cast("decimal(18,2)").alias("revenue_12m"),
        ((orders > 0) & (F.col("balance") > F.lit(floor).cast("decimal(15,2)"))).alias("is_active"))


def monthly_activity(model: StarModel, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH,
                     lookback: int = LOOKBACK_MONTHS, floor: str = BALANCE_FLOOR) -> DataFrame:
    customers = model.table("dim_customer")
    flags = activity_flags(customers, model.fact, first, last, lookback, floor)
    return flags.select(F.col("customer_key").alias("customer_id"), "month_start", "is_active")


def monthly_customer_activity(spark: SparkSession, source: str) -> DataFrame:
    """Every shopper and month of 1993-1998 with the activity flag."""
    return monthly_activity(star_model(spark, source))


# ---------------------------------------------------------------- intervals

def status_intervals_from(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Collapse runs of equal ``is_active`` per customer into closed intervals."""
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    starts = (activity.withColumn("__prev", F.lag("is_active").over(by_month))
              .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("is_active")))
              .select("customer_id", "is_active", F.col("month_start").alias("valid_from")))
    by_start = Window.partitionBy("customer_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_start)
    runs = starts.select("customer_id", "is_active", "valid_from",
                         F.coalesce(F.date_sub(nxt, 1), F.lit(END_OF_TIME)).alias("valid_to"),
                         nxt.isNull().alias("is_current"))
    attrs = customers.select(F.col("customer_key").alias("customer_id"), "name", "segment",
                             "balance", "nation_key")
    return runs.join(attrs, "customer_id")


def build_status_intervals(spark: SparkSession, model: StarModel) -> DataFrame:
    runs = status_intervals_from(monthly_activity(model), model.table("dim_customer"))
    numbered = surrogate_keys(spark, runs, ["customer_id", "valid_from"], "status_key")
    return numbered.select("status_key", "customer_id", "name", "segment", "balance", "nation_key",
                           "is_active", "valid_from", "valid_to", "is_current")


_INTERVALS: dict[str, str] = {}


def status_intervals_model(spark: SparkSession, source: str) -> DataFrame:
    """The stored status interval dimension, written once per star."""
    model = star_model(spark, source)
    path = _INTERVALS.get(model.folder)
    if path is None:
        path = os.path.join(model.folder, "dim_customer_status")
        build_status_intervals(spark, model).write.parquet(path)
        _INTERVALS[model.folder] = path
    return spark.read.parquet(path)


def customer_status_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the type 2 status intervals with sequential keys."""
    model = star_model(spark, source)
    out = os.path.join(job_folder(spark, "status_intervals"), "dim_customer_status")
    build_status_intervals(spark, model).write.parquet(out)
    _INTERVALS[model.folder] = out
    return spark.read.parquet(out)


# ---------------------------------------------------------------- snapshot

SNAPSHOT_SCHEMA = ("date_key int, customer_key bigint, is_active boolean, orders_12m int, "
                   "revenue_12m decimal(18,2), year int")


class StatusSnapshot:
    """Monthly status snapshot of buyers, loaded one year at a time.

    Buyers are first stored with their purchases, reduced to one entry a
    month; each year is then computed from the months of that year and the
    year before (the lookback), written to a folder of its own and recorded
    in an append-only progress log.  Reading takes, per year, the latest load,
    so rerunning a year replaces its rows without duplicating them and
    without deleting the earlier files; :meth:`backfill` starts at the first
    year not recorded, which makes a stopped run resumable.
    """

    def __init__(self, spark: SparkSession, model: StarModel, folder: str,
                 lookback: int = LOOKBACK_MONTHS, floor: str = BALANCE_FLOOR):
        self.spark = spark
        self.model = model
        self.folder = folder
        self.lookback = lookback
        self.floor = floor
        self.log = ProgressLog(spark, folder, "year int, load int, location string")

    def finished_years(self) -> set[int]:
        return {int(r["year"]) for r in self.log.rows() if r["year"] is not None}

    def buyers(self, rows: list | None = None) -> DataFrame:
        """Customers with at least one purchase and their purchase months, stored once per snapshot folder."""
        rows = self.log.rows() if rows is None else rows
        location = next((r["location"] for r in rows if r["year"] is None and r["load"] == 0), None)
        if location is None:
            location = self.log.new_folder("buyers")
            (self.model.table("dim_customer").select("customer_key", "balance")
             .join(purchase_history(monthly_purchases(self.model.fact)), "customer_key").write.parquet(location))
            self.log.append(None, 0, location)
        return self.spark.read.parquet(location)

    def year_rows(self, year: int, buyers: DataFrame | None = None) -> DataFrame:
        flags = activity_from_history(self.buyers() if buyers is None else buyers, dt.date(year, 1, 1),
                                      dt.date(year, 12, 1), self.lookback, self.floor)
        return flags.select(date_key(F.col("month_start")).alias("date_key"), "customer_key", "is_active",
                            "orders_12m", "revenue_12m", F.lit(year).alias("year"))

    def load_year(self, year: int, buyers: DataFrame | None = None, load: int | None = None) -> None:
        location = self.log.new_folder(f"year-{year}")
        self.year_rows(year, buyers).write.parquet(location)
        self.log.append(year, len(self.log.rows()) + 1 if load is None else load, location)

    def backfill(self, first: int, last: int) -> DataFrame:
        rows = self.log.rows()
        done = {int(r["year"]) for r in rows if r["year"] is not None}
        todo = [y for y in range(first, last + 1) if y not in done]
        if todo:
            buyers = self.buyers(rows)
            load = max((r["load"] for r in rows), default=0) + 1
            for offset, year in enumerate(todo):
                self.load_year(year, buyers, load + offset)
        return self.read()

    def read(self) -> DataFrame:
        latest: dict[int, tuple[int, str]] = {}
        for r in self.log.rows():
            if r["year"] is not None and (r["year"] not in latest or r["load"] > latest[r["year"]][0]):
                latest[r["year"]] = (r["load"], r["location"])
        return read_folders(self.spark, [loc for _, loc in latest.values()], SNAPSHOT_SCHEMA).select(
            "date_key", "customer_key", "is_active", "orders_12m", "revenue_12m")


def one_pass_snapshot(model: StarModel, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH,
                      lookback: int = LOOKBACK_MONTHS, floor: str = BALANCE_FLOOR) -> DataFrame:
    """The same snapshot computed for all months at once."""
    buyers = model.table("dim_customer").join(purchase_history(monthly_purchases(model.fact)), "customer_key")
    flags = activity_from_history(buyers, first, last, lookback, floor)
    return flags.select(date_key(F.col("month_start")).alias("date_key"), "customer_key", "is_active",
                        "orders_12m", "revenue_12m")


def customer_status_snapshot_one_pass(spark: SparkSession, source: str) -> DataFrame:
    """The monthly snapshot for 1993-1998 computed for all months at once.

    Equal, row for row, to the year-by-year backfill; it serves as the check
    that loading one year at a time with a one-year lookback loses nothing.
    """
    return one_pass_snapshot(star_model(spark, source))


_SNAPSHOTS: dict[str, str] = {}


def snapshot_model(spark: SparkSession, source: str) -> DataFrame:
    """The stored snapshot for this star, backfilled once."""
    model = star_model(spark, source)
    folder = _SNAPSHOTS.get(model.folder)
    if folder is None:
        folder = os.path.join(model.folder, "snapshot")
        StatusSnapshot(spark, model, folder).backfill(FIRST_MONTH.year, LAST_MONTH.year)
        _SNAPSHOTS[model.folder] = folder
    return StatusSnapshot(spark, model, folder).read()


def customer_status_snapshot_backfill(spark: SparkSession, source: str, state_folder: str | None = None) -> DataFrame:
    """Backfill the snapshot year by year (1993-1998).

    Called again with the same ``state_folder``, it goes on with the first unfinished year.
    """
    model = star_model(spark, source)
    folder = state_folder or job_folder(spark, "status_snapshot")
    result = StatusSnapshot(spark, model, folder).backfill(FIRST_MONTH.year, LAST_MONTH.year)
    _SNAPSHOTS[model.folder] = folder
    return result


# ---------------------------------------------------------------- reports

def active_customers_on_date(spark: SparkSession, source: str, as_of: dt.date = dt.date(1996, 6, 1)) -> DataFrame:
    """Customers with an active interval holding ``as_of``."""
    intervals = status_intervals_model(spark, source)
    hit = intervals.where(F.col("is_active") & (F.col("valid_from") <= F.lit(as_of))
                          & (F.lit(as_of) <= F.col("valid_to")))
    return hit.agg(F.count_distinct("customer_id").alias("active_customers")).select(
        F.lit(as_of).alias("as_of"), "active_customers")


def active_customers_in_month(spark: SparkSession, source: str, month: dt.date = dt.date(1996, 6, 1)) -> DataFrame:
    """Active snapshot rows of one month; equals the interval count on its first day."""
    key = month.year * 10000 + month.month * 100 + 1
    snap = snapshot_model(spark, source).where(F.col("date_key") == key)
    return snap.agg(F.count_if(F.col("is_active")).alias("active_customers")).select(
        F.lit(dt.date(month.year, month.month, 1)).alias("month_start"), "active_customers")


def active_customer_trend(spark: SparkSession, source: str, first: dt.date = dt.date(1996, 1, 1),
                          last: dt.date = dt.date(1998, 12, 1)) -> DataFrame:
    """Active customers per month of the range, zero-filled."""
    lo = first.year * 10000 + first.month * 100 + 1
    hi = last.year * 10000 + last.month * 100 + 1
    counts = (snapshot_model(spark, source).where(F.col("date_key").between(lo, hi) & F.col("is_active"))
              .groupBy("date_key").agg(F.count(F.lit(1)).alias("active_customers")))
    months = month_series(spark, first, last).select(date_key(F.col("month_start")).alias("date_key"),
                                                     "month_start")
    return (months.join(counts, "date_key", "left")
            .select(F.date_format("month_start", "yyyy-MM").alias("year_month"),
                    F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers")))


def movements(snapshot: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and segment: active customers before, gained, returned, lost and now.

    ``snapshot`` has a row for every customer and month.  The windows hold one
    customer's months.
    """
    months = Window.partitionBy("customer_key").orderBy("date_key")
    now, before, earlier = F.col("is_active"), F.col("before"), F.col("earlier")
    flagged = snapshot.select(
        "customer_key", "date_key", "is_active",
        F.lag("is_active", 1, False).over(months).alias("before"),
        F.coalesce(F.max("is_active").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
        .alias("earlier"))
    return (flagged.join(customers.select("customer_key", "segment"), "customer_key")
            .groupBy(F.date_format(date_from_key(F.col("date_key")), "yyyy-MM").alias("year_month"), "segment")
            .agg(F.count_if(before).alias("opening"), F.count_if(now & ~before).alias("gained"),
                 F.count_if(now & ~before & earlier).alias("returned"), F.count_if(before & ~now).alias("lost"),
                 F.count_if(now).alias("closing")))


def active_customer_movements(spark: SparkSession, source: str) -> DataFrame:
    """Monthly churn of active customers by segment, 1993-1998."""
    return movements(snapshot_model(spark, source), star_model(spark, source).table("dim_customer"))


def long_active_customers(spark: SparkSession, source: str, min_months: int = 24) -> DataFrame:
    """Customers active in at least ``min_months`` snapshot months."""
    per_customer = (snapshot_model(spark, source).where(F.col("is_active"))
                    .groupBy("customer_key").agg(F.count(F.lit(1)).alias("months")))
    return per_customer.agg(F.count_if(F.col("months") >= min_months).alias("customers"))


def active_buyers_by_ship_month(spark: SparkSession, source: str, segment: str = "AUTOMOBILE",
                                year: int = 1997) -> DataFrame:
    """Distinct customers of a segment active on a line's ship date, by ship month."""
    model = star_model(spark, source)
    # one row per customer and day, so that a customer with many lines does not weigh on the join
    lines = (model.fact.where(F.col("ship_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
             .select("customer_key", "ship_date").distinct())
    intervals = (status_intervals_model(spark, source)
                 .where(F.col("is_active") & (F.col("segment") == segment))
                 .select("customer_id", "valid_from", "valid_to"))
    matched = join_as_of(lines, intervals, "customer_key", "customer_id", lines.ship_date)
    return (matched.groupBy(F.trunc("ship_date", "month").alias("month_start"))
            .agg(F.count_distinct("customer_key").alias("active_customers")))


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

# Monthly activity, snapshot and status intervals, as further CTEs after the star's.
STATUS_TABLES_SQL = """
, months AS (
    SELECT CAST(unnest(generate_series(DATE '1993-01-01', DATE '1998-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
), purchases AS (
    SELECT customer_key, make_date(date_key // 10000, (date_key // 100) % 100, 1) AS purchase_month,
           count(DISTINCT order_id) AS orders, sum(net_revenue) AS revenue
    FROM fact_sales GROUP BY 1, 2
), activity AS (
    SELECT c.customer_key AS customer_id, m.month_start, c.balance,
           coalesce(sum(p.orders), 0) AS orders_12m, coalesce(sum(p.revenue), 0) AS revenue_12m
    FROM dim_customer c CROSS JOIN months m
    LEFT JOIN purchases p ON p.customer_key = c.customer_key
     AND p.purchase_month >= m.month_start - INTERVAL 12 MONTH AND p.purchase_month < m.month_start
    GROUP BY c.customer_key, m.month_start, c.balance
), flags AS (
    SELECT customer_id, month_start, orders_12m > 0 AND balance > -5000.00 AS is_active, orders_12m, revenue_12m
    FROM activity
), snapshot AS (
    SELECT CAST(year(month_start) * 10000 + month(month_start) * 100 + 1 AS INTEGER) AS date_key,
           customer_id AS customer_key, is_active, CAST(orders_12m AS INTEGER) AS orders_12m,
           CAST(round(revenue_12m, 2) AS DECIMAL(18,2)) AS revenue_12m
    FROM flags WHERE customer_id IN (SELECT customer_key FROM fact_sales)
), numbered AS (
    -- within an unbroken run, the month number less the count of months in that state so far stays the same
    SELECT *, year(month_start) * 12 + month(month_start)
              - row_number() OVER (PARTITION BY customer_id, is_active ORDER BY month_start) AS run
    FROM flags
), runs AS (
    SELECT customer_id, is_active, min(month_start) AS valid_from,
           max(month_start) = (SELECT max(month_start) FROM flags) AS is_current,
           CASE WHEN max(month_start) = (SELECT max(month_start) FROM flags) THEN DATE '9999-12-31'
                ELSE last_day(max(month_start)) END AS valid_to
    FROM numbered GROUP BY customer_id, is_active, run
), intervals AS (
    SELECT row_number() OVER (ORDER BY r.customer_id, r.valid_from) AS status_key, r.customer_id, c.name,
           c.segment, c.balance, c.nation_key, r.is_active, r.valid_from, r.valid_to, r.is_current
    FROM runs r JOIN dim_customer c ON c.customer_key = r.customer_id
)
"""


def _status_sql(select: str) -> str:
    return STAR_TABLES_SQL + STATUS_TABLES_SQL + select


MONTHLY_CUSTOMER_ACTIVITY_SQL = _status_sql("SELECT customer_id, month_start, is_active FROM flags")

CUSTOMER_STATUS_SNAPSHOT_BACKFILL_SQL = _status_sql("SELECT * FROM snapshot")

CUSTOMER_STATUS_INTERVALS_SQL = _status_sql("SELECT * FROM intervals")

ACTIVE_CUSTOMERS_ON_DATE_SQL = _status_sql("""
SELECT DATE '1996-06-01' AS as_of, count(DISTINCT customer_id) AS active_customers
FROM intervals WHERE is_active AND valid_from <= DATE '1996-06-01' AND DATE '1996-06-01' <= valid_to
""")

ACTIVE_CUSTOMERS_IN_MONTH_SQL = _status_sql("""
SELECT DATE '1996-06-01' AS month_start, count(*) FILTER (WHERE is_active) AS active_customers
FROM snapshot WHERE date_key = 19960601
""")

ACTIVE_CUSTOMER_TREND_SQL = _status_sql("""
SELECT strftime(m.month_start, '%Y-%m') AS year_month, count(s.customer_key) AS active_customers
FROM (SELECT CAST(unnest(generate_series(DATE '1996-01-01', DATE '1998-12-01', INTERVAL 1 MONTH)) AS DATE)
      AS month_start) m
LEFT JOIN snapshot s ON s.date_key = year(m.month_start) * 10000 + month(m.month_start) * 100 + 1 AND s.is_active
GROUP BY 1
""")

ACTIVE_CUSTOMER_MOVEMENTS_SQL = _status_sql("""
, first_active AS (SELECT customer_key, min(date_key) AS since FROM snapshot WHERE is_active GROUP BY 1)
SELECT (s.date_key // 10000) || '-' || lpad(CAST((s.date_key // 100) % 100 AS VARCHAR), 2, '0') AS year_month, c.segment,
       count(*) FILTER (WHERE p.is_active) AS opening,
       count(*) FILTER (WHERE s.is_active AND p.is_active IS NOT TRUE) AS gained,
       count(*) FILTER (WHERE s.is_active AND p.is_active IS NOT TRUE AND f.since < s.date_key) AS returned,
       count(*) FILTER (WHERE p.is_active AND NOT s.is_active) AS lost,
       count(*) FILTER (WHERE s.is_active) AS closing
FROM snapshot s JOIN dim_customer c ON c.customer_key = s.customer_key
LEFT JOIN snapshot p ON p.customer_key = s.customer_key
 AND p.date_key = s.date_key - CASE WHEN s.date_key % 10000 = 101 THEN 8900 ELSE 100 END
LEFT JOIN first_active f ON f.customer_key = s.customer_key
GROUP BY 1, 2
""")

LONG_ACTIVE_CUSTOMERS_SQL = _status_sql("""
SELECT count(*) AS customers FROM (
    SELECT customer_key FROM snapshot WHERE is_active GROUP BY customer_key HAVING count(*) >= 24)
""")

ACTIVE_BUYERS_BY_SHIP_MONTH_SQL = _status_sql("""
SELECT CAST(date_trunc('month', f.ship_date) AS DATE) AS month_start, count(DISTINCT f.customer_key) AS active_customers
FROM fact_sales f JOIN intervals i ON i.customer_id = f.customer_key
 AND i.valid_from <= f.ship_date AND f.ship_date <= i.valid_to
WHERE f.ship_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31' AND i.is_active AND i.segment = 'AUTOMOBILE'
GROUP BY 1
""")
