"""Accounting for the star's revenue: every source line, and every published year.

``star_revenue_audit`` gives each order line one outcome, so that lines left out
of the fact, repeated or in conflict can be reviewed with the revenue at stake.
``revenue_restatement`` keeps each year's revenue as it was published at the
year's end and explains how it differs under today's segments and formula.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import year_of_key
from ..operators.progress import ProgressLog, read_folders
from ..session import job_folder
from ..sources.tables import read_raw
from .metrics import VERSIONED_LINES_SQL, v2_revenue
from .star import CALENDAR_END, CALENDAR_START, STAR_TABLES_SQL, StarModel, customer_dimension_from, star_model


def line_outcomes(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, products: DataFrame, suppliers: DataFrame,
                  nation: DataFrame) -> DataFrame:
    """``outcome``, ``order_year``, ``line_count``, ``net_revenue`` and ``line`` for every different line.

    Repeated lines have a row of their own that counts the copies beyond the
    first.  ``line`` holds the source columns, but for clean lines.  Lines are
    shuffled once, on their order.
    """
    customers = (shoppers.groupBy("c_custkey").agg(F.min("c_nationkey").alias("n_nationkey"))
                 .join(nation.select("n_nationkey", F.lit(True).alias("has_nation")).distinct(), "n_nationkey", "left")
                 .select(F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("has_customer"), "has_nation"))
    dated = (orders.groupBy(F.col("o_orderkey").alias("l_orderkey")).agg(F.min(F.struct("o_orderdate", "o_custkey")).alias("o"))
             .select("l_orderkey", "o.*", F.lit(True).alias("has_order")).join(customers, "o_custkey", "left").drop("o_custkey"))
    parts = products.select(F.col("p_partkey").alias("l_partkey"), F.lit(True).alias("has_part")).distinct()
    makers = suppliers.select(F.col("s_suppkey").alias("l_suppkey"), F.lit(True).alias("has_supplier")).distinct()
    in_calendar = F.col("o_orderdate").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    left_out = (F.when(F.col("has_order").isNull(), "no_order").when(F.col("has_customer").isNull(), "no_customer")
                .when(F.col("has_part").isNull() | F.col("has_supplier").isNull() | F.col("has_nation").isNull(), "no_master_data")
                .when(~F.coalesce(in_calendar, F.lit(False)), "outside_calendar"))
    counted = (lines.join(dated, "l_orderkey", "left").join(parts, "l_partkey", "left").join(makers, "l_suppkey", "left")
               .groupBy(*lines.columns, F.year("o_orderdate").alias("order_year"), left_out.alias("left_out"))
               .agg(F.count(F.lit(1)).alias("copies")))
    loaded_lines = F.count(F.when(F.col("left_out").isNull(), 1)).over(Window.partitionBy("l_orderkey", "l_linenumber"))
    loaded = F.when(F.col("variants") > 1, "conflicting").otherwise("clean")

    def part(outcome, count):
        return F.struct(outcome.alias("outcome"), count.cast("bigint").alias("line_count"))

    parts_of_row = F.when(F.col("left_out").isNotNull(), F.array(part(F.col("left_out"), F.col("copies")))).otherwise(
        F.array(part(loaded, F.lit(1)), part(F.lit("repeated"), F.col("copies") - 1)))
    net = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(18,4)")
    return (counted.withColumn("variants", loaded_lines).withColumn("part", F.explode(parts_of_row)).where("part.line_count > 0")
            .select("part.outcome", "order_year", "part.line_count",
                    (net * F.col("part.line_count").cast("decimal(12,0)")).cast("decimal(38,4)").alias("net_revenue"),
                    F.when(F.col("part.outcome") != "clean", F.struct(*lines.columns)).alias("line")))


def star_revenue_audit(spark: SparkSession, source: str) -> DataFrame:
    """Order lines and revenue per outcome and order year; the lines are stored per outcome for review."""
    lines = read_raw(spark, source, "order_lines")
    stored = os.path.join(job_folder(spark, "revenue_audit"), "lines")
    line_outcomes(lines, *[read_raw(spark, source, name) for name in
                           ("purchase_orders", "shoppers", "products", "suppliers", "nation")]) \
        .write.partitionBy("outcome").parquet(stored)
    report = (spark.read.parquet(stored).groupBy("outcome", "order_year")
              .agg(F.sum("line_count").alias("line_count"), F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue")))
    counted = report.agg(F.coalesce(F.sum("line_count"), F.lit(0))).first()[0]
    if counted != lines.count():
        raise ValueError(f"{counted} of {lines.count()} order lines are accounted for")
    return report


# ---------------------------------------------------------------- published and restated revenue

_PUBLISHED = "order_year int, region string, segment string, published decimal(38,4)"


def revenue_by_segment(model: StarModel, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Net and commission-adjusted revenue per order year, region and the segment in ``customers``."""
    per_customer = (fact.join(model.table("dim_supplier").select("supplier_key", "commission"), "supplier_key")
                    .groupBy(year_of_key(F.col("date_key")).cast("int").alias("order_year"), "geography_key", "customer_key")
                    .agg(F.sum("net_revenue").alias("net"), F.sum(v2_revenue(F.col("net_revenue"), F.col("commission"))).alias("v2")))
    return (per_customer.join(customers.select("customer_key", "segment"), "customer_key")
            .join(model.table("dim_geography").select("geography_key", "region"), "geography_key")
            .groupBy("order_year", "region", "segment")
            .agg(F.sum("net").cast("decimal(28,4)").alias("net"), F.sum("v2").cast("decimal(28,8)").alias("v2")))


def publish_years(model: StarModel, log: ProgressLog) -> DataFrame:
    """The figures of all years as published; years that are published already stay as they are.

    A year is published with the segment changes that were loaded before its end.
    """
    published = {row["order_year"]: row["published_path"] for row in log.rows()}
    for year in range(CALENDAR_START.year, CALENDAR_END.year + 1):
        if year not in published:
            known = model.raw("segment_changes").where(F.col("loaded_at") < F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz"))
            published[year] = log.new_folder(f"published-{year}")
            (revenue_by_segment(model, model.fact_in_years(year), customer_dimension_from(model.raw("shoppers"), known))
             .select("order_year", "region", "segment", F.col("net").cast("decimal(38,4)").alias("published"))
             .write.parquet(published[year]))
            log.append(year, published[year])
    return read_folders(model.spark, list(published.values()), _PUBLISHED)


def revenue_restatement(spark: SparkSession, source: str, state_folder: str | None = None) -> DataFrame:
    """Published revenue, the effects of new segments and of the new formula, and restated revenue.

    Called again with the same ``state_folder``, published years keep their figures.
    """
    model = star_model(spark, source)
    log = ProgressLog(spark, state_folder or job_folder(spark, "published_revenue"), "order_year int, published_path string")
    zero = F.lit(0)
    then = publish_years(model, log).select("order_year", "region", "segment", F.col("published").cast("decimal(28,4)").alias("published"),
                                            zero.alias("net"), zero.alias("v2"))
    now = revenue_by_segment(model, model.fact, model.table("dim_customer")).select(
        "order_year", "region", "segment", zero.alias("published"), "net", "v2")
    sums = then.unionByName(now).groupBy("order_year", "region", "segment").agg(
        *[F.sum(name).cast(f"decimal(28,{scale})").alias(name) for name, scale in (("published", 4), ("net", 4), ("v2", 8))])
    restated = log.new_folder("restated")
    sums.select("order_year", "region", "segment", F.col("published").cast("decimal(38,4)").alias("published"),
                (F.col("net") - F.col("published")).cast("decimal(38,4)").alias("reclassification_effect"),
                (F.col("v2") - F.col("net")).cast("decimal(38,8)").alias("formula_effect"),
                F.col("v2").cast("decimal(38,8)").alias("restated")).write.parquet(restated)
    return spark.read.parquet(restated)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

STAR_REVENUE_AUDIT_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_lines) AS copy FROM order_lines
), joined AS (
    SELECT li.*, o.o_orderdate,
           CASE WHEN o.o_orderkey IS NULL THEN 'no_order' WHEN c.c_custkey IS NULL THEN 'no_customer'
                WHEN c.c_nationkey NOT IN (SELECT n_nationkey FROM nation) OR l_partkey NOT IN (SELECT p_partkey FROM products)
                  OR l_suppkey NOT IN (SELECT s_suppkey FROM suppliers) THEN 'no_master_data'
                WHEN year(o_orderdate) NOT BETWEEN 1992 AND 1998 THEN 'outside_calendar'
                WHEN copy > 1 THEN 'repeated' END AS fault
    FROM numbered li LEFT JOIN purchase_orders o ON o.o_orderkey = li.l_orderkey LEFT JOIN shoppers c ON c.c_custkey = o.o_custkey
), judged AS (
    SELECT *, coalesce(fault, CASE WHEN count(*) FILTER (WHERE fault IS NULL) OVER (PARTITION BY l_orderkey, l_linenumber) > 1
                                   THEN 'conflicting' ELSE 'clean' END) AS outcome
    FROM joined
)
SELECT outcome, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS line_count,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS net_revenue
FROM judged GROUP BY 1, 2
"""

REVENUE_RESTATEMENT_SQL = STAR_TABLES_SQL + VERSIONED_LINES_SQL + """
, at_close AS (
    SELECT y, c_custkey, arg_max(upper(trim(mktsegment_new)),
                                 struct_pack(v := valid_from, l := loaded_at, s := upper(trim(mktsegment_new)))) AS segment
    FROM changes, range(1992, 1999) years(y) WHERE year(loaded_at) <= y GROUP BY 1, 2
), both_segments AS (
    SELECT l.date_key // 10000 AS y, g.region, l.v1, l.v2, c.segment AS now, coalesce(a.segment, s.c_mktsegment) AS at_close
    FROM lines_v l JOIN dim_geography g ON g.geography_key = l.geography_key JOIN dim_customer c ON c.customer_key = l.customer_key
    JOIN shoppers s ON s.c_custkey = l.customer_key
    LEFT JOIN at_close a ON a.c_custkey = l.customer_key AND a.y = l.date_key // 10000
), sides AS (
    SELECT y, region, at_close AS segment, v1 AS published, 0 AS net, 0 AS v2 FROM both_segments
    UNION ALL SELECT y, region, now, 0, v1, v2 FROM both_segments
)
SELECT CAST(y AS INTEGER) AS order_year, region, segment, CAST(sum(published) AS DECIMAL(38,4)) AS published,
       CAST(sum(net) - sum(published) AS DECIMAL(38,4)) AS reclassification_effect,
       CAST(sum(v2) - sum(net) AS DECIMAL(38,8)) AS formula_effect, CAST(sum(v2) AS DECIMAL(38,8)) AS restated
FROM sides GROUP BY 1, 2, 3
"""
