"""The commission-adjusted revenue metric and its roll-out reports.

Two formula versions of line-level net revenue are published side by side:

* v1: the stored net revenue, extended price * (1 - discount);
* v2: v1 * (1 - commission of the line's supplier), exact to 8 places.

v1 is stored at scale 4 in ``decimal(18,4)`` and the commission is
``decimal(5,4)``, so the product is an exact ``decimal(25,8)``; casting the
inputs to these narrow types first keeps Spark from dropping a digit.
Suppliers are few and bounded, so their rates are replicated to the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import percent_half_up
from ..functions.dates import month_of_key, year_of_key
from ..session import job_folder
from .star import STAR_TABLES_SQL, StarModel, star_model, supplier_dimension_commission

LINE_COLUMNS = ["order_id", "line_number", "date_key", "customer_key", "product_key", "supplier_key",
                "geography_key", "quantity"]


def v2_revenue(net: Column, commission: Column) -> Column:
    return (net.cast("decimal(18,4)") * (1 - commission.cast("decimal(5,4)"))).cast("decimal(38,8)")


def with_commission(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    rates = suppliers.select("supplier_key", "commission")
    return fact.join(rates, "supplier_key", "inner")


def revenue_by_version(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per fact line: v1 and v2 net revenue."""
    lines = with_commission(fact, suppliers)
    return lines.select(*LINE_COLUMNS,
                        F.col("net_revenue").cast("decimal(38,8)").alias("v1"),
                        v2_revenue(F.col("net_revenue"), F.col("commission")).alias("v2"))


def publish_metric_views(spark: SparkSession, fact: DataFrame, suppliers: DataFrame) -> None:
    """Register the two formula versions as the views ``net_revenue_v1`` and ``net_revenue_v2``."""
    versions = revenue_by_version(fact, suppliers)
    for name in ("v1", "v2"):
        versions.select(F.lit(name).alias("formula_version"), *LINE_COLUMNS,
                        F.col(name).alias("net_revenue")).createOrReplaceTempView(f"net_revenue_{name}")


def commission_metric_rollout(spark: SparkSession, source: str) -> DataFrame:
    """Old and new line revenue side by side, two rows per fact line."""
    model = star_model(spark, source)
    suppliers = supplier_dimension_commission(spark, source)
    publish_metric_views(spark, model.fact, suppliers)
    return spark.table("net_revenue_v1").unionByName(spark.table("net_revenue_v2"))


def commission_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Suppliers per commission rate."""
    suppliers = supplier_dimension_commission(spark, source)
    return suppliers.groupBy("commission").agg(F.count(F.lit(1)).alias("suppliers"))


def _sums(model: StarModel, keys: list[Column]) -> DataFrame:
    versions = revenue_by_version(model.fact, model.table("dim_supplier"))
    return versions.groupBy(*keys).agg(F.sum("v1").alias("sum_v1"), F.sum("v2").alias("sum_v2"))


def metric_totals(spark: SparkSession, source: str) -> DataFrame:
    """Total v1, total v2 and v2 minus v1, each rounded once at the end."""
    sums = _sums(star_model(spark, source), [])
    values = F.array(
        F.struct(F.lit("v1").alias("series"), F.col("sum_v1").alias("value")),
        F.struct(F.lit("v2").alias("series"), F.col("sum_v2").alias("value")),
        F.struct(F.lit("v2_minus_v1").alias("series"), (F.col("sum_v2") - F.col("sum_v1")).alias("value")))
    return (sums.select(F.inline(values))
            .select("series", F.round(F.coalesce(F.col("value"), F.lit(0)), 2).cast("decimal(38,2)").alias("value")))


def metric_impact_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Yearly v1 and v2 revenue, the loss and its percentage of v1."""
    sums = _sums(star_model(spark, source), [year_of_key(F.col("date_key")).alias("year")])
    diff = (F.col("sum_v1") - F.col("sum_v2")).cast("decimal(30,8)")
    pct = percent_half_up(diff, F.col("sum_v1"))
    return sums.select(
        "year",
        F.round(F.col("sum_v1"), 2).cast("decimal(38,2)").alias("revenue_v1"),
        F.round(F.col("sum_v2"), 2).cast("decimal(38,2)").alias("revenue_v2"),
        F.round(diff, 2).cast("decimal(38,2)").alias("difference"),
        pct.cast("decimal(38,2)").alias("difference_pct"))


def monthly_revenue_aggregate(spark: SparkSession, source: str) -> DataFrame:
    """Store v2 revenue and line counts by year, month, region and segment."""
    model = star_model(spark, source)
    versions = revenue_by_version(model.fact, model.table("dim_supplier"))
    per_customer = (versions.groupBy(year_of_key(F.col("date_key")).alias("year"),
                                     month_of_key(F.col("date_key")).alias("month"),
                                     "geography_key", "customer_key")
                    .agg(F.sum("v2").alias("revenue_v2"), F.count(F.lit(1)).alias("line_count")))
    labelled = (per_customer
                .join(model.table("dim_customer").select("customer_key", "segment"), "customer_key")
                .join(F.broadcast(model.table("dim_geography").select("geography_key", "region")),
                      "geography_key"))
    out = job_folder(spark, "monthly_revenue_aggregate")
    (labelled.groupBy("year", "month", "region", "segment")
     .agg(F.sum("revenue_v2").cast("decimal(38,8)").alias("revenue_v2"),
          F.sum("line_count").cast("bigint").alias("line_count"))
     .write.parquet(out))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

VERSIONED_LINES_SQL = """
, lines_v AS (
    SELECT f.*, CAST(f.net_revenue AS DECIMAL(38,8)) AS v1,
           CAST(f.net_revenue * (1 - s.commission) AS DECIMAL(38,8)) AS v2
    FROM fact_sales f JOIN dim_supplier s ON s.supplier_key = f.supplier_key
)
"""


def _metric_sql(select: str) -> str:
    return STAR_TABLES_SQL + VERSIONED_LINES_SQL + select


_LINE_COLUMNS_SQL = ("order_id, line_number, date_key, customer_key, product_key, supplier_key, geography_key, "
                     "quantity")

COMMISSION_METRIC_ROLLOUT_SQL = _metric_sql(f"""
SELECT 'v1' AS formula_version, {_LINE_COLUMNS_SQL}, v1 AS net_revenue FROM lines_v
UNION ALL
SELECT 'v2' AS formula_version, {_LINE_COLUMNS_SQL}, v2 AS net_revenue FROM lines_v
""")

COMMISSION_DISTRIBUTION_SQL = _metric_sql("SELECT commission, count(*) AS suppliers FROM dim_supplier GROUP BY 1")

METRIC_TOTALS_SQL = _metric_sql("""
SELECT 'v1' AS series, CAST(round(coalesce(sum(v1), 0), 2) AS DECIMAL(38,2)) AS value FROM lines_v
UNION ALL SELECT 'v2', CAST(round(coalesce(sum(v2), 0), 2) AS DECIMAL(38,2)) FROM lines_v
UNION ALL SELECT 'v2_minus_v1', CAST(round(coalesce(sum(v2) - sum(v1), 0), 2) AS DECIMAL(38,2)) FROM lines_v
""")

METRIC_IMPACT_BY_YEAR_SQL = _metric_sql("""
SELECT CAST(date_key // 10000 AS INTEGER) AS year,
       CAST(round(sum(v1), 2) AS DECIMAL(38,2)) AS revenue_v1,
       CAST(round(sum(v2), 2) AS DECIMAL(38,2)) AS revenue_v2,
       CAST(round(sum(v1) - sum(v2), 2) AS DECIMAL(38,2)) AS difference,
       CAST(CASE WHEN sum(v1) <> 0 THEN round((sum(v1) - sum(v2)) * 100 / sum(v1), 2) END AS DECIMAL(38,2))
           AS difference_pct
FROM lines_v GROUP BY 1
""")

MONTHLY_REVENUE_AGGREGATE_SQL = _metric_sql("""
SELECT CAST(l.date_key // 10000 AS INTEGER) AS year, CAST((l.date_key // 100) % 100 AS INTEGER) AS month,
       g.region, c.segment, CAST(sum(l.v2) AS DECIMAL(38,8)) AS revenue_v2, count(*) AS line_count
FROM lines_v l JOIN dim_customer c ON c.customer_key = l.customer_key
JOIN dim_geography g ON g.geography_key = l.geography_key
GROUP BY 1, 2, 3, 4
""")
