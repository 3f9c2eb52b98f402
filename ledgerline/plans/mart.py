"""The web shop's monthly sales mart: a stored table filled by ranges of sale years.

Every insert writes its months to a folder of its own and then records the years
it covers.  A year counts with its latest insert only, so repeating one doubles
no row and nothing is overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.progress import ProgressLog, read_folders, read_or_default
from ..session import job_folder
from .lake import WEB_SALES_CDC_UPSERT_SQL, YEAR, sale_year, web_sales_cdc_upsert

MART_SCHEMA = "sale_month date, ws_warehouse_sk int, orders bigint, sales bigint, quantity bigint, revenue double"


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, sales, quantity and revenue per sale month and warehouse; sales without a time are left out."""
    return (sales.where(F.col("ws_sales_time").isNotNull())
            .groupBy(F.trunc("ws_sales_time", "month").alias("sale_month"), "ws_warehouse_sk")
            .agg(F.count_distinct("ws_order_number").alias("orders"), F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("ws_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                 F.coalesce(F.sum(F.col("ws_quantity") * F.col("ws_sales_price")), F.lit(0.0)).alias("revenue")))


class MonthlyMart:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = ProgressLog(spark, folder, "load int, first_year int, last_year int, location string")

    def insert(self, sales: DataFrame, first_year: int, last_year: int) -> None:
        """Put the months of these sale years into the mart, in place of what it held of them."""
        location = self.log.new_folder("months")
        (monthly_sales(sales.where(sale_year().between(first_year, last_year)))
         .withColumn(YEAR, F.year("sale_month")).repartition(YEAR)
         .write.partitionBy(YEAR).parquet(location))
        self.log.append(len(self.log.rows()) + 1, first_year, last_year, location)

    def read(self) -> DataFrame:
        current: dict[int, str] = {}
        for load in sorted(self.log.rows(), key=lambda row: row["load"]):
            written = read_or_default(
                lambda: self.spark.read.parquet(load["location"]).select(YEAR).distinct().collect(), [])
            current = {year: path for year, path in current.items()
                       if not load["first_year"] <= year <= load["last_year"]}
            current |= {row[0]: os.path.join(load["location"], f"{YEAR}={row[0]}") for row in written}
        return read_folders(self.spark, list(current.values()), MART_SCHEMA)


def web_sales_monthly_mart(spark: SparkSession, source: str, state_folder: str | None = None) -> DataFrame:
    """Create the mart from the current sales before 2001, insert the later years and check the sales count."""
    sales = web_sales_cdc_upsert(spark, source)
    mart = MonthlyMart(spark, state_folder or job_folder(spark, "monthly_mart"))
    mart.insert(sales, 0, 2000)
    mart.insert(sales, 2001, 9999)
    held = mart.read().agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0]
    dated = sales.where(F.col("ws_sales_time").isNotNull()).count()
    if held != dated:
        raise ValueError(f"the mart holds {held} sales, its source {dated}")
    return mart.read()


WEB_SALES_MONTHLY_MART_SQL = f"""
SELECT CAST(date_trunc('month', ws_sales_time) AS DATE) AS sale_month, ws_warehouse_sk,
       count(DISTINCT ws_order_number) AS orders, count(*) AS sales,
       CAST(coalesce(sum(ws_quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(ws_quantity * ws_sales_price), 0) AS revenue
FROM ({WEB_SALES_CDC_UPSERT_SQL}) WHERE ws_sales_time IS NOT NULL GROUP BY 1, 2
"""
