"""The star kept up to date load by load.

Orders, their lines and segment changes arrive in numbered loads.  A run takes
every load that no earlier run has taken, however many there are, in one pass:
it adds their lines to the stored fact, works out each customer's segment after
each load, and writes one log entry per load.  The log is written last and in one
file, so a run that stops before it leaves no trace, and the next run takes the
same loads again.
"""

from __future__ import annotations

import os
from decimal import Context, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.progress import ProgressLog, read_folders
from ..operators.scd import normalise_segment
from .star import (FACT_COLUMNS, STAR_TABLES_SQL, customer_dimension_from, fact_sales_from, geography_dimension_from,
                   product_dimension_from, supplier_dimension_from, write_fact)

FACT = ("date_key int, customer_key long, product_key long, supplier_key long, geography_key int, order_id long, "
        "line_number int, quantity decimal(15,2), extended_price decimal(15,2), discount decimal(15,2), tax decimal(15,2), "
        "gross_revenue decimal(18,4), net_revenue decimal(18,4), final_revenue decimal(18,4), return_flag string, "
        "line_status string, ship_date date, receipt_date date")
LOG = ("load_no int, lines_added long, lines_total long, net_revenue_total decimal(38,4), segments_overwritten long, "
       "fact_path string, segments_path string")
#: Per customer, the change that decides its segment: the latest by date, then by arrival, then by name.
SEGMENTS = "c_custkey long, latest struct<valid_from:date,loaded_at:timestamp_ntz,segment:string>"


class FactMismatch(RuntimeError):
    """The stored fact does not hold the lines that the log counts."""


class StarUpkeep:
    """A star in ``folder`` over fixed master data, fed by loads of orders, lines and segment changes.

    Arriving tables have a column ``load_no``.  An order and its lines come in
    the same load.  Loads up to the last recorded one are ignored, so a repeated
    load changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, shoppers: DataFrame, products: DataFrame,
                 suppliers: DataFrame, nation: DataFrame, region: DataFrame):
        self.spark, self.shoppers = spark, shoppers
        self.products, self.suppliers = product_dimension_from(products), supplier_dimension_from(suppliers)
        self.geography = geography_dimension_from(nation, region)
        self.log = ProgressLog(spark, folder, LOG)

    def loads(self) -> list:
        """Recorded loads, oldest first."""
        return sorted(self.log.rows(), key=lambda load: load["load_no"])

    def report(self) -> DataFrame:
        return self.spark.createDataFrame([tuple(load)[:5] for load in self.loads()], LOG.split(", fact_path")[0])

    def fact(self) -> DataFrame:
        """All fact lines so far."""
        paths = dict.fromkeys(load["fact_path"] for load in self.loads() if load["lines_added"])
        if not paths:
            return self.spark.createDataFrame([], FACT)
        return (self.spark.read.schema(FACT).option("basePath", os.path.join(self.log.folder, "fact")).parquet(*paths)
                .select(*FACT_COLUMNS))

    def latest_changes(self) -> DataFrame:
        loads = self.loads()
        stored = read_folders(self.spark, [loads[-1]["segments_path"]] if loads else [], SEGMENTS + ", current boolean")
        return stored.where("current").drop("current")

    def customers(self) -> DataFrame:
        """The customer dimension with the segments as of the last load."""
        latest = self.latest_changes().select("c_custkey", F.col("latest.valid_from").alias("valid_from"),
                                              F.col("latest.loaded_at").alias("loaded_at"),
                                              F.col("latest.segment").alias("mktsegment_new"))
        return customer_dimension_from(self.shoppers, latest)

    def take(self, orders: DataFrame, lines: DataFrame, changes: DataFrame) -> int:
        """Take the loads after the last recorded one; returns their number.

        ``orders`` and ``changes`` carry ``load_no``; of ``lines`` those of the new orders are taken.
        """
        done = self.loads()
        last = done[-1]["load_no"] if done else None
        new = F.lit(True) if last is None else F.col("load_no") > last
        # the folders of all runs are partitions of one fact table
        fact_path, segments_path = self.log.new_folder(os.path.join("fact", "run=r")), self.log.new_folder("segments")
        customers = self.shoppers.select(F.col("c_custkey").alias("customer_key"), F.col("c_nationkey").alias("nation_key"))
        write_fact(fact_sales_from(lines, orders.where(new), customers, self.products, self.suppliers, self.geography,
                                   order_columns=("load_no",)), fact_path)
        self._segments_after(changes.where(new), last).write.parquet(segments_path)
        added = read_folders(self.spark, [fact_path], FACT + ", load_no int").groupBy("load_no").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net"), F.lit(0).alias("overwritten"))
        changed = self.spark.read.parquet(segments_path).where("overwritten").groupBy("load_no").agg(
            F.lit(0).alias("lines"), F.lit(0).alias("net"), F.count(F.lit(1)).alias("overwritten"))
        empty = changes.where(new).select("load_no", F.lit(0).alias("lines"), F.lit(0).alias("net"),
                                          F.lit(0).alias("overwritten")).distinct()
        tally = (added.unionByName(changed).unionByName(empty).groupBy("load_no")
                 .agg(F.sum("lines"), F.sum("net"), F.sum("overwritten")).orderBy("load_no").collect())
        total, net, rows = (done[-1]["lines_total"], done[-1]["net_revenue_total"], []) if done else (0, Decimal(0), [])
        for load_no, count, revenue, overwritten in tally:
            total, net = total + count, Context(prec=38).add(net, revenue)
            rows.append((load_no, count, total, net, overwritten, fact_path, segments_path))
        if rows:
            self.log.extend(rows)
        return len(rows)

    def _segments_after(self, changes: DataFrame, last: int | None) -> DataFrame:
        """Deciding change of every customer after each new load, and whether the load gave it another segment."""
        decided = F.struct("valid_from", "loaded_at", normalise_segment(F.col("mktsegment_new")).alias("segment"))
        arrived = changes.groupBy("c_custkey", "load_no").agg(F.max(decided).alias("latest"))
        earlier = self.latest_changes().select("c_custkey", F.lit(last).cast("int").alias("load_no"), "latest")
        by_load = Window.partitionBy("c_custkey").orderBy("load_no")
        return (arrived.unionByName(earlier)
                .join(self.shoppers.select("c_custkey", F.col("c_mktsegment").alias("stored")), "c_custkey")
                .withColumn("latest", F.max("latest").over(by_load))
                .withColumn("before", F.coalesce(F.lag("latest.segment").over(by_load), "stored"))
                .withColumn("overwritten", (F.lit(last is None) | (F.col("load_no") > F.lit(last)))
                            & ~F.col("latest.segment").eqNullSafe(F.col("before")))
                .withColumn("current", F.lead("load_no").over(by_load).isNull())
                .select("c_custkey", "latest", "load_no", "overwritten", "current"))

    def check(self, lines: DataFrame) -> None:
        """Fail unless the stored fact has the lines that the log counts, and no more than ``lines``, its source."""
        loads = self.loads()
        stored, counted, source = self.fact().count(), loads[-1]["lines_total"] if loads else 0, lines.count()
        if stored != counted or stored > source:
            raise FactMismatch(f"{stored} fact lines stored, {counted} logged, {source} order lines")


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

# Orders before 1996 come in load 0, those of January 1996 in load 1 and so on; changes come in the load of their batch.
STAR_REFRESH_SQL = STAR_TABLES_SQL + """, fact_loads AS (
    SELECT CASE WHEN date_key < 19960101 THEN 0 ELSE (date_key // 10000 - 1996) * 12 + date_key // 100 % 100 END AS load_no,
           count(*) AS lines, sum(net_revenue) AS net
    FROM fact_sales GROUP BY 1
), segments AS (
    SELECT DISTINCT c.c_custkey, greatest(batch_id, 0) AS load_no, s.c_mktsegment AS stored,
           max(struct_pack(v := valid_from, l := loaded_at, s := upper(trim(mktsegment_new))))
               OVER (PARTITION BY c.c_custkey ORDER BY greatest(batch_id, 0)) AS latest
    FROM segment_changes c JOIN shoppers s ON s.c_custkey = c.c_custkey
), overwritten AS (
    SELECT load_no, latest.s <> coalesce(lag(latest.s) OVER (PARTITION BY c_custkey ORDER BY load_no), stored) AS other
    FROM segments
), load_numbers AS (
    SELECT load_no FROM fact_loads UNION SELECT greatest(batch_id, 0) FROM segment_changes
)
SELECT CAST(n.load_no AS INTEGER) AS load_no, coalesce(f.lines, 0) AS lines_added,
       CAST(sum(coalesce(f.lines, 0)) OVER (ORDER BY n.load_no) AS BIGINT) AS lines_total,
       CAST(sum(coalesce(f.net, 0)) OVER (ORDER BY n.load_no) AS DECIMAL(38,4)) AS net_revenue_total,
       (SELECT count(*) FROM overwritten o WHERE o.load_no = n.load_no AND o.other) AS segments_overwritten
FROM load_numbers n LEFT JOIN fact_loads f ON f.load_no = n.load_no
"""
