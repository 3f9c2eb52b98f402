"""The type 2 customer star and the batch-by-batch type 2 merge.

The type 2 dimension keeps one row per customer version with a closed
validity interval; ``customer_key = customer_id * 10 + version``.  The type 2
fact is the type 1 fact with its customer key replaced by the version valid
on the order date.  The stored type 1 fact knows the number of that version,
so its lines are rewritten year by year where they are and never moved.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import year_of_key
from ..operators.checks import beside
from ..operators.progress import ProgressLog, read_folders
from ..operators.scd import clean_changes, scd2_versions
from ..session import job_folder
from ..sources.tables import read_raw
from .star import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, STAR_TABLES_SQL, read_fact, source_state, star_model

SCD2_COLUMNS = ["customer_key", "customer_id", "version", "name", "segment", "balance",
                "nation_key", "valid_from", "valid_to", "is_current"]


def scd2_dimension_from(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 customer dimension from the shoppers and their segment changes."""
    return _dimension_rows(shoppers, clean_changes(changes, shoppers, "c_custkey"))


def point_fact_at_versions(fact: DataFrame) -> DataFrame:
    """Replace each fact line's customer key by that of ``customer_version``, the version valid on its order date."""
    return fact.withColumn("customer_key", F.col("customer_key") * 10 + F.col("customer_version")).select(*FACT_COLUMNS)


def scd2_integrity(dimension: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row of type 2 invariants: counts, missing current rows, overlaps."""
    by_start = Window.partitionBy("customer_id").orderBy("valid_from", "version")
    flagged = dimension.withColumn(
        "__overlap", (F.col("valid_from") <= F.lag("valid_to").over(by_start)).cast("int"))
    counts = flagged.agg(
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"),
        F.coalesce(F.sum("__overlap"), F.lit(0)).cast("bigint").alias("overlaps"))
    current = dimension.where(F.col("is_current")).select(F.col("customer_id").alias("c_custkey"))
    missing = (shoppers.select("c_custkey").join(current, "c_custkey", "left_anti")
               .agg(F.count(F.lit(1)).alias("missing_current")))
    return beside(counts, missing).select(
        "distinct_customers", "total_rows", "current_rows", "historical_rows", "missing_current", "overlaps")


@dataclass(frozen=True)
class Scd2Model:
    spark: SparkSession
    folder: str

    @property
    def dimension(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, "dim_customer_scd2"))

    @property
    def fact(self) -> DataFrame:
        return read_fact(self.spark, os.path.join(self.folder, "fact_sales_scd2"))

    def fact_in_years(self, first: int, last: int | None = None) -> DataFrame:
        return read_fact(self.spark, os.path.join(self.folder, "fact_sales_scd2"), first, last)

    @property
    def checks(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, "checks"))


_BUILT: dict[tuple, Scd2Model] = {}


def build_scd2_star(spark: SparkSession, source: str) -> Scd2Model:
    """Write the type 2 dimension and fact, then check the type 2 invariants."""
    state = source_state(spark, source)
    star = star_model(spark, source)
    model = Scd2Model(spark, job_folder(spark, "scd2_star"))
    shoppers = read_raw(spark, source, "shoppers")
    scd2_dimension_from(shoppers, read_raw(spark, source, "segment_changes")) \
        .write.parquet(os.path.join(model.folder, "dim_customer_scd2"))
    stored = spark.read.parquet(star.path("fact_sales"))
    for year in range(CALENDAR_START.year, CALENDAR_END.year + 1):
        point_fact_at_versions(stored.where(F.col("order_year") == year)) \
            .write.parquet(os.path.join(model.folder, "fact_sales_scd2", f"order_year={year}"))
    grain = (star.fact.select(F.lit(1).alias("t1"), F.lit(0).alias("t2"))
             .unionByName(model.fact.select(F.lit(0).alias("t1"), F.lit(1).alias("t2")))
             .agg(F.sum("t1").cast("bigint").alias("type1_rows"), F.sum("t2").cast("bigint").alias("type2_rows")))
    beside(scd2_integrity(model.dimension, shoppers), grain) \
        .write.parquet(os.path.join(model.folder, "checks"))
    bad = model.checks.where((F.col("missing_current") > 0) | (F.col("overlaps") > 0)
                             | (F.col("type1_rows") != F.col("type2_rows"))).limit(1).count()
    if bad:
        raise ValueError("type 2 customer star breaks its invariants")
    _BUILT[state] = model
    return model


def scd2_star_model(spark: SparkSession, source: str) -> Scd2Model:
    return _BUILT.get(source_state(spark, source)) or build_scd2_star(spark, source)


def build_scd2_customer_star(spark: SparkSession, source: str) -> DataFrame:
    """Build the type 2 star and return its customer dimension."""
    return build_scd2_star(spark, source).dimension.select(*SCD2_COLUMNS)


def scd2_integrity_check(spark: SparkSession, source: str) -> DataFrame:
    """Invariants of the type 2 customer dimension against the shoppers."""
    model = scd2_star_model(spark, source)
    return scd2_integrity(model.dimension, read_raw(spark, source, "shoppers"))


def segment_bridge(fact: DataFrame, versions: DataFrame, customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Revenue by the segment a customer had at the sale and the one it has now.

    ``fact`` points at ``versions``; lines are summed per version before they meet the dimensions.
    """
    per_version = (fact.groupBy(year_of_key(F.col("date_key")).alias("order_year"), "geography_key", "customer_key")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("net")))
    at_sale = versions.select("customer_key", "customer_id", F.col("segment").alias("segment_at_sale"))
    now = customers.select(F.col("customer_key").alias("customer_id"), F.col("segment").alias("segment_now"))
    return (per_version.join(at_sale, "customer_key").join(now, "customer_id")
            .join(F.broadcast(geography.select("geography_key", "region")), "geography_key")
            .groupBy("order_year", "region", "segment_at_sale", "segment_now")
            .agg(F.sum("lines").alias("line_count"), F.count_distinct("customer_id").alias("customer_count"),
                 F.sum("net").cast("decimal(38,4)").alias("net_revenue")))


def segment_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Why the type 1 and type 2 stars answer differently, per order year and region."""
    star, model = star_model(spark, source), scd2_star_model(spark, source)
    return segment_bridge(model.fact, model.dimension, star.table("dim_customer"), star.table("dim_geography"))


# ---------------------------------------------------------------- batch merge

_DIM_SCHEMA = ("customer_key bigint, customer_id bigint, version int, name string, segment string, "
               "balance decimal(15,2), nation_key int, valid_from date, valid_to date, is_current boolean")
_LOG_SCHEMA = "c_custkey bigint, mktsegment_new string, valid_from date, loaded_at timestamp_ntz, generation int"
_PROGRESS_SCHEMA = "batch_id int, generation int, log_path string, delta_path string"


class Scd2BatchMerge:
    """Applies segment change batches one at a time to a type 2 dimension.

    State lives in ``folder`` and grows with the batches, not with the
    dimension: each applied batch (generation ``g``) writes its accepted
    change rows and the re-derived versions of the customers it touches to
    folders of their own, then appends a progress row naming both.  The
    dimension is read as, per customer, the rows of the latest generation
    that touched it, and version 1 from the shoppers for customers never
    touched.  Re-deriving a touched customer from its whole change log
    places a late change by its date and renumbers later versions.  A batch
    id already in the progress log is skipped; a batch interrupted before
    its progress row is simply applied again into new folders.
    """

    def __init__(self, spark: SparkSession, folder: str, shoppers: DataFrame):
        self.spark = spark
        self.folder = folder
        self.shoppers = shoppers
        self.log = ProgressLog(spark, folder, _PROGRESS_SCHEMA)

    def progress(self) -> list:
        return sorted(self.log.rows(), key=lambda r: r["generation"])

    def dimension(self) -> DataFrame:
        done = self.progress()
        if not done:
            return _dimension_rows(self.shoppers, self._no_changes())
        deltas = read_folders(self.spark, [r["delta_path"] for r in done], _DIM_SCHEMA + ", generation int")
        latest = deltas.groupBy("customer_id").agg(F.max("generation").alias("generation"))
        current = deltas.join(latest, ["customer_id", "generation"], "left_semi").drop("generation")
        untouched = self.shoppers.join(latest.select(F.col("customer_id").alias("c_custkey")), "c_custkey",
                                       "left_anti")
        return _dimension_rows(untouched, self._no_changes()).unionByName(current.select(*SCD2_COLUMNS))

    def _no_changes(self) -> DataFrame:
        return self.shoppers.limit(0).select(
            "c_custkey", F.lit(None).cast("string").alias("mktsegment_new"),
            F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Apply one batch; returns False when the batch was applied before."""
        done = self.progress()
        if any(r["batch_id"] == batch_id for r in done):
            return False
        self._apply(batch, batch_id, done)
        return True

    def run(self, changes: DataFrame, batch_ids: list[int]) -> DataFrame:
        """Apply the given batches of ``changes`` in order, skipping those already applied."""
        done = self.progress()
        for batch_id in batch_ids:
            if not any(r["batch_id"] == batch_id for r in done):
                done = done + [self._apply(changes.where(F.col("batch_id") == batch_id), batch_id, done)]
        return self.dimension()

    def _apply(self, batch: DataFrame, batch_id: int, done: list):
        generation = max((r["generation"] for r in done), default=0) + 1
        log_path, delta_path = self.log.new_folder(f"log-{generation:06d}"), self.log.new_folder(f"delta-{generation:06d}")
        (clean_changes(batch, self.shoppers, "c_custkey")
         .select("c_custkey", "mktsegment_new", "valid_from", "loaded_at", F.lit(generation).alias("generation"))
         .write.parquet(log_path))
        log = (read_folders(self.spark, [r["log_path"] for r in done] + [log_path], _LOG_SCHEMA)
               .drop("generation").distinct())
        touched = self.spark.read.schema(_LOG_SCHEMA).parquet(log_path).select("c_custkey").distinct()
        rebuilt = _dimension_rows(self.shoppers.join(touched, "c_custkey", "left_semi"),
                                  log.join(touched, "c_custkey", "left_semi"))
        rebuilt.withColumn("generation", F.lit(generation)).write.parquet(delta_path)
        # The progress row is written last: a run stopped before it applies the batch again.
        self.log.append(batch_id, generation, log_path, delta_path)
        return Row(batch_id=batch_id, generation=generation, log_path=log_path, delta_path=delta_path)


def _dimension_rows(shoppers: DataFrame, cleaned: DataFrame) -> DataFrame:
    versions = scd2_versions(shoppers.select("c_custkey", "c_mktsegment"), cleaned, "c_custkey", "c_mktsegment")
    attrs = shoppers.select("c_custkey", "c_name", "c_acctbal", "c_nationkey")
    return versions.join(attrs, "c_custkey").select(
        (F.col("c_custkey") * 10 + F.col("version")).cast("bigint").alias("customer_key"),
        F.col("c_custkey").alias("customer_id"), "version",
        F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"),
        F.col("c_acctbal").alias("balance"), F.col("c_nationkey").alias("nation_key"),
        "valid_from", "valid_to", "is_current")


def customer_scd2_merge_batches(spark: SparkSession, source: str, state_folder: str | None = None) -> DataFrame:
    """Apply every segment change batch in batch id order.

    Called again with the same ``state_folder``, it goes on after the last applied batch.
    """
    shoppers = read_raw(spark, source, "shoppers")
    changes = read_raw(spark, source, "segment_changes")
    merge = Scd2BatchMerge(spark, state_folder or job_folder(spark, "scd2_batches"), shoppers)
    batch_ids = [r[0] for r in changes.select("batch_id").distinct().orderBy("batch_id").collect()]
    return merge.run(changes, batch_ids).select(*SCD2_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

# Type 2 customer dimension and fact, as further CTEs after the star's.
SCD2_TABLES_SQL = """
, cleaned AS (
    SELECT c_custkey, upper(trim(mktsegment_new)) AS new_segment, valid_from, loaded_at FROM changes
), ordered AS (
    SELECT cl.*, coalesce(lag(cl.new_segment) OVER (PARTITION BY cl.c_custkey
                                                    ORDER BY cl.valid_from, cl.loaded_at, cl.new_segment),
                          s.c_mktsegment) AS in_force
    FROM cleaned cl JOIN shoppers s ON s.c_custkey = cl.c_custkey
), kept AS (
    SELECT c_custkey, new_segment AS segment, valid_from,
           1 + row_number() OVER (PARTITION BY c_custkey ORDER BY valid_from, loaded_at, new_segment) AS version
    FROM ordered WHERE new_segment <> in_force
), versions AS (
    SELECT c_custkey, 1 AS version, c_mktsegment AS segment, DATE '1900-01-01' AS valid_from FROM shoppers
    UNION ALL SELECT c_custkey, version, segment, valid_from FROM kept
), dim_customer_scd2 AS (
    SELECT CAST(v.c_custkey * 10 + v.version AS BIGINT) AS customer_key, v.c_custkey AS customer_id,
           CAST(v.version AS INTEGER) AS version, s.c_name AS name, v.segment, s.c_acctbal AS balance,
           s.c_nationkey AS nation_key, v.valid_from,
           coalesce(CAST(lead(v.valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
           lead(v.valid_from) OVER w IS NULL AS is_current
    FROM versions v JOIN shoppers s ON s.c_custkey = v.c_custkey
    WINDOW w AS (PARTITION BY v.c_custkey ORDER BY v.version)
), fact_sales_scd2 AS (
    SELECT f.date_key, d.customer_key, f.product_key, f.supplier_key, f.geography_key, f.order_id, f.line_number,
           f.quantity, f.extended_price, f.discount, f.tax, f.gross_revenue, f.net_revenue, f.final_revenue,
           f.return_flag, f.line_status, f.ship_date, f.receipt_date
    FROM fact_sales f JOIN dim_customer_scd2 d ON d.customer_id = f.customer_key
     AND make_date(f.date_key // 10000, (f.date_key // 100) % 100, f.date_key % 100) BETWEEN d.valid_from AND d.valid_to
)
"""


def _scd2_sql(select: str) -> str:
    return STAR_TABLES_SQL + SCD2_TABLES_SQL + select


BUILD_SCD2_CUSTOMER_STAR_SQL = _scd2_sql("SELECT * FROM dim_customer_scd2")

SEGMENT_REVENUE_BRIDGE_SQL = _scd2_sql("""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS order_year, g.region, v.segment AS segment_at_sale,
       c.segment AS segment_now, count(*) AS line_count, count(DISTINCT c.customer_key) AS customer_count,
       CAST(sum(f.net_revenue) AS DECIMAL(38,4)) AS net_revenue
FROM fact_sales_scd2 f JOIN dim_customer_scd2 v ON v.customer_key = f.customer_key
JOIN dim_customer c ON c.customer_key = v.customer_id JOIN dim_geography g ON g.geography_key = f.geography_key
GROUP BY 1, 2, 3, 4
""")

SCD2_INTEGRITY_CHECK_SQL = _scd2_sql("""
, flagged AS (
    SELECT *, CASE WHEN valid_from <= lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from, version)
                   THEN 1 ELSE 0 END AS overlap
    FROM dim_customer_scd2
)
SELECT count(DISTINCT customer_id) AS distinct_customers, count(*) AS total_rows,
       count(*) FILTER (WHERE is_current) AS current_rows, count(*) FILTER (WHERE NOT is_current) AS historical_rows,
       (SELECT count(*) FROM shoppers s WHERE s.c_custkey NOT IN
            (SELECT customer_id FROM dim_customer_scd2 WHERE is_current)) AS missing_current,
       CAST(sum(overlap) AS BIGINT) AS overlaps
FROM flagged
""")
