"""The executive dashboard: its stored aggregate, refreshes and reports.

The dashboard groups fact lines by order year and month, the region of the
customer's nation and the customer's current segment.  Lines are first
reduced to one row per (year, month, nation, customer) on the map side, and
only that much smaller set meets the customer dimension.  The distinct
customer count of a group is not additive, so the stored aggregate keeps bitmaps
of each group's customers next to the sums; an incremental refresh stores the
bitmaps of its own lines and counts anew only the groups that it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import percent_half_up
from ..functions.dates import month_of_key, year_of_key
from ..operators.checks import beside
from ..operators.progress import ProgressLog, read_folders
from ..session import job_folder
from .star import STAR_TABLES_SQL, StarModel, star_model

GROUP = ["year", "month", "region", "segment"]
AGGREGATE_COLUMNS = GROUP + ["net_revenue", "final_revenue", "quantity", "line_count", "customer_count"]


def customer_month_totals(fact: DataFrame, customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Per group and customer: the sums and line count of its fact lines."""
    per_customer = (fact.groupBy(year_of_key(F.col("date_key")).alias("year"),
                                 month_of_key(F.col("date_key")).alias("month"),
                                 "geography_key", "customer_key")
                    .agg(F.sum("net_revenue").alias("net_revenue"),
                         F.sum("final_revenue").alias("final_revenue"),
                         F.sum("quantity").alias("quantity"),
                         F.count(F.lit(1)).alias("line_count")))
    return (per_customer
            .join(customers.select("customer_key", "segment"), "customer_key")
            .join(F.broadcast(geography.select("geography_key", "region")), "geography_key")
            .select(*GROUP, "customer_key", "net_revenue", "final_revenue", "quantity", "line_count"))


def aggregate_groups(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*GROUP).agg(
        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
        F.sum("final_revenue").cast("decimal(38,4)").alias("final_revenue"),
        F.sum("quantity").cast("decimal(38,2)").alias("quantity"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.count_distinct("customer_key").alias("customer_count"))


def customer_bitmaps(totals: DataFrame) -> DataFrame:
    """One bitmap per group and range of customer keys, with a bit for each customer that bought."""
    return (totals.groupBy(*GROUP, F.bitmap_bucket_number("customer_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers")))


def count_customers(bitmaps: DataFrame) -> DataFrame:
    """Exact number of distinct customers per group, from bitmaps that may overlap."""
    return (bitmaps.groupBy(*GROUP, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
            .groupBy(*GROUP).agg(F.sum("n").alias("customer_count")))


def dashboard_rows(model: StarModel, fact: DataFrame | None = None) -> DataFrame:
    fact = model.fact if fact is None else fact
    return aggregate_groups(customer_month_totals(fact, model.table("dim_customer"),
                                                  model.table("dim_geography")))


_STORED: dict[str, str] = {}


def stored_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """The stored dashboard aggregate of this star, written once."""
    model = star_model(spark, source)
    path = _STORED.get(model.folder)
    if path is None:
        path = os.path.join(model.folder, "dashboard_aggregate")
        dashboard_rows(model).write.parquet(path)
        _STORED[model.folder] = path
    return spark.read.parquet(path)


def dashboard_aggregate(spark: SparkSession, source: str) -> DataFrame:
    """Build and store the table the dashboard reads."""
    model = star_model(spark, source)
    path = os.path.join(job_folder(spark, "dashboard"), "dashboard_aggregate")
    dashboard_rows(model).write.parquet(path)
    _STORED[model.folder] = path
    return spark.read.parquet(path)


def dashboard_from_aggregate(spark: SparkSession, source: str, year: int = 1997) -> DataFrame:
    """The dashboard rows of one year read from the stored aggregate, not the fact."""
    return stored_dashboard(spark, source).where(F.col("year") == year)


def executive_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Net revenue by year, month, region and segment straight from the fact."""
    model = star_model(spark, source)
    totals = customer_month_totals(model.fact, model.table("dim_customer"), model.table("dim_geography"))
    return (totals.groupBy(*GROUP).agg(F.sum("net_revenue").cast("decimal(38,4)").alias("revenue"))
            .orderBy(*GROUP))


# ---------------------------------------------------------------- refresh

AGGREGATE_SCHEMA = ("year int, month int, region string, segment string, net_revenue decimal(38,4), "
                    "final_revenue decimal(38,4), quantity decimal(38,2), line_count bigint, customer_count bigint")
MEMBERS_SCHEMA = "region string, segment string, bucket bigint, customers binary, year int, month int"


#: Batch id of a full rebuild; streams count their batches from 0.
REBUILD = -1


class DashboardAggregate:
    """A stored dashboard aggregate kept current by batches of new fact lines.

    Each applied batch writes a new generation (the aggregate and bitmaps of the
    customers in its lines, in month folders) to folders of its own and then appends a progress row with the batch id and those folders.  A batch id
    already in the progress log is ignored, so replaying a batch never
    counts it twice; nothing is overwritten.  ``rebuild`` stores the same
    table computed from all lines at once.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame, geography: DataFrame):
        self.spark = spark
        self.folder = folder
        self.customers = customers
        self.geography = geography
        self.log = ProgressLog(spark, folder, "batch_id long, generation int, members_path string, "
                                              "aggregate_path string, rebuilt boolean")

    def _latest(self):
        rows = self.log.rows()
        return max(rows, key=lambda r: r["generation"]) if rows else None

    def generation(self) -> int:
        latest = self._latest()
        return 0 if latest is None else int(latest["generation"])

    def applied(self, batch_id: int) -> bool:
        return any(r["batch_id"] == batch_id for r in self.log.rows())

    def table(self) -> DataFrame:
        latest = self._latest()
        return read_folders(self.spark, [] if latest is None else [latest["aggregate_path"]], AGGREGATE_SCHEMA)

    def _members(self, touched: DataFrame, new_path: str) -> DataFrame:
        """Bitmaps of the touched groups in ``new_path``, the latest rebuild and every batch since.

        Only the folders of the touched months are read.
        """
        rows = self.log.rows()
        first = max((row["generation"] for row in rows if row["rebuilt"]), default=0)
        months = [row[0] for row in touched.select(F.expr("year * 100 + month")).distinct().collect()]
        stored = (self.spark.read.schema(MEMBERS_SCHEMA).option("basePath", os.path.join(self.folder, "members"))
                  .parquet(*[row["members_path"] for row in rows if row["generation"] >= first], new_path)
                  .where(F.expr("year * 100 + month").isin(months)))
        return stored.join(touched, [stored[name].eqNullSafe(touched[name]) for name in GROUP], "left_semi")

    def _store(self, batch_id: int, members: DataFrame, aggregate, rebuilt: bool = False) -> None:
        gen = self.generation() + 1
        members_path = self.log.new_folder(os.path.join("members", f"generation={gen:06d}"))
        aggregate_path = self.log.new_folder(f"aggregate-{gen:06d}")
        members.write.partitionBy("year", "month").parquet(members_path)
        aggregate(members_path).select(*AGGREGATE_COLUMNS).write.parquet(aggregate_path)
        # The progress row is written last: a batch stopped before it is applied again.
        self.log.append(batch_id, gen, members_path, aggregate_path, rebuilt)

    def refresh(self, lines: DataFrame, batch_id: int) -> bool:
        """Fold one batch of fact lines in; returns False for a batch already applied."""
        if self.applied(batch_id):
            return False
        totals = customer_month_totals(lines, self.customers, self.geography)
        batch_sums = totals.groupBy(*GROUP).agg(
            F.sum("net_revenue").alias("net_revenue"), F.sum("final_revenue").alias("final_revenue"),
            F.sum("quantity").alias("quantity"), F.sum("line_count").alias("line_count"))
        old = self.table()

        def aggregate(new_members: str) -> DataFrame:
            touched = self.spark.read.schema(MEMBERS_SCHEMA).parquet(new_members).select(*GROUP).distinct()
            counts = count_customers(self._members(touched, new_members))
            # A group only gains customers, so its new count is the larger one.
            return (old.unionByName(batch_sums, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
                    .groupBy(*GROUP).agg(
                        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
                        F.sum("final_revenue").cast("decimal(38,4)").alias("final_revenue"),
                        F.sum("quantity").cast("decimal(38,2)").alias("quantity"),
                        F.sum("line_count").cast("bigint").alias("line_count"),
                        F.max("customer_count").cast("bigint").alias("customer_count")))

        self._store(batch_id, customer_bitmaps(totals), aggregate)
        return True

    def rebuild(self, all_lines: DataFrame, batch_id: int = REBUILD) -> DataFrame:
        """Full rebuild from every line, stored as the next generation.

        Gives the same rows as folding the same lines in batch by batch;
        ``batch_id`` is recorded as covered by the rebuild.
        """
        totals = customer_month_totals(all_lines, self.customers, self.geography)
        self._store(batch_id, customer_bitmaps(totals),
                    lambda _: aggregate_groups(totals), rebuilt=True)
        return self.table()


def aggregate_staleness(stored: DataFrame, base: DataFrame, keys: list[str] = GROUP,
                        measures: tuple[str, ...] = ("line_count", "net_revenue")) -> DataFrame:
    """Groups where a stored aggregate differs from one recomputed from its base."""
    s = stored.select(*keys, F.lit(True).alias("__in_stored"),
                      F.col("line_count").alias("stored_lines"), F.col("net_revenue").alias("stored_net"))
    b = base.select(*keys, F.lit(True).alias("__in_base"),
                    F.col("line_count").alias("base_lines"), F.col("net_revenue").alias("base_net"))
    joined = s.join(b, [s[k].eqNullSafe(b[k]) for k in keys], "full_outer").select(
        *[F.coalesce(s[k], b[k]).alias(k) for k in keys],
        "__in_stored", "__in_base", "stored_lines", "base_lines", "stored_net", "base_net")
    status = (F.when(F.col("__in_stored").isNull(), "missing_in_aggregate")
              .when(F.col("__in_base").isNull(), "extra_in_aggregate")
              .when(~F.col("stored_lines").eqNullSafe(F.col("base_lines"))
                    | ~F.col("stored_net").eqNullSafe(F.col("base_net")), "different"))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*keys, "status", "stored_lines", "base_lines",
                    F.col("stored_net").cast("decimal(38,4)").alias("stored_net"),
                    F.col("base_net").cast("decimal(38,4)").alias("base_net")))


# ---------------------------------------------------------------- reports

def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank: str = "rank", spread_by: str | None = None, buckets: int = 64) -> DataFrame:
    """Top ``n`` rows per group without putting a whole group in one task.

    Candidates are first ranked inside (group, hash bucket of ``spread_by``);
    only the top ``n`` of each bucket can be in the group's top ``n``, so the
    final ranking sees at most ``n * buckets`` rows per group.
    """
    if spread_by is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        local = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= n).drop("__local")
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= n)


def revenue_top_n(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Top customers by net revenue within each region."""
    model = star_model(spark, source)
    per_customer = (model.fact.groupBy("customer_key", "geography_key")
                    .agg(F.sum("net_revenue").alias("net_revenue"))
                    .join(F.broadcast(model.table("dim_geography").select("geography_key", "region")),
                          "geography_key")
                    .groupBy("region", "customer_key").agg(F.sum("net_revenue").alias("net_revenue")))
    ranked = top_n_per_group(per_customer, ["region"], [F.col("net_revenue").desc(), F.col("customer_key")],
                             n, spread_by="customer_key")
    return ranked.select("region", "rank", "customer_key",
                         F.col("net_revenue").cast("decimal(38,4)").alias("net_revenue"))


def revenue_drill_down(spark: SparkSession, source: str) -> DataFrame:
    """Net revenue per nation, per region and in total, from one rollup."""
    model = star_model(spark, source)
    per_nation = (model.fact.groupBy("geography_key")
                  .agg(F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("line_count"))
                  .join(F.broadcast(model.table("dim_geography")), "geography_key"))
    rolled = per_nation.rollup("region", "nation").agg(
        F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.grouping_id().alias("__gid"))
    level = F.when(F.col("__gid") == 0, "nation").when(F.col("__gid") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "nation", "net_revenue", "line_count")


def revenue_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Net revenue per region and order year against the year before."""
    model = star_model(spark, source)
    yearly = (model.fact.groupBy("geography_key", year_of_key(F.col("date_key")).alias("year"))
              .agg(F.sum("net_revenue").alias("net"))
              .join(F.broadcast(model.table("dim_geography").select("geography_key", "region")), "geography_key")
              .groupBy("region", "year").agg(F.sum("net").cast("decimal(38,4)").alias("net_revenue")))
    prev = yearly.select("region", (F.col("year") + 1).alias("year"), F.col("net_revenue").alias("previous_net"))
    change = (F.col("net_revenue") - F.col("previous_net")).cast("decimal(38,4)")
    pct = percent_half_up(change, F.col("previous_net"))
    return (yearly.join(prev, ["region", "year"], "left")
            .select("region", "year", "net_revenue", "previous_net", change.alias("change"),
                    pct.cast("decimal(38,2)").alias("change_pct")))


def scan_volume_comparison(spark: SparkSession, source: str, year: int = 1997) -> DataFrame:
    """Rows read by each access path to the same question."""
    model = star_model(spark, source)

    def counted(path: str, table: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(path).alias("access_path"), F.lit(table).alias("table_name"), "rows_read")

    parts = [counted("mirror", name, model.raw(name))
             for name in ("order_lines", "purchase_orders", "shoppers", "nation", "region")]
    parts += [counted("star", "fact_sales", model.fact)]
    parts += [counted("star", name, model.table(table)) for name, table in
              (("dim_customer", "dim_customer"), ("dim_geography", "dim_geography"), ("dim_date", "dim_date"))]
    parts.append(counted(f"view_{year}", "fact_sales", model.fact_in_years(year)))
    parts.append(counted(f"aggregate_{year}", "dashboard_aggregate",
                         stored_dashboard(spark, source).where(F.col("year") == year)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    totals = rows.groupBy("access_path").agg(F.sum("rows_read").cast("bigint").alias("rows_read")) \
        .select("access_path", F.lit("total").alias("table_name"), "rows_read")
    return rows.unionByName(totals)


def dashboard_check(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row: whether two aggregates hold the same rows."""
    a = stored.exceptAll(fresh).agg(F.count(F.lit(1)).alias("only_stored"))
    b = fresh.exceptAll(stored).agg(F.count(F.lit(1)).alias("only_fresh"))
    return beside(a, b)


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_GROUPED_LINES_SQL = """
, grouped AS (
    SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
           g.region, c.segment, g.nation, f.*
    FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
    JOIN dim_geography g ON g.geography_key = f.geography_key
)
"""


def _dashboard_sql(select: str) -> str:
    return STAR_TABLES_SQL + _GROUPED_LINES_SQL + select


DASHBOARD_AGGREGATE_SQL = _dashboard_sql("""
SELECT year, month, region, segment, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(final_revenue) AS DECIMAL(38,4)) AS final_revenue, CAST(sum(quantity) AS DECIMAL(38,2)) AS quantity,
       count(*) AS line_count, count(DISTINCT customer_key) AS customer_count
FROM grouped GROUP BY 1, 2, 3, 4
""")

DASHBOARD_FROM_AGGREGATE_SQL = _dashboard_sql("""
SELECT year, month, region, segment, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(final_revenue) AS DECIMAL(38,4)) AS final_revenue, CAST(sum(quantity) AS DECIMAL(38,2)) AS quantity,
       count(*) AS line_count, count(DISTINCT customer_key) AS customer_count
FROM grouped WHERE year = 1997 GROUP BY 1, 2, 3, 4
""")

EXECUTIVE_DASHBOARD_SQL = _dashboard_sql("""
SELECT year, month, region, segment, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS revenue
FROM grouped GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4
""")

REVENUE_TOP_N_SQL = _dashboard_sql("""
SELECT region, CAST(rank AS INTEGER) AS rank, customer_key, net_revenue FROM (
    SELECT region, customer_key, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
           row_number() OVER (PARTITION BY region ORDER BY sum(net_revenue) DESC, customer_key) AS rank
    FROM grouped GROUP BY region, customer_key)
WHERE rank <= 10
""")

REVENUE_DRILL_DOWN_SQL = _dashboard_sql("""
SELECT CASE WHEN grouping(region, nation) = 0 THEN 'nation' WHEN grouping(region, nation) = 1 THEN 'region'
            ELSE 'total' END AS level,
       region, nation, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue, count(*) AS line_count
FROM grouped GROUP BY ROLLUP (region, nation)
""")

REVENUE_YEAR_OVER_YEAR_SQL = _dashboard_sql("""
, yearly AS (SELECT region, year, CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue FROM grouped GROUP BY 1, 2)
SELECT y.region, y.year, y.net_revenue, p.net_revenue AS previous_net,
       CAST(y.net_revenue - p.net_revenue AS DECIMAL(38,4)) AS change,
       CAST(CASE WHEN p.net_revenue <> 0 THEN round((y.net_revenue - p.net_revenue) * 100 / p.net_revenue, 2) END
            AS DECIMAL(38,2)) AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.region = y.region AND p.year = y.year - 1
""")

SCAN_VOLUME_COMPARISON_SQL = _dashboard_sql("""
, aggregate_rows AS (SELECT DISTINCT year, month, region, segment FROM grouped),
counts AS (
    SELECT 'mirror' AS access_path, 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_read
    UNION ALL SELECT 'mirror', 'purchase_orders', (SELECT count(*) FROM purchase_orders)
    UNION ALL SELECT 'mirror', 'shoppers', (SELECT count(*) FROM shoppers)
    UNION ALL SELECT 'mirror', 'nation', (SELECT count(*) FROM nation)
    UNION ALL SELECT 'mirror', 'region', (SELECT count(*) FROM region)
    UNION ALL SELECT 'star', 'fact_sales', (SELECT count(*) FROM fact_sales)
    UNION ALL SELECT 'star', 'dim_customer', (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'star', 'dim_geography', (SELECT count(*) FROM dim_geography)
    UNION ALL SELECT 'star', 'dim_date', 2557
    UNION ALL SELECT 'view_1997', 'fact_sales', (SELECT count(*) FROM fact_sales WHERE date_key // 10000 = 1997)
    UNION ALL SELECT 'aggregate_1997', 'dashboard_aggregate', (SELECT count(*) FROM aggregate_rows WHERE year = 1997)
)
SELECT access_path, table_name, rows_read FROM counts
UNION ALL SELECT access_path, 'total', CAST(sum(rows_read) AS BIGINT) FROM counts GROUP BY access_path
""")
