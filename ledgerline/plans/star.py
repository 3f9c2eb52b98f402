"""The type 1 star schema: five dimensions and the order-line sales fact.

The fact has one row per order line (repeated lines included) whose order,
customer, part, supplier and customer nation exist and whose order date lies
in the calendar.  It is keyed by the *order* date and the *customer's*
nation and stores three revenue measures at four decimal places:

* gross = extended price,
* net   = extended price * (1 - discount), exact,
* final = net * (1 + tax), rounded half up.

The order lines, the largest input, are moved twice: once to meet their
orders, which were joined to their customers before, and once to be laid out by
date.  Parts and suppliers are checked the other way round: the few keys that
lines name but the dimensions lack are looked up first and their lines left
out.  The fact is written range-partitioned on the date key and laid out in
order-year folders, which gives date-sorted files for min/max skipping and year
pruning.  The revenue measures are worked out after the lines have moved.

Each stored line also keeps ``customer_version``, the number of the customer's
type 2 version on the order date, from which the type 2 fact is derived.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key, date_series, weekday_sunday_zero, year_of_key
from ..operators.checks import beside
from ..operators.scd import clean_changes, latest_values, scd1_overwrite, scd2_versions
from ..session import job_folder
from ..sources.tables import read_raw

# The calendar the warehouse reports on: every day of 1992 to 1998.
CALENDAR_START = dt.date(1992, 1, 1)
CALENDAR_END = dt.date(1998, 12, 31)

FACT_COLUMNS = [
    "date_key", "customer_key", "product_key", "supplier_key", "geography_key", "order_id",
    "line_number", "quantity", "extended_price", "discount", "tax", "gross_revenue",
    "net_revenue", "final_revenue", "return_flag", "line_status", "ship_date", "receipt_date",
]


# ---------------------------------------------------------------- dimensions

def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: integer key, parts, English names, weekend flag, ISO week."""
    d = F.col("full_date")
    return date_series(spark, start, end, "full_date").select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        weekday_sunday_zero(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        weekday_sunday_zero(d).isin(0, 6).alias("is_weekend"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
    )


def geography_dimension_from(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nations flattened with their region, keyed by nation."""
    return (nation.join(F.broadcast(region), nation.n_regionkey == region.r_regionkey, "left")
            .select(F.col("n_nationkey").alias("geography_key"), F.col("n_nationkey").alias("nation_key"),
                    F.col("n_name").alias("nation"), F.col("r_name").alias("region")))


def current_segments(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per shopper with changes, the normalised segment of its latest change."""
    cleaned = clean_changes(changes, shoppers, "c_custkey")
    return latest_values(cleaned, "c_custkey", "mktsegment_new", ["valid_from", "loaded_at"])


def customer_dimension_from(shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 1 customer dimension: the latest segment overwrites the stored one."""
    latest = current_segments(shoppers, changes)
    current = scd1_overwrite(shoppers, latest, "c_custkey", "c_mktsegment", "mktsegment_new")
    return current.select(
        F.col("c_custkey").alias("customer_key"), F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"),
        F.col("c_acctbal").alias("balance"), F.col("c_nationkey").alias("nation_key"))


def product_dimension_from(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("p_partkey").alias("product_key"), F.col("p_partkey").alias("part_id"),
        F.col("p_name").alias("name"), F.col("p_mfgr").alias("maker"), F.col("p_brand").alias("brand"),
        F.col("p_type").alias("type"), F.col("p_size").alias("size"),
        F.col("p_container").alias("container"), F.col("p_retailprice").alias("retail_price"))


def commission_rate(supplier_key) -> "F.Column":
    """Commission of the new revenue metric: (key mod 10 + 3) / 100."""
    return ((F.pmod(supplier_key, F.lit(10)) + 3).cast("decimal(4,0)") / 100).cast("decimal(5,4)")


def supplier_dimension_from(suppliers: DataFrame, with_commission: bool = True) -> DataFrame:
    dim = suppliers.select(
        F.col("s_suppkey").alias("supplier_key"), F.col("s_suppkey").alias("supplier_id"),
        F.col("s_name").alias("name"), F.col("s_acctbal").alias("balance"),
        F.col("s_nationkey").alias("nation_key"))
    if with_commission:
        dim = dim.withColumn("commission", commission_rate(F.col("supplier_key")))
    return dim


# ---------------------------------------------------------------- fact

def lines_with_known(lines: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """The lines whose ``column`` is a key in ``known``, without moving the lines.

    The keys that ``known`` lacks are stored first.  There are hardly any in sound
    data, so that the join that leaves their lines out is planned for a small table.
    """
    folder = job_folder(lines.sparkSession, "unknown-keys")
    (lines.select(column).where(F.col(column).isNotNull()).distinct()
     .join(known.toDF(column), column, "left_anti").write.parquet(folder))
    return lines.where(F.col(column).isNotNull()).join(lines.sparkSession.read.parquet(folder), column, "left_anti")


def with_customer_version(orders: DataFrame, shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with the number of the customer's type 2 version on the order date."""
    cleaned = clean_changes(changes, shoppers, "c_custkey")
    changed = shoppers.join(cleaned.select("c_custkey").distinct(), "c_custkey", "left_semi")
    starts = (scd2_versions(changed, cleaned, "c_custkey", "c_mktsegment").where("version > 1")
              .groupBy(F.col("c_custkey").alias("o_custkey")).agg(F.collect_list("valid_from").alias("__starts")))
    begun = F.size(F.filter(F.coalesce("__starts", F.array()), lambda start: start <= F.col("o_orderdate")))
    return orders.join(starts, "o_custkey", "left").withColumn("customer_version", begun + 1).drop("__starts")


def fact_sales_from(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                    products: DataFrame, suppliers: DataFrame, geography: DataFrame,
                    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                    order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact rows; see the module docstring for grain and measures.

    ``customers`` needs ``customer_key`` and ``nation_key``; ``order_columns``
    are columns of the order that each line keeps.
    """
    in_calendar = orders.where(F.col("o_orderdate").between(F.lit(start), F.lit(end)))
    order_customer = (in_calendar.select("o_orderkey", "o_custkey", "o_orderdate", *order_columns)
                      .join(customers.select(F.col("customer_key").alias("o_custkey"), "nation_key"),
                            "o_custkey", "inner")
                      .join(F.broadcast(geography.select(F.col("geography_key").alias("nation_key"))),
                            "nation_key", "left_semi"))
    checked = lines_with_known(lines, "l_partkey", products.select("product_key"))
    checked = lines_with_known(checked, "l_suppkey", suppliers.select("supplier_key"))
    joined = checked.join(order_customer, F.col("l_orderkey") == F.col("o_orderkey"), "inner")
    return with_measures(joined.select(
        date_key(F.col("o_orderdate")).alias("date_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("l_partkey").alias("product_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("nation_key").alias("geography_key"),
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount"),
        F.col("l_tax").alias("tax"),
        F.col("l_returnflag").alias("return_flag"),
        F.col("l_linestatus").alias("line_status"),
        F.col("l_shipdate").alias("ship_date"),
        F.col("l_receiptdate").alias("receipt_date"),
        *order_columns,
    ))


def with_measures(lines: DataFrame) -> DataFrame:
    """Fact lines with the three revenue measures; other columns than the fact's come last."""
    net = (F.col("extended_price") * (1 - F.col("discount"))).cast("decimal(18,4)")
    measures = {"gross_revenue": F.col("extended_price").cast("decimal(18,4)"), "net_revenue": net,
                "final_revenue": F.round(net * (1 + F.col("tax")), 4).cast("decimal(18,4)")}
    return lines.withColumns(measures).select(*FACT_COLUMNS, *[c for c in lines.columns if c not in FACT_COLUMNS])


def write_fact(fact: DataFrame, path: str) -> None:
    """Store the fact in order-year folders with date-sorted files.

    The range key continues past the date with the order and line, so a date
    holding a large share of the lines is still split over several tasks.  The
    measures follow from the other columns, so they are worked out where the
    lines arrive.  The sort begins with the folder column, as the writer needs it.
    """
    (with_measures(fact.drop("gross_revenue", "net_revenue", "final_revenue")
                   .repartitionByRange("date_key", "order_id", "line_number")
                   .withColumn("order_year", year_of_key(F.col("date_key")))
                   .sortWithinPartitions("order_year", "date_key", "geography_key"))
     .write.mode("error").partitionBy("order_year").parquet(path))


def read_fact(spark: SparkSession, path: str, first_year: int | None = None,
              last_year: int | None = None) -> DataFrame:
    """The stored fact without its folder column.

    With a year range, only those order-year folders are listed and read
    (partition pruning), and the date key filter is pushed into the scan.
    """
    df = spark.read.parquet(path)
    if first_year is not None:
        last_year = first_year if last_year is None else last_year
        df = df.where(F.col("order_year").between(first_year, last_year)
                      & F.col("date_key").between(first_year * 10000 + 101, last_year * 10000 + 1231))
    return df.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- the model

@dataclass(frozen=True)
class StarModel:
    """Locations of a built type 1 star and readers for its tables."""

    spark: SparkSession
    source: str
    folder: str

    def path(self, table: str) -> str:
        return os.path.join(self.folder, table)

    def table(self, name: str) -> DataFrame:
        if name == "fact_sales":
            return read_fact(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def fact_in_years(self, first: int, last: int | None = None) -> DataFrame:
        """Fact lines of the order years ``first`` to ``last``, reading only their folders."""
        return read_fact(self.spark, self.path("fact_sales"), first, last)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source, name)


_BUILT: dict[tuple, StarModel] = {}


def source_state(spark: SparkSession, source: str) -> tuple:
    """Session, folder and a checksum of the listing of its files, which changes with any of them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(source))
    state = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return spark.sparkContext.applicationId, source, *state


def build_star(spark: SparkSession, source: str) -> StarModel:
    """Build and store the five dimensions and the fact from a source folder."""
    state = source_state(spark, source)
    folder = job_folder(spark, "star")
    model = StarModel(spark, source, folder)
    shoppers = model.raw("shoppers")
    dims = {
        "dim_date": calendar_dimension(spark),
        "dim_geography": geography_dimension_from(model.raw("nation"), model.raw("region")),
        "dim_customer": customer_dimension_from(shoppers, model.raw("segment_changes")),
        "dim_product": product_dimension_from(model.raw("products")),
        "dim_supplier": supplier_dimension_from(model.raw("suppliers")),
    }
    for name, df in dims.items():
        df.write.mode("error").parquet(model.path(name))
    orders = with_customer_version(model.raw("purchase_orders"), shoppers, model.raw("segment_changes"))
    fact = fact_sales_from(model.raw("order_lines"), orders,
                           model.table("dim_customer"), model.table("dim_product"),
                           model.table("dim_supplier"), model.table("dim_geography"),
                           order_columns=("customer_version",))
    write_fact(fact, model.path("fact_sales"))
    grain_check(model).write.mode("error").parquet(model.path("grain_check"))
    _BUILT[state] = model
    return model


def star_model(spark: SparkSession, source: str) -> StarModel:
    """The star built from ``source`` in this application, built anew once a source file changes."""
    return _BUILT.get(source_state(spark, source)) or build_star(spark, source)


def grain_check(model: StarModel) -> DataFrame:
    """Source lines against fact rows: the fact must not lose lines."""
    sides = (model.raw("order_lines").select(F.lit(1).alias("s"), F.lit(0).alias("f"))
             .unionByName(model.fact.select(F.lit(0).alias("s"), F.lit(1).alias("f"))))
    return (sides.agg(F.sum("s").cast("bigint").alias("source_rows"),
                      F.sum("f").cast("bigint").alias("fact_rows"))
            .withColumn("dropped_rows", F.col("source_rows") - F.col("fact_rows"))
            .withColumn("status", F.when(F.col("dropped_rows") == 0, "OK").otherwise("MISMATCH")))


# ---------------------------------------------------------------- jobs

def build_star_schema(spark: SparkSession, source: str) -> DataFrame:
    """Build the type 1 star and return its fact as stored."""
    return build_star(spark, source).fact


def fact_grain_check(spark: SparkSession, source: str) -> DataFrame:
    """One row: order lines, fact rows, lines dropped and OK or MISMATCH."""
    return grain_check(star_model(spark, source))


def calendar_dimension_job(spark: SparkSession, source: str) -> DataFrame:
    """The stored calendar dimension of the star built from ``source``."""
    return star_model(spark, source).table("dim_date")


def calendar_check(spark: SparkSession, source: str) -> DataFrame:
    """Day count, first and last date of the stored calendar, and the order dates it misses."""
    model = star_model(spark, source)
    days = model.table("dim_date").agg(F.count(F.lit(1)).alias("days"), F.min("full_date").alias("first_day"),
                                       F.max("full_date").alias("last_day"))
    outside = (model.raw("purchase_orders").select("o_orderdate")
               .join(model.table("dim_date").select(F.col("full_date").alias("o_orderdate")), "o_orderdate",
                     "left_anti")
               .agg(F.count(F.lit(1)).alias("orders_outside_calendar")))
    return beside(days, outside)


def geography_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the geography dimension (one row per nation)."""
    out = job_folder(spark, "dim_geography")
    geography_dimension_from(read_raw(spark, source, "nation"),
                             read_raw(spark, source, "region")).write.parquet(out)
    return spark.read.parquet(out)


def customer_dimension_type1(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the type 1 customer dimension."""
    out = job_folder(spark, "dim_customer")
    customer_dimension_from(read_raw(spark, source, "shoppers"),
                            read_raw(spark, source, "segment_changes")).write.parquet(out)
    return spark.read.parquet(out)


def product_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the product dimension."""
    out = job_folder(spark, "dim_product")
    product_dimension_from(read_raw(spark, source, "products")).write.parquet(out)
    return spark.read.parquet(out)


def supplier_dimension_commission(spark: SparkSession, source: str) -> DataFrame:
    """Write the supplier dimension, then add and fill the commission column.

    A Parquet table cannot be updated in place, so the column is added and
    filled by rewriting the stored dimension into a new location.
    """
    out = job_folder(spark, "dim_supplier")
    base = supplier_dimension_from(read_raw(spark, source, "suppliers"), with_commission=False)
    base.write.parquet(os.path.join(out, "v1"))
    stored = spark.read.parquet(os.path.join(out, "v1"))
    stored.withColumn("commission", commission_rate(F.col("supplier_key"))) \
        .write.parquet(os.path.join(out, "v2"))
    result = spark.read.parquet(os.path.join(out, "v2"))
    missing = result.where(F.col("commission").isNull()).limit(1).count()
    if missing:
        raise ValueError("a supplier has no commission")
    return result


# ---------------------------------------------------------------- reference SQL (DuckDB, over the raw tables)

# Common table expressions of the type 1 star; queries over the star append
# their own SELECT (or further CTEs after a comma).
STAR_TABLES_SQL = """
WITH changes AS (
    SELECT DISTINCT * FROM segment_changes WHERE c_custkey IN (SELECT c_custkey FROM shoppers)
), latest_segment AS (
    SELECT c_custkey,
           arg_max(upper(trim(mktsegment_new)),
                   struct_pack(v := valid_from, l := loaded_at, s := upper(trim(mktsegment_new)))) AS segment
    FROM changes GROUP BY c_custkey
), dim_customer AS (
    SELECT s.c_custkey AS customer_key, s.c_custkey AS customer_id, s.c_name AS name,
           coalesce(l.segment, s.c_mktsegment) AS segment, s.c_acctbal AS balance, s.c_nationkey AS nation_key
    FROM shoppers s LEFT JOIN latest_segment l ON l.c_custkey = s.c_custkey
), dim_geography AS (
    SELECT n.n_nationkey AS geography_key, n.n_nationkey AS nation_key, n.n_name AS nation, r.r_name AS region
    FROM nation n LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
), dim_supplier AS (
    SELECT s_suppkey AS supplier_key, s_suppkey AS supplier_id, s_name AS name, s_acctbal AS balance,
           s_nationkey AS nation_key, CAST((s_suppkey % 10 + 3) / 100.0 AS DECIMAL(5,4)) AS commission
    FROM suppliers
), fact_sales AS (
    SELECT CAST(year(o.o_orderdate) * 10000 + month(o.o_orderdate) * 100 + day(o.o_orderdate) AS INTEGER) AS date_key,
           o.o_custkey AS customer_key, li.l_partkey AS product_key, li.l_suppkey AS supplier_key,
           c.nation_key AS geography_key, li.l_orderkey AS order_id, li.l_linenumber AS line_number,
           li.l_quantity AS quantity, li.l_extendedprice AS extended_price, li.l_discount AS discount, li.l_tax AS tax,
           CAST(li.l_extendedprice AS DECIMAL(18,4)) AS gross_revenue,
           CAST(li.l_extendedprice * (1 - li.l_discount) AS DECIMAL(18,4)) AS net_revenue,
           CAST(round(CAST(li.l_extendedprice * (1 - li.l_discount) AS DECIMAL(18,4)) * (1 + li.l_tax), 4)
                AS DECIMAL(18,4)) AS final_revenue,
           li.l_returnflag AS return_flag, li.l_linestatus AS line_status, li.l_shipdate AS ship_date,
           li.l_receiptdate AS receipt_date
    FROM order_lines li
    JOIN purchase_orders o ON o.o_orderkey = li.l_orderkey
    JOIN dim_customer c ON c.customer_key = o.o_custkey
    WHERE c.nation_key IN (SELECT geography_key FROM dim_geography)
      AND li.l_partkey IN (SELECT p_partkey FROM products)
      AND li.l_suppkey IN (SELECT s_suppkey FROM suppliers)
      AND o.o_orderdate BETWEEN DATE '1992-01-01' AND DATE '1998-12-31'
)
"""

BUILD_STAR_SCHEMA_SQL = STAR_TABLES_SQL + "SELECT * FROM fact_sales"

FACT_GRAIN_CHECK_SQL = STAR_TABLES_SQL + """
SELECT s.n AS source_rows, f.n AS fact_rows, s.n - f.n AS dropped_rows,
       CASE WHEN s.n - f.n = 0 THEN 'OK' ELSE 'MISMATCH' END AS status
FROM (SELECT count(*) AS n FROM order_lines) s, (SELECT count(*) AS n FROM fact_sales) f
"""

GEOGRAPHY_DIMENSION_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_geography"

CUSTOMER_DIMENSION_TYPE1_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_customer"

SUPPLIER_DIMENSION_COMMISSION_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_supplier"

PRODUCT_DIMENSION_SQL = """
SELECT p_partkey AS product_key, p_partkey AS part_id, p_name AS name, p_mfgr AS maker, p_brand AS brand,
       p_type AS type, p_size AS size, p_container AS container, p_retailprice AS retail_price
FROM products
"""

CALENDAR_CHECK_SQL = """
SELECT 2557 AS days, DATE '1992-01-01' AS first_day, DATE '1998-12-31' AS last_day,
       (SELECT count(*) FROM purchase_orders
        WHERE o_orderdate NOT BETWEEN DATE '1992-01-01' AND DATE '1998-12-31' OR o_orderdate IS NULL)
           AS orders_outside_calendar
"""

CALENDAR_DIMENSION_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
       monthname(d) AS month_name, CAST(day(d) AS SMALLINT) AS day, CAST(dayofweek(d) AS SMALLINT) AS weekday,
       dayname(d) AS weekday_name, dayofweek(d) IN (0, 6) AS is_weekend, CAST(weekofyear(d) AS SMALLINT) AS week,
       year(d) || '-Q' || quarter(d) AS year_quarter
FROM (SELECT CAST(unnest(generate_series(DATE '1992-01-01', DATE '1998-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
"""
