"""Data checks: row counts, declared constraints, column statistics, skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def beside(*single_rows: DataFrame) -> DataFrame:
    """Put single-row results (global aggregates) side by side in one row."""
    out = single_rows[0].withColumn("__one", F.lit(1))
    for other in single_rows[1:]:
        out = out.join(F.broadcast(other.withColumn("__one", F.lit(1))), "__one")
    return out.drop("__one")


def count_check(actual: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """Actual against expected rows per table (``actual``: table_name, actual_rows)."""
    expected = expected or {}
    mapping = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(v).cast("bigint"))]) \
        if expected else F.create_map().cast("map<string,bigint>")
    exp = F.element_at(mapping, F.col("table_name"))
    status = (F.when(exp.isNull(), "NO_EXPECTATION").when(exp == F.col("actual_rows"), "OK")
              .otherwise("MISMATCH"))
    return actual.select("table_name", exp.alias("expected_rows"), "actual_rows", status.alias("status"))


def constraint_rules(df: DataFrame, table: str, key: list[str], max_lengths: dict[str, int],
                     not_null: list[str] | None = None) -> DataFrame:
    """Violations of not-null, primary-key and byte-length rules, one row per rule.

    Everything is counted in one pass over ``df``: null counts and length
    breaches per column, and for the key the rows beyond the first for each
    repeated non-null key value (rows with a full key minus distinct keys).
    """
    not_null = df.columns if not_null is None else not_null
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    aggs += [F.count_if(F.octet_length(F.col(c)) > n).alias(f"len_{c}") for c, n in max_lengths.items()]
    full_key = F.lit(True)
    for k in key:
        full_key = full_key & F.col(k).isNotNull()
    aggs += [F.count_if(full_key).alias("pk_rows"), F.count_distinct(*[F.col(k) for k in key]).alias("pk_distinct")]
    counts = df.agg(*aggs)
    rule = "struct<column_name:string,rule:string,limit_value:int,violations:bigint>"
    items = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                      F.lit(None).cast("int").alias("limit_value"), F.col(f"nn_{c}").cast("bigint").alias("violations"))
             for c in not_null]
    items.append(F.struct(F.lit(",".join(key)).alias("column_name"), F.lit("primary_key").alias("rule"),
                          F.lit(None).cast("int").alias("limit_value"),
                          (F.col("pk_rows") - F.col("pk_distinct")).cast("bigint").alias("violations")))
    items += [F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"),
                       F.lit(n).cast("int").alias("limit_value"), F.col(f"len_{c}").cast("bigint").alias("violations"))
              for c, n in max_lengths.items()]
    return counts.select(F.inline(F.array(*[i.cast(rule) for i in items]))).select(
        F.lit(table).alias("table_name"), "column_name", "rule", "limit_value", "violations")


def _as_text(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct values, min, max (as text), max length.

    Counts, minima and maxima come from one pass.  Each column's distinct
    count is its own aggregation over that column alone (partially
    aggregated before the shuffle), so the data is never expanded once per
    column as a single multi-distinct aggregate would do.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = f.name
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(c))).alias(f"len_{c}"))
    stats = df.agg(*aggs)
    rule = "struct<column_name:string,null_count:bigint,min_value:string,max_value:string,max_length:int>"
    items = []
    for f in df.schema.fields:
        c = f.name
        length = F.col(f"len_{c}") if isinstance(f.dataType, T.StringType) else F.lit(None)
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                              _as_text(f"lo_{c}", f.dataType).alias("min_value"),
                              _as_text(f"hi_{c}", f.dataType).alias("max_value"),
                              length.cast("int").alias("max_length")).cast(rule))
    per_column = stats.select("__rows", F.inline(F.array(*items)))
    distinct = None
    for f in df.schema.fields:
        one = (df.select(f.name).where(F.col(f.name).isNotNull()).distinct()
               .agg(F.count(F.lit(1)).alias("distinct_count"))
               .select(F.lit(f.name).alias("column_name"), "distinct_count"))
        distinct = one if distinct is None else distinct.unionByName(one)
    return per_column.join(distinct, "column_name").select(
        "column_name", F.col("__rows").alias("row_count"), "null_count", "distinct_count",
        "min_value", "max_value", "max_length")


def skew_report(df: DataFrame, key: str, buckets: int, threshold: float = 1.5) -> DataFrame:
    """Rows per ``pmod(key, buckets)`` bucket (empty buckets included), share of all
    rows, largest-to-smallest ratio and a skew flag."""
    spark = df.sparkSession
    counts = df.groupBy(F.pmod(F.col(key), F.lit(buckets)).cast("int").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    filled = all_buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    totals = filled.agg(F.sum("rows").alias("__total"), F.max("rows").alias("__max"), F.min("rows").alias("__min"))
    ratio = F.when(F.col("__min") > 0, F.col("__max") / F.col("__min"))
    return (beside(filled, totals)
            .select("bucket", "rows",
                    F.when(F.col("__total") > 0, F.col("rows") / F.col("__total")).cast("double").alias("share"),
                    ratio.cast("double").alias("imbalance_ratio"),
                    F.coalesce(ratio > threshold, F.lit(True)).alias("is_skewed")))
