"""Headerless pipe-delimited order records: parsing, rejects and export.

A staged line holds the nine order fields in file order, each optionally
padded with spaces, and ends with one spare ``|``.  Parsing is done with
column expressions on the line text, so every line is checked in parallel
and a bad line is reported with the first field that fails and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order fields in file order, with their target types.
ORDER_FIELDS = [
    ("o_orderkey", "bigint"), ("o_custkey", "bigint"), ("o_orderstatus", "string"),
    ("o_totalprice", "decimal(15,2)"), ("o_orderdate", "date"), ("o_orderpriority", "string"),
    ("o_clerk", "string"), ("o_shippriority", "int"), ("o_comment", "string"),
]
NUMERIC_FIELDS = {"o_orderkey", "o_custkey", "o_totalprice", "o_shippriority"}
DATE_FIELDS = {"o_orderdate"}

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL_2 = r"^[+-]?[0-9]{1,13}(\.[0-9]{1,2})?$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _typed(field: Column, dtype: str) -> Column:
    """Value of a trimmed field as ``dtype``, null when it does not read as one."""
    if dtype in ("bigint", "int"):
        return F.when(field.rlike(_INTEGER), field.try_cast(dtype))
    if dtype.startswith("decimal"):
        return F.when(field.rlike(_DECIMAL_2), field.try_cast(dtype))
    if dtype == "date":
        return F.when(field.rlike(_ISO_DAY), F.try_to_date(field, "yyyy-MM-dd"))
    return field


def parse_order_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse each line; adds the typed fields plus ``column_name`` and ``reason``
    (both null for a good line)."""
    body = F.regexp_replace(F.col(text), r"\|$", "")
    parts = F.split(body, r"\|", -1)
    staged = lines.withColumn("__parts", parts)
    fields = [F.trim(F.get(F.col("__parts"), F.lit(i))) for i in range(len(ORDER_FIELDS))]
    typed = {name: _typed(f, dtype) for (name, dtype), f in zip(ORDER_FIELDS, fields)}

    failure = F.lit(None).cast("struct<column_name:string,reason:string>")
    for (name, dtype), f in reversed(list(zip(ORDER_FIELDS, fields))):
        if name not in NUMERIC_FIELDS and name not in DATE_FIELDS:
            continue
        bad_kind = "not_a_date" if name in DATE_FIELDS else "not_a_number"
        failure = (F.when(f == "", F.struct(F.lit(name).alias("column_name"), F.lit("empty_value").alias("reason")))
                   .when(typed[name].isNull(), F.struct(F.lit(name).alias("column_name"),
                                                        F.lit(bad_kind).alias("reason")))
                   .otherwise(failure))
    empty = F.trim(F.col(text)) == ""
    wrong_count = F.size(F.col("__parts")) != len(ORDER_FIELDS)
    verdict = (F.when(empty, F.struct(F.lit(None).cast("string").alias("column_name"),
                                      F.lit("empty_line").alias("reason")))
               .when(wrong_count, F.struct(F.lit(None).cast("string").alias("column_name"),
                                           F.lit("field_count").alias("reason")))
               .otherwise(failure))
    out = staged.select("*", *[typed[name].cast(dtype).alias(name) for name, dtype in ORDER_FIELDS],
                        verdict.alias("__verdict"))
    return out.select(*lines.columns, *[name for name, _ in ORDER_FIELDS],
                      F.col("__verdict.column_name").alias("column_name"),
                      F.col("__verdict.reason").alias("reason"))


def good_orders(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        *[name for name, _ in ORDER_FIELDS], "file_name", "line_no")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "column_name", "reason", "line")


def _field_text(name: str, dtype: str) -> Column:
    c = F.col(name)
    if dtype.startswith("decimal"):
        return c.cast("decimal(38,2)").cast("string")
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def orders_as_delimited(orders: DataFrame, sep: str = "|") -> DataFrame:
    """One text line per order: the nine fields joined by ``sep`` plus a trailing ``sep``."""
    pieces = [F.coalesce(_field_text(n, t), F.lit("")) for n, t in ORDER_FIELDS]
    return orders.select("o_orderkey", F.concat(F.concat_ws(sep, *pieces), F.lit(sep)).alias("line"))


def export_delimited(df: DataFrame, path: str, text_column: str = "line") -> None:
    """Write one headerless text line per row."""
    df.select(text_column).write.mode("error").text(path)


# ---------------------------------------------------------------- tables as text, without loss

#: What stands for a null, and for characters that would break a line or a field; the text form of common COPY commands.
NULL_MARK = "\\N"
ESCAPES = {"\n": "\\n", "\r": "\\r", "|": "\\x7c"}


def _escaped(c: Column) -> Column:
    text = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for character, written in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(written))
    return text


def _unescaped(c: Column) -> Column:
    """Parts between doubled backslashes are taken back one by one, so that no escape is read across two of them."""
    def part(text: Column) -> Column:
        for character, written in ESCAPES.items():
            text = F.replace(text, F.lit(written), F.lit(character))
        return text
    whole = F.array_join(F.transform(F.split(c, r"\\\\", -1), part), "\\")
    return F.when(F.contains(c, F.lit("\\")), whole).otherwise(c)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as headerless text that gives back every value.

    One line per row and ``|`` between fields.  A null is ``\\N``, so an empty text
    stays empty; backslashes, line breaks and delimiters within texts are escaped.
    """
    fields = [F.coalesce(_escaped(F.col(f.name).cast("string")), F.lit(NULL_MARK)) for f in df.schema.fields]
    df.select(F.concat_ws("|", *fields).alias("value")).write.mode("error").text(path, lineSep="\n")


def parse_delimited(lines: DataFrame, schema: T.StructType, text: str = "value") -> DataFrame:
    """The fields of each line under ``schema``, and ``reason`` where a line does not parse.

    ``reason`` is null for a good line, else ``field_count`` or the name of the first field that is not of its type.
    """
    fields = [(f.name, f.dataType, F.get("__fields", F.lit(at))) for at, f in enumerate(schema.fields)]
    typed = {name: F.when(field != NULL_MARK, _unescaped(field) if dtype == T.StringType() else field.try_cast(dtype)) for name, dtype, field in fields}
    split = lines.withColumn("__fields", F.split(text, r"\|", -1)).select(
        "*", *[typed[name].alias(name) for name, _, _ in fields])
    bad = [F.when((field != NULL_MARK) & F.col(name).isNull(), F.lit(name)) for name, _, field in fields]
    reason = F.when(F.size("__fields") != len(fields), F.lit("field_count")).otherwise(F.coalesce(*bad))
    return split.withColumn("reason", reason).drop("__fields")
