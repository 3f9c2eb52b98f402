"""Slowly changing dimensions: type 1 overwrite and type 2 version history.

Changes arrive as rows ``(key, old value, new value, valid_from, ordering
columns)``.  Both operators are expressed with joins and windows partitioned
by the dimension key, so the work is spread by key and no key's history
leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import BEGINNING_OF_TIME, END_OF_TIME


def normalise_segment(c: Column) -> Column:
    """Segment labels are compared trimmed and in upper case."""
    return F.upper(F.trim(c))


def clean_changes(changes: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Changes of known keys only, exact repeats once, new segment normalised."""
    known = known_keys.select(key).distinct()
    return (changes.join(known, key, "left_semi")
            .distinct()
            .withColumn("mktsegment_new", normalise_segment(F.col("mktsegment_new"))))


def latest_values(changes: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Per key, the value of the change that sorts last by ``order``."""
    ordering = F.struct(*[F.col(c) for c in order], F.col(value))
    return changes.groupBy(key).agg(F.max_by(F.col(value), ordering).alias(value))


def scd1_overwrite(dim: DataFrame, latest: DataFrame, key: str, column: str, value: str) -> DataFrame:
    """Type 1: overwrite ``column`` with the latest value where there is one."""
    joined = dim.join(latest.withColumnRenamed(key, "__k"), F.col(key) == F.col("__k"), "left")
    return joined.withColumn(column, F.coalesce(F.col(value), F.col(column))).drop("__k", value)


def scd2_versions(base: DataFrame, changes: DataFrame, key: str, stored: str,
                  new: str = "mktsegment_new", valid_from: str = "valid_from",
                  tie_break: str = "loaded_at") -> DataFrame:
    """Type 2 versions of one tracked attribute.

    ``base`` holds ``key`` and the stored value ``stored``; ``changes`` the
    cleaned change rows.  Changes are taken per key in ``valid_from`` order
    (ties by ``tie_break``); a change whose new value equals the value then
    in force is skipped.  Version 1 carries the stored value from the
    beginning of time; each kept change opens the next version and closes the
    previous one the day before.  Returns ``key, version, value, valid_from,
    valid_to, is_current`` with the value in column ``stored``.
    """
    by_time = Window.partitionBy(key).orderBy(F.col(valid_from), F.col(tie_break), F.col(new))
    stored_values = base.select(key, stored)
    candidates = changes.select(key, new, valid_from, tie_break).join(stored_values, key, "inner")
    in_force = F.coalesce(F.lag(new).over(by_time), F.col(stored))
    kept = (candidates.withColumn("__in_force", in_force)
            .where(F.col(new) != F.col("__in_force"))
            .withColumn("version", (F.row_number().over(by_time) + 1).cast("int"))
            .select(key, "version", F.col(new).alias(stored), valid_from))
    first = stored_values.select(key, F.lit(1).alias("version"), stored,
                                 F.lit(BEGINNING_OF_TIME).alias(valid_from))
    versions = first.unionByName(kept)
    by_version = Window.partitionBy(key).orderBy("version")
    next_start = F.lead(valid_from).over(by_version)
    return (versions
            .withColumn("valid_to", F.coalesce(F.date_sub(next_start, 1), F.lit(END_OF_TIME)))
            .withColumn("is_current", next_start.isNull()))
