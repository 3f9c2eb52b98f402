"""Row changes on ordinary Parquet tables: update, delete, merge, change feeds.

Parquet tables cannot be changed in place, so every operator returns the new
state as a DataFrame; callers write it as a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_rows(df: DataFrame, assignments: dict[str, Column], cond: Column | None = None) -> DataFrame:
    """Set columns where ``cond`` is true (all rows when it is None).

    All right-hand sides are evaluated on the old row, in one projection.
    """
    hit = F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns])


def delete_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


class MergeConflict(ValueError):
    """More than one source row matches one target row."""


def _key_match(keys: list[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def check_matches(target: DataFrame, batch: DataFrame, keys: list[str]) -> None:
    """Raise :class:`MergeConflict` if several batch rows match one target row."""
    several = batch.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    if several.limit(1).count() and target.join(several, keys, "left_semi").limit(1).count():
        raise MergeConflict("several batch rows match one target row")


def merge_changes(target: DataFrame, batch: DataFrame, keys: list[str], op: str = "operation",
                  strict: bool = False) -> DataFrame:
    """Merge a labelled change batch into a target table.

    A matched ``D`` deletes the target row, a matched ``U`` replaces all its
    columns and a matched ``I`` leaves it alone.  Every unmatched batch row is
    inserted whatever its label (with ``strict`` only unmatched ``I`` rows).
    Null keys never match.  Raises :class:`MergeConflict` when several batch
    rows match one target row.

    Repeated keys are looked for in the batch, so the target is read once unless there are any.
    """
    check_matches(target, batch, keys)
    joined = (target.withColumn("__stored", F.lit(True)).alias("t")
              .join(batch.withColumn("__given", F.lit(True)).alias("b"), _key_match(keys, "t", "b"), "full_outer"))
    matched = F.col("t.__stored").isNotNull() & F.col("b.__given").isNotNull()
    label = F.col(f"b.{op}")
    new = F.col("t.__stored").isNull()
    kept = F.when(matched, ~label.eqNullSafe("D")).when(new & F.lit(strict), label.eqNullSafe("I")).otherwise(True)
    replaced = new | (matched & label.eqNullSafe("U"))
    return joined.where(kept).select(
        *[F.when(replaced, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns])


def latest_changes(feed: DataFrame, keys: list[str], seq: str = "change_seq") -> DataFrame:
    """Per key, the change row with the largest sequence number."""
    payload = [c for c in feed.columns if c not in keys]
    latest = feed.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(seq)).alias("__last"))
    return latest.select(*keys, "__last.*")


def apply_latest_changes(table: DataFrame, changes: DataFrame, keys: list[str],
                         op: str = "operation") -> DataFrame:
    """Upsert or delete by key: the given change rows are one per key and decide."""
    columns = table.columns
    kept = table.join(changes.select(*keys), keys, "left_anti")
    upserts = changes.where(F.col(op).isin("I", "U")).select(*columns)
    return kept.unionByName(upserts)


def apply_deletes(data: DataFrame, deletes: DataFrame, keys: list[str],
                  new_rows: DataFrame | None = None) -> DataFrame:
    """Merge-on-read: rows net of pending deletes, plus pending new rows."""
    visible = data.join(deletes.select(*keys).distinct(), keys, "left_anti")
    return visible if new_rows is None else visible.unionByName(new_rows.select(*data.columns))
