"""Versioned tables kept as an append-only history on ordinary Parquet.

Each version adds one folder with the rows of the keys it changed; a removed key
gets a tombstone row with its last values.  A log entry names the folder, the
parent, the commit time and the operation.  It is written last, so a commit that
stops before it leaves no trace in any version.  The state as of a version is the
latest row per key at or before it, minus tombstones: a grouped ``max_by`` over the
folders up to it, which needs no ordering of the whole table.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .changes import update_rows
from .progress import ProgressLog

_LOG = ("version int, parent_version int, committed_at timestamp, operation string, rows_path string, schema string, "
        "keep_from int, rewrite int")


class UnknownVersion(LookupError):
    """A read named a version or instant the table cannot serve."""


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows to append so that ``old`` becomes ``new``: new or changed rows, and
    tombstones (old values, ``is_deleted`` true) for keys that disappear."""
    values = [c for c in new.columns if c not in keys]
    o, n = old.alias("o"), new.alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}") == F.col(f"n.{k}")
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer")
    in_new = F.col(f"n.{keys[0]}").isNotNull()
    in_old = F.col(f"o.{keys[0]}").isNotNull()
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    changed = joined.where((in_new & ~in_old) | (in_new & in_old & differs) | (in_old & ~in_new))
    return changed.select(
        *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in new.columns],
        (~in_new).alias("is_deleted"))


def _rewrites(entry) -> int:
    return entry["rewrite"] or 0


class VersionedTable:
    """A table whose every version stays readable from its history."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark = spark
        self.keys = keys
        self.log = ProgressLog(spark, folder, _LOG)

    def _entries(self) -> list:
        """Log entries of the readable versions, oldest first; after an expiry the first one holds a whole state."""
        entries = self.log.rows()
        first = max((entry["keep_from"] for entry in entries if entry["keep_from"] is not None), default=None)
        if first is not None:
            entries = [entry for entry in entries if entry["version"] > first or entry["keep_from"] == first]
        return sorted({entry["version"]: entry for entry in sorted(entries, key=_rewrites)}.values(),
                      key=lambda entry: entry["version"])

    def commits(self) -> DataFrame:
        """One row per readable version: version, parent, commit time and operation."""
        return self.spark.createDataFrame([tuple(entry)[:4] for entry in self._entries()], _LOG.split(", rows_path")[0])

    def latest_version(self) -> int | None:
        return self._entries()[-1]["version"] if self._entries() else None

    def history(self, after: int | None = None, until: int | None = None) -> DataFrame:
        """The changed rows of the versions after ``after`` and up to ``until``, under the latest schema."""
        entries = self._entries()
        if not entries:
            raise UnknownVersion("the table has no versions")
        schema = T.StructType.fromJson(json.loads(entries[-1]["schema"]))
        paths = [entry["rows_path"] for entry in entries
                 if (after is None or entry["version"] > after) and (until is None or entry["version"] <= until)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- writes
    def _record(self, changed: DataFrame, version: int, committed_at: dt.datetime, operation: str) -> None:
        parent = self.latest_version()
        if parent is not None and version <= parent:
            raise ValueError(f"version {version} is not after {parent}")
        rows = changed.withColumn("version", F.lit(version).cast("int"))
        path = self.log.new_folder(f"version-{version:06d}")
        rows.write.parquet(path)
        self.log.append(version, parent, committed_at, operation, path, rows.schema.json(), None, None)

    def commit(self, new_state: DataFrame, version: int, committed_at: dt.datetime, operation: str) -> None:
        """Record ``new_state`` as ``version``.  The whole table is compared; ``update`` and ``delete`` do without."""
        rows = new_state.withColumn("is_deleted", F.lit(False)) if self.latest_version() is None else \
            changed_rows(self.as_of_version(self.latest_version()), new_state, self.keys)
        self._record(rows, version, committed_at, operation)

    def update(self, assignments: dict[str, Column], cond: Column, version: int, committed_at: dt.datetime) -> None:
        """Set columns other than keys where ``cond`` holds.  Only those rows are looked at, and a condition on the keys reaches the files."""
        if set(assignments) & set(self.keys):
            raise ValueError("keys cannot be updated")
        rows = self.as_of_version(self.latest_version()).where(cond)
        old = F.struct(*rows.columns)
        changed = update_rows(rows.withColumn("__old", old), assignments).where(~old.eqNullSafe(F.col("__old"))).drop("__old")
        self._record(changed.withColumn("is_deleted", F.lit(False)), version, committed_at, "overwrite")

    def delete(self, cond: Column, version: int, committed_at: dt.datetime) -> None:
        """Remove the rows where ``cond`` holds; rows where it is null stay."""
        rows = self.as_of_version(self.latest_version()).where(cond)
        self._record(rows.withColumn("is_deleted", F.lit(True)), version, committed_at, "delete")

    # -- reads
    def _state(self, history: DataFrame, version: int) -> DataFrame:
        payload = [c for c in history.columns if c not in self.keys and c != "version"]
        latest = (history.where(F.col("version") <= version)
                  .groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*payload), F.col("version")).alias("__row")))
        return latest.select(*self.keys, "__row.*").where(~F.col("is_deleted")).drop("is_deleted")

    def as_of_version(self, version: int) -> DataFrame:
        if all(entry["version"] != version for entry in self._entries()):
            raise UnknownVersion(f"no readable version {version}")
        return self._state(self.history(until=version), version)

    def version_at(self, instant: dt.datetime) -> int:
        row = self.commits().where(F.col("committed_at") <= F.lit(instant)).agg(F.max("version")).first()
        if row[0] is None:
            raise UnknownVersion(f"no version committed at or before {instant}")
        return int(row[0])

    def as_of_timestamp(self, instant: dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(instant))

    def version_log(self) -> DataFrame:
        """One row per version with the keys it inserted, updated and deleted."""
        by_key = Window.partitionBy(*self.keys).orderBy("version")
        kinds = (self.history().select(*self.keys, "version", "is_deleted")
                 .withColumn("__prev_deleted", F.lag("is_deleted").over(by_key))
                 .withColumn("__kind", F.when(F.col("is_deleted"), "deleted")
                             .when(F.col("__prev_deleted").isNull() | F.col("__prev_deleted"), "inserted")
                             .otherwise("updated")))
        counts = kinds.groupBy("version").agg(
            F.count_if(F.col("__kind") == "inserted").alias("rows_inserted"),
            F.count_if(F.col("__kind") == "updated").alias("rows_updated"),
            F.count_if(F.col("__kind") == "deleted").alias("rows_deleted"))
        return (self.commits().join(counts, "version", "left")
                .select("version", "parent_version", "committed_at", "operation",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("rows_inserted", "rows_updated", "rows_deleted")]))

    def version_diff(self, from_version: int, to_version: int) -> DataFrame:
        """Keys inserted, updated or deleted between two versions, with both sides' columns."""
        old, new = self.as_of_version(from_version), self.as_of_version(to_version)
        values = [c for c in new.columns if c not in self.keys]
        o = old.select(*self.keys, *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("__o"))
        n = new.select(*self.keys, *[F.col(c).alias(f"new_{c}") for c in values], F.lit(True).alias("__n"))
        joined = o.join(n, self.keys, "full_outer")
        differs = F.lit(False)
        for c in values:
            differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        kind = (F.when(F.col("__o").isNull(), "inserted").when(F.col("__n").isNull(), "deleted")
                .when(differs, "updated"))
        return joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).drop("__o", "__n")

    def restore(self, version: int, new_version: int, committed_at: dt.datetime) -> None:
        """Roll back to ``version`` as ``new_version``; only keys changed since then are compared."""
        touched = self.history(after=version).select(*self.keys).distinct()
        now, then = (self.as_of_version(v).join(touched, self.keys, "left_semi") for v in (self.latest_version(), version))
        self._record(changed_rows(now, then, self.keys), new_version, committed_at, "replace")

    def expire(self, keep_from: int) -> list[str]:
        """Forget the versions before ``keep_from``, and history that no later version needs.

        The state at ``keep_from`` takes the place of the rows that led to it.
        The folders of those rows are removed if this object wrote them; the
        others are returned, for whoever owns them to remove.
        """
        entry = next((entry for entry in self._entries() if entry["version"] == keep_from), None)
        if entry is None:
            raise UnknownVersion(f"no readable version {keep_from}")
        replaced = [old["rows_path"] for old in self._entries() if old["version"] <= keep_from]
        history = self.history(until=keep_from)
        payload = [c for c in history.columns if c not in self.keys]
        path = self.log.new_folder(f"state-{keep_from:06d}")
        (history.groupBy(*self.keys).agg(F.max_by(F.struct(*payload), F.col("version")).alias("__row"))
         .select(*self.keys, "__row.*").where(~F.col("is_deleted")).write.parquet(path))
        self.log.append(keep_from, None, entry["committed_at"], entry["operation"], path, entry["schema"], keep_from, _rewrites(entry))
        return [old for old in replaced if not self.log.remove(old)]

    def erase(self, keys: DataFrame) -> list[str]:
        """Remove ``keys`` from every version and from storage; versions keep their numbers and commit times.

        Only the folders that hold such a key are written anew, and one log entry
        replaces them all.  Old folders are removed if this object wrote them; the
        others are returned, for whoever owns them to remove.
        """
        keys, replaced, entries = keys.select(*self.keys).distinct(), [], []
        for entry in self._entries():
            rows = self.spark.read.schema(T.StructType.fromJson(json.loads(entry["schema"]))).parquet(entry["rows_path"])
            if not rows.join(keys, self.keys, "left_semi").isEmpty():
                path = self.log.new_folder(f"version-{entry['version']:06d}")
                rows.join(keys, self.keys, "left_anti").write.parquet(path)
                replaced.append(entry["rows_path"])
                entries.append(tuple(dict(entry.asDict(), rows_path=path, rewrite=_rewrites(entry) + 1).values()))
        if entries:
            self.log.extend(entries)
        return [old for old in replaced if not self.log.remove(old)]


def time_travel_report(table: VersionedTable, key: str, key_value, columns: list[str],
                       versions: list[int], instants: list[dt.datetime]) -> DataFrame:
    """One row per read: how many rows are visible and what one key looks like."""
    reads = [("version", v, table.as_of_version(v)) for v in versions]
    reads += [("instant", table.version_at(t), table.as_of_timestamp(t)) for t in instants]
    out = None
    for read_by, version, state in reads:
        row = state.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max(F.col(key) == F.lit(key_value)).alias("key_present"),
            *[F.max_by(F.col(c), F.col(key) == F.lit(key_value)).alias(c) for c in columns])
        row = row.select(F.lit(read_by).alias("read_by"), F.lit(version).cast("int").alias("version"),
                         "row_count", F.coalesce(F.col("key_present"), F.lit(False)).alias("key_present"),
                         *[F.when(F.col("key_present"), F.col(c)).alias(c) for c in columns])
        out = row if out is None else out.unionByName(row)
    return out
