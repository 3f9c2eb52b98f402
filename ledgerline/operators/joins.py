"""Join helpers: the as-of (validity interval) join and the left range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_as_of(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
               at: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
               how: str = "inner") -> DataFrame:
    """Join each fact row to the version whose closed interval holds ``at``.

    The equality on the key keeps this a hash or sort-merge join; the
    interval test is a residual filter evaluated inside the join.
    """
    cond = ((facts[fact_key] == versions[version_key])
            & (versions[valid_from] <= at) & (at <= versions[valid_to]))
    return facts.join(versions, cond, how)


def join_left_range(spine: DataFrame, rows: DataFrame, spine_key: str, row_key: str, at: Column,
                    lo: Column, hi: Column) -> DataFrame:
    """Left join each spine row to the rows of its key with ``lo <= at < hi``.

    The key equality keeps the join distributed by key; the half-open range
    is a residual filter, and spine rows without a match are kept with nulls.
    """
    cond = (spine[spine_key] == rows[row_key]) & (lo <= at) & (at < hi)
    return spine.join(rows, cond, "left")
