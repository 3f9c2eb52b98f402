"""Deterministic hash draws, portable across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_draw(salt: str, key: Column) -> Column:
    """First 8 hex digits of ``md5(salt + ':' + key)`` read as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
