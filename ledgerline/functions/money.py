"""Money expressions: exact decimals and Brazilian number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column) -> Column:
    """``part`` in percent of ``whole``, rounded once, half away from zero, to two places; null for a whole of zero.

    Decimal division cuts the quotient before it can be rounded, so whole
    hundredths of a percent are counted instead.
    """
    part, whole = part.cast("decimal(30,8)"), whole.cast("decimal(30,8)")
    hundredths = F.call_function("div", F.abs(part) * 20000 + F.abs(whole), F.abs(whole) * 2)
    return F.when(whole != 0, F.signum(part).cast("int") * F.signum(whole).cast("int") * hundredths
                  * F.lit("0.01").cast("decimal(3,2)"))


def format_money_br(x: Column) -> Column:
    """Two decimals, ',' as decimal mark and '.' between thousands: ``1.234,56``."""
    return F.translate(F.format_number(F.round(x.cast("decimal(38,2)"), 2), 2), ",.", ".,")
