"""Text labels of the reports.

Numbers are rounded as exact decimals, half away from zero, before they are
printed, so labels never depend on binary floating point or on the half-even
rounding of ``format_number``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """``x`` rounded half away from zero to a fixed-scale decimal."""
    return F.round(x.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")


def fixed(x: Column, places: int) -> Column:
    """Rounded value with exactly ``places`` decimals, a minus sign when
    negative and no thousands separator: ``0.13``, ``-12.30``, ``1234.50``."""
    return round_half_away(x, places).cast("string")


def signed(x: Column, places: int, thousands: bool = False) -> Column:
    """Rounded value that always carries its sign: ``+12.3``, ``-4.0``,
    ``+0.0``; with ``thousands`` the digits are grouped: ``+1,234.5``."""
    r = round_half_away(x, places)
    digits = F.format_number(F.abs(r), places) if thousands else F.abs(r).cast("string")
    return F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("+")), digits)


def percent_change(current: Column, previous: Column) -> Column:
    """Exact ``100 x (current - previous) / previous``; null when previous is 0."""
    cur = current.cast("decimal(25,2)")
    prev = previous.cast("decimal(25,2)")
    return F.when(prev != 0, (cur - prev) * F.lit(100) / prev)


def growth_label(current: Column, previous: Column, places: int, signed_label: bool = False) -> Column:
    """Percent change as ``N/A`` or a rounded label followed by ``%``."""
    change = percent_change(current, previous)
    text = signed(change, places) if signed_label else fixed(change, places)
    return F.when(change.isNull(), F.lit("N/A")).otherwise(F.concat(text, F.lit("%")))
