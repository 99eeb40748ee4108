"""Period labels written to the run ledger.

A month m of year Y is labelled with its English name (``Month-<m>`` when m
is not 1 to 12) and the range ``Y-MM-01 to Y-MM-<last day>``; the whole year
is labelled ``full year`` and ``Y-01-01 - Y-12-31``.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.columns import MONTH_NAMES, month_name

FULL_YEAR = "full year"


def month_label(month: int | None) -> str:
    """The ``month_loaded`` text for a month number, or the whole year."""
    if month is None:
        return FULL_YEAR
    if 1 <= month <= 12:
        return MONTH_NAMES[month - 1]
    return f"Month-{month}"


def date_range_label(year: int, month: int | None) -> str:
    """The ``date_range`` text for a month of ``year``, or the whole year."""
    if month is None:
        return f"{year}-01-01 - {year}-12-31"
    last = calendar.monthrange(year, month)[1] if 1 <= month <= 12 else 31
    return f"{year}-{month:02d}-01 to {year}-{month:02d}-{last}"


def period_label_columns(year: int, month: str | Column) -> tuple[Column, Column]:
    """``(month_loaded, date_range)`` columns for a column of month numbers.

    A NULL month means the whole year."""
    m = F.col(month) if isinstance(month, str) else month
    m = m.cast("int")
    name = F.when(m.isNull(), F.lit(FULL_YEAR)).otherwise(
        F.coalesce(month_name(m), F.concat(F.lit("Month-"), m.cast("string")))
    )
    valid = (m >= 1) & (m <= 12)
    first = F.make_date(F.lit(year), m, F.lit(1))
    last_day = F.when(valid, F.dayofmonth(F.last_day(first))).otherwise(F.lit(31))
    mm = F.lpad(m.cast("string"), 2, "0")
    rng = F.when(m.isNull(), F.lit(f"{year}-01-01 - {year}-12-31")).otherwise(
        F.concat(
            F.lit(f"{year}-"), mm, F.lit(f"-01 to {year}-"), mm, F.lit("-"), last_day.cast("string")
        )
    )
    return name, rng
