"""Column expressions used across the layers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Trip times are wall-clock values (``timestamp_ntz``); every
bound here is a ``timestamp_ntz`` literal so that comparisons never depend on
the session time zone and still reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (Spark's dayofweek: 1 is Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Delivered file names look like trips_2024-03.parquet.
FILE_NAME_PATTERN = r"trips_(\d{4})-(\d{2})\.parquet"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(year: int | Column, month: int | Column = 1, day: int | Column = 1) -> Column:
    """Midnight of a calendar day as a ``timestamp_ntz`` value."""
    y, m, d = (v if isinstance(v, Column) else F.lit(v) for v in (year, month, day))
    return F.make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))


def period_bounds(year: int, month: int | None = None) -> tuple[Column, Column]:
    """Half-open bounds [start, end) of a calendar year or of one month of it."""
    if month is None:
        return ntz(year), ntz(year + 1)
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    if month == 12:
        return ntz(year, 12), ntz(year + 1, 1)
    return ntz(year, month), ntz(year, month + 1)


def in_period(ts: str | Column, year: int, month: int | None = None) -> Column:
    """True when ``ts`` lies in the period; NULL times never qualify."""
    lo, hi = period_bounds(year, month)
    c = _col(ts)
    return (c >= lo) & (c < hi)


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole minutes from pickup to dropoff, truncated toward zero.

    Subtracting two wall-clock times gives a day-time interval, which never
    shifts at a daylight-saving change."""
    return (_col(dropoff) - _col(pickup)).cast("interval minute").cast("long")


def day_name(dayofweek: str | Column) -> Column:
    """English weekday name for a Spark weekday number (1 is Sunday)."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(dayofweek).cast("int"))


def month_name(month: str | Column) -> Column:
    """English month name for a month number 1 to 12, else NULL."""
    m = _col(month).cast("int")
    return F.when((m >= 1) & (m <= 12), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), m))


def month_number(name: str | Column) -> Column:
    """Month number of an exact English month name; any other text is NULL."""
    pos = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(name))
    return F.nullif(pos, F.lit(0)).cast("long")


def file_year(file_name: str | Column) -> Column:
    """Year written in a delivered file's name, NULL if the name does not parse."""
    y = F.regexp_extract(_col(file_name), FILE_NAME_PATTERN, 1)
    return F.nullif(y, F.lit("")).cast("long")


def file_month(file_name: str | Column) -> Column:
    """Month number written in a delivered file's name, NULL if it does not parse."""
    m = F.regexp_extract(_col(file_name), FILE_NAME_PATTERN, 2)
    return F.nullif(m, F.lit("")).cast("long")


def cents(amount: str | Column) -> Column:
    """A two-decimal amount as whole hundredths (a long), so sums are exact."""
    return F.round(_col(amount) * 100).cast("long")


def r2_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """round(numerator / (scale * denominator), 2), halves away from zero, exactly.

    Both inputs are whole numbers (longs). The quotient is taken in integer
    arithmetic, floor((200 * |num| + d) / (2 * d)) with d = scale * denominator,
    so no binary rounding happens before the two-decimal cut. NULL when the
    denominator is 0 or NULL."""
    num = numerator.cast("long")
    den = denominator.cast("long") * F.lit(scale)
    whole = F.call_function("div", F.abs(num) * F.lit(200) + den, den * F.lit(2))
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den != 0, signed / F.lit(100.0))
