"""Profiles and load checks over staging, raw and silver.

Each is one aggregate (usually grouped by delivered file or source month)
with map-side partial aggregation, so a file or month holding most of the
rows is combined inside each task before the shuffle. Whole-row minima and
maxima use ``min``/``max`` of a struct led by the pickup time, which is an
ordinary partial aggregate, instead of sorting a file's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import file_month, file_year, in_period, ntz
from fareline.schemas import PICKUP, TRIP_COLUMNS

DEFAULT_YEAR = 2024


def _where(df: DataFrame, predicate: str | Column | None) -> DataFrame:
    if predicate is None:
        return df
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def row_count(table: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """One row: the number of rows for which ``predicate`` is true (all when omitted)."""
    return _where(table, predicate).agg(F.count(F.lit(1)).alias("row_count"))


def is_empty(table: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """One row: whether no row qualifies. Stops at the first qualifying row."""
    one = _where(table, predicate).select(F.lit(1).alias("x")).limit(1)
    return one.agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def time_bounds(table: DataFrame, column: str = PICKUP, predicate: str | Column | None = None) -> DataFrame:
    """One row: smallest and largest non-NULL value of a time column."""
    return _where(table, predicate).agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def staging_profile(staging: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One-row health check: total rows, rows in ``year``, NULL pickups, pickup range."""
    p = F.col(PICKUP)
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(in_period(p, year)).alias("rows_in_year"),
        F.count_if(p.isNull()).alias("null_pickups"),
        F.min(p).alias("earliest_pickup"),
        F.max(p).alias("latest_pickup"),
    )


def rows_by_year(table: DataFrame) -> DataFrame:
    """Row count per pickup year (NULL pickups as year NULL), NULL first."""
    return (
        table.groupBy(F.year(PICKUP).cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


def batch_profile(staging: DataFrame) -> DataFrame:
    """Per staged source month: rows and earliest and latest pickup."""
    return (
        staging.groupBy("source_month")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(PICKUP).alias("min_date"), F.max(PICKUP).alias("max_date"))
        .orderBy("source_month")
    )


def file_profile(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: rows, NULL pickups and pickup range."""
    p = F.col(PICKUP)
    return deliveries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(p).alias("min_pickup"),
        F.max(p).alias("max_pickup"),
        F.count_if(p.isNull()).alias("null_pickups"),
    )


def boundary_rows(deliveries: DataFrame, columns: list[str] | None = None, pickups: DataFrame | None = None) -> DataFrame:
    """Per delivered file, its whole row with the earliest and with the latest pickup.

    NULL pickups are ignored; ties on the pickup go to the smallest (for the
    earliest) or largest (for the latest) remaining values, so the answer is
    deterministic. Output: ``source_file``, ``boundary`` and the columns.

    The first and last pickup of each file are found first and sent to every
    task, so only the rows at those times are sorted and shuffled. Where they are
    known already, ``pickups`` has them as ``source_file``, ``_first``, ``_last``."""
    columns = columns or TRIP_COLUMNS
    ordered = [PICKUP] + [c for c in columns if c != PICKUP]
    row = F.struct(*[F.col(c) for c in ordered])
    pickups = pickups or deliveries.groupBy("source_file").agg(F.min(PICKUP).alias("_first"), F.max(PICKUP).alias("_last"))
    ends = (
        deliveries.join(F.broadcast(pickups), "source_file")
        .where((F.col(PICKUP) == F.col("_first")) | (F.col(PICKUP) == F.col("_last")))
        .groupBy("source_file")
        .agg(F.min(row).alias("earliest"), F.max(row).alias("latest"))
    )
    stacked = ends.select(
        "source_file",
        F.explode(
            F.array(
                F.struct(F.lit("earliest").alias("boundary"), F.col("earliest").alias("r")),
                F.struct(F.lit("latest").alias("boundary"), F.col("latest").alias("r")),
            )
        ).alias("b"),
    )
    return stacked.select("source_file", F.col("b.boundary").alias("boundary"), *[F.col(f"b.r.{c}").alias(c) for c in columns])


def stray_rows(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: rows picked up inside, before and after the file's own month.

    The month is the year and month in the file's name."""
    y, m = file_year("source_file"), file_month("source_file")
    start = ntz(y.cast("int"), m.cast("int"))
    end = ntz(F.when(m == 12, y + 1).otherwise(y).cast("int"), F.when(m == 12, F.lit(1)).otherwise(m + 1).cast("int"))
    p = F.col(PICKUP)
    return deliveries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_if((p >= start) & (p < end)).alias("in_month"),
        F.count_if(p < start).alias("before_month"),
        F.count_if(p >= end).alias("after_month"),
        F.count_if(p.isNull()).alias("null_pickup"),
    )


def duplicate_trips(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows over the 19 trip columns, and repeats.

    Two grouped aggregates: the first collapses identical rows (NULL equal to
    NULL) with map-side combining, the second counts them per file."""
    per_row = deliveries.groupBy("source_file", *TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("source_file").agg(
        F.sum("copies").alias("file_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def silver_profile(silver: DataFrame) -> DataFrame:
    """One row: silver rows, distinct pickup dates, first and last pickup."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("unique_days"),
        F.min("pickup_datetime").alias("first_trip"),
        F.max("pickup_datetime").alias("last_trip"),
    )
