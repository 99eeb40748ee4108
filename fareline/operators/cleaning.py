"""Raw and silver layers: year slicing, validation, cleaning and enrichment.

All of these are narrow transformations (filters and projections); none
shuffles, so each runs as one whole-stage-codegen span over the scan, and the
validity filter reaches the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import day_name, duration_minutes, in_period
from fareline.schemas import DROPOFF, MONEY_COLUMNS, PICKUP, TRIP_COLUMNS

DEFAULT_YEAR = 2024
PASSENGER_CAP = 6


def period_slice(staging: DataFrame, year: int = DEFAULT_YEAR, month: int | None = None) -> DataFrame:
    """Rows whose pickup lies in the calendar year (or one month of it).

    Bounds are half-open wall-clock instants; NULL pickups never qualify and
    the file a row came from plays no part, so strays of other files whose
    pickup falls in the period are included. All columns are kept."""
    return staging.where(in_period(PICKUP, year, month))


def raw_year(staging: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The raw layer: staged rows picked up in ``year``, as the 19 trip columns.

    Nothing is deduplicated: a month staged twice contributes twice."""
    return period_slice(staging, year).select(*TRIP_COLUMNS)


def raw_deduplicated(staging: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The raw layer with exact repeats collapsed: each distinct 19-column row once.

    Planned as a hash aggregate with map-side combining, so a row repeated a
    great many times is reduced before the shuffle."""
    return raw_year(staging, year).dropDuplicates()


def validity_conditions(year: int = DEFAULT_YEAR) -> list[tuple[str, Column]]:
    """The silver layer's validity conditions, each named for how it fails.

    They test values as delivered; a NULL in a tested column fails."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return [
        ("null_pickup", pickup.isNotNull()),
        ("null_dropoff", dropoff.isNotNull()),
        ("not_before_dropoff", pickup < dropoff),
        ("outside_year", in_period(pickup, year)),
        ("null_vendor", F.col("VendorID").isNotNull()),
        ("no_passengers", F.col("passenger_count") > 0),
        ("no_distance", F.col("trip_distance") > 0),
        ("negative_fare", F.col("fare_amount") >= 0),
        ("negative_total", F.col("total_amount") >= 0),
    ]


def is_valid(year: int = DEFAULT_YEAR) -> Column:
    """True only when every validity condition holds (NULL counts as failing)."""
    out = None
    for _, cond in validity_conditions(year):
        out = cond if out is None else out & cond
    return out


def valid_trips(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raw rows passing every validity condition, values untouched."""
    return raw.where(is_valid(year))


def rejection_reasons(year: int = DEFAULT_YEAR) -> Column:
    """Array of the names of the conditions a row fails, in condition order."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in validity_conditions(year)])
    )


def rejected_trips(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raw rows that silver rejects, each with every condition it fails.

    ``valid_trips`` plus ``rejected_trips`` is exactly the raw layer."""
    return raw.where(~F.coalesce(is_valid(year), F.lit(False))).select(
        *TRIP_COLUMNS, rejection_reasons(year).alias("reasons")
    )


def clamp_passengers(c: Column, cap: int = PASSENGER_CAP) -> Column:
    """NULL or non-positive passenger counts become 1; counts above ``cap`` become ``cap``."""
    return F.when(c.isNull() | (c <= 0), F.lit(1)).when(c > cap, F.lit(cap)).otherwise(c).cast("long")


def floor_distance(c: Column) -> Column:
    """NULL or non-positive distances become 0."""
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def floor_amount(c: Column) -> Column:
    """Negative or NULL money becomes 0; the total is never recomputed from its parts."""
    return F.when(c < 0, F.lit(0.0)).otherwise(F.coalesce(c, F.lit(0.0)))


def normalize_flag(c: Column) -> Column:
    """NULL becomes ``N``, then upper-cased; spaces are kept."""
    return F.upper(F.coalesce(c, F.lit("N")))


def trip_speed(distance: Column, minutes: Column) -> Column:
    """Miles per hour over whole minutes when both are positive, else 0; uncapped."""
    return F.when((distance > 0) & (minutes > 0), distance / minutes * F.lit(60.0)).otherwise(F.lit(0.0))


def silver_trips(raw: DataFrame, year: int = DEFAULT_YEAR, passenger_cap: int = PASSENGER_CAP) -> DataFrame:
    """The silver layer: valid trips, cleaned, renamed and enriched.

    The validity filter runs on the values as delivered and before any
    cleaning, so a NULL passenger count drops the row instead of being
    repaired. One filter and one projection; no shuffle."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    minutes = duration_minutes(pickup, dropoff)
    dow = F.dayofweek(pickup)
    cols = [
        F.col("VendorID"),
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        minutes.alias("trip_duration_minutes"),
        clamp_passengers(F.col("passenger_count"), passenger_cap).alias("passenger_count"),
        floor_distance(F.col("trip_distance")).alias("trip_distance"),
        F.coalesce(F.col("RatecodeID"), F.lit(1)).cast("long").alias("RatecodeID"),
        normalize_flag(F.col("store_and_fwd_flag")).alias("store_and_fwd_flag"),
        F.col("PULocationID"),
        F.col("DOLocationID"),
        F.coalesce(F.col("payment_type"), F.lit(1)).cast("long").alias("payment_type"),
        *[floor_amount(F.col(c)).alias(c) for c in MONEY_COLUMNS],
        F.year(pickup).cast("long").alias("pickup_year"),
        F.month(pickup).cast("long").alias("pickup_month"),
        F.dayofmonth(pickup).cast("long").alias("pickup_day"),
        F.hour(pickup).cast("long").alias("pickup_hour"),
        dow.cast("long").alias("pickup_dayofweek"),
        day_name(dow).alias("pickup_day_name"),
        trip_speed(F.col("trip_distance"), minutes).alias("avg_speed_mph"),
    ]
    return valid_trips(raw, year).select(*cols)


# Renames of the documented snake_case silver variant (source name, new name).
SNAKE_CASE_NAMES = [
    ("VendorID", "vendor_id"),
    (PICKUP, "pickup_datetime"),
    (DROPOFF, "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("PULocationID", "pickup_location_id"),
    ("DOLocationID", "dropoff_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
]


def silver_snake_case(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Valid trips under business-friendly snake_case names, values not cleaned.

    Passenger count and rate code are bigint; NULLs stay NULL."""
    long_cols = {"passenger_count", "RatecodeID"}
    return valid_trips(raw, year).select(
        *[(F.col(s).cast("long") if s in long_cols else F.col(s)).alias(d) for s, d in SNAKE_CASE_NAMES]
    )
