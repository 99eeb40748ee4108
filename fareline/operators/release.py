"""Trips in a form that can be published without singling out a rider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import cents
from fareline.tables.store import stored

#: Fewest trips that a published row stands for.
LEAST_TRIPS = 10
#: What trips share at each level, from the most detailed on.
LEVELS = [
    ["pickup_month", "pickup_hour", "pickup_zone", "dropoff_zone"],
    ["pickup_month", "pickup_zone", "dropoff_zone"],
    ["pickup_month", "pickup_zone"],
    ["pickup_month"],
]


def public_release(silver: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """Trips and revenue by hour and zones, or by less where too few trips share that.

    Each trip counts at the first level at which at least ``least_trips`` of the
    trips not published before share its values; what is left after the last level
    is withheld. Trips equal in all columns count once, as repeats hide nobody. The
    groups of one level are summed up to the next, so trips are read once."""
    hour = F.to_date("pickup_datetime").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("pickup_datetime"))
    groups = (
        silver.distinct()
        .groupBy("pickup_month", hour.alias("pickup_hour"), F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("revenue_c"))
    )
    left, published = stored(groups, "finest-groups"), None
    for level, shared in enumerate(LEVELS, 1):
        if level > 1:
            left = left.groupBy(*shared).agg(F.sum("trips").alias("trips"), F.sum("revenue_c").alias("revenue_c"))
        rows = left.where(F.col("trips") >= least_trips).select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in shared else F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in LEVELS[0]],
            "trips",
            (F.col("revenue_c") / 100.0).alias("total_revenue"),
        )
        published = rows if published is None else published.unionByName(rows)
        left = left.where(F.col("trips") < least_trips)
    return published
