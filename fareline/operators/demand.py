"""Where passengers will be, and what driving them brings in."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.columns import cents
from fareline.tables.store import stored

#: How many trips a zone's own hour of the week needs to count as much as what the
#: zone's total and the city's week lead to expect.
OWN_HOUR_TRIPS = 10.0
SHIFT_TRIPS = 10


def demand_forecast(silver: DataFrame, year: int, month: int = 12) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of a month.

    The forecast learns from the year's earlier months: a zone's trips, spread over
    the hours of the week as in the whole city, corrected by the zone's own trips in
    that hour the more of them there are. Zones without earlier pickups, and unknown
    ones, get no rows. Spark sums trips by zone and hour of the week; everything
    after that has a size bounded by zones and hours."""
    start, days = dt.date(year, 1, 1), (dt.date(year, month, 1) - dt.date(year, 1, 1)).days
    of_weekday = Counter((start + dt.timedelta(k)).isoweekday() % 7 + 1 for k in range(days))
    days_before = F.element_at(F.array(*[F.lit(float(of_weekday[k])) for k in range(1, 8)]), F.col("weekday"))
    known = silver.where("PULocationID is not null").select(
        F.col("PULocationID").alias("pickup_zone"), "pickup_month", "pickup_day", F.col("pickup_dayofweek").cast("int").alias("weekday"), F.col("pickup_hour").cast("int").alias("hour")
    )
    past = stored(known.where(F.col("pickup_month") < month).groupBy("pickup_zone", "weekday", "hour").agg(F.count(F.lit(1)).alias("trips")), "hourly-demand")
    zones = past.groupBy("pickup_zone").agg(F.sum("trips").alias("of_zone"))
    # the part of all the city's earlier trips that one such hour of the week has
    of_city = past.agg(F.sum("trips")).first()[0] or 1
    share = past.groupBy("weekday", "hour").agg(F.sum("trips").alias("trips")).select("weekday", "hour", (F.col("trips") / days_before / of_city).alias("share"))
    length = calendar.monthrange(year, month)[1]
    first = F.lit(dt.datetime(year, month, 1)).cast("timestamp_ntz")
    hours = F.explode(F.sequence(F.lit(0), F.lit(24 * length - 1))).alias("k")
    wanted = zones.select("pickup_zone", "of_zone", hours).withColumn("hour_start", first + F.make_dt_interval(F.lit(0), F.col("k")))
    wanted = wanted.withColumn("weekday", F.dayofweek("hour_start")).withColumn("hour", F.hour("hour_start")).withColumn("day", F.dayofmonth("hour_start").cast("long"))
    actual = (
        known.where(F.col("pickup_month") == month)
        .groupBy("pickup_zone", F.col("pickup_day").alias("day"), "hour")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    joined = wanted.join(share, ["weekday", "hour"], "left").join(past, ["pickup_zone", "weekday", "hour"], "left").join(actual, ["pickup_zone", "day", "hour"], "left")
    expected = F.col("of_zone") * F.coalesce("share", F.lit(0.0))
    corrected = (F.coalesce("trips", F.lit(0)) + OWN_HOUR_TRIPS) / (days_before + OWN_HOUR_TRIPS / expected)
    return joined.select(
        "pickup_zone", "hour_start", F.when(expected > 0, corrected).otherwise(0.0).alias("predicted_pickups"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual_pickups")
    )


def shift_takings(silver: DataFrame, trips: int = SHIFT_TRIPS) -> DataFrame:
    """What a shift of ``trips`` trips in a row takes in and how long it drives, by
    the zone it starts in, as exact expectations.

    Each trip is drawn from those that begin where the last one ended. Only the
    mean trip of a zone and the shares of its destinations matter, so trips are
    summed once by pair of zones, and the expectation of one trip more follows from
    that of one trip less. A shift ends early in a zone without pickups."""
    pairs = (
        silver.where("PULocationID is not null and DOLocationID is not null")
        .groupBy(F.col("PULocationID").alias("zone"), F.col("DOLocationID").alias("next_zone"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("cents"), F.sum("trip_duration_minutes").alias("minutes"))
    )
    pairs = stored(pairs, "zone-pairs")
    shift = None
    for _ in range(trips):
        rest = pairs
        money, minutes = F.sum("cents") / 100.0, F.sum("minutes").cast("double")
        if shift is not None:
            rest = pairs.join(shift.withColumnRenamed("zone", "next_zone"), "next_zone", "left")
            money = money + F.sum(F.col("n") * F.coalesce("expected_takings", F.lit(0.0)))
            minutes = minutes + F.sum(F.col("n") * F.coalesce("expected_minutes", F.lit(0.0)))
        shift = rest.groupBy("zone").agg((money / F.sum("n")).alias("expected_takings"), (minutes / F.sum("n")).alias("expected_minutes"))
    per_hour = F.try_divide(F.col("expected_takings"), F.col("expected_minutes")) * 60
    return shift.select(F.col("zone").alias("start_zone"), "expected_takings", "expected_minutes", per_hour.alias("takings_per_hour"))
