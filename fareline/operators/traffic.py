"""How busy the vehicles are and how long trips take, from the silver layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hours(span: Column) -> Column:
    """A day-time interval as hours."""
    return span.cast("interval second").cast("decimal(24,6)").cast("double") / 3600


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Per date on which some trip is in progress: the most at one moment, when
    that was first, and the hours that trips spent in progress.

    Trips are counted from pickup up to, but not at, dropoff. Starts and ends add
    up to one change per second, each date runs through its own changes alone,
    and the trips carried over midnight follow from the dates' totals, of which
    there are as many as days. A date that trips only pass through has no change;
    it is filled in from the date before."""
    starts_and_ends = F.explode(
        F.array(*[F.struct(F.col(c).alias("at"), F.lit(change).alias("change")) for c, change in (("pickup_datetime", 1), ("dropoff_datetime", -1))])
    )
    changes = silver.select(starts_and_ends.alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    day = F.expr("INTERVAL '1' DAY")
    in_day = Window.partitionBy("trip_date").orderBy("at")
    running = changes.withColumn("trip_date", F.to_date("at")).select(
        "trip_date",
        "at",
        "change",
        F.sum("change").over(in_day).alias("trips"),
        (F.coalesce(F.lead("at").over(in_day), midnight + day) - F.col("at")).alias("lasting"),
    )
    # ``trips`` counts from the day's start on; of equal peaks the one with most time left is the earliest
    days = running.groupBy("trip_date").agg(
        F.sum("change").alias("change"),
        F.max(F.struct("trips", (midnight + day - F.col("at")).alias("left"))).alias("peak"),
        F.min("at").alias("first_at"),
        F.sum(F.col("trips") * _hours(F.col("lasting"))).alias("hours"),
    )
    by_date = Window.orderBy("trip_date")
    days = days.withColumn("after", F.sum("change").over(by_date)).withColumn("next_date", F.lead("trip_date").over(by_date))
    before = F.col("after") - F.col("change")
    from_midnight = (F.col("first_at") > midnight) & (F.col("peak.trips") <= 0)
    own = F.struct(
        "trip_date",
        (before + F.when(from_midnight, 0).otherwise(F.col("peak.trips"))).alias("peak_trips"),
        F.when(from_midnight, midnight).otherwise(midnight + day - F.col("peak.left")).alias("peak_at"),
        (before * 24 + F.col("hours")).alias("occupied_hours"),
    )
    quiet_dates = F.when(
        (F.col("after") > 0) & (F.datediff("next_date", "trip_date") > 1),
        F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1)),
    )
    passed_through = F.transform(
        F.coalesce(quiet_dates, F.array().cast("array<date>")),
        lambda d: F.struct(
            d.alias("trip_date"), F.col("after").alias("peak_trips"), d.cast("timestamp_ntz").alias("peak_at"), (F.col("after") * 24.0).alias("occupied_hours")
        ),
    )
    return days.select(F.inline(F.concat(F.array(own), passed_through))).where("peak_trips > 0")


#: The smallest value that at least this share of a group's trips do not exceed.
HALF, NINE_TENTHS = (1, 2), (9, 10)


def travel_times(silver: DataFrame) -> DataFrame:
    """Per pair of zones: trips, median and 90th percentile of the minutes, and the
    median distance and total. Every figure is a value that occurs.

    Equal values are counted first, inside each task, so a busy pair shuffles and
    sorts its different values, not its trips."""
    measures = {"minutes": "trip_duration_minutes", "distance": "trip_distance", "total": "total_amount"}
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in measures.items()]))
    pair = ["pickup_zone", "dropoff_zone"]
    counted = (
        silver.select(F.col("PULocationID").alias(pair[0]), F.col("DOLocationID").alias(pair[1]), values.alias("m"))
        .groupBy(*pair, "m.measure", "m.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy(*pair, "measure")
    ranked = counted.withColumn("up_to", F.sum("n").over(group.orderBy("value"))).withColumn("trips", F.sum("n").over(group))

    def smallest(measure: str, share: tuple[int, int]) -> Column:
        reached = F.col("up_to") * share[1] >= F.col("trips") * share[0]
        return F.min(F.when((F.col("measure") == measure) & reached, F.col("value")))

    return ranked.groupBy(*pair).agg(
        F.max("trips").alias("trips"),
        smallest("minutes", HALF).cast("long").alias("median_minutes"),
        smallest("minutes", NINE_TENTHS).cast("long").alias("p90_minutes"),
        smallest("distance", HALF).alias("median_distance"),
        smallest("total", HALF).alias("median_total"),
    )


def vehicles_needed(silver: DataFrame) -> DataFrame:
    """Per date and zone with a pickup or dropoff: both counts, the fewest free
    vehicles at the start of the day with which every pickup finds one, and those
    left at its end.

    A vehicle that is freed serves a pickup of the same second, so a zone's balance
    is taken per second; its lowest point of the day is what the start must make up
    for."""
    ends = [("PULocationID", "pickup_datetime", 1, 0), ("DOLocationID", "dropoff_datetime", 0, 1)]
    either = F.explode(
        F.array(*[F.struct(F.col(z).alias("zone"), F.col(t).alias("at"), F.lit(p).alias("pickups"), F.lit(d).alias("dropoffs")) for z, t, p, d in ends])
    )
    seconds = (
        silver.select(either.alias("e"))
        .where("e.zone is not null")
        .groupBy(F.to_date("e.at").alias("trip_date"), "e.zone", "e.at")
        .agg(F.sum("e.pickups").alias("pickups"), F.sum("e.dropoffs").alias("dropoffs"))
    )
    in_day = Window.partitionBy("trip_date", "zone").orderBy("at")
    balance = F.sum(F.col("dropoffs") - F.col("pickups")).over(in_day)
    days = (
        seconds.withColumn("balance", balance)
        .groupBy("trip_date", "zone")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(-F.min("balance"), F.lit(0)).alias("needed_at_start"))
    )
    return days.withColumn("left_at_end", F.col("needed_at_start") + F.col("dropoffs") - F.col("pickups"))
