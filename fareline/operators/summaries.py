"""Gold summaries over the silver layer.

Each single summary groups silver directly, with partial sums inside each task,
so a task shuffles at most one row per group it holds. Gold, which needs four
grains at once, first sums silver per pickup date, hour and zone (a "trip cube"
whose size the calendar and the zone list bound) and takes all four from it, so
silver is read and expanded only once.

Rounded figures (r2) are exact: sums are kept in cents and means are cut to
two decimals in integer arithmetic, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import cents, day_name, month_name, r2_ratio
from fareline.schemas import GOLD_SCHEMA

MIN_ZONE_TRIPS = 1000
TOP_ZONES = 100
MORNING_RUSH = (6, 9)
EVENING_RUSH = (16, 19)


def trip_measures(silver: DataFrame) -> DataFrame:
    """Each trip's date, hour and zone with the exact measures that summaries add up."""
    return silver.select(
        F.to_date("pickup_datetime").alias("trip_date"),
        "pickup_hour",
        F.col("PULocationID").alias("zone"),
        F.lit(1).cast("long").alias("n"),
        cents("trip_distance").alias("distance_c"),
        F.col("trip_duration_minutes").alias("minutes"),
        F.col("avg_speed_mph").alias("speed"),
        F.col("passenger_count").alias("passengers"),
        cents("fare_amount").alias("fare_c"),
        cents("tip_amount").alias("tip_c"),
        cents("total_amount").alias("total_c"),
        F.when(F.col("payment_type") == 1, 1).otherwise(0).cast("long").alias("card"),
        F.when(F.col("payment_type") == 2, 1).otherwise(0).cast("long").alias("cash"),
    )


def trip_cube(silver: DataFrame) -> DataFrame:
    """Exact per-(date, hour, zone) sums of silver, the input of gold."""
    return trip_measures(silver).groupBy("trip_date", "pickup_hour", "zone").agg(*_sums())


def _sums(*extra: Column) -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.sum("distance_c").alias("distance_c"),
        F.sum("minutes").alias("minutes"),
        F.sum("speed").alias("speed"),
        F.sum("passengers").alias("passengers"),
        F.sum("fare_c").alias("fare_c"),
        F.sum("tip_c").alias("tip_c"),
        F.sum("total_c").alias("total_c"),
        F.sum("card").alias("card"),
        F.sum("cash").alias("cash"),
        *extra,
    ]


def _n_when(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _money(c: str) -> Column:
    return F.col(c) / F.lit(100.0)


def _mean2(c: str, scale: int = 1) -> Column:
    return r2_ratio(F.col(c), F.col("n"), scale)


def monthly_from_cube(cube: DataFrame) -> DataFrame:
    dow = F.dayofweek("trip_date")
    hour = F.col("pickup_hour")
    g = cube.groupBy(
        F.year("trip_date").cast("long").alias("pickup_year"),
        F.month("trip_date").cast("long").alias("pickup_month"),
    ).agg(
        *_sums(
            _n_when(hour.between(*MORNING_RUSH)).alias("morning"),
            _n_when(hour.between(*EVENING_RUSH)).alias("evening"),
            _n_when(dow.isin(1, 7)).alias("weekend"),
            _n_when(dow.between(2, 6)).alias("weekday"),
        )
    )
    return g.select(
        "pickup_year",
        "pickup_month",
        month_name("pickup_month").alias("month_name"),
        F.make_date("pickup_year", "pickup_month", F.lit(1)).alias("month_start_date"),
        F.col("n").alias("total_trips"),
        _money("distance_c").alias("total_distance"),
        _mean2("distance_c", 100).alias("avg_distance"),
        _mean2("minutes").alias("avg_duration_minutes"),
        F.round(F.col("speed") / F.col("n"), 2).alias("avg_speed_mph"),
        F.col("passengers").alias("total_passengers"),
        _mean2("passengers").alias("avg_passengers_per_trip"),
        _money("fare_c").alias("total_fare"),
        _mean2("fare_c", 100).alias("avg_fare"),
        _money("tip_c").alias("total_tips"),
        _mean2("tip_c", 100).alias("avg_tip"),
        _money("total_c").alias("total_revenue"),
        _mean2("total_c", 100).alias("avg_total"),
        F.col("card").alias("credit_card_trips"),
        F.col("cash").alias("cash_trips"),
        r2_ratio(F.col("card") * F.lit(100), F.col("n")).alias("credit_card_pct"),
        F.col("morning").alias("morning_rush_trips"),
        F.col("evening").alias("evening_rush_trips"),
        F.col("weekend").alias("weekend_trips"),
        F.col("weekday").alias("weekday_trips"),
    )


def daily_from_cube(cube: DataFrame) -> DataFrame:
    g = cube.groupBy("trip_date").agg(*_sums())
    dow = F.dayofweek("trip_date")
    return g.select(
        "trip_date",
        day_name(dow).alias("day_name"),
        dow.cast("long").alias("pickup_dayofweek"),
        F.col("n").alias("daily_trips"),
        _money("total_c").alias("daily_revenue"),
        _mean2("distance_c", 100).alias("avg_distance"),
        _mean2("minutes").alias("avg_duration"),
        _mean2("fare_c", 100).alias("avg_fare"),
    )


def hourly_from_cube(cube: DataFrame) -> DataFrame:
    g = cube.groupBy("pickup_hour").agg(*_sums())
    return g.select(
        "pickup_hour",
        F.concat(F.lit("Hour "), F.col("pickup_hour").cast("string"), F.lit(":00")).alias("hour_label"),
        F.col("n").alias("trips_per_hour"),
        _mean2("distance_c", 100).alias("avg_distance"),
        _mean2("total_c", 100).alias("avg_revenue"),
        _mean2("minutes").alias("avg_duration"),
        _money("total_c").alias("total_revenue_hour"),
    )


def locations_from_cube(cube: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    g = cube.groupBy("zone").agg(*_sums())
    return g.where(F.col("n") > min_trips).select(
        F.col("zone").alias("location_id"),
        F.col("n").alias("pickup_count"),
        _mean2("distance_c", 100).alias("avg_trip_distance"),
        _mean2("total_c", 100).alias("avg_revenue"),
        _money("total_c").alias("total_revenue_location"),
    )


def top_from_locations(locations: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """At most ``k`` busiest zones; ties at the cut go to the lower zone id."""
    return locations.orderBy(F.desc("pickup_count"), F.asc_nulls_last("location_id")).limit(k)


def monthly_stats(silver: DataFrame) -> DataFrame:
    """Per (year, month): trips, distance, passengers, revenue, payment and rush-hour figures."""
    return monthly_from_cube(trip_measures(silver))


def daily_stats(silver: DataFrame) -> DataFrame:
    """Per pickup date with trips: trips, revenue and mean distance, duration and fare."""
    return daily_from_cube(trip_measures(silver))


def hourly_stats(silver: DataFrame) -> DataFrame:
    """Per hour of day over all dates: trips, mean distance, revenue and duration."""
    return hourly_from_cube(trip_measures(silver))


def location_stats(silver: DataFrame, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """Pickup zones with strictly more than ``min_trips`` trips."""
    return locations_from_cube(trip_measures(silver), min_trips)


def top_locations(silver: DataFrame, k: int = TOP_ZONES, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """The ``k`` busiest of the busy zones, most pickups first."""
    return top_from_locations(location_stats(silver, min_trips), k)


def zone_daily_revenue(silver: DataFrame) -> DataFrame:
    """Per (pickup date, pickup zone) with trips: trips, fare, tips and revenue.

    The finest grain gold rolls up from, kept for zone-level dashboards. One
    aggregate with map-side partial sums; its size is bounded by days times
    zones, so a hot zone is combined inside each task before the shuffle."""
    g = silver.groupBy(
        F.to_date("pickup_datetime").alias("trip_date"),
        F.col("PULocationID").alias("location_id"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("fare_amount")).alias("fare_c"),
        F.sum(cents("tip_amount")).alias("tip_c"),
        F.sum(cents("total_amount")).alias("total_c"),
    )
    return g.select(
        "trip_date",
        "location_id",
        F.col("n").alias("trips"),
        _money("fare_c").alias("total_fare"),
        _money("tip_c").alias("total_tips"),
        _money("total_c").alias("total_revenue"),
        _mean2("total_c", 100).alias("avg_revenue_per_trip"),
    )


def _kind_cols(kinds: dict[str, Column], columns: dict[str, dict]) -> list[Column]:
    """``aggregation_type`` and the 21 gold columns, each a flat CASE over the
    kinds of row (``kinds`` maps a kind to its test; exactly one holds per row)."""
    label = None
    for name, test in kinds.items():
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    out = [label.alias("aggregation_type")]
    for f in GOLD_SCHEMA.fields[1:]:
        c = None
        for name, test in kinds.items():
            if f.name in columns[name]:
                branch = columns[name][f.name].cast(f.dataType)
                c = F.when(test, branch) if c is None else c.when(test, branch)
        out.append((c if c is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return out


def gold_summary(silver: DataFrame, k: int = TOP_ZONES, min_trips: int = MIN_ZONE_TRIPS) -> DataFrame:
    """The gold layer: monthly, daily, hourly and top-zone rows in one 22-column table.

    Columns that do not apply to a kind of row are NULL. All four grains come
    from one grouping-sets aggregate over the trip cube, so silver is read
    once; the top-zone cut is a rank over the zone rows, which number at most
    the zones. Store it ordered by ``GOLD_ORDER``."""
    cube = trip_cube(silver).select(
        "*",
        F.year("trip_date").cast("long").alias("pickup_year"),
        F.month("trip_date").cast("long").alias("pickup_month"),
    )
    dow = F.dayofweek("trip_date")
    hour = F.col("pickup_hour")
    g = cube.groupingSets(
        [["pickup_year", "pickup_month"], ["trip_date"], ["pickup_hour"], ["zone"]],
        "pickup_year",
        "pickup_month",
        "trip_date",
        "pickup_hour",
        "zone",
    ).agg(
        *_sums(
            _n_when(hour.between(*MORNING_RUSH)).alias("morning"),
            _n_when(hour.between(*EVENING_RUSH)).alias("evening"),
            _n_when(dow.isin(1, 7)).alias("weekend"),
            _n_when(dow.between(2, 6)).alias("weekday"),
        ),
        F.grouping("pickup_month").alias("g_month"),
        F.grouping("trip_date").alias("g_date"),
        F.grouping("pickup_hour").alias("g_hour"),
        F.grouping("zone").alias("g_zone"),
    )
    # Each grouping set keeps exactly one of its columns, so one flag per row is 0.
    kinds = {
        "monthly": F.col("g_month") == 0,
        "daily": F.col("g_date") == 0,
        "hourly": F.col("g_hour") == 0,
        "top_locations": F.col("g_zone") == 0,
    }
    col = F.col
    total = _money("total_c")
    avg_total = _mean2("total_c", 100)
    avg_dist = _mean2("distance_c", 100)
    avg_minutes = _mean2("minutes")
    ddow = F.dayofweek("trip_date")
    weekend = ddow.isin(1, 7)
    hour_label = F.concat(F.lit("Hour "), col("pickup_hour").cast("string"), F.lit(":00"))
    zone_text = col("zone").cast("string")
    per_kind = dict(
        monthly=dict(
            dimension_value=col("pickup_month").cast("string"),
            dimension_label=month_name("pickup_month"),
            reference_date=F.make_date("pickup_year", "pickup_month", F.lit(1)),
            total_trips=col("n"),
            total_distance=_money("distance_c"),
            avg_distance=avg_dist,
            avg_duration_minutes=avg_minutes,
            avg_speed_mph=F.round(col("speed") / col("n"), 2),
            total_revenue=total,
            avg_revenue_per_trip=avg_total,
            total_passengers=col("passengers"),
            avg_passengers_per_trip=_mean2("passengers"),
            credit_card_trips=col("card"),
            cash_trips=col("cash"),
            credit_card_pct=r2_ratio(col("card") * F.lit(100), col("n")),
            morning_rush_trips=col("morning"),
            evening_rush_trips=col("evening"),
            weekend_trips=col("weekend"),
            weekday_trips=col("weekday"),
        ),
        daily=dict(
            dimension_value=F.date_format("trip_date", "yyyy-MM-dd"),
            dimension_label=day_name(ddow),
            reference_date=col("trip_date"),
            total_trips=col("n"),
            avg_distance=avg_dist,
            avg_duration_minutes=avg_minutes,
            total_revenue=total,
            # The daily revenue is exact to the cent, so the mean of the
            # rounded revenue over the trips is the cent-exact mean.
            avg_revenue_per_trip=avg_total,
            weekend_trips=F.when(weekend, col("n")).otherwise(F.lit(0)),
            weekday_trips=F.when(weekend, F.lit(0)).otherwise(col("n")),
        ),
        hourly=dict(
            dimension_value=col("pickup_hour").cast("string"),
            dimension_label=hour_label,
            total_trips=col("n"),
            avg_distance=avg_dist,
            avg_duration_minutes=avg_minutes,
            total_revenue=total,
            avg_revenue_per_trip=avg_total,
            hour_label=hour_label,
        ),
        top_locations=dict(
            dimension_value=zone_text,
            dimension_label=F.concat(F.lit("Location "), zone_text),
            avg_distance=avg_dist,
            total_revenue=total,
            avg_revenue_per_trip=avg_total,
            pickup_count=col("n"),
        ),
    )
    rows = g.select(*_kind_cols(kinds, per_kind), col("n").alias("_n"), col("zone").alias("_zone"), col("g_zone"))
    # Only zone rows are cut: to busy zones, then to the k busiest. The window
    # sees the zone rows (at most the zone list) and the few calendar rows.
    zone_rows = F.col("g_zone") == 0
    rank = F.row_number().over(Window.partitionBy("g_zone").orderBy(F.desc("_n"), F.asc_nulls_last("_zone")))
    kept = rows.where(~zone_rows | (F.col("_n") > min_trips))
    return kept.withColumn("_rank", rank).where(~zone_rows | (F.col("_rank") <= k)).drop("_n", "_zone", "g_zone", "_rank")


GOLD_ORDER = ["aggregation_type", "reference_date", "dimension_value"]


def daily_payment_metrics(snake: DataFrame) -> DataFrame:
    """Per (pickup date, payment type): counts, sums and means of uncleaned values.

    Works on the snake_case silver variant; NULL payment types form their own
    group and NULL values are skipped (a sum is NULL when all are NULL)."""
    def total(c: str) -> Column:
        return F.sum(cents(c))

    def mean(c: str) -> Column:
        return F.sum(cents(c)) / (F.count(c) * F.lit(100.0))

    g = snake.groupBy(F.to_date("pickup_datetime").alias("trip_date"), F.col("payment_type")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").alias("total_passengers"),
        (total("trip_distance") / 100.0).alias("total_distance"),
        (total("fare_amount") / 100.0).alias("total_fare_amount"),
        (total("tip_amount") / 100.0).alias("total_tip_amount"),
        (total("total_amount") / 100.0).alias("total_amount"),
        mean("fare_amount").alias("avg_fare_amount"),
        mean("trip_distance").alias("avg_trip_distance"),
        mean("tip_amount").alias("avg_tip_amount"),
    )
    return g.orderBy("trip_date", "payment_type")


def payment_summary(metrics: DataFrame) -> DataFrame:
    """Per payment type: days with data, total trips and total revenue."""
    return (
        metrics.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("days_with_data"),
            F.sum("trip_count").alias("total_trips"),
            (F.sum(cents("total_amount")) / 100.0).alias("total_revenue"),
        )
        .orderBy("payment_type")
    )
