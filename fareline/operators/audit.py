"""Explaining published figures: what they said in the past, what a re-sent file
changes, and which delivered values lie outside their documented range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from fareline.functions.columns import cents
from fareline.operators.cleaning import DEFAULT_YEAR, is_valid, raw_year, silver_trips
from fareline.operators.summaries import gold_summary
from fareline.schemas import DROPOFF, GOLD_SCHEMA, PICKUP, TRIP_COLUMNS


def published_history(staging: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per load and pickup month with trips by then: the month's silver trips and
    revenue as they stood after that load.

    One pass sums each load's trips by month; the running totals then go over a
    row per load and month, however many trips a load brought. A trip staged
    twice counts twice."""
    month = F.month(PICKUP)
    months = [
        F.struct(
            F.lit(m).cast("long").alias("pickup_month"),
            F.count_if(is_valid(year) & (month == m)).alias("trips"),
            F.coalesce(F.sum(F.when(is_valid(year) & (month == m), cents("total_amount"))), F.lit(0)).alias("revenue_c"),
        )
        for m in range(1, 13)
    ]
    loads = staging.groupBy("upload_timestamp").agg(F.array(*months).alias("months")).select("upload_timestamp", F.inline("months"))
    so_far = Window.partitionBy("pickup_month").orderBy("upload_timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.select(
        "upload_timestamp", "pickup_month", F.sum("trips").over(so_far).alias("total_trips"), (F.sum("revenue_c").over(so_far) / 100.0).alias("total_revenue")
    ).where("total_trips > 0")


#: Gold's mean speed is the one figure that is not summed in whole units.
COMPARED_FIGURES = [f.name for f in GOLD_SCHEMA.fields if isinstance(f.dataType, NumericType) and f.name != "avg_speed_mph"]


def resend_impact(first: DataFrame, resent: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Gold figures that change when re-sent files replace their first deliveries:
    one row per gold row and measure, with the value before and after.

    Both deliveries have ``source_file`` and staging types. Gold sums whole cents,
    so equal figures are equal to the last digit whatever the order of summation.
    The two gold tables are stacked and grouped, which joins rows with NULL keys
    too."""
    files = resent.select("source_file").distinct()  # a name for each month
    after = first.join(F.broadcast(files), "source_file", "left_anti").unionByName(resent)
    sides = []
    for side, deliveries in (("before", first), ("after", after)):
        gold = gold_summary(silver_trips(raw_year(deliveries, year), year))
        figures = [F.col(c).cast("double").alias(c) for c in COMPARED_FIGURES]
        long = gold.select("aggregation_type", "dimension_value", *figures).unpivot(
            ["aggregation_type", "dimension_value"], COMPARED_FIGURES, "measure", "value"
        )
        sides.append(long.withColumn("side", F.lit(side)))
    both = sides[0].unionByName(sides[1]).groupBy("aggregation_type", "dimension_value", "measure")
    values = both.agg(*[F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("before", "after")])
    return values.where(~F.col("before").eqNullSafe(F.col("after")))


def _at_least(lowest: float):
    return lambda c: c >= lowest


#: What each trip column may hold, beside missing values. Bounds are inclusive.
DOCUMENTED_RANGES = {
    "VendorID": lambda c: c.isin(1, 2),
    DROPOFF: lambda c: F.col(PICKUP).isNull() | (c >= F.col(PICKUP)),
    "passenger_count": lambda c: c.between(0, 9),
    "RatecodeID": lambda c: c.between(1, 6),
    "payment_type": lambda c: c.between(1, 6),
    "store_and_fwd_flag": lambda c: c.isin("Y", "N"),
    "PULocationID": lambda c: c.between(1, 263),
    "DOLocationID": lambda c: c.between(1, 263),
    "trip_distance": _at_least(0),
    "tip_amount": _at_least(0),
    "tolls_amount": _at_least(0),
    "fare_amount": _at_least(-200),
    "total_amount": _at_least(-200),
    "extra": _at_least(-10),
    "mta_tax": _at_least(-1),
    "improvement_surcharge": _at_least(-1),
    "congestion_surcharge": _at_least(-1),
    "Airport_fee": lambda c: c.isin(0.0, 1.25),
}


def range_report(delivery: DataFrame) -> DataFrame:
    """Per delivered file and trip column: rows, missing values (NULL or NaN) and
    other values outside ``DOCUMENTED_RANGES``.

    Reads the files as delivered, whatever the spelling of their columns. All
    columns are counted in one pass."""
    types = {f.name.lower(): f for f in delivery.schema.fields}
    named = delivery.select("source_file", *[F.col(f"`{types[c.lower()].name}`").alias(c) for c in TRIP_COLUMNS])

    def counts(name: str) -> Column:
        c = F.col(name)
        missing = c.isNull() | F.isnan(c) if isinstance(types[name.lower()].dataType, (DoubleType, FloatType)) else c.isNull()
        in_range = DOCUMENTED_RANGES.get(name, lambda _: F.lit(True))(c)
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(missing).alias("missing"), F.count_if(~missing & ~in_range).alias("out_of_range"))

    per_file = named.groupBy("source_file").agg(F.array(*map(counts, TRIP_COLUMNS)).alias("columns"))
    return per_file.select("source_file", F.inline("columns"))


def delivery_drift(deliveries: DataFrame) -> DataFrame:
    """Per delivered file but the first, and trip column but the times: the share of
    missing values in it and in the file before it, and the largest difference
    between the two files' cumulative distributions (0 to 1; NULL without values).

    Equal values are counted first, so what is sorted are the different values of a
    column, whatever the number of trips."""
    columns = [c for c in TRIP_COLUMNS if c not in (PICKUP, DROPOFF)]
    types = {f.name.lower(): f for f in deliveries.schema.fields}

    def value(name: str) -> Column:
        field = types[name.lower()]
        c = F.col(f"`{field.name}`")
        number = c.cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if isinstance(field.dataType, NumericType) else c
        return F.struct(F.lit(name).alias("column_name"), F.nanvl(number, F.lit(None)).alias("number"), text.alias("text"))

    counted = (
        deliveries.select("source_file", F.explode(F.array(*map(value, columns))).alias("v"))
        .groupBy("source_file", "v.column_name", "v.number", "v.text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    files = deliveries.select("source_file").distinct()
    in_order = Window.orderBy("source_file")  # a row per file
    files = files.select("source_file", F.lag("source_file").over(in_order).isNotNull().alias("follows"), F.lead("source_file").over(in_order).alias("next_file"))
    # a file's counts take part in two comparisons: its own and the next file's
    own, other = F.when(F.col("follows"), F.col("source_file")), F.col("next_file")
    sides = F.explode(F.array(F.struct(own.alias("file"), F.lit(1).alias("now")), F.struct(other.alias("file"), F.lit(0).alias("now"))))
    compared = (
        counted.join(files, "source_file")
        .select("column_name", "number", "text", "n", sides.alias("s"))
        .where("s.file is not null")
        .groupBy(F.col("s.file").alias("source_file"), "column_name", "number", "text")
        .agg(F.sum(F.col("n") * F.col("s.now")).alias("now"), F.sum(F.col("n") * (1 - F.col("s.now"))).alias("before"))
    )
    given = F.col("number").isNotNull() | F.col("text").isNotNull()
    pair = Window.partitionBy("source_file", "column_name")
    up_to = pair.orderBy("number", "text")

    def share_up_to(side: str) -> Column:
        values = F.when(given, F.col(side)).otherwise(0)
        return F.try_divide(F.sum(values).over(up_to), F.sum(values).over(pair))

    def missing_share(side: str) -> Column:
        return F.sum(F.when(given, 0).otherwise(F.col(side))) / F.sum(side)

    gaps = compared.withColumn("gap", F.abs(share_up_to("now") - share_up_to("before")))
    return gaps.groupBy("source_file", "column_name").agg(
        missing_share("now").alias("missing_share"), missing_share("before").alias("missing_share_before"), F.max("gap").alias("drift")
    )
