"""Expected metered fares, learned from past trips.

A fare depends on distance and time at a rate that its rate code sets, so each
rate code has a linear model of its own. Models are fitted by least squares from
sums alone, which Spark adds up in one pass over all trips, exactly and whatever
the order; only a few dozen rows of sums reach the driver. A second pass leaves
out trips far off the first fit, which were metered wrongly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_CODES = (1, 2, 3, 4, 5, 6)
#: Beyond these the meter's distance or clock is taken as faulty.
FASTEST_MPH = 100
LONGEST_HOURS = 5
#: Trips further off the first fit than this many mean errors don't teach the second.
FAR_OFF = 5.0
#: What a trip's fare may follow from: both readings, one of them, or neither.
KINDS = {"both": ("miles", "hours"), "hours": ("hours",), "miles": ("miles",), "neither": ()}


def _readings(silver: DataFrame) -> DataFrame:
    """Adds the rate code (0 for unknown ones), the readings in hundredths of a mile
    and seconds, and which of them are plausible."""
    seconds = (F.col("dropoff_datetime") - F.col("pickup_datetime")).cast("interval second").cast("decimal(24,6)").cast("long")
    miles = F.col("trip_distance")
    clock_runs_on = F.col("_hours") > LONGEST_HOURS * 3600
    too_far = miles * 3600 > FASTEST_MPH * F.greatest(F.col("_hours"), F.lit(60))
    far_for_any_trip = miles > FASTEST_MPH * LONGEST_HOURS
    return (
        silver.withColumn("_rate", F.when(F.col("RatecodeID").isin(*RATE_CODES), F.col("RatecodeID")).otherwise(0))
        .withColumn("_hours", seconds)
        .withColumn("_miles", F.round(F.least(miles, F.lit(1e6)) * 100).cast("long"))
        .withColumn(
            "_kind",
            F.when(clock_runs_on & far_for_any_trip, "neither").when(clock_runs_on, "miles").when(too_far, "hours").otherwise("both"),
        )
    )


def _predicted(models: dict[tuple[int, str], np.ndarray]) -> Column:
    """The fare by the model of the trip's rate code and kind, in dollars."""
    fare = F.lit(0.0)
    for (rate, kind), (start, *rates) in models.items():
        value = F.lit(float(start))
        for reading, per_unit in zip(KINDS[kind], rates, strict=True):
            value = value + F.col(f"_{reading}") * float(per_unit)
        fare = F.when((F.col("_rate") == rate) & (F.col("_kind") == kind), value).otherwise(fare)
    return F.greatest(fare, F.lit(0.0))


def _fitted(trips: DataFrame) -> dict[tuple[int, str], np.ndarray]:
    """Least squares for every rate code and kind. Those without enough trips of
    their own use the trips of all rate codes."""
    terms = {"one": F.lit(1), "miles": F.col("_miles"), "hours": F.col("_hours"), "fare": F.round(F.col("fare_amount") * 100)}
    exact = {name: c.cast("decimal(18,0)") for name, c in terms.items()}
    products = [F.sum(exact[a] * exact[b]).alias(f"{a}_{b}") for a in ("one", "miles", "hours") for b in terms]
    rows = trips.groupBy("_rate", "_kind").agg(*products).collect()

    def solved(chosen: list, kind: str) -> np.ndarray | None:
        names = ["one", *KINDS[kind]]
        total = lambda a, b: float(sum(row[f"{a}_{b}"] for row in chosen))
        if not chosen or total("one", "one") < 10 * len(names):
            return None
        squares = np.array([[total(a, b) for b in names] for a in names])
        scale = np.sqrt(np.maximum(np.diag(squares), 1))
        found = np.linalg.lstsq(squares / np.outer(scale, scale), np.array([total(a, "fare") for a in names]) / scale, rcond=1e-9)[0]
        return found / scale / 100

    models = {}
    for rate in (0, *RATE_CODES):
        for kind in KINDS:
            own = [r for r in rows if r["_rate"] == rate]
            for chosen in ([r for r in own if r["_kind"] == kind], [r for r in own if r["_kind"] == "both"], [r for r in rows if r["_kind"] == "both"], rows):
                model = solved(chosen, kind)
                if model is not None:
                    models[rate, kind] = model
                    break
    return models


def expected_fares(past: DataFrame, trips: DataFrame) -> DataFrame:
    """Adds ``predicted_fare`` to silver trips, learned from ``past`` silver trips.

    It follows from rate code, distance and duration alone, never from money. It
    is 0 where there are too few past trips to learn from."""
    past = _readings(past)
    first = _predicted(_fitted(past))
    off = F.abs(F.col("fare_amount") - first)
    mean_off = past.agg(F.avg(off)).first()[0] or 0.0
    models = _fitted(past.where(off <= max(FAR_OFF * mean_off, 0.01)))
    return _readings(trips).withColumn("predicted_fare", F.round(_predicted(models), 2)).select(*trips.columns, "predicted_fare")
