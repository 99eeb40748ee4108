"""Jobs whose results are checked against plain Python over the test tables, and
hand-computed results for small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline import insights
from fareline.operators import demand, reconcile, traffic
from fareline.schemas import MONEY_COLUMNS, TRIP_COLUMNS
from tests.builders import trip, trips
from tests.conftest import data_root
from tests.test_insights import at, ride, silver


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def plain(value):
    """None for every kind of missing value, so that keys can be compared."""
    return None if pd.isna(value) else value


def test_vehicles_needed(spark):
    rows = [
        ride(at(1, 8), at(1, 9), PULocationID=1, DOLocationID=2),
        ride(at(1, 9), at(1, 10), PULocationID=2, DOLocationID=1),  # takes the vehicle freed at that moment
        ride(at(1, 8, 30), at(1, 23), PULocationID=1, DOLocationID=None),
        ride(at(1, 11), at(2, 1), PULocationID=1, DOLocationID=3),
        ride(at(2, 0), at(2, 2), PULocationID=3, DOLocationID=3),
    ]
    got = {(r.trip_date.day, r.zone): tuple(r)[2:] for r in traffic.vehicles_needed(silver(spark, rows)).collect()}
    assert got == {(1, 1): (3, 1, 2, 0), (1, 2): (1, 1, 0, 0), (2, 3): (1, 2, 1, 2)}


def test_vehicles_needed_over_a_year(spark, tables):
    events = defaultdict(list)
    for r in insights.silver_from_deliveries(spark, tables).select("PULocationID", "pickup_datetime", "DOLocationID", "dropoff_datetime").collect():
        events[r[1].date(), r[0]].append((r[1], 1, -1))
        events[r[3].date(), r[2]].append((r[3], 0, 1))
    want = {}
    for key, found in events.items():
        if key[1] is not None:
            free = lowest = 0
            for _, _, change in sorted(found):  # of one moment, dropoffs come first
                free += change
                lowest = min(lowest, free)
            pickups = sum(p for _, p, _ in found)
            want[key] = (pickups, len(found) - pickups, -lowest, free - lowest)
    assert {(r.trip_date, r.zone): tuple(r)[2:] for r in insights.vehicles_needed(spark, tables).collect()} == want


def test_delivery_drift(spark, tables):
    rows = spark.read.parquet(f"{tables}/trip_records.parquet").toPandas()
    files = {name: group for name, group in rows.groupby("source_file")}
    want = {}
    for (_, before), (name, now) in zip(sorted(files.items())[:-1], sorted(files.items())[1:], strict=True):
        for c in TRIP_COLUMNS:
            if not c.startswith("tpep_"):
                a, b = now[c].dropna().to_numpy(), before[c].dropna().to_numpy()
                values = np.unique(np.concatenate((a, b))) if len(a) and len(b) else []
                drift = max((abs((a <= v).mean() - (b <= v).mean()) for v in values), default=None)
                want[name, c] = (now[c].isna().mean(), before[c].isna().mean(), drift)
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in insights.delivery_drift(spark, tables).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-12), key


def corrected(first, resent):
    """Pairs of different totals of each trip, in dollars."""
    sides = defaultdict(lambda: (Counter(), Counter()))
    for k, rows in enumerate((first, resent)):
        for r in rows:
            if r.total_amount is not None:
                sides[(r.source_file, *[r[c] for c in TRIP_COLUMNS if c not in MONEY_COLUMNS])][k][round(r.total_amount * 100)] += 1
    pairs = Counter()
    for key, (a, b) in sides.items():
        for before, after in zip(sorted((a - b).elements()), sorted((b - a).elements()), strict=False):
            pairs[(*key, before / 100, after / 100)] += 1
    return pairs


def test_fare_corrections(spark, tables):
    names = {r[0] for r in insights.resent(spark, tables).select("source_file").distinct().collect()}
    first = [r for r in insights.delivered(spark, tables).collect() if r.source_file in names]
    got = Counter(tuple(r) for r in insights.fare_corrections(spark, tables).collect())
    assert got == corrected(first, insights.resent(spark, tables).collect()) and got


def test_fare_corrections_of_repeated_trips(spark):
    def rows(*totals, file="a", **changes):
        return trips(spark, [trip(total_amount=t, **changes) for t in totals], file)

    first = rows(10.0, 10.0, 10.0, 12.0, -5.0, None).union(rows(1.0, file="b")).union(rows(7.0, VendorID=None))
    again = rows(10.0, 11.0, 11.0, -6.0, -4.0, 99.0).union(rows(8.0, VendorID=None))
    got = Counter((r.VendorID, r.total_before, r.total_after) for r in reconcile.fare_corrections(first, again).collect())
    assert got == {(1, -5.0, -6.0): 1, (1, 10.0, -4.0): 1, (1, 10.0, 11.0): 1, (1, 12.0, 11.0): 1, (None, 7.0, 8.0): 1}


def test_public_release(spark, tables):
    left = []
    for r in insights.silver_from_deliveries(spark, tables).distinct().collect():
        hour = r.pickup_datetime.replace(minute=0, second=0, microsecond=0)
        zones = (r.PULocationID, r.DOLocationID)
        keys = [(hour, *zones), (None, *zones), (None, zones[0], None), (None, None, None)]
        left.append(([(level, r.pickup_month, *key) for level, key in enumerate(keys, 1)], round(r.total_amount * 100)))
    want = {}
    for level in range(4):
        groups = defaultdict(list)
        for keys, cents in left:
            groups[keys[level]].append(cents)
        published = {key for key, found in groups.items() if len(found) >= 10}
        want |= {key: (len(groups[key]), sum(groups[key]) / 100) for key in published}
        left = [(keys, cents) for keys, cents in left if keys[level] not in published]
    assert {tuple(r)[:5]: tuple(r)[5:] for r in insights.public_release(spark, tables).collect()} == want


def test_shift_takings(spark, tables):
    rows = insights.silver_from_deliveries(spark, tables).where("PULocationID is not null and DOLocationID is not null").toPandas()
    value = {}
    for _ in range(10):
        rest = np.array([value.get(z, (0.0, 0.0)) for z in rows.DOLocationID])
        sums = pd.DataFrame({"zone": rows.PULocationID, "money": rows.total_amount + rest[:, 0], "minutes": rows.trip_duration_minutes + rest[:, 1]})
        value = {zone: tuple(means) for zone, means in zip(*(lambda g: (g.index, g.to_numpy()))(sums.groupby("zone").mean()), strict=True)}
    got = {r.start_zone: r for r in insights.shift_takings(spark, tables).collect()}
    assert got.keys() == value.keys()
    for zone, (money, minutes) in value.items():
        assert (got[zone].expected_takings, got[zone].expected_minutes) == pytest.approx((money, minutes))
        assert plain(got[zone].takings_per_hour) == (pytest.approx(money / minutes * 60) if minutes else None)


def test_shift_ends_where_nobody_gets_in(spark):
    rows = [ride(at(1, 8), at(1, 8, 10), PULocationID=1, DOLocationID=2, total_amount=10.0), ride(at(1, 8), at(1, 8) + dt.timedelta(seconds=5), PULocationID=3, DOLocationID=2, total_amount=4.0)]
    got = {tuple(r) for r in demand.shift_takings(silver(spark, rows)).collect()}
    assert got == {(1, 10.0, 10.0, 60.0), (3, 4.0, 0.0, None)}


def test_demand_forecast(spark):
    tables = f"{data_root()}/sf0.1"
    found = insights.demand_forecast(spark, tables).toPandas()
    year = insights.silver_from_deliveries(spark, tables)
    zones = {r[0] for r in year.where("pickup_month < 12 and PULocationID is not null").select("PULocationID").distinct().collect()}
    assert len(found) == 744 * len(zones) and not found.isna().any().any() and (found.predicted_pickups >= 0).all()
    week = year.where((F.col("pickup_month") == 11) & F.col("pickup_day").between(24, 30)).select("PULocationID", "pickup_dayofweek", "pickup_hour").toPandas().value_counts()
    when = found.hour_start
    repeated = np.array([week.get(key, 0) for key in zip(found.pickup_zone, (when.dt.dayofweek + 1) % 7 + 1, when.dt.hour, strict=True)])
    off = lambda a, b: ((a - b) ** 2).mean()
    assert off(found.predicted_pickups, found.actual_pickups) <= 0.75 * off(repeated, found.actual_pickups)
    for group in (found.pickup_zone, when.dt.hour):
        totals = found.groupby(group)[["predicted_pickups", "actual_pickups"]].sum()
        assert off(totals.predicted_pickups, totals.actual_pickups) <= 0.5 * totals.actual_pickups.var(ddof=0)


def test_forecast_ignores_the_month_itself(spark, sf0001):
    year = insights.silver_from_deliveries(spark, sf0001)
    predicted = lambda rows: {tuple(r)[:3] for r in demand.demand_forecast(rows, 2024).collect()}
    assert predicted(year) == predicted(year.where("pickup_month < 12"))
