"""Hand-computed cases for the raw and silver layers."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline.operators import cleaning
from tests.builders import trip, trips

T = dt.datetime


def silver_of(spark, *rows):
    return cleaning.silver_trips(cleaning.raw_year(trips(spark, list(rows))), 2024).collect()


def test_base_row_enrichment(spark):
    (r,) = silver_of(spark, trip())
    assert r.trip_duration_minutes == 15
    assert r.avg_speed_mph == pytest.approx(12.0)
    assert r.pickup_dayofweek == 2 and r.pickup_day_name == "Monday"
    assert (r.pickup_year, r.pickup_month, r.pickup_day, r.pickup_hour) == (2024, 3, 4, 8)
    assert r.pickup_datetime == T(2024, 3, 4, 8, 0)


def test_minutes_are_truncated(spark):
    (r,) = silver_of(spark, trip(tpep_pickup_datetime=T(2024, 3, 4, 10, 0, 50), tpep_dropoff_datetime=T(2024, 3, 4, 10, 2, 10)))
    assert r.trip_duration_minutes == 1
    assert r.avg_speed_mph == pytest.approx(180.0)


def test_short_trip_kept_with_zero_speed(spark):
    (r,) = silver_of(spark, trip(tpep_dropoff_datetime=T(2024, 3, 4, 8, 0, 45)))
    assert r.trip_duration_minutes == 0 and r.avg_speed_mph == 0.0


@pytest.mark.parametrize(
    "changes",
    [
        {"tpep_dropoff_datetime": T(2024, 3, 4, 8, 0)},
        {"tpep_dropoff_datetime": T(2024, 3, 4, 7, 59)},
        {"tpep_dropoff_datetime": None},
        {"passenger_count": None},
        {"passenger_count": 0},
        {"trip_distance": None},
        {"trip_distance": 0.0},
        {"VendorID": None},
        {"fare_amount": None},
        {"fare_amount": -1.0},
        {"total_amount": None},
        {"total_amount": -1.0},
    ],
)
def test_invalid_rows_reach_raw_but_not_silver(spark, changes):
    raw = cleaning.raw_year(trips(spark, [trip(**changes)]))
    assert raw.count() == 1
    assert cleaning.silver_trips(raw).count() == 0
    (rej,) = cleaning.rejected_trips(raw).collect()
    assert len(rej.reasons) >= 1


@pytest.mark.parametrize("pickup", [T(2023, 12, 31, 23, 59, 59), T(2025, 1, 1, 0, 0), None])
def test_outside_the_year_is_not_raw(spark, pickup):
    assert cleaning.raw_year(trips(spark, [trip(tpep_pickup_datetime=pickup)])).count() == 0


def test_year_end_trip_is_december(spark):
    (r,) = silver_of(spark, trip(tpep_pickup_datetime=T(2024, 12, 31, 23, 59, 59), tpep_dropoff_datetime=T(2025, 1, 1, 0, 10)))
    assert r.pickup_month == 12


def test_weekend_numbers(spark):
    sat, sun = silver_of(
        spark,
        trip(tpep_pickup_datetime=T(2024, 3, 9, 8, 0), tpep_dropoff_datetime=T(2024, 3, 9, 8, 15)),
        trip(tpep_pickup_datetime=T(2024, 3, 10, 8, 0), tpep_dropoff_datetime=T(2024, 3, 10, 8, 15)),
    )
    assert {sat.pickup_dayofweek, sun.pickup_dayofweek} == {7, 1}


def test_daylight_saving_gap_does_not_shift_times(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (r,) = silver_of(
            spark, trip(tpep_pickup_datetime=T(2024, 3, 10, 2, 30), tpep_dropoff_datetime=T(2024, 3, 10, 3, 10))
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.pickup_hour == 2 and r.trip_duration_minutes == 40


def test_cleaning_rules(spark):
    (r,) = silver_of(
        spark,
        trip(passenger_count=9, tip_amount=-2.0, RatecodeID=None, payment_type=None, store_and_fwd_flag=None),
    )
    assert r.passenger_count == 6
    assert r.tip_amount == 0.0 and r.total_amount == 20.0
    assert (r.RatecodeID, r.payment_type, r.store_and_fwd_flag) == (1, 1, "N")
    (f,) = silver_of(spark, trip(store_and_fwd_flag=" y"))
    assert f.store_and_fwd_flag == " Y"
    (z,) = silver_of(spark, trip(fare_amount=0.0, total_amount=0.0))
    assert z.fare_amount == 0.0


def test_repeated_rows_are_kept(spark):
    assert len(silver_of(spark, trip(), trip())) == 2


def test_rejection_reasons_in_order(spark):
    raw = cleaning.raw_year(trips(spark, [trip(VendorID=None, passenger_count=0, total_amount=-3.0, tpep_dropoff_datetime=None)]))
    (r,) = cleaning.rejected_trips(raw).collect()
    assert r.reasons == ["null_dropoff", "not_before_dropoff", "null_vendor", "no_passengers", "negative_total"]


def test_valid_plus_rejected_is_raw(spark):
    rows = [trip(), trip(passenger_count=0), trip(trip_distance=None), trip()]
    raw = cleaning.raw_year(trips(spark, rows))
    assert cleaning.valid_trips(raw).count() + cleaning.rejected_trips(raw).count() == raw.count() == 4


def test_snake_case_keeps_values(spark):
    (r,) = cleaning.silver_snake_case(cleaning.raw_year(trips(spark, [trip(payment_type=None, store_and_fwd_flag=" n", tip_amount=-1.0)]))).collect()
    assert r.payment_type is None and r.store_and_fwd_flag == " n" and r.tip_amount == -1.0
    assert r.vendor_id == 1 and r.airport_fee == 0.0


def test_deduplicated_raw(spark):
    rows = [trip(), trip(), trip(store_and_fwd_flag="n"), trip(RatecodeID=None), trip(RatecodeID=None)]
    out = cleaning.raw_deduplicated(trips(spark, rows)).collect()
    assert len(out) == 3


def test_period_slice_half_open(spark):
    rows = [
        trip(tpep_pickup_datetime=T(2024, 3, 1, 0, 0)),
        trip(tpep_pickup_datetime=T(2024, 3, 31, 23, 59, 59)),
        trip(tpep_pickup_datetime=T(2024, 4, 1, 0, 0)),
        trip(tpep_pickup_datetime=None),
    ]
    assert cleaning.period_slice(trips(spark, rows), 2024, 3).count() == 2
    dec = [trip(tpep_pickup_datetime=T(2024, 12, 31, 23, 0)), trip(tpep_pickup_datetime=T(2025, 1, 1, 0, 0))]
    assert cleaning.period_slice(trips(spark, dec), 2024, 12).count() == 1
