"""Jobs beyond the gold layer: against SQL over the test tables, and hand-computed
results for small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline import insights, jobs
from fareline.operators import audit, fares, ledger, traffic
from fareline.operators.cleaning import raw_year, silver_trips
from fareline.plans import runs
from fareline.schemas import LEDGER_SCHEMA
from fareline.sources.deliveries import monthly_files, read_monthly_files
from fareline.tables.store import TripStore
from tests.builders import staged, trip, trips
from tests.conftest import assert_same_rows, duck

CASES = {
    "trips_in_progress": (insights.trips_in_progress, insights.TRIPS_IN_PROGRESS_SQL),
    "travel_times": (insights.travel_times, insights.TRAVEL_TIMES_SQL),
    "published_history": (insights.published_history, insights.PUBLISHED_HISTORY_SQL),
    "failure_incidents": (insights.failure_incidents, insights.FAILURE_INCIDENTS_SQL),
    "resend_impact": (insights.resend_impact, insights.RESEND_IMPACT_SQL),
    "revenue_bridge": (insights.revenue_bridge, insights.REVENUE_BRIDGE_SQL),
    "range_report": (insights.range_report, insights.RANGE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck(tables_dir).execute(sql).df())


def at(day: int, hour: int = 0, minute: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def ride(start: dt.datetime, end: dt.datetime, **changes) -> dict:
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end, **changes)


def silver(spark, rows):
    return silver_trips(raw_year(trips(spark, rows)))


def test_trips_in_progress_over_midnight_and_long_trips(spark):
    rows = [
        ride(at(1, 23), at(2, 1)),  # over midnight
        ride(at(1, 23, 30), at(2)),  # ends at midnight, so not in progress on the 2nd
        ride(at(2, 1), at(2, 2)),  # begins as the first one ends
        ride(at(4, 12), at(7, 12)),  # passes through the 5th and 6th
        ride(at(6), at(6, 1)),
        ride(at(6), at(6, 1)),  # repeated
        ride(at(9, 1), at(10)),
    ]
    got = {r.trip_date.day: (r.peak_trips, r.peak_at, r.occupied_hours) for r in traffic.trips_in_progress(silver(spark, rows)).collect()}
    assert got == {
        1: (2, at(1, 23, 30), 1.5),
        2: (1, at(2), 2.0),
        4: (1, at(4, 12), 12.0),
        5: (1, at(5), 24.0),
        6: (3, at(6), 26.0),
        7: (1, at(7), 12.0),
        9: (1, at(9, 1), 23.0),
    }


def test_travel_times_are_values_that_occur(spark):
    def rides(minutes, **changes):
        return [ride(at(1, 8), at(1, 8) + dt.timedelta(minutes=m), trip_distance=m / 4, total_amount=100.0 - m, **changes) for m in minutes]

    rows = rides([10, 20], PULocationID=1, DOLocationID=2) + rides(range(1, 11), PULocationID=2, DOLocationID=1)
    rows += rides([7], PULocationID=None, DOLocationID=1) + rides([3, 3, 3, 90], PULocationID=5, DOLocationID=5)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in traffic.travel_times(silver(spark, rows)).collect()}
    assert got == {
        (1, 2): (2, 10, 20, 2.5, 80.0),
        (2, 1): (10, 5, 9, 1.25, 94.0),
        (None, 1): (1, 7, 7, 1.75, 93.0),
        (5, 5): (4, 3, 90, 0.75, 97.0),
    }


def test_published_history_carries_months_forward(spark):
    first, second, third = (dt.datetime(2024, 6, day) for day in (1, 2, 3))
    march, april = ride(at(1, 8), at(1, 9), total_amount=10.01), ride(at(1, 8, month=4), at(1, 9, month=4), total_amount=5.0)
    staging = (
        staged(spark, [march, april], 3, "trips_2024-03.parquet", first)
        .union(staged(spark, [trip(passenger_count=None)], 4, "trips_2024-04.parquet", second))  # adds nothing valid
        .union(staged(spark, [march, march], 3, "trips_2024-03.parquet", third))
    )
    got = sorted((r.upload_timestamp.day, r.pickup_month, r.total_trips, r.total_revenue) for r in audit.published_history(staging).collect())
    assert got == [(1, 3, 1, 10.01), (1, 4, 1, 5.0), (2, 3, 1, 10.01), (2, 4, 1, 5.0), (3, 3, 3, 30.03), (3, 4, 1, 5.0)]


def test_failure_incidents(spark):
    def run(minute, status, message="", pipeline="incremental", month="May"):
        return (pipeline, "r", month, status, 0, dt.datetime(2024, 5, 1, 0, minute, tzinfo=dt.timezone.utc), 1.0, message)

    rows = [
        run(0, "SUCCESS"),
        run(1, "FAILED", "timeout\nstack"), run(1, "FAILED", "timeout\nstack"),  # a repeated row
        run(2, "FAILED", "Timeout"), run(2, "FAILED", None, month="June"),
        run(3, "FAILED", "lost"), run(3, "SKIPPED"),  # one of the moment's runs got through
        run(4, "FAILED", ""),
        run(1, "FAILED", "b", "full_refresh"), run(9, "FAILED", "a", "full_refresh"),  # never ends
    ]
    found = ledger.failure_incidents(spark.createDataFrame(rows, LEDGER_SCHEMA))
    minute = F.minute
    got = {tuple(r) for r in found.select("pipeline_name", minute("started_at"), minute("last_failure_at"), "failed_runs", minute("resolved_at"), F.concat_ws("|", "errors")).collect()}
    assert got == {("incremental", 1, 2, 3, 3, "Timeout|timeout"), ("incremental", 4, 4, 1, None, ""), ("full_refresh", 1, 9, 2, None, "a|b")}
    assert [r.errors for r in found.where("minute(started_at) = 4").collect()] == [[]]


def test_resend_impact_names_only_changed_figures(spark):
    march, april = "trips_2024-03.parquet", "trips_2024-04.parquet"
    kept = ride(at(2, 8, month=4), at(2, 9, month=4))
    first = trips(spark, [trip(), trip(total_amount=30.0)], march).union(trips(spark, [kept], april))
    assert audit.resend_impact(first, trips(spark, [trip(total_amount=30.0), trip()], march)).count() == 0
    changed = audit.resend_impact(first, trips(spark, [trip(), trip(total_amount=31.0)], march)).collect()
    assert {(r.aggregation_type, r.dimension_value, r.measure): (r.before, r.after) for r in changed} == {
        ("monthly", "3", "total_revenue"): (50.0, 51.0), ("monthly", "3", "avg_revenue_per_trip"): (25.0, 25.5),
        ("daily", "2024-03-04", "total_revenue"): (50.0, 51.0), ("daily", "2024-03-04", "avg_revenue_per_trip"): (25.0, 25.5),
        ("hourly", "8", "total_revenue"): (70.0, 71.0), ("hourly", "8", "avg_revenue_per_trip"): (23.33, 23.67),
    }


def test_revenue_bridge_adds_up(spark, odd):
    months = {}
    for r in insights.revenue_bridge(spark, odd).collect():
        months.setdefault(r.pickup_month, {})[r.line] = (r.trips, round(r.revenue * 100))
    assert len(months) == 12
    for lines in months.values():
        for k in (0, 1):
            taken = sum(v[k] for line, v in lines.items() if line not in ("raw", "published"))
            assert lines["raw"][k] - taken == lines["published"][k]


def test_stored_layers_answer_sql(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    ask = lambda sql: jobs.query_layers(spark, sf0001, sql, store_root=root).first()[0]
    raw = ask("SELECT count(*) FROM raw")
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*.parquet")}
    assert ask("SELECT count(*) FROM silver") + ask("SELECT count(*) FROM rejected") == raw > 0
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*.parquet")} == written


def test_expected_fares_follow_the_meter_and_no_money(spark, sf001):
    found = insights.fare_model(spark, sf001)
    usual = insights.silver_from_deliveries(spark, sf001).where("pickup_month < 12").agg(F.median("fare_amount")).first()[0]
    off, guess, odd_ones = found.agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount"))), F.avg(F.abs(F.col("fare_amount") - usual)),
        F.count_if(F.col("predicted_fare").isNull() | F.isnan("predicted_fare")),
    ).first()
    assert off <= guess / 2 and odd_ones == 0
    year = insights.silver_from_deliveries(spark, sf001)
    past, december = year.where("pickup_month < 12"), year.where("pickup_month = 12")
    dearer = december.withColumn("fare_amount", F.col("fare_amount") * 3 + 1).withColumn("total_amount", F.lit(0.0))
    keys = ["pickup_datetime", "dropoff_datetime", "trip_distance", "predicted_fare"]
    a, b = (sorted(map(tuple, fares.expected_fares(past, rows).select(*keys).collect())) for rows in (december, dearer))
    assert a == b


def test_expected_fares_without_past_trips(spark):
    one = silver(spark, [trip(trip_distance=9000.0, PULocationID=None)])
    assert [r.predicted_fare for r in fares.expected_fares(one.limit(0), one).collect()] == [0.0]


def deliver(spark, folder, month, rows, delivery, parts=1):
    name = f"trips_2024-{month:02d}.parquet"
    trips(spark, rows).repartition(parts).write.parquet(f"{folder}/{delivery}/{name}")


def test_rebuild_from_files_takes_the_resent_file(spark, tmp_path):
    folder, store = f"{tmp_path}/files", TripStore(spark, f"{tmp_path}/store")
    for month in range(1, 12):
        deliver(spark, folder, month, [ride(at(2, 8, month=month), at(2, 9, month=month))] * 2, "2024", parts=2)
    failed = runs.rebuild_from_files(store, folder)
    assert not failed.ok and "trips_2024-12.parquet" in failed.row.first().error_message and not store.exists("staging")
    deliver(spark, folder, 12, [ride(at(2, 8, month=12), at(2, 9, month=12))], "2024")
    # as many rows as before, but another total; and its own column types
    again = trips(spark, [ride(at(2, 8), at(2, 9), total_amount=50.0)] * 2).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    again.withColumnRenamed("Airport_fee", "airport_fee").write.parquet(f"{folder}/2025/trips_2024-03.parquet")
    trips(spark, [trip()]).write.parquet(f"{folder}/2025/trips_2025-01.parquet")
    for _ in range(2):
        assert runs.rebuild_from_files(store, folder).checked().first().rows_loaded == 23
        revenue = {r.dimension_value: r.total_revenue for r in store.read("gold").where("aggregation_type = 'monthly'").collect()}
        assert revenue == {str(m): 40.0 for m in range(1, 12)} | {"3": 100.0, "12": 20.0}
    assert [r.status for r in store.read("ledger").orderBy("run_timestamp").collect()] == ["FAILED", "SUCCESS", "SUCCESS"]
    assert len(monthly_files(spark, folder)) == 13 and read_monthly_files(spark, folder, 2025).count() == 1
