"""Gold figures of a few trips against values worked out by hand, and layers
that are missing or queried with SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from fareline import jobs
from fareline.operators import cleaning, summaries
from fareline.plans import ingest, runs
from fareline.sources.deliveries import file_name
from fareline.tables.store import TripStore, scratch_root
from tests.builders import trip, trips

T = dt.datetime


def silver(spark):
    saturday, monday = T(2024, 3, 2, 7), T(2024, 3, 4, 17)
    rows = [
        trip(tpep_pickup_datetime=saturday, tpep_dropoff_datetime=saturday + dt.timedelta(minutes=10), trip_distance=1.0, fare_amount=10.0, total_amount=10.01, passenger_count=1, payment_type=1, tip_amount=1.0),
        trip(tpep_pickup_datetime=monday, tpep_dropoff_datetime=monday + dt.timedelta(minutes=20), trip_distance=2.0, fare_amount=20.01, total_amount=30.0, passenger_count=2, payment_type=2, tip_amount=0.0),
    ]
    return cleaning.silver_trips(trips(spark, rows))


def test_monthly_figures_by_hand(spark):
    (r,) = summaries.monthly_stats(silver(spark)).collect()
    assert (r.total_trips, r.total_distance, r.avg_distance, r.avg_duration_minutes) == (2, 3.0, 1.5, 15.0)
    assert (r.total_revenue, r.avg_total) == (40.01, 20.01)  # 20.005 is rounded up
    assert (r.total_fare, r.avg_fare) == (30.01, 15.01)
    assert (r.credit_card_trips, r.cash_trips, r.credit_card_pct) == (1, 1, 50.0)
    assert (r.morning_rush_trips, r.evening_rush_trips, r.weekend_trips, r.weekday_trips) == (1, 1, 1, 1)


def test_gold_holds_all_four_kinds(spark):
    rows = silver(spark)
    busy = rows.limit(1).crossJoin(spark.range(1001)).drop("id")
    got = summaries.gold_summary(rows.unionByName(busy)).groupBy("aggregation_type").count().collect()
    assert len(got) == 4
    thousand = rows.limit(1).crossJoin(spark.range(1000)).drop("id")
    assert summaries.location_stats(thousand).count() == 0  # more than 1000 trips are asked for
    assert summaries.location_stats(busy).first().pickup_count == 1001


def test_single_summary_shuffles_once(spark):
    plan = summaries.monthly_stats(silver(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_missing_staging_counts_as_empty(spark, tmp_path):
    assert jobs.row_count(spark, str(tmp_path)).first()[0] == 0
    assert jobs.is_empty(spark, str(tmp_path)).first()[0] is True


def test_sql_over_silver_and_gold(spark, sf0001):
    r = jobs.query_layers(spark, sf0001, "SELECT (SELECT count(*) FROM silver) s, (SELECT sum(total_trips) FROM gold WHERE aggregation_type LIKE 'month%') g").first()
    assert r.s == r.g > 0


def year_of_trips(spark, months):
    rows = [trip(tpep_pickup_datetime=T(2024, m, d, 9), tpep_dropoff_datetime=T(2024, m, d, 10), source_file=file_name(2024, m)) for m in months for d in (1, 11, 21)]
    return trips(spark, rows)


def test_rerun_after_a_stop_between_months_ends_exact(spark):
    store = TripStore(spark, scratch_root(spark))
    d = year_of_trips(spark, range(1, 13))
    ingest.ingest_months(store, d, 2024, [1, 2])
    ingest.ingest_year(store, d, 2024)
    ingest.ingest_year(store, d, 2024)
    assert store.count("staging") == d.count()


def test_failed_refresh_is_recorded_and_reported(spark):
    store = TripStore(spark, scratch_root(spark))
    outcome = runs.full_refresh(store, year_of_trips(spark, range(1, 12)))
    with pytest.raises(runs.RunFailedError):
        outcome.checked()
    assert [r.status for r in store.read("ledger").collect()] == ["FAILED"]


def test_run_survives_a_ledger_that_cannot_be_written(spark, tmp_path):
    blocked = tmp_path / "file"
    blocked.write_text("a file where the ledger's folder would go")
    store = TripStore(spark, scratch_root(spark), {"ledger": f"{blocked}/ledger"})
    outcome = runs.full_refresh(store, year_of_trips(spark, range(1, 13)))
    assert outcome.ok and outcome.row.first().status == "SUCCESS"


def test_partitioned_writes_keep_few_files(spark):
    store = TripStore(spark, scratch_root(spark))
    rows = silver(spark).crossJoin(spark.range(400)).drop("id").repartition(16)
    store.write("silver", rows)
    files = store.read("silver").inputFiles()
    assert len(files) == 1
