"""Pipelines on small hand-built deliveries: the run-outcome table, reruns,
resumption, and twelve incremental runs against one full refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareline.functions.columns import MONTH_NAMES
from fareline.operators import ledger as L
from fareline.plans import ingest, refresh, runs
from fareline.schemas import TRIP_COLUMNS
from fareline.sources.deliveries import MissingMonthError, file_name, tag_provenance
from fareline.tables.store import TripStore, scratch_root
from tests.builders import trip, trips

T = dt.datetime
CLOCK = iter(T(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i) for i in range(10_000))


def clock():
    return next(CLOCK)


def year_of_deliveries(spark, skip_month=None):
    rows = []
    for m in range(1, 13):
        if m == skip_month:
            continue
        name = file_name(2024, m)
        for d in (3, 12, 25):
            rows.append(trip(tpep_pickup_datetime=T(2024, m, d, 9, m), tpep_dropoff_datetime=T(2024, m, d, 9, m + 20), source_file=name))
        # A late row from the previous month, and one repeated row.
        prev = T(2024, m, 1) - dt.timedelta(hours=3)
        rows.append(trip(tpep_pickup_datetime=prev, tpep_dropoff_datetime=prev + dt.timedelta(minutes=9), source_file=name))
        rows.append(dict(rows[-2]))
    rows.append(trip(tpep_pickup_datetime=T(2025, 1, 5, 9), tpep_dropoff_datetime=T(2025, 1, 5, 9, 30), source_file=file_name(2025, 1)))
    return trips(spark, rows)


def new_store(spark):
    return TripStore(spark, scratch_root(spark))


def trip_multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*TRIP_COLUMNS).collect())


def test_full_refresh_then_rerun(spark):
    store, d = new_store(spark), year_of_deliveries(spark)
    first = runs.full_refresh(store, d, clock=clock)
    assert first.ok
    (row,) = first.row.collect()
    assert (row.status, row.month_loaded, row.date_range) == ("SUCCESS", "full year", "2024-01-01 - 2024-12-31")
    assert row.rows_loaded == store.count("raw") == 59
    staged_before = trip_multiset(store.read("staging"))
    gold_before = sorted(map(tuple, store.read("gold").collect()))
    again = runs.full_refresh(store, d, clock=clock)
    assert again.ok and again.row.collect()[0].rows_loaded == 59
    assert trip_multiset(store.read("staging")) == staged_before
    assert sorted(map(tuple, store.read("gold").collect())) == gold_before
    assert store.count("ledger") == 2


def test_full_refresh_failure_is_recorded(spark):
    store = new_store(spark)
    out = runs.full_refresh(store, year_of_deliveries(spark, skip_month=4), clock=clock)
    assert not out.ok
    (row,) = out.row.collect()
    assert row.status == "FAILED" and row.rows_loaded == 0 and "trips_2024-04" in row.error_message
    assert store.count("staging") == 0


def test_catch_up_equals_full_refresh(spark):
    d = year_of_deliveries(spark)
    full, inc = new_store(spark), new_store(spark)
    runs.full_refresh(full, d, clock=clock)
    log = runs.catch_up_year(inc, d, clock=clock).collect()
    assert [r.month_loaded for r in log[:12]] == MONTH_NAMES
    assert [r.run for r in log] == list(range(1, 14))
    assert log[-1].month_loaded == "full year" and log[-1].status == "SKIPPED"
    assert all(r.status in ("SUCCESS", "SKIPPED") for r in log[:12])
    assert sum(r.rows_loaded for r in log) == inc.count("raw") == full.count("raw")
    assert trip_multiset(inc.read("staging")) == trip_multiset(full.read("staging"))
    assert sorted(map(tuple, inc.read("gold").collect())) == sorted(map(tuple, full.read("gold").collect()))


def test_incremental_month_choice(spark):
    d = year_of_deliveries(spark)
    store = new_store(spark)
    (r,) = runs.incremental_run(store, d, clock=clock).row.collect()
    assert (r.month_loaded, r.status) == ("January", "SUCCESS")
    (r,) = runs.incremental_run(store, d, month=6, clock=clock).row.collect()
    assert r.month_loaded == "June"
    (r,) = runs.incremental_run(store, d, clock=clock).row.collect()
    assert r.month_loaded == "July"
    # Staging June again: already there, so no growth and SKIPPED.
    (r,) = runs.incremental_run(store, d, month=6, clock=clock).row.collect()
    assert (r.month_loaded, r.status, r.rows_loaded) == ("June", "SKIPPED", 0)


def test_incremental_failure_keeps_month(spark):
    store = new_store(spark)
    out = runs.incremental_run(store, year_of_deliveries(spark, skip_month=1), clock=clock)
    (r,) = out.row.collect()
    assert not out.ok and (r.status, r.month_loaded) == ("FAILED", "January")


def test_complete_year_skips(spark):
    store = new_store(spark)
    store.write("ledger", L.ledger_row(spark, "full_refresh", "SUCCESS", 5, 2024), "append")
    (r,) = runs.incremental_run(store, year_of_deliveries(spark), month=3, clock=clock).row.collect()
    assert (r.status, r.month_loaded) == ("SKIPPED", "full year")


def test_ingest_resumes_and_appends_partial_files_whole(spark):
    d = year_of_deliveries(spark)
    store = new_store(spark)
    june = d.where(F.col("source_file") == file_name(2024, 6))
    # A load that stopped after the first two rows of June.
    store.write("staging", tag_provenance(june.limit(2)), "append")
    out = {r.source_month: r.rows_written for r in ingest.ingest_year(store, d, 2024).collect()}
    assert out[6] == 5 and all(v == 5 for v in out.values())
    assert store.count("staging") == 62
    again = {r.source_month: r.rows_written for r in ingest.ingest_year(store, d, 2024).collect()}
    assert set(again.values()) == {0}


def test_missing_month_writes_nothing(spark):
    store = new_store(spark)
    with pytest.raises(MissingMonthError):
        ingest.ingest_month(store, year_of_deliveries(spark, skip_month=2), 2024, 2)
    assert not store.exists("staging")


def test_ingest_by_count_and_restage_touch_one_partition(spark):
    d = year_of_deliveries(spark)
    store = new_store(spark)
    ingest.ingest_year(store, d, 2024)
    may = d.where(F.col("source_file") == file_name(2024, 5))
    store.write("staging", tag_provenance(may), "append")
    (r,) = ingest.ingest_month_by_count(store, d, 2024, 5).collect()
    assert (r.staged_before, r.file_rows, r.rows_written) == (10, 5, 5)
    (r,) = ingest.ingest_month_by_count(store, d, 2024, 5).collect()
    assert r.rows_written == 0
    others = trip_multiset(store.read("staging").where(F.col("source_month") != 3))
    resent = trips(spark, [trip(tpep_pickup_datetime=T(2024, 3, 9, 9), tpep_dropoff_datetime=T(2024, 3, 9, 10), source_file=file_name(2024, 3))])
    after = ingest.restage_months(store, resent)
    assert after.where(F.col("source_month") == 3).count() == 1
    assert trip_multiset(after.where(F.col("source_month") != 3)) == others


def test_write_modes(spark):
    store = new_store(spark)
    batch = trips(spark, [trip(), trip(passenger_count=3)])
    assert store.write("raw", batch, "append") == 2
    assert store.write("raw", batch, "append") == 2 and store.count("raw") == 4
    assert store.write("raw", batch, "if_empty") == 0 and store.count("raw") == 4
    assert store.write("raw", batch, "replace") == 2 and store.count("raw") == 2


def test_refresh_rules(spark):
    d = year_of_deliveries(spark)
    store = new_store(spark)
    assert refresh.refresh_raw(store, 2024) == 0 and not store.exists("raw")
    ingest.ingest_year(store, d, 2024)
    assert refresh.refresh_raw(store, 2024) == 59
    assert refresh.refresh_raw_delta(store, 2024) == 0
    store.write("raw", store.read("raw").limit(50), "replace")
    assert refresh.refresh_raw_delta(store, 2024) == 9
    assert refresh.reload_year(store, 2024) == 59
    assert refresh.append_month(store, 2024, 3) == 5 and store.count("raw") == 64
    boot = {r.table_name: r.row_count for r in refresh.bootstrap_tables(store, 2024).collect()}
    assert boot == {"ledger": 0, "staging": 60, "raw": 59}
