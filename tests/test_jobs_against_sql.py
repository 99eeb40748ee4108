"""Every job with a DuckDB statement of its result is compared with it,
on the regular test tables and on the small tables with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline import jobs
from fareline.functions.columns import MONTH_NAMES
from tests.conftest import assert_same_rows, duck

CASES = {
    "scan_month": (jobs.scan_month, jobs.SCAN_MONTH_SQL),
    "conform_schema": (jobs.conform_schema, jobs.CONFORM_SCHEMA_SQL),
    "raw_year": (jobs.raw_year, jobs.RAW_YEAR_SQL),
    "period_slice": (jobs.period_slice, jobs.PERIOD_SLICE_SQL),
    "valid_trips": (jobs.valid_trips, jobs.VALID_TRIPS_SQL),
    "silver_trips": (jobs.silver_trips, jobs.SILVER_TRIPS_SQL),
    "silver_snake_case": (jobs.silver_snake_case, jobs.SILVER_SNAKE_CASE_SQL),
    "rejected_trips": (jobs.rejected_trips, jobs.REJECTED_TRIPS_SQL),
    "raw_deduplicated": (jobs.raw_deduplicated, jobs.RAW_DEDUPLICATED_SQL),
    "monthly_stats": (jobs.monthly_stats, jobs.MONTHLY_STATS_SQL),
    "daily_stats": (jobs.daily_stats, jobs.DAILY_STATS_SQL),
    "hourly_stats": (jobs.hourly_stats, jobs.HOURLY_STATS_SQL),
    "location_stats": (jobs.location_stats, jobs.LOCATION_STATS_SQL),
    "top_locations": (jobs.top_locations, jobs.TOP_LOCATIONS_SQL),
    "gold_summary": (jobs.gold_summary, jobs.GOLD_SUMMARY_SQL),
    "daily_payment_metrics": (jobs.daily_payment_metrics, jobs.DAILY_PAYMENT_METRICS_SQL),
    "payment_summary": (jobs.payment_summary, jobs.PAYMENT_SUMMARY_SQL),
    "silver_profile": (jobs.silver_profile, jobs.SILVER_PROFILE_SQL),
    "staging_profile": (jobs.staging_profile, jobs.STAGING_PROFILE_SQL),
    "rows_by_year": (jobs.rows_by_year, jobs.ROWS_BY_YEAR_SQL),
    "batch_profile": (jobs.batch_profile, jobs.BATCH_PROFILE_SQL),
    "stray_rows": (jobs.stray_rows, jobs.STRAY_ROWS_SQL),
    "duplicate_trips": (jobs.duplicate_trips, jobs.DUPLICATE_TRIPS_SQL),
    "rows_present": (jobs.rows_present, jobs.ROWS_PRESENT_SQL),
    "rows_absent": (jobs.rows_absent, jobs.ROWS_ABSENT_SQL),
    "resent_diff": (jobs.resent_diff, jobs.RESENT_DIFF_SQL),
    "batch_counts_match": (jobs.batch_counts_match, jobs.BATCH_COUNTS_MATCH_SQL),
    "batch_loaded": (jobs.batch_loaded, jobs.BATCH_LOADED_SQL),
    "row_count": (jobs.row_count, jobs.ROW_COUNT_SQL),
    "is_empty": (jobs.is_empty, jobs.IS_EMPTY_SQL),
    "time_bounds": (jobs.time_bounds, jobs.TIME_BOUNDS_SQL),
    "layer_row_counts": (jobs.layer_row_counts, jobs.LAYER_ROW_COUNTS_SQL),
    "last_attempted_month": (jobs.last_attempted_month, jobs.LAST_ATTEMPTED_MONTH_SQL),
    "last_successful_month": (jobs.last_successful_month, jobs.LAST_SUCCESSFUL_MONTH_SQL),
    "last_completed_month": (jobs.last_completed_month, jobs.LAST_COMPLETED_MONTH_SQL),
    "next_month": (jobs.next_month, jobs.NEXT_MONTH_SQL),
    "year_complete": (jobs.year_complete, jobs.YEAR_COMPLETE_SQL),
    "loaded_months": (jobs.loaded_months, jobs.LOADED_MONTHS_SQL),
    "latest_run_per_job": (jobs.latest_run_per_job, jobs.LATEST_RUN_PER_JOB_SQL),
    "last_successful_run": (jobs.last_successful_run, jobs.LAST_SUCCESSFUL_RUN_SQL),
    "bootstrap_tables": (jobs.bootstrap_tables, jobs.BOOTSTRAP_TABLES_SQL),
    "refresh_raw": (jobs.refresh_raw, jobs.REFRESH_RAW_SQL),
    "reload_year": (jobs.reload_year, jobs.RELOAD_YEAR_SQL),
    "write_partitioned": (jobs.write_partitioned, jobs.WRITE_PARTITIONED_SQL),
    "zone_daily_revenue": (jobs.zone_daily_revenue, jobs.ZONE_DAILY_REVENUE_SQL),
    "ledger_gaps": (jobs.ledger_gaps, jobs.LEDGER_GAPS_SQL),
    "silver_month_slice": (jobs.silver_month_slice, jobs.SILVER_MONTH_SLICE_SQL),
    "rename_times": (jobs.rename_times, jobs.RENAME_TIMES_SQL),
    "trip_duration": (jobs.trip_duration, jobs.TRIP_DURATION_SQL),
    "clamp_passengers": (jobs.clamp_passengers, jobs.CLAMP_PASSENGERS_SQL),
    "floor_distance": (jobs.floor_distance, jobs.FLOOR_DISTANCE_SQL),
    "default_codes": (jobs.default_codes, jobs.DEFAULT_CODES_SQL),
    "normalize_flag": (jobs.normalize_flag, jobs.NORMALIZE_FLAG_SQL),
    "floor_amounts": (jobs.floor_amounts, jobs.FLOOR_AMOUNTS_SQL),
    "calendar_features": (jobs.calendar_features, jobs.CALENDAR_FEATURES_SQL),
    "trip_speed": (jobs.trip_speed, jobs.TRIP_SPEED_SQL),
    "period_labels": (jobs.period_labels, jobs.PERIOD_LABELS_SQL),
    "silver_ordered": (jobs.silver_ordered, jobs.SILVER_ORDERED_SQL),
    "gold_ordered": (jobs.gold_ordered, jobs.GOLD_ORDERED_SQL),
    "replace_table": (jobs.replace_table, jobs.REPLACE_TABLE_SQL),
    "layer_tables": (jobs.layer_tables, jobs.LAYER_TABLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    expected = duck(tables_dir).execute(sql).df()
    assert_same_rows(job(spark, tables_dir), expected)


def test_silver_month_slice_reads_one_partition(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    whole = jobs.silver_trips(spark, sf0001, store_root=root)
    one = jobs.silver_month_slice(spark, sf0001, month=3, store_root=root)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "= 3)" in plan
    assert one.count() == whole.where("pickup_month = 3").count() > 0


def test_ordered_reads_keep_their_order(spark, odd, tmp_path):
    silver = [r.pickup_datetime for r in jobs.silver_ordered(spark, odd, store_root=str(tmp_path / "a")).collect()]
    assert silver == sorted(silver) and silver
    gold = jobs.gold_ordered(spark, odd, store_root=str(tmp_path / "b")).toPandas()
    want = duck(odd).execute(jobs.GOLD_ORDERED_SQL).df()
    cols = ["aggregation_type", "dimension_value"]
    assert gold[cols].values.tolist() == want[cols].values.tolist()
    hours = gold.loc[gold.aggregation_type == "hourly", "dimension_value"].tolist()
    assert hours[:3] == ["0", "1", "10"]


def test_record_run_appends_one_labelled_row(spark, sf001, tmp_path):
    before = jobs.run_ledger(spark, sf001).count()
    after = jobs.record_run(spark, sf001, month=3, rows_loaded=7, store_root=str(tmp_path / "s"))
    assert after.count() == before + 1
    row = after.orderBy(F.desc("run_timestamp")).first()
    assert (row.pipeline_name, row.month_loaded, row.date_range, row.status, row.rows_loaded, row.error_message) == (
        "incremental", "March", "2024-03-01 to 2024-03-31", "SUCCESS", 7, ""
    )


def test_record_run_defaults_follow_the_ledger(spark, sf001, tmp_path):
    nxt = jobs.next_month(spark, sf001).first().next_month
    after = jobs.record_run(spark, sf001, store_root=str(tmp_path / "s"))
    row = after.orderBy(F.desc("run_timestamp")).first()
    staged = jobs.staged(spark, sf001)
    want_rows = staged.count() if nxt is None else staged.where(F.col("source_month") == nxt).count()
    assert row.rows_loaded == want_rows
    assert row.month_loaded == ("full year" if nxt is None else MONTH_NAMES[nxt - 1])


def test_drop_leaves_tables_it_did_not_write(spark, sf0001, tmp_path):
    from fareline.tables.store import TripStore

    root = str(tmp_path / "store")
    writer = TripStore(spark, root)
    writer.write("raw", jobs.raw_from_deliveries(spark, sf0001), "replace")
    other = TripStore(spark, root)
    with pytest.raises(PermissionError):
        other.drop("raw")
    assert other.exists("raw") and other.count("raw") > 0
    assert writer.drop("raw") and not other.exists("raw")
