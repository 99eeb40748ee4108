"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``trip_records``, ``staged_trips``, ``resent_trip_records``, ``run_ledger``,
one Parquet table each) and returns a DataFrame. Jobs that write a layer take
``store_root``, the folder for the layer tables; without one they use a fresh
folder under the session's checkpoint folder (see ``scratch_root``).

The input tables are:

* ``trip_records``: the delivered monthly files, one row per delivered trip,
  with ``source_file`` naming the file;
* ``staged_trips``: the staging table as earlier loads left it;
* ``resent_trip_records``: months the supplier delivered again;
* ``run_ledger``: one row per pipeline run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.columns import day_name, duration_minutes
from fareline.functions.labels import period_label_columns
from fareline.operators import cleaning, ledger, profiling, reconcile, summaries
from fareline.plans import refresh
from fareline.schemas import DROPOFF, MONEY_COLUMNS, PICKUP
from fareline.sources import deliveries as src
from fareline.tables.store import TripStore, scratch_root

YEAR = 2024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered rows in staging types, with ``source_file``."""
    return src.conform_schema(table(spark, tables_dir, "trip_records"))


def resent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.conform_schema(table(spark, tables_dir, "resent_trip_records"))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_trips")


def staged_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging, or an empty table where none exists yet."""
    return store_for(spark, tables_dir, staging=f"{tables_dir.rstrip('/')}/staged_trips.parquet").read("staging")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "run_ledger")


def raw_from_deliveries(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Raw rows of ``year`` as if every delivered file were staged once."""
    return cleaning.raw_year(delivered(spark, tables_dir), year)


def silver_from_deliveries(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return cleaning.silver_trips(raw_from_deliveries(spark, tables_dir, year), year)


def store_for(spark: SparkSession, store_root: str | None = None, **paths: str) -> TripStore:
    return TripStore(spark, store_root or scratch_root(spark), paths)


# -- sources -------------------------------------------------------------

def scan_month(spark: SparkSession, tables_dir: str, year: int = YEAR, month: int = 1) -> DataFrame:
    """One delivered monthly file as delivered; fails when the file is missing."""
    return src.scan_month(table(spark, tables_dir, "trip_records"), year, month)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both deliveries fitted to staging types and stacked."""
    return delivered(spark, tables_dir).unionByName(resent(spark, tables_dir))


def tag_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered rows with their staging provenance columns."""
    return src.tag_provenance(table(spark, tables_dir, "trip_records"))


# -- cleaning ------------------------------------------------------------

def period_slice(spark: SparkSession, tables_dir: str, year: int = YEAR, month: int | None = None) -> DataFrame:
    return cleaning.period_slice(staged(spark, tables_dir), year, month)


def raw_year(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Replace the raw layer with staging's rows of ``year`` and read it back."""
    store = store_for(spark, store_root)
    store.write("raw", cleaning.raw_year(staged(spark, tables_dir), year), "replace")
    return store.read("raw")


def raw_deduplicated(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Replace the raw layer with staging's distinct rows of ``year`` and read it back."""
    store = store_for(spark, store_root)
    store.write("raw", cleaning.raw_deduplicated(staged(spark, tables_dir), year), "replace")
    return store.read("raw")


def valid_trips(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return cleaning.valid_trips(raw_from_deliveries(spark, tables_dir, year), year)


def silver_trips(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Replace the silver layer built from the deliveries and read it back."""
    store = store_for(spark, store_root)
    store.write("silver", silver_from_deliveries(spark, tables_dir, year), "replace")
    return store.read("silver")


def silver_month_slice(
    spark: SparkSession, tables_dir: str, month: int = 1, year: int = YEAR, store_root: str | None = None
) -> DataFrame:
    """One pickup month of the stored silver layer, building silver first when
    the store has none. Silver is partitioned by pickup month, so the filter
    becomes a partition filter and only that month's folder is listed and read."""
    store = store_for(spark, store_root)
    if not store.exists("silver"):
        store.write("silver", silver_from_deliveries(spark, tables_dir, year), "replace")
    return store.read("silver").where(F.col("pickup_month") == F.lit(month))


def silver_ordered(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Stored silver read back in ascending pickup order (a range-partitioned
    sort; each stored file is already sorted by pickup within its month)."""
    return silver_trips(spark, tables_dir, year, store_root).orderBy("pickup_datetime")


def silver_snake_case(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return cleaning.silver_snake_case(raw_from_deliveries(spark, tables_dir, year), year)


def rejected_trips(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Write the rows silver rejects, with their reasons, to the quarantine table."""
    store = store_for(spark, store_root)
    store.write("rejected", cleaning.rejected_trips(raw_from_deliveries(spark, tables_dir, year), year), "replace")
    return store.read("rejected")


# -- silver column steps ---------------------------------------------------
#
# Each step of the silver projection on its own, applied to every raw row of
# the year (before the validity filter, so NULL and out-of-range values show
# how each step treats them). ``delivered_`` columns hold the value as staged.

def _raw_steps(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return raw_from_deliveries(spark, tables_dir).select(*cols)


def rename_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_steps(
        spark, tables_dir, "VendorID", F.col(PICKUP).alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"), "PULocationID", "DOLocationID",
    )


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole elapsed minutes, truncated toward zero (negative when dropoff precedes pickup)."""
    return _raw_steps(spark, tables_dir, PICKUP, DROPOFF, duration_minutes(PICKUP, DROPOFF).alias("trip_duration_minutes"))


def clamp_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = F.col("passenger_count")
    return _raw_steps(spark, tables_dir, c.alias("delivered_passenger_count"), cleaning.clamp_passengers(c).alias("passenger_count"))


def floor_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = F.col("trip_distance")
    return _raw_steps(spark, tables_dir, c.alias("delivered_trip_distance"), cleaning.floor_distance(c).alias("trip_distance"))


def default_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_steps(
        spark, tables_dir,
        F.col("RatecodeID").alias("delivered_RatecodeID"), F.coalesce("RatecodeID", F.lit(1)).cast("long").alias("RatecodeID"),
        F.col("payment_type").alias("delivered_payment_type"),
        F.coalesce("payment_type", F.lit(1)).cast("long").alias("payment_type"),
    )


def normalize_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = F.col("store_and_fwd_flag")
    return _raw_steps(spark, tables_dir, c.alias("delivered_store_and_fwd_flag"), cleaning.normalize_flag(c).alias("store_and_fwd_flag"))


def floor_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = []
    for c in MONEY_COLUMNS:
        cols += [F.col(c).alias(f"delivered_{c}"), cleaning.floor_amount(F.col(c)).alias(c)]
    return _raw_steps(spark, tables_dir, *cols)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    pickup = F.col(PICKUP)
    dow = F.dayofweek(pickup)
    return _raw_steps(
        spark, tables_dir, pickup.alias("pickup_datetime"),
        F.year(pickup).cast("long").alias("pickup_year"), F.month(pickup).cast("long").alias("pickup_month"),
        F.dayofmonth(pickup).cast("long").alias("pickup_day"), F.hour(pickup).cast("long").alias("pickup_hour"),
        dow.cast("long").alias("pickup_dayofweek"), day_name(dow).alias("pickup_day_name"),
    )


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    minutes = duration_minutes(PICKUP, DROPOFF)
    return _raw_steps(
        spark, tables_dir, "trip_distance", minutes.alias("trip_duration_minutes"),
        cleaning.trip_speed(F.col("trip_distance"), minutes).alias("avg_speed_mph"),
    )


def period_labels(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """The ledger's ``month_loaded`` and ``date_range`` labels of every staged source month."""
    months = staged(spark, tables_dir).select("source_month").distinct()
    name, rng = period_label_columns(year, "source_month")
    return months.select("source_month", name.alias("month_loaded"), rng.alias("date_range"))


# -- summaries -----------------------------------------------------------

def monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_stats(silver_from_deliveries(spark, tables_dir))


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_stats(silver_from_deliveries(spark, tables_dir))


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hourly_stats(silver_from_deliveries(spark, tables_dir))


def location_stats(spark: SparkSession, tables_dir: str, min_trips: int = summaries.MIN_ZONE_TRIPS) -> DataFrame:
    return summaries.location_stats(silver_from_deliveries(spark, tables_dir), min_trips)


def top_locations(spark: SparkSession, tables_dir: str, k: int = summaries.TOP_ZONES) -> DataFrame:
    return summaries.top_locations(silver_from_deliveries(spark, tables_dir), k)


def gold_summary(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace the gold layer built from the deliveries and read it back, in stored order."""
    store = store_for(spark, store_root)
    store.write("gold", summaries.gold_summary(silver_from_deliveries(spark, tables_dir)), "replace")
    return store.read("gold")


def zone_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.zone_daily_revenue(silver_from_deliveries(spark, tables_dir))


def gold_ordered(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The gold layer in its published order: kind, reference date, then
    dimension value as text (so hours run 0, 1, 10, 11, ...)."""
    return gold_summary(spark, tables_dir, store_root).orderBy(*summaries.GOLD_ORDER)


def daily_payment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    snake = cleaning.silver_snake_case(raw_from_deliveries(spark, tables_dir))
    return summaries.daily_payment_metrics(snake)


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.payment_summary(daily_payment_metrics(spark, tables_dir))


# -- profiling -----------------------------------------------------------

def row_count(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    return profiling.row_count(staged_or_empty(spark, tables_dir), predicate)


def is_empty(spark: SparkSession, tables_dir: str, predicate=None) -> DataFrame:
    return profiling.is_empty(staged_or_empty(spark, tables_dir), predicate)


def time_bounds(spark: SparkSession, tables_dir: str, column: str = PICKUP, predicate=None) -> DataFrame:
    return profiling.time_bounds(staged(spark, tables_dir), column, predicate)


def staging_profile(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return profiling.staging_profile(staged(spark, tables_dir), year)


def rows_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.rows_by_year(table(spark, tables_dir, "trip_records"))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.batch_profile(staged(spark, tables_dir))


def boundary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.boundary_rows(table(spark, tables_dir, "trip_records"))


def stray_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.stray_rows(table(spark, tables_dir, "trip_records"))


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_trips(table(spark, tables_dir, "trip_records"))


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.silver_profile(silver_from_deliveries(spark, tables_dir))


def layer_row_counts(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    """Row counts of staging, raw, silver, rejected and gold for a build where
    every delivered file is staged once.

    Staging, raw, silver and rejected counts come from one pass of
    conditional counts; gold's rows are counted from the gold aggregate."""
    trips = delivered(spark, tables_dir)
    in_year = F.col(PICKUP).isNotNull() & cleaning.in_period(PICKUP, year)
    valid = F.coalesce(cleaning.is_valid(year), F.lit(False))
    gold = summaries.gold_summary(cleaning.silver_trips(cleaning.raw_year(trips, year), year))
    parts = trips.select(
        F.lit(1).alias("staging"),
        in_year.cast("int").alias("raw"),
        (in_year & valid).cast("int").alias("silver"),
        (in_year & ~valid).cast("int").alias("rejected"),
        F.lit(0).alias("gold"),
    ).unionByName(gold.select(*[F.lit(v).alias(c) for c, v in [("staging", 0), ("raw", 0), ("silver", 0), ("rejected", 0), ("gold", 1)]]))
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{c}_rows") for c in ["staging", "raw", "silver", "rejected", "gold"]])


# -- reconciliation ------------------------------------------------------

def rows_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.rows_present(resent(spark, tables_dir), staged(spark, tables_dir))


def rows_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.rows_absent(resent(spark, tables_dir), staged(spark, tables_dir))


def batch_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.batch_loaded(delivered(spark, tables_dir), staged(spark, tables_dir))


def batch_counts_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.batch_counts_match(table(spark, tables_dir, "trip_records"), staged(spark, tables_dir))


def resent_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.resent_diff(delivered(spark, tables_dir), resent(spark, tables_dir))


# -- ledger --------------------------------------------------------------

def last_successful_run(spark: SparkSession, tables_dir: str, pipeline_name: str = ledger.INCREMENTAL) -> DataFrame:
    return ledger.last_successful_run(run_ledger(spark, tables_dir), pipeline_name)


def last_attempted_month(spark: SparkSession, tables_dir: str, pipeline_name: str = ledger.INCREMENTAL) -> DataFrame:
    return ledger.last_attempted_month(run_ledger(spark, tables_dir), pipeline_name)


def last_successful_month(spark: SparkSession, tables_dir: str, pipeline_name: str = ledger.INCREMENTAL) -> DataFrame:
    return ledger.last_successful_month(run_ledger(spark, tables_dir), pipeline_name)


def last_completed_month(spark: SparkSession, tables_dir: str, pipeline_name: str = ledger.INCREMENTAL) -> DataFrame:
    return ledger.last_completed_month(run_ledger(spark, tables_dir), pipeline_name)


def year_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.year_complete(run_ledger(spark, tables_dir))


def loaded_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.loaded_months(run_ledger(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return ledger.run_history(run_ledger(spark, tables_dir), limit)


def next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.next_month(run_ledger(spark, tables_dir))


def record_run(
    spark: SparkSession,
    tables_dir: str,
    pipeline_name: str = ledger.INCREMENTAL,
    status: str = ledger.SUCCESS,
    rows_loaded: int | None = None,
    month: int | None = None,
    year: int = YEAR,
    store_root: str | None = None,
) -> DataFrame:
    """Copy the ledger into the store, append one run and return the ledger.

    Without arguments it records a successful monthly run of the month the
    ledger says is next (the whole year when none is left), with that
    month's staged rows as the rows loaded."""
    store = store_for(spark, store_root)
    runs = run_ledger(spark, tables_dir)
    store.write("ledger", runs, "replace")
    if month is None:
        month = runs.transform(ledger.next_month).first()["next_month"]
    if rows_loaded is None:
        rows = staged(spark, tables_dir)
        rows = rows if month is None else rows.where(F.col("source_month") == month)
        rows_loaded = rows.count()
    store.write("ledger", ledger.ledger_row(spark, pipeline_name, status, rows_loaded, year, month), "append")
    return store.read("ledger")


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_gaps(run_ledger(spark, tables_dir))


def latest_run_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.latest_run_per_job(run_ledger(spark, tables_dir))


# -- tables --------------------------------------------------------------

def write_partitioned(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store staging partitioned by source month and read it back whole."""
    store = store_for(spark, store_root)
    store.write("staging", staged(spark, tables_dir), "replace")
    return store.read("staging")


def reload_year(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Empty raw and insert staging's rows of ``year``; report the rows inserted."""
    store = store_for(spark, store_root, staging=f"{tables_dir.rstrip('/')}/staged_trips.parquet")
    n = refresh.reload_year(store, year)
    return spark.createDataFrame([(n,)], "rows_inserted long")


def refresh_raw(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Bring raw in step with staging (rebuilding it when needed); report raw's rows."""
    store = store_for(spark, store_root, staging=f"{tables_dir.rstrip('/')}/staged_trips.parquet")
    n = refresh.refresh_raw(store, year)
    return spark.createDataFrame([(n,)], "raw_rows long")


def bootstrap_tables(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Keep the existing ledger and staging, create them if missing, rebuild raw."""
    d = tables_dir.rstrip("/")
    store = store_for(spark, store_root, staging=f"{d}/staged_trips.parquet", ledger=f"{d}/run_ledger.parquet")
    return refresh.bootstrap_tables(store, year)


def replace_table(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Replace raw, silver and gold from the staged rows twice over; report each write."""
    store = store_for(spark, store_root, staging=f"{tables_dir.rstrip('/')}/staged_trips.parquet")
    return refresh.replace_layers(store, year)


def layer_tables(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """Create, fill, rebuild, empty and drop tables of a new store from the staged rows."""
    return refresh.table_lifecycle(store_for(spark, store_root), staged(spark, tables_dir), year)


def query_layers(
    spark: SparkSession, tables_dir: str, sql: str | None = None, args: dict | None = None, year: int = YEAR, store_root: str | None = None
) -> DataFrame:
    """Run SQL over the input tables and the stored layers.

    Temporary views carry their names: ``trip_records``, ``staged_trips``,
    ``resent_trip_records`` and ``run_ledger``, and the layers ``staging``,
    ``raw``, ``silver``, ``rejected``, ``gold`` and ``ledger``. A store without a
    gold table is built from the staged rows first; with ``store_root``, later
    queries read the same layers. Without ``sql`` it reports, per source month of
    the year, the delivered, staged and successfully recorded loads, a quick
    reconciliation."""
    d = tables_dir.rstrip("/")
    store = store_for(spark, store_root, staging=f"{d}/staged_trips.parquet", ledger=f"{d}/run_ledger.parquet")
    if not store.exists("gold"):
        refresh.rebuild_raw(store, year)
        refresh.rebuild_silver(store, year)
        refresh.rebuild_gold(store)
    for name in ("trip_records", "staged_trips", "resent_trip_records", "run_ledger"):
        table(spark, tables_dir, name).createOrReplaceTempView(name)
    return store.sql(sql or LOAD_RECONCILIATION_SQL, args)


# Per delivered month of the year: rows delivered, rows staged, and whether a
# run recorded the month as loaded.
LOAD_RECONCILIATION_SQL = """
WITH delivered AS (
  SELECT CAST(substring(source_file, 12, 2) AS BIGINT) AS source_month, count(*) AS delivered_rows
  FROM trip_records WHERE source_file LIKE 'trips_2024-%' GROUP BY 1
), staged AS (
  SELECT source_month, count(*) AS staged_rows FROM staged_trips GROUP BY 1
), recorded AS (
  SELECT CAST(array_position(array('January','February','March','April','May','June','July',
           'August','September','October','November','December'), month_loaded) AS BIGINT) AS source_month,
         count(*) AS successful_runs
  FROM run_ledger WHERE status = 'SUCCESS' GROUP BY 1
)
SELECT d.source_month, d.delivered_rows, coalesce(s.staged_rows, 0) AS staged_rows,
       coalesce(r.successful_runs, 0) AS successful_runs
FROM delivered d LEFT JOIN staged s USING (source_month) LEFT JOIN recorded r USING (source_month)
ORDER BY d.source_month
"""


# -- DuckDB statements of what the jobs return -----------------------------
#
# Each statement below restates one job in DuckDB SQL over the same input
# tables, registered as views under their table names. They are independent
# restatements used to test the Spark jobs (DuckDB numbers weekdays from 0
# on Sunday, so weekday numbers add 1).

# trip_records in staging types, and the raw rows of 2024.
_STAGED_DELIVERIES_CTE = """
deliveries AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(RatecodeID AS BIGINT) AS RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, source_file
  FROM trip_records
),
raw AS (
  SELECT * EXCLUDE (source_file) FROM deliveries
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
)"""

_VALID_2024 = """
  tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_pickup_datetime < tpep_dropoff_datetime
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
  AND VendorID IS NOT NULL AND passenger_count > 0 AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0"""

# Silver over the deliveries: the valid raw rows, cleaned and enriched.
_SILVER_CTE = (
    "WITH"
    + _STAGED_DELIVERIES_CTE
    + """,
silver AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) // 60 AS trip_duration_minutes,
         CASE WHEN passenger_count > 6 THEN 6 ELSE passenger_count END AS passenger_count,
         trip_distance, coalesce(RatecodeID, 1) AS RatecodeID, upper(coalesce(store_and_fwd_flag, 'N')) AS store_and_fwd_flag,
         PULocationID, DOLocationID, coalesce(payment_type, 1) AS payment_type,
         CASE WHEN fare_amount < 0 THEN 0.0 ELSE coalesce(fare_amount, 0.0) END AS fare_amount,
         CASE WHEN extra < 0 THEN 0.0 ELSE coalesce(extra, 0.0) END AS extra,
         CASE WHEN mta_tax < 0 THEN 0.0 ELSE coalesce(mta_tax, 0.0) END AS mta_tax,
         CASE WHEN tip_amount < 0 THEN 0.0 ELSE coalesce(tip_amount, 0.0) END AS tip_amount,
         CASE WHEN tolls_amount < 0 THEN 0.0 ELSE coalesce(tolls_amount, 0.0) END AS tolls_amount,
         CASE WHEN improvement_surcharge < 0 THEN 0.0 ELSE coalesce(improvement_surcharge, 0.0) END AS improvement_surcharge,
         CASE WHEN total_amount < 0 THEN 0.0 ELSE coalesce(total_amount, 0.0) END AS total_amount,
         CASE WHEN congestion_surcharge < 0 THEN 0.0 ELSE coalesce(congestion_surcharge, 0.0) END AS congestion_surcharge,
         CASE WHEN Airport_fee < 0 THEN 0.0 ELSE coalesce(Airport_fee, 0.0) END AS Airport_fee,
         CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year, CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month,
         CAST(day(tpep_pickup_datetime) AS BIGINT) AS pickup_day, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS pickup_dayofweek, dayname(tpep_pickup_datetime) AS pickup_day_name,
         CASE WHEN date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) // 60 > 0
              THEN trip_distance / (date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) // 60) * 60
              ELSE 0.0 END AS avg_speed_mph
  FROM raw WHERE """
    + _VALID_2024
    + """
),
cents AS (
  SELECT *, CAST(round(trip_distance * 100) AS BIGINT) AS dist_c, CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
         CAST(round(tip_amount * 100) AS BIGINT) AS tip_c, CAST(round(total_amount * 100) AS BIGINT) AS total_c,
         CAST(pickup_datetime AS DATE) AS trip_date
  FROM silver
)
"""
)


def _r2(num: str, den: str) -> str:
    """Exact two-decimal rounding of num / den (both whole), halves away from zero."""
    return f"(CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END * ((200 * abs({num}) + ({den})) // (2 * ({den}))) / 100.0)"


SILVER_TRIPS_SQL = _SILVER_CTE + "SELECT * EXCLUDE (dist_c, fare_c, tip_c, total_c, trip_date) FROM cents"

VALID_TRIPS_SQL = "WITH" + _STAGED_DELIVERIES_CTE + " SELECT * FROM raw WHERE " + _VALID_2024

RAW_YEAR_SQL = """
SELECT * EXCLUDE (source_month, source_filename, upload_timestamp) FROM staged_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

RAW_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM (" + RAW_YEAR_SQL + ")"

PERIOD_SLICE_SQL = """
SELECT * FROM staged_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

SCAN_MONTH_SQL = "SELECT * EXCLUDE (source_file) FROM trip_records WHERE source_file = 'trips_2024-01.parquet'"

SILVER_SNAKE_CASE_SQL = (
    "WITH"
    + _STAGED_DELIVERIES_CTE
    + """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee
FROM raw WHERE """
    + _VALID_2024
)

MONTHLY_STATS_SQL = _SILVER_CTE + f"""
SELECT pickup_year, pickup_month, monthname(make_date(pickup_year, pickup_month, 1)) AS month_name,
       make_date(pickup_year, pickup_month, 1) AS month_start_date, count(*) AS total_trips,
       sum(dist_c) / 100.0 AS total_distance, {_r2('sum(dist_c)', '100 * count(*)')} AS avg_distance,
       {_r2('sum(trip_duration_minutes)', 'count(*)')} AS avg_duration_minutes, round(avg(avg_speed_mph), 2) AS avg_speed_mph,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, {_r2('sum(passenger_count)', 'count(*)')} AS avg_passengers_per_trip,
       sum(fare_c) / 100.0 AS total_fare, {_r2('sum(fare_c)', '100 * count(*)')} AS avg_fare,
       sum(tip_c) / 100.0 AS total_tips, {_r2('sum(tip_c)', '100 * count(*)')} AS avg_tip,
       sum(total_c) / 100.0 AS total_revenue, {_r2('sum(total_c)', '100 * count(*)')} AS avg_total,
       CAST(count_if(payment_type = 1) AS BIGINT) AS credit_card_trips, CAST(count_if(payment_type = 2) AS BIGINT) AS cash_trips,
       {_r2('100 * count_if(payment_type = 1)', 'count(*)')} AS credit_card_pct,
       CAST(count_if(pickup_hour BETWEEN 6 AND 9) AS BIGINT) AS morning_rush_trips,
       CAST(count_if(pickup_hour BETWEEN 16 AND 19) AS BIGINT) AS evening_rush_trips,
       CAST(count_if(pickup_dayofweek IN (1, 7)) AS BIGINT) AS weekend_trips,
       CAST(count_if(pickup_dayofweek BETWEEN 2 AND 6) AS BIGINT) AS weekday_trips
FROM cents GROUP BY pickup_year, pickup_month
"""

DAILY_STATS_SQL = _SILVER_CTE + f"""
SELECT trip_date, dayname(trip_date) AS day_name, CAST(dayofweek(trip_date) + 1 AS BIGINT) AS pickup_dayofweek,
       count(*) AS daily_trips, sum(total_c) / 100.0 AS daily_revenue,
       {_r2('sum(dist_c)', '100 * count(*)')} AS avg_distance, {_r2('sum(trip_duration_minutes)', 'count(*)')} AS avg_duration,
       {_r2('sum(fare_c)', '100 * count(*)')} AS avg_fare
FROM cents GROUP BY trip_date
"""

HOURLY_STATS_SQL = _SILVER_CTE + f"""
SELECT pickup_hour, 'Hour ' || CAST(pickup_hour AS VARCHAR) || ':00' AS hour_label, count(*) AS trips_per_hour,
       {_r2('sum(dist_c)', '100 * count(*)')} AS avg_distance, {_r2('sum(total_c)', '100 * count(*)')} AS avg_revenue,
       {_r2('sum(trip_duration_minutes)', 'count(*)')} AS avg_duration, sum(total_c) / 100.0 AS total_revenue_hour
FROM cents GROUP BY pickup_hour
"""

LOCATION_STATS_SQL = _SILVER_CTE + f"""
SELECT PULocationID AS location_id, count(*) AS pickup_count, {_r2('sum(dist_c)', '100 * count(*)')} AS avg_trip_distance,
       {_r2('sum(total_c)', '100 * count(*)')} AS avg_revenue, sum(total_c) / 100.0 AS total_revenue_location
FROM cents GROUP BY PULocationID HAVING count(*) > 1000
"""

TOP_LOCATIONS_SQL = "SELECT * FROM (" + LOCATION_STATS_SQL + ") ORDER BY pickup_count DESC, location_id LIMIT 100"

GOLD_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_STATS_SQL}), d AS ({DAILY_STATS_SQL}), h AS ({HOURLY_STATS_SQL}), z AS ({TOP_LOCATIONS_SQL})
SELECT 'monthly' AS aggregation_type, CAST(pickup_month AS VARCHAR) AS dimension_value, month_name AS dimension_label,
       month_start_date AS reference_date, total_trips, total_distance, avg_distance, avg_duration_minutes, avg_speed_mph,
       total_revenue, avg_total AS avg_revenue_per_trip, total_passengers, avg_passengers_per_trip, credit_card_trips,
       cash_trips, credit_card_pct, morning_rush_trips, evening_rush_trips, weekend_trips, weekday_trips,
       CAST(NULL AS BIGINT) AS pickup_count, CAST(NULL AS VARCHAR) AS hour_label FROM m
UNION ALL
SELECT 'daily', strftime(trip_date, '%Y-%m-%d'), day_name, trip_date, daily_trips, NULL, avg_distance, avg_duration, NULL,
       daily_revenue, {_r2('CAST(round(daily_revenue * 100) AS BIGINT)', '100 * daily_trips')}, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CASE WHEN pickup_dayofweek IN (1, 7) THEN daily_trips ELSE 0 END,
       CASE WHEN pickup_dayofweek IN (1, 7) THEN 0 ELSE daily_trips END, NULL, NULL FROM d
UNION ALL
SELECT 'hourly', CAST(pickup_hour AS VARCHAR), hour_label, NULL, trips_per_hour, NULL, avg_distance, avg_duration, NULL,
       total_revenue_hour, avg_revenue, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, hour_label FROM h
UNION ALL
SELECT 'top_locations', CAST(location_id AS VARCHAR), 'Location ' || CAST(location_id AS VARCHAR), NULL, NULL, NULL,
       avg_trip_distance, NULL, NULL, total_revenue_location, avg_revenue, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, pickup_count, NULL FROM z
"""

SILVER_PROFILE_SQL = _SILVER_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT trip_date) AS unique_days, min(pickup_datetime) AS first_trip,
       max(pickup_datetime) AS last_trip FROM cents
"""

DAILY_PAYMENT_METRICS_SQL = f"""
WITH s AS ({SILVER_SNAKE_CASE_SQL})
SELECT CAST(pickup_datetime AS DATE) AS trip_date, payment_type, count(*) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       sum(CAST(round(trip_distance * 100) AS BIGINT)) / 100.0 AS total_distance,
       sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100.0 AS total_fare_amount,
       sum(CAST(round(tip_amount * 100) AS BIGINT)) / 100.0 AS total_tip_amount,
       sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_amount,
       avg(fare_amount) AS avg_fare_amount, avg(trip_distance) AS avg_trip_distance, avg(tip_amount) AS avg_tip_amount
FROM s GROUP BY 1, 2
"""

PAYMENT_SUMMARY_SQL = f"""
WITH d AS ({DAILY_PAYMENT_METRICS_SQL})
SELECT payment_type, count(*) AS days_with_data, CAST(sum(trip_count) AS BIGINT) AS total_trips,
       sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS total_revenue
FROM d GROUP BY payment_type
"""

REJECTED_TRIPS_SQL = "WITH" + _STAGED_DELIVERIES_CTE + """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' END,
      CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff' END,
      CASE WHEN NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) THEN 'not_before_dropoff' END,
      CASE WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01', false) THEN 'outside_year' END,
      CASE WHEN VendorID IS NULL THEN 'null_vendor' END,
      CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'no_passengers' END,
      CASE WHEN NOT coalesce(trip_distance > 0, false) THEN 'no_distance' END,
      CASE WHEN NOT coalesce(fare_amount >= 0, false) THEN 'negative_fare' END,
      CASE WHEN NOT coalesce(total_amount >= 0, false) THEN 'negative_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw) WHERE len(reasons) > 0
"""

STAGING_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count_if(tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01') AS rows_in_year,
       count_if(tpep_pickup_datetime IS NULL) AS null_pickups,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM staged_trips
"""

ROWS_BY_YEAR_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS year, count(*) AS row_count
FROM trip_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

BATCH_PROFILE_SQL = """
SELECT source_month, count(*) AS row_count, min(tpep_pickup_datetime) AS min_date, max(tpep_pickup_datetime) AS max_date
FROM staged_trips GROUP BY source_month ORDER BY source_month
"""

STRAY_ROWS_SQL = """
WITH f AS (
  SELECT *, make_timestamp(CAST(substring(source_file, 7, 4) AS BIGINT), CAST(substring(source_file, 12, 2) AS BIGINT), 1, 0, 0, 0) AS m0
  FROM trip_records
)
SELECT source_file, count(*) AS file_rows,
       count_if(tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH) AS in_month,
       count_if(tpep_pickup_datetime < m0) AS before_month,
       count_if(tpep_pickup_datetime >= m0 + INTERVAL 1 MONTH) AS after_month,
       count_if(tpep_pickup_datetime IS NULL) AS null_pickup
FROM f GROUP BY source_file
"""

DUPLICATE_TRIPS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS file_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows FROM d GROUP BY source_file
"""

# Resent rows in staging types (NaN as NULL, codes as bigint).
_RESENT_CTE = """
resent AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS BIGINT) AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CAST(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS BIGINT) AS RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
         CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
         CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS Airport_fee,
         source_file
  FROM resent_trip_records
)"""

# Brute-force cent-tolerance match of row a against row b.
_MATCHES = """a.tpep_pickup_datetime = b.tpep_pickup_datetime AND a.tpep_dropoff_datetime = b.tpep_dropoff_datetime
  AND a.VendorID = b.VendorID AND abs(round(a.trip_distance * 1000000) - round(b.trip_distance * 1000000)) < 10000
  AND abs(round(a.total_amount * 1000000) - round(b.total_amount * 1000000)) < 10000"""

ROWS_PRESENT_SQL = "WITH" + _RESENT_CTE + f"""
SELECT * FROM resent a WHERE EXISTS (SELECT 1 FROM staged_trips b WHERE {_MATCHES})
"""

ROWS_ABSENT_SQL = "WITH" + _RESENT_CTE + f"""
SELECT * FROM resent a WHERE NOT EXISTS (SELECT 1 FROM staged_trips b WHERE {_MATCHES})
"""

CONFORM_SCHEMA_SQL = "WITH" + _STAGED_DELIVERIES_CTE + "," + _RESENT_CTE + """
SELECT * FROM deliveries UNION ALL SELECT * FROM resent
"""

RESENT_DIFF_SQL = "WITH" + _STAGED_DELIVERIES_CTE + "," + _RESENT_CTE + f""",
first AS (SELECT * FROM deliveries WHERE source_file IN (SELECT source_file FROM resent)),
r AS (
  SELECT source_file, count(*) AS resent_rows,
         count_if(EXISTS (SELECT 1 FROM first b WHERE b.source_file = a.source_file AND {_MATCHES})) AS kept_rows
  FROM resent a GROUP BY source_file
),
f AS (
  SELECT source_file, count(*) AS first_rows,
         count_if(NOT EXISTS (SELECT 1 FROM resent b WHERE b.source_file = a.source_file AND {_MATCHES})) AS withdrawn_rows
  FROM first a GROUP BY source_file
)
SELECT r.source_file, r.resent_rows, coalesce(f.first_rows, 0) AS first_rows, r.kept_rows,
       r.resent_rows - r.kept_rows AS new_rows, coalesce(f.withdrawn_rows, 0) AS withdrawn_rows
FROM r LEFT JOIN f USING (source_file)
"""

BATCH_COUNTS_MATCH_SQL = """
WITH i AS (SELECT source_file, count(*) AS incoming_rows FROM trip_records GROUP BY 1),
     s AS (SELECT source_filename AS source_file, count(*) AS staged_rows FROM staged_trips GROUP BY 1)
SELECT i.source_file, i.incoming_rows, coalesce(s.staged_rows, 0) AS staged_rows,
       i.incoming_rows = coalesce(s.staged_rows, 0) AS loaded
FROM i LEFT JOIN s USING (source_file)
"""

BATCH_LOADED_SQL = f"""
WITH e AS (
  SELECT source_file, min(tpep_pickup_datetime) AS lo, max(tpep_pickup_datetime) AS hi FROM trip_records GROUP BY 1
),
ends AS (
  SELECT t.source_file, t.tpep_pickup_datetime = e.lo AS is_lo, t.tpep_pickup_datetime = e.hi AS is_hi,
         EXISTS (SELECT 1 FROM staged_trips b WHERE {_MATCHES.replace('a.', 't.')}) AS hit
  FROM trip_records t JOIN e ON t.source_file = e.source_file
  WHERE t.tpep_pickup_datetime = e.lo OR t.tpep_pickup_datetime = e.hi
)
SELECT f.source_file, coalesce(bool_or(is_lo AND hit) AND bool_or(is_hi AND hit), false) AS loaded
FROM (SELECT DISTINCT source_file FROM trip_records) f LEFT JOIN ends USING (source_file)
GROUP BY f.source_file
"""

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM staged_trips"
IS_EMPTY_SQL = "SELECT count(*) = 0 AS is_empty FROM staged_trips"
TIME_BOUNDS_SQL = "SELECT min(tpep_pickup_datetime) AS min_value, max(tpep_pickup_datetime) AS max_value FROM staged_trips"

LAYER_ROW_COUNTS_SQL = f"""
WITH g AS ({GOLD_SUMMARY_SQL}), s AS ({SILVER_TRIPS_SQL}), r AS ({REJECTED_TRIPS_SQL})
SELECT (SELECT count(*) FROM trip_records) AS staging_rows,
       (SELECT count(*) FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
          AND tpep_pickup_datetime < TIMESTAMP '2025-01-01') AS raw_rows,
       (SELECT count(*) FROM s) AS silver_rows, (SELECT count(*) FROM r) AS rejected_rows, (SELECT count(*) FROM g) AS gold_rows
"""

# Month number of an exact English month name, else NULL.
_MONTH_NO = (
    "nullif(list_position(['January','February','March','April','May','June','July','August','September',"
    "'October','November','December'], month_loaded), 0)"
)


def _last_month_sql(alias: str, status_filter: str) -> str:
    return f"""
WITH c AS (SELECT run_timestamp, CAST({_MONTH_NO} AS BIGINT) AS m FROM run_ledger
           WHERE pipeline_name = 'incremental' AND month_loaded <> 'full year' {status_filter}),
     t AS (SELECT m FROM c ORDER BY run_timestamp DESC, m DESC NULLS LAST LIMIT 1)
SELECT (SELECT m FROM t) AS {alias}
"""


LAST_ATTEMPTED_MONTH_SQL = _last_month_sql("last_attempted_month", "")
LAST_SUCCESSFUL_MONTH_SQL = _last_month_sql("last_successful_month", "AND status = 'SUCCESS'")
LAST_COMPLETED_MONTH_SQL = _last_month_sql("last_completed_month", "AND status IN ('SUCCESS', 'SKIPPED')")

NEXT_MONTH_SQL = f"""
WITH l AS ({LAST_COMPLETED_MONTH_SQL})
SELECT CAST(CASE WHEN last_completed_month IS NULL THEN 1 WHEN last_completed_month >= 12 THEN NULL
            ELSE last_completed_month + 1 END AS BIGINT) AS next_month FROM l
"""

YEAR_COMPLETE_SQL = """
SELECT (count_if(month_loaded = 'full year' AND status = 'SUCCESS') > 0
        OR count(DISTINCT CASE WHEN pipeline_name = 'incremental' AND status = 'SUCCESS'
                               AND month_loaded <> 'full year' THEN month_loaded END) = 12) AS year_complete
FROM run_ledger
"""

LOADED_MONTHS_SQL = f"""
SELECT DISTINCT CAST({_MONTH_NO} AS BIGINT) AS month FROM run_ledger
WHERE status = 'SUCCESS' AND month_loaded <> 'full year' AND {_MONTH_NO} IS NOT NULL ORDER BY 1
"""

# Latest run per pipeline; ties on the time go to the largest remaining fields.
LATEST_RUN_PER_JOB_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_timestamp DESC, date_range DESC NULLS LAST,
         month_loaded DESC NULLS LAST, status DESC NULLS LAST, rows_loaded DESC NULLS LAST, runtime DESC NULLS LAST,
         error_message DESC NULLS LAST) AS rn
  FROM run_ledger) WHERE rn = 1
"""

LAST_SUCCESSFUL_RUN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY run_timestamp DESC, date_range DESC NULLS LAST,
         month_loaded DESC NULLS LAST, status DESC NULLS LAST, rows_loaded DESC NULLS LAST, runtime DESC NULLS LAST,
         error_message DESC NULLS LAST) AS rn
  FROM run_ledger WHERE pipeline_name = 'incremental' AND status = 'SUCCESS') WHERE rn = 1
"""

BOOTSTRAP_TABLES_SQL = """
SELECT 'ledger' AS table_name, count(*) AS row_count FROM run_ledger
UNION ALL SELECT 'staging', count(*) FROM staged_trips
UNION ALL SELECT 'raw', count(*) FROM staged_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

REFRESH_RAW_SQL = """
SELECT count(*) AS raw_rows FROM staged_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

RELOAD_YEAR_SQL = REFRESH_RAW_SQL.replace("raw_rows", "rows_inserted")

WRITE_PARTITIONED_SQL = "SELECT * FROM staged_trips"

ZONE_DAILY_REVENUE_SQL = _SILVER_CTE + f"""
SELECT trip_date, PULocationID AS location_id, count(*) AS trips, sum(fare_c) / 100.0 AS total_fare,
       sum(tip_c) / 100.0 AS total_tips, sum(total_c) / 100.0 AS total_revenue,
       {_r2('sum(total_c)', '100 * count(*)')} AS avg_revenue_per_trip
FROM cents GROUP BY trip_date, PULocationID
"""

SILVER_MONTH_SLICE_SQL = SILVER_TRIPS_SQL + " WHERE pickup_month = 1"

# Per month, its first load (a successful run of the month or of the full
# year); a gap is a month first loaded after some later month, or never.
LEDGER_GAPS_SQL = f"""
WITH months AS (SELECT CAST(range AS BIGINT) AS month FROM range(1, 13)),
loads AS (
  SELECT CAST({_MONTH_NO} AS BIGINT) AS month, run_timestamp FROM run_ledger
  WHERE status = 'SUCCESS' AND month_loaded <> 'full year' AND {_MONTH_NO} IS NOT NULL
  UNION ALL
  SELECT months.month, run_timestamp FROM run_ledger, months WHERE status = 'SUCCESS' AND month_loaded = 'full year'
),
firsts AS (
  SELECT months.month, min(loads.run_timestamp) AS loaded_at
  FROM months LEFT JOIN loads ON loads.month = months.month GROUP BY months.month
),
gaps AS (
  SELECT f.month, f.loaded_at, (SELECT min(l.loaded_at) FROM firsts l WHERE l.month > f.month) AS opened FROM firsts f
)
SELECT month, monthname(make_date(2024, CAST(month AS INTEGER), 1)) AS month_name, opened AS gap_opened_at,
       loaded_at AS gap_closed_at
FROM gaps WHERE opened IS NOT NULL AND (loaded_at IS NULL OR opened < loaded_at)
"""

# The silver column steps over every raw row of 2024.
_RAW_2024 = "WITH" + _STAGED_DELIVERIES_CTE + "\n"
_MINUTES = "date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)"

RENAME_TIMES_SQL = _RAW_2024 + """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID
FROM raw
"""

TRIP_DURATION_SQL = _RAW_2024 + f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {_MINUTES} AS trip_duration_minutes FROM raw"

CLAMP_PASSENGERS_SQL = _RAW_2024 + """
SELECT passenger_count AS delivered_passenger_count,
       CAST(CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 1 WHEN passenger_count > 6 THEN 6
            ELSE passenger_count END AS BIGINT) AS passenger_count
FROM raw
"""

FLOOR_DISTANCE_SQL = _RAW_2024 + """
SELECT trip_distance AS delivered_trip_distance, CASE WHEN trip_distance > 0 THEN trip_distance ELSE 0.0 END AS trip_distance
FROM raw
"""

DEFAULT_CODES_SQL = _RAW_2024 + """
SELECT RatecodeID AS delivered_RatecodeID, coalesce(RatecodeID, 1) AS RatecodeID,
       payment_type AS delivered_payment_type, coalesce(payment_type, 1) AS payment_type
FROM raw
"""

NORMALIZE_FLAG_SQL = _RAW_2024 + """
SELECT store_and_fwd_flag AS delivered_store_and_fwd_flag, upper(coalesce(store_and_fwd_flag, 'N')) AS store_and_fwd_flag
FROM raw
"""

FLOOR_AMOUNTS_SQL = _RAW_2024 + "SELECT " + ", ".join(
    f"{c} AS delivered_{c}, CASE WHEN {c} < 0 THEN 0.0 ELSE coalesce({c}, 0.0) END AS {c}" for c in MONEY_COLUMNS
) + " FROM raw"

CALENDAR_FEATURES_SQL = _RAW_2024 + """
SELECT tpep_pickup_datetime AS pickup_datetime, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, CAST(day(tpep_pickup_datetime) AS BIGINT) AS pickup_day,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS pickup_dayofweek, dayname(tpep_pickup_datetime) AS pickup_day_name
FROM raw
"""

TRIP_SPEED_SQL = _RAW_2024 + f"""
SELECT trip_distance, {_MINUTES} AS trip_duration_minutes,
       CASE WHEN trip_distance > 0 AND {_MINUTES} > 0 THEN trip_distance / {_MINUTES} * 60.0 ELSE 0.0 END AS avg_speed_mph
FROM raw
"""

# Labels of each staged source month; months outside 1 to 12 keep a 31-day range.
PERIOD_LABELS_SQL = """
SELECT source_month,
       CASE WHEN source_month IS NULL THEN 'full year'
            WHEN source_month BETWEEN 1 AND 12 THEN monthname(make_date(2024, CAST(source_month AS INTEGER), 1))
            ELSE 'Month-' || CAST(source_month AS VARCHAR) END AS month_loaded,
       CASE WHEN source_month IS NULL THEN '2024-01-01 - 2024-12-31'
            ELSE '2024-' || lpad(CAST(source_month AS VARCHAR), 2, '0') || '-01 to 2024-' || lpad(CAST(source_month AS VARCHAR), 2, '0')
                 || '-' || CAST(CASE WHEN source_month BETWEEN 1 AND 12
                                     THEN day(last_day(make_date(2024, CAST(source_month AS INTEGER), 1))) ELSE 31 END AS VARCHAR)
       END AS date_range
FROM (SELECT DISTINCT source_month FROM staged_trips)
"""

SILVER_ORDERED_SQL = SILVER_TRIPS_SQL + " ORDER BY pickup_datetime"
GOLD_ORDERED_SQL = GOLD_SUMMARY_SQL + " ORDER BY aggregation_type, reference_date, dimension_value"

# Raw, silver and gold rebuilt from staging rather than from the deliveries.
_STAGED_RAW_CTE = "\nraw AS (" + RAW_YEAR_SQL + ")"
_SILVER_FROM_STAGING = _SILVER_CTE.replace(_STAGED_DELIVERIES_CTE, _STAGED_RAW_CTE)
_GOLD_FROM_STAGING = GOLD_SUMMARY_SQL.replace(_STAGED_DELIVERIES_CTE, _STAGED_RAW_CTE)

REPLACE_TABLE_SQL = f"""
WITH counts AS (
  SELECT 1 AS ord, 'raw' AS table_name, (SELECT count(*) FROM ({RAW_YEAR_SQL})) AS n
  UNION ALL SELECT 2, 'silver', (SELECT count(*) FROM ({_SILVER_FROM_STAGING} SELECT * FROM silver))
  UNION ALL SELECT 3, 'gold', (SELECT count(*) FROM ({_GOLD_FROM_STAGING}))
)
SELECT CAST(p.pass AS BIGINT) AS pass, table_name, CAST(n AS BIGINT) AS rows_written, CAST(n AS BIGINT) AS table_rows
FROM counts CROSS JOIN (VALUES (1), (2)) AS p(pass)
"""

# The step log of creating, filling, rebuilding, emptying and dropping tables.
LAYER_TABLES_SQL = f"""
WITH s AS (SELECT count(*) AS n FROM staged_trips), r AS (SELECT count(*) AS n FROM ({RAW_YEAR_SQL}))
SELECT CAST(step AS BIGINT) AS step, action, table_name, changed, table_exists, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 1 AS step, 'create' AS action, 'ledger' AS table_name, true AS changed, true AS table_exists, 0 AS row_count
  UNION ALL SELECT 2, 'create', 'staging', true, true, 0
  UNION ALL SELECT 3, 'create', 'staging', false, true, 0
  UNION ALL SELECT 4, 'append', 'staging', s.n > 0, true, s.n FROM s
  UNION ALL SELECT 5, 'replace', 'raw', r.n > 0, true, r.n FROM r
  UNION ALL SELECT 6, 'truncate', 'raw', true, true, 0
  UNION ALL SELECT 7, 'drop', 'raw', true, false, 0
  UNION ALL SELECT 8, 'drop', 'raw', false, false, 0
)
"""
