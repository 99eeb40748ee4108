"""Ready-made jobs that explain, forecast or summarise the trips beyond the gold
layer. Like those of ``fareline.jobs`` they take ``(spark, folder)``; each has a
DuckDB statement of its result where SQL can state it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs import _SILVER_CTE, GOLD_SUMMARY_SQL, REJECTED_TRIPS_SQL, YEAR, delivered, resent, run_ledger, silver_from_deliveries, staged, store_for, table
from fareline.operators import audit, demand, fares, ledger, reconcile, release, traffic
from fareline.plans import refresh
from fareline.sources.deliveries import tag_provenance


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles carrying passengers at each day's busiest moment, and hours driven."""
    return traffic.trips_in_progress(silver_from_deliveries(spark, tables_dir))


TRIPS_IN_PROGRESS_SQL = _SILVER_CTE + """, days AS (
  SELECT CAST(unnest(generate_series(CAST(min(pickup_datetime) AS DATE), CAST(max(dropoff_datetime) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM silver
), within AS (
  SELECT day, greatest(pickup_datetime, CAST(day AS TIMESTAMP)) AS begins, least(dropoff_datetime, CAST(day + 1 AS TIMESTAMP)) AS ends
  FROM days JOIN silver ON pickup_datetime < CAST(day + 1 AS TIMESTAMP) AND dropoff_datetime > CAST(day AS TIMESTAMP)
), changes AS (
  SELECT day, moment, sum(change) AS change
  FROM (SELECT day, begins AS moment, 1 AS change FROM within UNION ALL SELECT day, ends, -1 FROM within) GROUP BY day, moment
), running AS (
  SELECT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS trips FROM changes
), hours AS (
  SELECT day, sum(date_diff('second', begins, ends)) / 3600.0 AS occupied_hours FROM within GROUP BY day
), peaks AS (
  SELECT day, moment, trips, row_number() OVER (PARTITION BY day ORDER BY trips DESC, moment) AS place FROM running
)
SELECT day AS trip_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at, occupied_hours
FROM peaks JOIN hours USING (day) WHERE place = 1
"""


def travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual and the slow trip between every pair of zones."""
    return traffic.travel_times(silver_from_deliveries(spark, tables_dir))


def _least_of_sorted(measure: str, share: tuple[int, int]) -> str:
    """The value at the first place of a sorted list that covers a share of it."""
    return f"list_sort(list({measure}))[(count(*) * {share[0]} + {share[1] - 1}) // {share[1]}]"


TRAVEL_TIMES_SQL = _SILVER_CTE + f"""
SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, count(*) AS trips,
       {_least_of_sorted('trip_duration_minutes', (1, 2))} AS median_minutes,
       {_least_of_sorted('trip_duration_minutes', (9, 10))} AS p90_minutes,
       {_least_of_sorted('trip_distance', (1, 2))} AS median_distance,
       {_least_of_sorted('total_amount', (1, 2))} AS median_total
FROM silver GROUP BY PULocationID, DOLocationID
"""


def fare_model(spark: SparkSession, tables_dir: str, month: int = 12) -> DataFrame:
    """The metered fare of every trip of a month beside the one that the year's
    earlier trips lead to expect."""
    columns = ["VendorID", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes", "passenger_count"]
    columns += ["trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "fare_amount"]
    silver = silver_from_deliveries(spark, tables_dir)
    return fares.expected_fares(silver.where(F.col("pickup_month") < month), silver.where(F.col("pickup_month") == month).select(*columns))


def published_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly figures as they stood after each past load."""
    return audit.published_history(staged(spark, tables_dir), YEAR)


PUBLISHED_HISTORY_SQL = """
WITH valid AS (
  SELECT upload_timestamp, CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, CAST(round(total_amount * 100) AS BIGINT) AS total_c
  FROM staged_trips
  WHERE tpep_pickup_datetime < tpep_dropoff_datetime AND year(tpep_pickup_datetime) = 2024
    AND VendorID IS NOT NULL AND passenger_count > 0 AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
)
SELECT l.upload_timestamp, pickup_month, count(*) AS total_trips, sum(total_c) / 100.0 AS total_revenue
FROM (SELECT DISTINCT upload_timestamp FROM staged_trips) l JOIN valid v ON v.upload_timestamp <= l.upload_timestamp
GROUP BY l.upload_timestamp, pickup_month
"""


def failure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of each pipeline, when it ended and the errors seen."""
    return ledger.failure_incidents(run_ledger(spark, tables_dir))


FAILURE_INCIDENTS_SQL = r"""
WITH runs AS (SELECT DISTINCT * FROM run_ledger),
moments AS (
  SELECT pipeline_name, run_timestamp, bool_and(status = 'FAILED') AS failed, count(*) AS n FROM runs GROUP BY 1, 2
), incidents AS (
  SELECT m.pipeline_name, m.run_timestamp, m.n,
         (SELECT min(s.run_timestamp) FROM moments s
          WHERE s.pipeline_name = m.pipeline_name AND NOT s.failed AND s.run_timestamp > m.run_timestamp) AS resolved_at
  FROM moments m WHERE failed
), found AS (
  SELECT pipeline_name, resolved_at, min(run_timestamp) AS started_at, max(run_timestamp) AS last_failure_at, CAST(sum(n) AS BIGINT) AS failed_runs
  FROM incidents GROUP BY 1, 2
)
SELECT f.pipeline_name, f.started_at, f.last_failure_at, f.failed_runs, f.resolved_at,
       coalesce((SELECT list_sort(list(DISTINCT split_part(r.error_message, chr(10), 1))) FROM runs r
                 WHERE r.pipeline_name = f.pipeline_name AND r.run_timestamp BETWEEN f.started_at AND f.last_failure_at AND r.error_message != ''), []) AS errors
FROM found f
"""


def resend_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold figures that re-sent files change."""
    return audit.resend_impact(delivered(spark, tables_dir), resent(spark, tables_dir), YEAR)


_RESENT_ROWS = """(
  SELECT * FROM main.trip_records WHERE source_file NOT IN (SELECT source_file FROM resent_trip_records)
  UNION ALL BY NAME
  SELECT * REPLACE (CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
                    CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
                    CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END AS RatecodeID) FROM resent_trip_records)"""


def _long_gold(gold: str) -> str:
    figures = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in audit.COMPARED_FIGURES)
    return f"""(SELECT * FROM (SELECT aggregation_type, dimension_value, {figures} FROM ({gold}))
  UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(audit.COMPARED_FIGURES)})))"""


RESEND_IMPACT_SQL = f"""
SELECT coalesce(b.aggregation_type, a.aggregation_type) AS aggregation_type, coalesce(b.dimension_value, a.dimension_value) AS dimension_value,
       coalesce(b.measure, a.measure) AS measure, b.value AS before, a.value AS after
FROM {_long_gold(GOLD_SUMMARY_SQL)} b
FULL JOIN {_long_gold(GOLD_SUMMARY_SQL.replace("FROM trip_records", f"FROM {_RESENT_ROWS}"))} a
  ON b.aggregation_type = a.aggregation_type AND b.dimension_value IS NOT DISTINCT FROM a.dimension_value AND b.measure = a.measure
WHERE round(b.value * 100) IS DISTINCT FROM round(a.value * 100)
"""


#: Raw's revenue, what each first reason for rejection takes away, and gold's.
REVENUE_BRIDGE = """
WITH lines AS (
  SELECT tpep_pickup_datetime, total_amount, 'raw' AS line FROM raw
  UNION ALL SELECT tpep_pickup_datetime, total_amount, reasons[0] FROM rejected
)
SELECT CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, line, count(*) AS trips,
       sum(CAST(round(coalesce(total_amount, 0D) * 100) AS BIGINT)) / 100D AS revenue
FROM lines GROUP BY ALL
UNION ALL
SELECT CAST(dimension_value AS BIGINT), 'published', total_trips, total_revenue FROM gold WHERE aggregation_type = 'monthly'
"""


def revenue_bridge(spark: SparkSession, tables_dir: str, year: int = YEAR, store_root: str | None = None) -> DataFrame:
    """How each month's delivered revenue becomes the published one, read from the
    stored layers."""
    store = store_for(spark, store_root)
    refresh.build_layers(store, tag_provenance(table(spark, tables_dir, "trip_records")), year)
    return store.sql(REVENUE_BRIDGE)


REVENUE_BRIDGE_SQL = _SILVER_CTE + f""", lines AS (
  SELECT tpep_pickup_datetime AS moment, total_amount, 'raw' AS line FROM raw
  UNION ALL SELECT tpep_pickup_datetime, total_amount, reasons[1] FROM ({REJECTED_TRIPS_SQL})
  UNION ALL SELECT pickup_datetime, total_amount, 'published' FROM silver
)
SELECT CAST(month(moment) AS BIGINT) AS pickup_month, line, count(*) AS trips, sum(CAST(round(coalesce(total_amount, 0) * 100) AS BIGINT)) / 100.0 AS revenue
FROM lines GROUP BY 1, 2
"""


def range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and out-of-range values of every delivered column, file by file."""
    deliveries = {"first": "trip_records", "resent": "resent_trip_records"}
    first, again = (audit.range_report(table(spark, tables_dir, name)).select(F.lit(delivery).alias("delivery"), "*") for delivery, name in deliveries.items())
    return first.unionByName(again)


def _range_sql(delivery: str, name: str) -> str:
    checks = {
        "VendorID": "VendorID IN (1, 2)", "tpep_pickup_datetime": "true",
        "tpep_dropoff_datetime": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime >= tpep_pickup_datetime",
        "passenger_count": "passenger_count BETWEEN 0 AND 9", "trip_distance": "trip_distance >= 0", "RatecodeID": "RatecodeID BETWEEN 1 AND 6",
        "store_and_fwd_flag": "store_and_fwd_flag IN ('Y', 'N')", "PULocationID": "PULocationID BETWEEN 1 AND 263",
        "DOLocationID": "DOLocationID BETWEEN 1 AND 263", "payment_type": "payment_type BETWEEN 1 AND 6", "fare_amount": "fare_amount >= -200",
        "extra": "extra >= -10", "mta_tax": "mta_tax >= -1", "tip_amount": "tip_amount >= 0", "tolls_amount": "tolls_amount >= 0",
        "improvement_surcharge": "improvement_surcharge >= -1", "total_amount": "total_amount >= -200",
        "congestion_surcharge": "congestion_surcharge >= -1", "Airport_fee": "Airport_fee IN (0, 1.25)",
    }
    return " UNION ALL ".join(
        f"""SELECT '{delivery}' AS delivery, source_file, '{c}' AS column_name, count(*) AS row_count,
        count_if({c} IS NULL OR CAST({c} AS VARCHAR) = 'nan') AS missing,
        count_if({c} IS NOT NULL AND CAST({c} AS VARCHAR) != 'nan' AND NOT ({check})) AS out_of_range FROM {name} GROUP BY source_file"""
        for c, check in checks.items()
    )


RANGE_REPORT_SQL = _range_sql("first", "trip_records") + " UNION ALL " + _range_sql("resent", "resent_trip_records")


def vehicles_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free vehicles that each zone needs at the start of each day."""
    return traffic.vehicles_needed(silver_from_deliveries(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How differently each file's values are spread from those of the file before."""
    return audit.delivery_drift(table(spark, tables_dir, "trip_records"))


def fare_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose charged total a re-sent file corrected."""
    return reconcile.fare_corrections(delivered(spark, tables_dir), resent(spark, tables_dir))


def public_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's trips in groups of ten or more, as detailed as that allows."""
    return release.public_release(silver_from_deliveries(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, month: int = 12) -> DataFrame:
    """Expected pickups of every zone in every hour of a month."""
    return demand.demand_forecast(silver_from_deliveries(spark, tables_dir), YEAR, month)


def shift_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a shift of ten trips brings in by the zone it starts in."""
    return demand.shift_takings(silver_from_deliveries(spark, tables_dir))
