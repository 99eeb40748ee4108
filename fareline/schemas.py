"""Fixed table schemas, in column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Money columns of a trip, in staging order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# Code columns stored as bigint in staging.
CODE_COLUMNS = [
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
]

TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
    ]
    + [StructField(c, DoubleType()) for c in MONEY_COLUMNS]
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()

PROVENANCE_SCHEMA = StructType(
    [
        StructField("source_month", LongType()),
        StructField("source_filename", StringType()),
        StructField("upload_timestamp", TimestampType()),
    ]
)
STAGING_SCHEMA = StructType(TRIP_SCHEMA.fields + PROVENANCE_SCHEMA.fields)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

# The five columns that identify a trip when comparing deliveries with staging.
MATCH_COLUMNS = [PICKUP, DROPOFF, "VendorID", "trip_distance", "total_amount"]

SILVER_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("trip_duration_minutes", LongType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
    ]
    + [StructField(c, DoubleType()) for c in MONEY_COLUMNS]
    + [
        StructField("pickup_year", LongType()),
        StructField("pickup_month", LongType()),
        StructField("pickup_day", LongType()),
        StructField("pickup_hour", LongType()),
        StructField("pickup_dayofweek", LongType()),
        StructField("pickup_day_name", StringType()),
        StructField("avg_speed_mph", DoubleType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

GOLD_SCHEMA = StructType(
    [
        StructField("aggregation_type", StringType()),
        StructField("dimension_value", StringType()),
        StructField("dimension_label", StringType()),
        StructField("reference_date", DateType()),
        StructField("total_trips", LongType()),
        StructField("total_distance", DoubleType()),
        StructField("avg_distance", DoubleType()),
        StructField("avg_duration_minutes", DoubleType()),
        StructField("avg_speed_mph", DoubleType()),
        StructField("total_revenue", DoubleType()),
        StructField("avg_revenue_per_trip", DoubleType()),
        StructField("total_passengers", LongType()),
        StructField("avg_passengers_per_trip", DoubleType()),
        StructField("credit_card_trips", LongType()),
        StructField("cash_trips", LongType()),
        StructField("credit_card_pct", DoubleType()),
        StructField("morning_rush_trips", LongType()),
        StructField("evening_rush_trips", LongType()),
        StructField("weekend_trips", LongType()),
        StructField("weekday_trips", LongType()),
        StructField("pickup_count", LongType()),
        StructField("hour_label", StringType()),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

LEDGER_SCHEMA = StructType(
    [
        StructField("pipeline_name", StringType(), False),
        StructField("date_range", StringType(), False),
        StructField("month_loaded", StringType(), False),
        StructField("status", StringType(), False),
        StructField("rows_loaded", LongType()),
        StructField("run_timestamp", TimestampType(), False),
        StructField("runtime", DoubleType()),
        StructField("error_message", StringType()),
    ]
)
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()
