"""Small hand-built trip and ledger rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fareline.schemas import LEDGER_SCHEMA, STAGING_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 3, 4, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 3, 4, 8, 15, 0),
    "passenger_count": 2,
    "trip_distance": 3.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 161,
    "DOLocationID": 234,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
}

DELIVERY_SCHEMA = StructType(TRIP_SCHEMA.fields + [StructField("source_file", StringType())])


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def trips(spark: SparkSession, rows: list[dict], source_file: str | None = None) -> DataFrame:
    """Rows in staging trip types; with ``source_file`` they form a delivery."""
    if source_file is None and not any("source_file" in r for r in rows):
        return spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) for r in rows], TRIP_SCHEMA)
    data = [tuple(r[c] for c in TRIP_COLUMNS) + (r.get("source_file", source_file),) for r in rows]
    return spark.createDataFrame(data, DELIVERY_SCHEMA)


def staged(spark: SparkSession, rows: list[dict], month: int, name: str, when: dt.datetime) -> DataFrame:
    data = [tuple(r[c] for c in TRIP_COLUMNS) + (month, name, when.replace(tzinfo=dt.timezone.utc)) for r in rows]
    return spark.createDataFrame(data, STAGING_SCHEMA)


def ledger(spark: SparkSession, runs: list[tuple]) -> DataFrame:
    """Runs as (pipeline, month_loaded, status, minutes after a fixed start)."""
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (p, "r", m, s, 0, start + dt.timedelta(minutes=t), 1.0, "")
        for p, m, s, t in runs
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
