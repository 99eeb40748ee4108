"""Staging loads: which delivered months to append, and appending them.

Deciding whether a month is already staged follows the two-ends rule: a
file counts as staged when its earliest- and latest-pickup rows are both
present in staging (``batch_loaded``). Months are decided in calendar order,
each against staging as the earlier months of the same load leave it.

That order does not need twelve passes over staging. One pass finds, for
every end row of every month's file, where a matching row lives: already in
staging, or in one of the other delivered files of the load. Those few
facts (at most two end rows per file) come back to the driver, which walks
the months in order; the months to append are then written in one job, so
an interrupted load leaves either all of them or none and a rerun resumes.

``ingest_month_by_count`` is the documented alternative: compare row counts
per source month and replace that month's staging partition when they differ,
which also repairs partial and doubled loads.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fareline.operators.profiling import boundary_rows
from fareline.operators.reconcile import TOLERANCE, end_row_matches
from fareline.schemas import MATCH_COLUMNS, PICKUP
from fareline.sources.deliveries import MissingMonthError, file_name, tag_provenance
from fareline.tables.store import TripStore

RESULT_SCHEMA = StructType([StructField("source_month", LongType()), StructField("rows_written", LongType())])


@dataclass
class MonthPlan:
    month: int
    file: str
    file_rows: int
    staged: bool = False


def plan_loads(
    deliveries: DataFrame,
    staging: DataFrame,
    year: int,
    months: list[int],
    tolerance: float = TOLERANCE,
) -> list[MonthPlan]:
    """Decide, month by month in order, which files are already staged.

    One aggregate over the month files gives each file's row count and its first
    and last pickup, a filter on these its two end rows (at most two rows per month
    reach the driver), and one matching pass over staging and the month files finds
    where each end row is present."""
    names = {file_name(year, m): m for m in months}
    files = deliveries.where(F.col("source_file").isin(list(names)))
    spark = deliveries.sparkSession
    sums = files.groupBy("source_file").agg(F.min(PICKUP).alias("_first"), F.max(PICKUP).alias("_last"), F.count(F.lit(1)).alias("rows"))
    found_files = sums.collect()
    sizes = {r["source_file"]: int(r["rows"]) for r in found_files}
    missing = [n for n in names if n not in sizes]
    if missing:
        raise MissingMonthError(f"no delivered file {', '.join(sorted(missing))}")

    pickups = spark.createDataFrame(found_files, sums.schema).drop("rows")
    end_rows = [tuple(r) for r in boundary_rows(files, MATCH_COLUMNS, pickups).collect()]
    found: dict[tuple[str, str], set] = {}
    if end_rows:
        schema = StructType(
            [StructField("source_file", StringType()), StructField("boundary", StringType())]
            + [files.schema[c] for c in MATCH_COLUMNS]
        )
        candidates = staging.select(*MATCH_COLUMNS, F.lit(None).cast("string").alias("origin")).unionByName(
            files.select(*MATCH_COLUMNS, F.col("source_file").alias("origin"))
        )
        hits = end_row_matches(spark.createDataFrame(end_rows, schema), candidates, tolerance).distinct().collect()
        for r in hits:
            found.setdefault((r["source_file"], r["boundary"]), set()).add(r["origin"])
    has_ends = {f for f, _, *rest in end_rows}

    plans = [MonthPlan(m, n, sizes[n]) for n, m in sorted(names.items(), key=lambda kv: kv[1])]
    appended: set[str] = set()
    for p in plans:
        def present(boundary: str) -> bool:
            origins = found.get((p.file, boundary), set())
            return None in origins or bool(origins & appended)

        p.staged = p.file in has_ends and present("earliest") and present("latest")
        if not p.staged:
            appended.add(p.file)
    return plans


def _result(spark: SparkSession, rows: list[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def ingest_months(
    store: TripStore,
    deliveries: DataFrame,
    year: int,
    months: list[int],
    load_time: _dt.datetime | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Append every listed month whose file is not yet staged; rows written per month."""
    plans = plan_loads(deliveries, store.read("staging"), year, months, tolerance)
    todo = [p.file for p in plans if not p.staged]
    if todo:
        batch = deliveries.where(F.col("source_file").isin(todo))
        store.write("staging", tag_provenance(batch, load_time), "append")
    return _result(store.spark, [(p.month, 0 if p.staged else p.file_rows) for p in plans])


def ingest_month(store: TripStore, deliveries: DataFrame, year: int, month: int, load_time=None) -> DataFrame:
    """Stage one month's file unless both its end rows are already staged.

    Otherwise the whole file is appended, even if part of it is staged. A
    missing file raises ``MissingMonthError`` and writes nothing."""
    return ingest_months(store, deliveries, year, [month], load_time)


def ingest_year(store: TripStore, deliveries: DataFrame, year: int, load_time=None) -> DataFrame:
    """Stage every month of ``year`` not yet staged; files of other years are not read."""
    return ingest_months(store, deliveries, year, list(range(1, 13)), load_time)


BY_COUNT_SCHEMA = StructType(
    [
        StructField("source_month", LongType()),
        StructField("staged_before", LongType()),
        StructField("file_rows", LongType()),
        StructField("rows_written", LongType()),
    ]
)


def ingest_month_by_count(store: TripStore, deliveries: DataFrame, year: int, month: int, load_time=None) -> DataFrame:
    """Replace staging partition ``month`` with the file whenever their row counts differ.

    A doubled, partial or gapped month ends with exactly the file's rows;
    equal counts write nothing. Other partitions are never touched."""
    name = file_name(year, month)
    file = deliveries.where(F.col("source_file") == name)
    staged = store.read("staging").where(F.col("source_month") == month)
    # Both counts in one pass over the union (the month's partition is pruned).
    counts = (
        file.select(F.lit(1).alias("f"), F.lit(0).alias("s"))
        .unionByName(staged.select(F.lit(0).alias("f"), F.lit(1).alias("s")))
        .agg(F.coalesce(F.sum("f"), F.lit(0)).alias("f"), F.coalesce(F.sum("s"), F.lit(0)).alias("s"))
        .first()
    )
    file_rows, before = int(counts["f"]), int(counts["s"])
    if file_rows == 0:
        raise MissingMonthError(f"no delivered file {name}")
    written = 0
    if file_rows != before:
        written = store.replace_partitions("staging", tag_provenance(file, load_time))
    return store.spark.createDataFrame([(month, before, file_rows, written)], BY_COUNT_SCHEMA)


def restage_months(store: TripStore, resent: DataFrame, load_time=None) -> DataFrame:
    """Replace the staging partition of each re-sent file's month with its new rows.

    Old rows of those months go whether they were staged once, twice or not
    at all; every other partition stays untouched. Returns staging afterwards."""
    store.replace_partitions("staging", tag_provenance(resent, load_time))
    return store.read("staging")


