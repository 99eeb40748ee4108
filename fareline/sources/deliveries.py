"""Delivered monthly trip files.

A delivery is one Parquet file per month, named ``trips_YYYY-MM.parquet``.
Deliveries reach us in one of two shapes:

* a landing table: every delivered row with a ``source_file`` column naming
  the file it came in (``read_landing_table``), or
* a folder of the files themselves (``read_monthly_files``), where the name
  is taken from each row's file path.

Both give a DataFrame with the trip columns and ``source_file``; the rest of
the library works on that DataFrame and never on files one by one.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType

from fareline.functions.columns import FILE_NAME_PATTERN, file_month
from fareline.schemas import PROVENANCE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA


class MissingMonthError(LookupError):
    """The delivery for a requested month does not exist."""


def file_name(year: int, month: int) -> str:
    """Name of the delivered file for a month, e.g. ``trips_2024-03.parquet``."""
    return f"trips_{year:04d}-{month:02d}.parquet"


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing table of delivered rows, each tagged with its ``source_file``."""
    return spark.read.parquet(path)


def monthly_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of every monthly file under ``folder``, by file name.

    Files lie in the folder itself or in subfolders, one for each delivery. A file
    may be a folder of part files, also one that Spark named by partition. Where
    deliveries have a file of the same name, the one whose subfolder comes last
    counts, so subfolders named by date let a re-sent file replace the first."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    deliveries = []
    for status in fs.listStatus(jvm_path(folder)):
        path = status.getPath()
        if name := re.search(FILE_NAME_PATTERN, path.getName()):
            found[name[0]] = path.toString()
        elif status.isDirectory() and not path.getName().startswith(("_", ".")):
            deliveries.append(path.toString())
    for delivery in sorted(deliveries):
        found |= monthly_files(spark, delivery)
    return found


def read_monthly_files(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The rows of every monthly file under ``folder`` (of ``year`` alone where it
    is given), conformed and tagged with the file's name.

    Files from different exporters may disagree on physical types, which a
    single Parquet read cannot reconcile, so each file is read and fitted on
    its own and the results are stacked; the listing is only file names."""
    paths = monthly_files(spark, folder)
    out = spark.createDataFrame([], StructType(TRIP_SCHEMA.fields + [StructField("source_file", StringType())]))
    for name in sorted(paths):
        if year is None or int(re.search(FILE_NAME_PATTERN, name)[1]) == year:
            out = out.unionByName(conform_schema(spark.read.parquet(paths[name])).withColumn("source_file", F.lit(name)))
    return out


def scan_month(deliveries: DataFrame, year: int, month: int, check: bool = True) -> DataFrame:
    """The delivered rows of one month's file, with the file's own column types.

    Rows are selected by file name, not by pickup time: late rows of the file
    stay and rows of other files never appear. When ``check`` is set a missing
    file raises ``MissingMonthError`` instead of yielding an empty result."""
    name = file_name(year, month)
    rows = deliveries.where(F.col("source_file") == F.lit(name))
    if check and rows.select("source_file").isEmpty():
        raise MissingMonthError(f"no delivered file {name}")
    present = {c.lower(): c for c in rows.columns}
    return rows.select(*[F.col(present[c.lower()]).alias(c) for c in TRIP_COLUMNS if c.lower() in present])


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def conform_schema(df: DataFrame) -> DataFrame:
    """Fit one delivered file to the 19 staging columns (plus ``source_file``).

    Names match without regard to case (``airport_fee`` fills ``Airport_fee``)
    and an absent column is NULL. Codes become bigint, times timestamp_ntz and
    the rest double; a NaN, which marks a missing value in these exports,
    becomes NULL before any cast. No other value is changed."""
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for target in TRIP_SCHEMA.fields:
        f = present.get(target.name.lower())
        if f is None:
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = _nan_to_null(c)
        if isinstance(target.dataType, TimestampNTZType):
            c = c.cast(TimestampNTZType())
        cols.append(c.cast(target.dataType).alias(target.name))
    if "source_file" in present:
        cols.append(F.col(present["source_file"].name).cast("string").alias("source_file"))
    return df.select(*cols)


def tag_provenance(
    batch: DataFrame,
    load_time: _dt.datetime | None = None,
    file_column: str = "source_file",
) -> DataFrame:
    """Add ``source_month``, ``source_filename`` and ``upload_timestamp``.

    The month comes from the file's name (``trips_2024-03.parquet`` gives 3),
    never from pickup times, so late rows keep their file's month. Every row
    of one load carries the same ``load_time`` (UTC; now when omitted)."""
    if load_time is None:
        load_time = _dt.datetime.now(_dt.timezone.utc)
    elif load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=_dt.timezone.utc)
    stamp = F.lit(load_time).cast(PROVENANCE_SCHEMA["upload_timestamp"].dataType)
    conformed = conform_schema(batch.withColumnRenamed(file_column, "source_file"))
    return conformed.select(
        *[F.col(c) for c in TRIP_COLUMNS],
        file_month(F.col("source_file")).alias("source_month"),
        F.col("source_file").alias("source_filename"),
        stamp.alias("upload_timestamp"),
    )

