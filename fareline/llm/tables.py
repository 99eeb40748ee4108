"""Reading corpus tables and storing intermediate results where every
executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_folder(spark: SparkSession) -> str:
    """The folder of all tables that this Spark application stores: one named for
    the application under ``spark.checkpoint.dir``, or under the session's
    warehouse folder where that is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{spark.conf.get('spark.app.id')}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows once and read them back, so that later steps neither repeat
    the work nor depend on executors that may be lost.

    The files go to ``run_folder``, which can be removed once the results of the
    run are written elsewhere.
    """
    spark = rows.sparkSession
    path = f"{run_folder(spark)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_or_empty(docs: DataFrame) -> Column:
    """The text column as a string, null as empty."""
    return F.coalesce(docs["text"].cast(T.StringType()), F.lit(""))
