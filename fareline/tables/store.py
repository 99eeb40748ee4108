"""The layer tables of one target year, stored as Parquet under one root.

``TripStore`` is a thin naming layer over ``DataFrameReader`` and
``DataFrameWriter``: it knows each layer's schema, partitioning and row order,
reads a missing table as empty, and reports how many rows a write stored
(counted with an ``Observation`` during the write, so no second pass).

Layout and why:

* staging is partitioned by ``source_month`` (the month of the delivered
  file, never the pickup month), so one month can be read or replaced alone
  while late rows stay with their file, and within it by the load that wrote
  the rows: each load's part of a month appears whole, by one rename of its
  folder, and writing the same load again replaces it;
* silver is partitioned by ``pickup_month`` and each file is sorted by pickup;
* raw, silver and rejected keep the rows of each load apart too, so that a new load
  is added without writing the others again;
* the ledger is partitioned by the UTC date of the run;
* gold is small (bounded by the calendar) and stored as one sorted file.

Plain Parquet has no transactions, so every write here is repeatable: a
rerun after a failure rebuilds what was left half-written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from fareline.schemas import GOLD_SCHEMA, LEDGER_SCHEMA, SILVER_SCHEMA, STAGING_SCHEMA, TRIP_SCHEMA


@dataclass(frozen=True)
class Layer:
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()
    single_file: bool = False
    derived: dict = field(default_factory=dict)
    by_load: bool = False


REJECTED_SCHEMA = StructType(TRIP_SCHEMA.fields + [StructField("reasons", ArrayType(StringType()))])

LAYERS: dict[str, Layer] = {
    "staging": Layer(STAGING_SCHEMA, ("source_month", "load"), by_load=True),
    "raw": Layer(TRIP_SCHEMA, ("load",), by_load=True),
    "silver": Layer(SILVER_SCHEMA, ("pickup_month", "load"), ("pickup_month", "load", "pickup_datetime"), by_load=True),
    "rejected": Layer(REJECTED_SCHEMA, ("load",), by_load=True),
    "gold": Layer(GOLD_SCHEMA, (), ("aggregation_type", "reference_date", "dimension_value"), True),
    "ledger": Layer(LEDGER_SCHEMA, ("run_date",), (), False, {"run_date": "run_timestamp"}),
}


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for layer tables under the session's shared checkpoint
    folder, or under its warehouse folder where none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/fareline-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh scratch folder and read them back, for results that
    several later steps use."""
    path = f"{scratch_root(rows.sparkSession)}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class TripStore:
    """Layer tables under ``root`` (any Hadoop-compatible path).

    ``paths`` may point individual layers elsewhere, for example at an
    existing staging table."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})
        self._written: set[str] = set()

    # -- locations -------------------------------------------------------
    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}")

    def _fs_path(self, name: str):
        return self._located(self.path(name))

    def _located(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _delete(self, scratch: str) -> None:
        """Remove a scratch folder that this store has just written."""
        fs, p = self._located(scratch)
        fs.delete(p, True)

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(name)
        return bool(fs.exists(p))

    # -- reading ---------------------------------------------------------
    def _read_schema(self, name: str) -> StructType:
        layer = LAYERS[name]
        extra = [StructField(c, DateType()) for c in layer.derived]
        extra += [StructField("load", StringType())] if layer.by_load else []
        return StructType(layer.schema.fields + extra)

    def read(self, name: str) -> DataFrame:
        """The table in its fixed column order; an empty frame when it is missing."""
        layer = LAYERS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], layer.schema)
        df = self.spark.read.schema(self._read_schema(name)).parquet(self.path(name))
        return df.select(*layer.schema.fieldNames())

    def read_load(self, name: str, load: str) -> DataFrame:
        """The rows that one load appended to a table."""
        df = self.spark.read.schema(self._read_schema(name)).parquet(self.path(name))
        return df.where(F.col("load") == load).select(*LAYERS[name].schema.fieldNames())

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run SQL that names the stored tables: ``staging``, ``raw``, ``silver``,
        ``rejected``, ``gold`` and ``ledger``. Each is a temporary view of the
        session from then on; missing tables are empty."""
        for name in LAYERS:
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=args)

    # -- writing ---------------------------------------------------------
    def _prepare(self, name: str, df: DataFrame, load: str | None = None) -> DataFrame:
        """The layer's columns, with rows of a partition brought together in
        files of even size and sorted as the layer is."""
        layer = LAYERS[name]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in layer.schema.fields])
        for col, source in layer.derived.items():
            df = df.withColumn(col, F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(source).cast("timestamp_ntz"))))
        if layer.by_load:
            df = df.withColumn("load", F.lit(load or uuid.uuid4().hex))
        if layer.single_file:
            df = df.repartition(1)
        elif layer.partition_by != ("load",):  # a write has one load, so there is nothing to bring together
            df = df.hint("rebalance", *layer.partition_by) if layer.partition_by else df
        if layer.sort_within:
            df = df.sortWithinPartitions(*layer.sort_within)
        return df

    def _writer(self, name: str, df: DataFrame, mode: str):
        w = df.write.mode(mode)
        parts = LAYERS[name].partition_by
        return w.partitionBy(*parts) if parts else w

    def write(self, name: str, df: DataFrame, mode: str = "replace", load: str | None = None) -> int:
        """Write ``df`` to a layer and return the number of rows stored.

        ``load`` names what is appended to staging, raw, silver or rejected:
        appending the same load again, after a stop or as a replay, replaces its rows.

        ``append`` adds the rows, ``replace`` makes the table hold exactly
        them, and ``if_empty`` writes only into a missing or empty table
        (otherwise it writes nothing and returns 0)."""
        if mode == "if_empty":
            if self.exists(name) and not self.read(name).isEmpty():
                return 0
            mode = "replace"
        if mode not in ("append", "replace"):
            raise ValueError(f"unknown write mode {mode!r}")
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        data = self._prepare(name, df, load).observe(obs, F.count(F.lit(1)).alias("rows"))
        if mode == "append" and LAYERS[name].by_load:
            self._writer(name, data, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        else:
            self._writer(name, data, "append" if mode == "append" else "overwrite").parquet(self.path(name))
        self._written.add(name)
        return int(obs.get["rows"])

    def replace_partitions(self, name: str, df: DataFrame) -> int:
        """Replace only the partitions that ``df`` has rows for; others stay untouched.

        The rows are first written once, by partition, so that ``df`` is worked out
        a single time and each partition then reads its own rows alone."""
        layer = LAYERS[name]
        if not layer.partition_by:
            raise ValueError(f"{name} is not partitioned")
        first, *rest = layer.partition_by
        copied = self._prepare(name, df)
        scratch = f"{scratch_root(self.spark)}/{name}"
        copied.write.partitionBy(first).parquet(scratch)
        data = self.spark.read.schema(copied.schema).parquet(scratch)
        rows = 0
        for value in sorted(row[0] for row in data.select(first).distinct().collect()):
            obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
            part = data.where(F.col(first) == value).observe(obs, F.count(F.lit(1)).alias("rows"))
            if layer.sort_within:
                part = part.sortWithinPartitions(*layer.sort_within)
            part.drop(first).write.mode("overwrite").partitionBy(*rest).parquet(f"{self.path(name)}/{first}={value}")
            rows += int(obs.get["rows"])
        self._written.add(name)
        self._delete(scratch)
        return rows

    def create_if_missing(self, name: str) -> bool:
        """Create an empty table with the layer's schema; False if it already exists."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], LAYERS[name].schema), "replace")
        return True

    def truncate(self, name: str) -> None:
        """Keep the table with its schema but remove every row."""
        self.write(name, self.spark.createDataFrame([], LAYERS[name].schema), "replace")

    def drop(self, name: str) -> bool:
        """Remove a table this store wrote itself; False when it does not exist.

        Tables found at a given path, or written by someone else, are never
        removed: their owner drops them."""
        if not self.exists(name):
            return False
        if name not in self._written:
            raise PermissionError(f"{name} was not written by this store; it is left in place")
        fs, p = self._fs_path(name)
        fs.delete(p, True)
        self._written.discard(name)
        return True
