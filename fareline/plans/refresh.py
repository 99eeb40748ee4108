"""Rebuilding the downstream layers from staging.

Raw and silver hold staging's rows one by one, so a stream adds each new load to them
(``add_load``); monthly and yearly runs rebuild them whole. Gold is always rebuilt
whole, because rounded means and a thresholded top list cannot be merged from earlier
results. Raw is rebuilt only when it is out of step with staging.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fareline.functions.columns import in_period
from fareline.operators.cleaning import period_slice, raw_year, rejected_trips, silver_trips
from fareline.operators.summaries import gold_summary
from fareline.schemas import PICKUP, TRIP_COLUMNS
from fareline.tables.store import TripStore


@dataclass
class RawState:
    staging_rows: int
    raw_rows: int

    @property
    def in_step(self) -> bool:
        return self.raw_rows > 0 and self.raw_rows == self.staging_rows


def raw_state(store: TripStore, year: int) -> RawState:
    """Staging's rows in ``year`` and raw's rows; raw is counted from file footers."""
    staged = store.read("staging").where(in_period(PICKUP, year)).count()
    return RawState(int(staged), store.count("raw"))


def rebuild_raw(store: TripStore, year: int) -> int:
    """Replace raw with staging's rows of ``year``; returns raw's row count."""
    return store.write("raw", raw_year(store.read("staging"), year), "replace")


def refresh_raw(store: TripStore, year: int) -> int:
    """Rebuild raw when out of step and return raw's total rows.

    In step (non-empty and equal to staging's count for the year): nothing is
    written and raw's count is returned. Nothing staged for the year: raw is
    left as it is and 0 is returned."""
    state = raw_state(store, year)
    if state.in_step:
        return state.raw_rows
    if state.staging_rows == 0:
        return 0
    return rebuild_raw(store, year)


def refresh_raw_delta(store: TripStore, year: int) -> int:
    """Rebuild raw when out of step and return how many rows it gained (0 when in step)."""
    state = raw_state(store, year)
    if state.in_step:
        return 0
    return rebuild_raw(store, year) - state.raw_rows


def rebuild_silver(store: TripStore, year: int) -> int:
    """Replace silver (and the rejected-rows quarantine) from raw; returns silver's rows."""
    raw = store.read("raw")
    rows = store.write("silver", silver_trips(raw, year), "replace")
    store.write("rejected", rejected_trips(raw, year), "replace")
    return rows


def add_load(store: TripStore, year: int, load: str) -> None:
    """Bring raw, silver and rejected in step with staging after a new load.

    Only the load's own rows are written, and adding a load again replaces them. A
    layer that is then out of step, because it was missing or stale before, is rebuilt
    whole."""
    new = raw_year(store.read_load("staging", load), year)
    store.write("raw", new, "append", load)
    state = raw_state(store, year)
    if state.raw_rows != state.staging_rows:
        refresh_raw(store, year)
        rebuild_silver(store, year)
        return
    store.write("silver", silver_trips(new, year), "append", load)
    store.write("rejected", rejected_trips(new, year), "append", load)
    if store.count("silver") + store.count("rejected") != state.raw_rows:
        rebuild_silver(store, year)


def rebuild_gold(store: TripStore) -> int:
    """Replace gold from silver; returns gold's rows."""
    return store.write("gold", gold_summary(store.read("silver")), "replace")


def reload_year(store: TripStore, year: int) -> int:
    """Empty raw, then insert staging's rows of ``year``; returns the rows inserted."""
    return store.write("raw", period_slice(store.read("staging"), year).select(*TRIP_COLUMNS), "replace")


def append_month(store: TripStore, year: int, month: int) -> int:
    """Append staging's rows picked up in one month of ``year`` to raw.

    Kept for older callers: calling it twice duplicates that month."""
    return store.write("raw", period_slice(store.read("staging"), year, month).select(*TRIP_COLUMNS), "append")


def build_layers(store: TripStore, staging: DataFrame, year: int) -> None:
    """Store staging and every layer that follows from it."""
    store.write("staging", staging, "replace")
    rebuild_raw(store, year)
    rebuild_silver(store, year)
    rebuild_gold(store)


BOOTSTRAP_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def bootstrap_tables(store: TripStore, year: int) -> DataFrame:
    """Create the ledger and staging if missing, keep existing ones, rebuild raw.

    Silver and gold first appear on a pipeline run. Returns each table's rows."""
    store.create_if_missing("ledger")
    store.create_if_missing("staging")
    raw_rows = rebuild_raw(store, year)
    rows = [("ledger", store.count("ledger")), ("staging", store.count("staging")), ("raw", raw_rows)]
    return store.spark.createDataFrame(rows, BOOTSTRAP_SCHEMA)


REPLACE_SCHEMA = StructType(
    [
        StructField("pass", LongType()),
        StructField("table_name", StringType()),
        StructField("rows_written", LongType()),
        StructField("table_rows", LongType()),
    ]
)


def replace_layers(store: TripStore, year: int, passes: int = 2) -> DataFrame:
    """Replace raw, silver and gold in turn, each from the layer before it.

    Every pass writes the same rows again and leaves each table holding only
    them, which the reported counts show: what was written and what the
    table holds after the write."""
    rows = []
    for n in range(1, passes + 1):
        for name, rebuild in (
            ("raw", lambda: rebuild_raw(store, year)),
            ("silver", lambda: rebuild_silver(store, year)),
            ("gold", lambda: rebuild_gold(store)),
        ):
            written = rebuild()
            rows.append((n, name, written, store.count(name)))
    return store.spark.createDataFrame(rows, REPLACE_SCHEMA)


TABLE_STEPS_SCHEMA = StructType(
    [
        StructField("step", LongType()),
        StructField("action", StringType()),
        StructField("table_name", StringType()),
        StructField("changed", BooleanType()),
        StructField("table_exists", BooleanType()),
        StructField("row_count", LongType()),
    ]
)


def table_lifecycle(store: TripStore, staging: DataFrame, year: int) -> DataFrame:
    """Create, fill, rebuild, empty and drop layer tables in a store, step by step.

    ``changed`` tells whether the step did anything: creating an existing
    table or dropping a missing one does not."""
    steps = []

    def log(action: str, name: str, changed: bool) -> None:
        steps.append((len(steps) + 1, action, name, changed, store.exists(name), store.count(name)))

    log("create", "ledger", store.create_if_missing("ledger"))
    log("create", "staging", store.create_if_missing("staging"))
    log("create", "staging", store.create_if_missing("staging"))
    log("append", "staging", store.write("staging", staging, "append") > 0)
    log("replace", "raw", rebuild_raw(store, year) > 0)
    log("truncate", "raw", (store.truncate("raw"), True)[1])
    log("drop", "raw", store.drop("raw"))
    log("drop", "raw", store.drop("raw"))
    return store.spark.createDataFrame(steps, TABLE_STEPS_SCHEMA)
