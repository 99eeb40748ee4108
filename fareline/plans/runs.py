"""End-to-end runs: the yearly full refresh and the monthly incremental run.

Each run stages what is missing, brings raw in step, rebuilds silver and
gold, and appends exactly one ledger row, last, so the ledger never claims
work that did not finish. Any failure is recorded as ``FAILED`` with its
message and reported to the caller; every step is repeatable, so a rerun
after a stop at any point reaches the same tables.

Trip rows never pass through the driver: only counts, at most two end rows
per monthly file, and the one ledger row do.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pyspark.sql.types import LongType, StructField, StructType

from fareline.operators.ledger import (
    FAILED,
    FULL_REFRESH,
    INCREMENTAL,
    SKIPPED,
    SUCCESS,
    ledger_row,
    next_month,
    year_complete,
)
from fareline.functions.labels import FULL_YEAR
from fareline.plans.ingest import ingest_month, ingest_year
from fareline.plans.refresh import rebuild_gold, rebuild_raw, rebuild_silver, refresh_raw, refresh_raw_delta
from fareline.schemas import LEDGER_SCHEMA
from fareline.sources.deliveries import MissingMonthError, file_name, monthly_files, read_monthly_files, tag_provenance
from fareline.tables.store import TripStore


LOG = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """A pipeline run failed; the ledger holds its ``FAILED`` row."""


@dataclass
class RunOutcome:
    ok: bool
    row: DataFrame

    def checked(self) -> DataFrame:
        """The run's ledger row; raises ``RunFailedError`` if the run failed."""
        if not self.ok:
            raise RunFailedError(self.row.first()["error_message"])
        return self.row


def _record(store, pipeline, status, rows, year, month, started, error=None, clock=None) -> DataFrame:
    now = clock() if clock else _dt.datetime.now(_dt.timezone.utc)
    row = ledger_row(
        store.spark, pipeline, status, rows, year, month, time.monotonic() - started, error, run_timestamp=now
    )
    try:
        store.write("ledger", row, "append")
    except Exception:  # the layers are rebuilt by now; only the record is missing
        LOG.exception("%s run ended as %s but could not be recorded in the ledger", pipeline, status)
    return row


def full_refresh(store: TripStore, deliveries: DataFrame, year: int = 2024, clock=None) -> RunOutcome:
    """Stage missing months, refresh raw, rebuild silver and gold, record one run.

    ``SUCCESS`` with raw's total when raw has rows (even if nothing new was
    staged), ``SKIPPED`` with 0 when it has none, ``FAILED`` on any error."""
    started = time.monotonic()
    try:
        ingest_year(store, deliveries, year, load_time=clock() if clock else None)
        total = refresh_raw(store, year)
        rebuild_silver(store, year)
        rebuild_gold(store)
    except Exception as exc:  # recorded in the ledger and reported to the caller
        return RunOutcome(False, _record(store, FULL_REFRESH, FAILED, 0, year, None, started, str(exc), clock))
    status = SUCCESS if total > 0 else SKIPPED
    return RunOutcome(True, _record(store, FULL_REFRESH, status, total if total > 0 else 0, year, None, started, None, clock))


def rebuild_from_files(store: TripStore, folder: str, year: int = 2024, clock=None) -> RunOutcome:
    """Rebuild every layer from the delivered files under ``folder`` alone, as after
    losing the staging table, and record the run like a full refresh.

    Staging, raw, silver and gold are replaced whole, so a rerun gives the same
    tables. Rows are staged as often as they were delivered; a re-sent file stands
    for the whole first one, even with as many rows. A month of ``year`` without a
    file fails the run before anything is written."""
    started = time.monotonic()
    try:
        files = monthly_files(store.spark, folder)
        missing = [file_name(year, m) for m in range(1, 13) if file_name(year, m) not in files]
        if missing:
            raise MissingMonthError(f"no delivered file {', '.join(missing)}")
        deliveries = read_monthly_files(store.spark, folder, year)
        store.write("staging", tag_provenance(deliveries, clock() if clock else None), "replace")
        total = rebuild_raw(store, year)
        rebuild_silver(store, year)
        rebuild_gold(store)
    except Exception as exc:  # recorded in the ledger and reported to the caller
        return RunOutcome(False, _record(store, FULL_REFRESH, FAILED, 0, year, None, started, str(exc), clock))
    return RunOutcome(True, _record(store, FULL_REFRESH, SUCCESS if total else SKIPPED, total, year, None, started, None, clock))


def incremental_run(
    store: TripStore,
    deliveries: DataFrame,
    year: int = 2024,
    month: int | None = None,
    clock=None,
) -> RunOutcome:
    """Load one month: the given one, or the one the ledger says is next.

    A complete year, or no month left, records ``SKIPPED`` for the full year
    (even when a month is given). Otherwise the month is staged and raw
    brought in step; silver and gold are rebuilt either way. No growth
    records ``SKIPPED`` for the month, growth records ``SUCCESS``."""
    started = time.monotonic()
    chosen = None
    try:
        ledger = store.read("ledger")
        if ledger.transform(year_complete).first()["year_complete"]:
            return RunOutcome(True, _record(store, INCREMENTAL, SKIPPED, 0, year, None, started, None, clock))
        chosen = month if month is not None else ledger.transform(next_month).first()["next_month"]
        if chosen is None:
            return RunOutcome(True, _record(store, INCREMENTAL, SKIPPED, 0, year, None, started, None, clock))
        chosen = int(chosen)
        ingest_month(store, deliveries, year, chosen, load_time=clock() if clock else None)
        growth = refresh_raw_delta(store, year)
        rebuild_silver(store, year)
        rebuild_gold(store)
    except Exception as exc:  # recorded in the ledger and reported to the caller
        return RunOutcome(False, _record(store, INCREMENTAL, FAILED, 0, year, chosen, started, str(exc), clock))
    status = SKIPPED if growth == 0 else SUCCESS
    return RunOutcome(True, _record(store, INCREMENTAL, status, growth if growth else 0, year, chosen, started, None, clock))


CATCH_UP_SCHEMA = StructType([StructField("run", LongType())] + LEDGER_SCHEMA.fields)


def catch_up_year(store: TripStore, deliveries: DataFrame, year: int = 2024, clock=None) -> DataFrame:
    """Repeat incremental runs until one records the full year as done.

    Each run sees the tables and ledger the previous one left. The loop also
    stops at a failed run, which a rerun would only repeat. Returns the
    appended ledger rows with their run number."""
    rows = []
    run = 0
    while True:
        run += 1
        outcome = incremental_run(store, deliveries, year, None, clock)
        r = outcome.row.first()
        rows.append((run, *[r[c] for c in LEDGER_SCHEMA.fieldNames()]))
        if not outcome.ok or r["month_loaded"] == FULL_YEAR:
            break
    return store.spark.createDataFrame(rows, CATCH_UP_SCHEMA)


