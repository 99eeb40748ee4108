"""Queries over the run ledger, which is both the audit trail and the only
record of load progress.

"Monthly rows" are those whose ``month_loaded`` is not ``full year``;
"latest" is by ``run_timestamp``. Latest-row lookups are ``max`` of a struct
led by the timestamp: an ordinary partial aggregate, so one pipeline holding
almost every row never lands in one task, and ties resolve deterministically.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.columns import month_name, month_number
from fareline.functions.labels import FULL_YEAR, date_range_label, month_label
from fareline.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

SUCCESS, SKIPPED, FAILED = "SUCCESS", "SKIPPED", "FAILED"
INCREMENTAL, FULL_REFRESH = "incremental", "full_refresh"


def _latest_struct(cols: list[str]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in ["run_timestamp"] + [c for c in cols if c != "run_timestamp"]]))


def _expand(df: DataFrame, alias: str) -> DataFrame:
    return df.select(*[F.col(f"{alias}.{c}").alias(c) for c in LEDGER_COLUMNS])


def last_successful_run(ledger: DataFrame, pipeline_name: str = INCREMENTAL) -> DataFrame:
    """All fields of the pipeline's latest ``SUCCESS`` row; no row when there is none."""
    runs = ledger.where((F.col("pipeline_name") == pipeline_name) & (F.col("status") == SUCCESS))
    latest = runs.agg(_latest_struct(LEDGER_COLUMNS).alias("r")).where(F.col("r").isNotNull())
    return _expand(latest, "r")


def _monthly(ledger: DataFrame, pipeline_name: str, statuses: tuple[str, ...] | None) -> DataFrame:
    cond = (F.col("pipeline_name") == pipeline_name) & (F.col("month_loaded") != FULL_YEAR)
    if statuses:
        cond = cond & F.col("status").isin(*statuses)
    return ledger.where(cond)


def _last_month(ledger: DataFrame, pipeline_name: str, statuses: tuple[str, ...] | None, name: str) -> DataFrame:
    latest = _monthly(ledger, pipeline_name, statuses).agg(
        F.max(F.struct(F.col("run_timestamp"), month_number("month_loaded").alias("m"))).alias("r")
    )
    return latest.select(F.col("r.m").cast("long").alias(name))


def last_attempted_month(ledger: DataFrame, pipeline_name: str = INCREMENTAL) -> DataFrame:
    """Month number of the pipeline's latest monthly run, whatever its status."""
    return _last_month(ledger, pipeline_name, None, "last_attempted_month")


def last_successful_month(ledger: DataFrame, pipeline_name: str = INCREMENTAL) -> DataFrame:
    """Month number of the pipeline's latest successful monthly run."""
    return _last_month(ledger, pipeline_name, (SUCCESS,), "last_successful_month")


def last_completed_month(ledger: DataFrame, pipeline_name: str = INCREMENTAL) -> DataFrame:
    """Month number of the pipeline's latest monthly run that succeeded or was skipped."""
    return _last_month(ledger, pipeline_name, (SUCCESS, SKIPPED), "last_completed_month")


def year_complete(ledger: DataFrame) -> DataFrame:
    """Whether the year counts as loaded: a successful full-year run, or
    successful incremental runs for exactly 12 distinct month labels."""
    full = (F.col("month_loaded") == FULL_YEAR) & (F.col("status") == SUCCESS)
    monthly_ok = (
        (F.col("pipeline_name") == INCREMENTAL) & (F.col("status") == SUCCESS) & (F.col("month_loaded") != FULL_YEAR)
    )
    return ledger.agg(
        ((F.count_if(full) > 0) | (F.count_distinct(F.when(monthly_ok, F.col("month_loaded"))) == 12)).alias(
            "year_complete"
        )
    )


def loaded_months(ledger: DataFrame) -> DataFrame:
    """Distinct month numbers any pipeline loaded successfully, in calendar order."""
    ok = ledger.where((F.col("status") == SUCCESS) & (F.col("month_loaded") != FULL_YEAR))
    return (
        ok.select(month_number("month_loaded").alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
        .orderBy("month")
    )


def run_history(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most recent runs of all pipelines, newest first."""
    return ledger.orderBy(F.desc("run_timestamp")).limit(limit)


def next_month(ledger: DataFrame, rule: str = "latest") -> DataFrame:
    """The month the next incremental run should load.

    By default it follows the most recently completed month (loading July
    after May makes August next): 1 when none, NULL after December, else the
    month plus one. ``rule="highest"`` follows the highest completed month."""
    if rule == "latest":
        m = last_completed_month(ledger).select(F.col("last_completed_month").alias("m"))
    elif rule == "highest":
        m = _monthly(ledger, INCREMENTAL, (SUCCESS, SKIPPED)).agg(F.max(month_number("month_loaded")).alias("m"))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    c = F.col("m")
    return m.select(
        F.when(c.isNull(), F.lit(1)).when(c >= 12, F.lit(None)).otherwise(c + 1).cast("long").alias("next_month")
    )


def latest_run_per_job(ledger: DataFrame) -> DataFrame:
    """Each pipeline's latest run, whatever its status, with all fields."""
    latest = ledger.groupBy("pipeline_name").agg(_latest_struct(LEDGER_COLUMNS).alias("r"))
    return _expand(latest, "r")


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Months that were skipped over: a later month of the year was loaded
    successfully before them.

    A month counts as loaded at its first successful monthly run, or at the
    first successful full-year run, whichever is earlier. A gap opens when a
    later month is first loaded and closes when the month itself is; a month
    never loaded while a later one was has an open gap (NULL close). The
    ledger is reduced to at most one first-load time per month with a
    partial aggregate, so the rest works on twelve rows."""
    ok = F.col("status") == SUCCESS
    full = ok & (F.col("month_loaded") == FULL_YEAR)
    first = ledger.agg(
        F.min(F.when(full, F.col("run_timestamp"))).alias("full_at"),
        *[
            F.min(F.when(ok & (F.col("month_loaded") != FULL_YEAR) & (month_number("month_loaded") == m),
                         F.col("run_timestamp"))).alias(f"m{m}")
            for m in range(1, 13)
        ],
    )
    loaded = first.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).cast("long").alias("month"),
                               F.least(F.col(f"m{m}"), F.col("full_at")).alias("loaded_at"))
                      for m in range(1, 13)])
        ).alias("r")
    ).select("r.month", "r.loaded_at")
    later = Window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    opened = loaded.withColumn("gap_opened_at", F.min("loaded_at").over(later))
    gaps = opened.where(
        F.col("gap_opened_at").isNotNull()
        & (F.col("loaded_at").isNull() | (F.col("gap_opened_at") < F.col("loaded_at")))
    )
    return gaps.select(
        "month",
        month_name("month").alias("month_name"),
        "gap_opened_at",
        F.col("loaded_at").alias("gap_closed_at"),
    ).orderBy("month")


def ledger_row(
    spark: SparkSession,
    pipeline_name: str,
    status: str,
    rows_loaded: int,
    year: int,
    month: int | None = None,
    runtime: float | None = None,
    error_message: str | None = None,
    run_timestamp: _dt.datetime | None = None,
) -> DataFrame:
    """One typed ledger row with the period labels of ``month`` (None: whole year).

    A missing runtime is stored as 0 and a missing message as ''; the time is
    the end of the run in UTC, cut to whole seconds."""
    for name, value in (("pipeline_name", pipeline_name), ("status", status)):
        if not value:
            raise ValueError(f"ledger field {name} is required")
    ts = run_timestamp or _dt.datetime.now(_dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    ts = ts.replace(microsecond=0)
    row = (
        pipeline_name,
        date_range_label(year, month),
        month_label(month),
        status,
        int(rows_loaded or 0),
        ts,
        float(runtime or 0.0),
        error_message or "",
    )
    return spark.createDataFrame([row], LEDGER_SCHEMA)


def failure_incidents(ledger: DataFrame) -> DataFrame:
    """Every unbroken series of failed runs of each pipeline: its first and last
    failure, its runs, the next moment at which one got through (NULL while none
    has), and the different first lines of the errors.

    Repeated ledger rows count once. Runs of the same second are one moment, which
    failed only if all of them did. The ledger is grouped to one row a moment
    before a pipeline's moments are put in order."""
    message = F.col("error_message")
    moments = (
        ledger.distinct()
        .groupBy("pipeline_name", "run_timestamp")
        .agg(
            F.bool_and(F.col("status") == FAILED).alias("failed"),
            F.count(F.lit(1)).alias("runs"),
            F.collect_set(F.when(message != "", F.substring_index(message, "\n", 1))).alias("errors"),
        )
    )
    in_order = Window.partitionBy("pipeline_name").orderBy("run_timestamp")
    # moments of one outage have the same number of successes before them
    series = moments.withColumn("successes", F.sum(F.when(F.col("failed"), 0).otherwise(1)).over(in_order)).withColumn(
        "next_moment", F.lead("run_timestamp").over(in_order)
    )
    return (
        series.where("failed")
        .groupBy("pipeline_name", "successes")
        .agg(
            F.min("run_timestamp").alias("started_at"),
            F.max("run_timestamp").alias("last_failure_at"),
            F.sum("runs").alias("failed_runs"),
            F.max_by("next_moment", "run_timestamp").alias("resolved_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("errors")))).alias("errors"),
        )
        .drop("successes")
    )
