"""Hand-computed run-ledger cases."""

from __future__ import annotations

import datetime as _dt
import random

import pytest

from fareline.functions.columns import MONTH_NAMES
from fareline.functions.labels import date_range_label, month_label, period_label_columns
from fareline.operators import ledger as L
from tests.builders import ledger


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


CASES = [
    # runs, attempted, successful, completed, complete, loaded, next
    ([], None, None, None, False, [], 1),
    ([("incremental", "January", "SUCCESS", 1), ("incremental", "February", "SKIPPED", 2), ("incremental", "March", "FAILED", 3)], 3, 1, 2, False, [1], 3),
    ([("incremental", "July", "SUCCESS", 1), ("incremental", "February", "SUCCESS", 2)], 2, 2, 2, False, [2, 7], 3),
    ([("incremental", "December", "SUCCESS", 1)], 12, 12, 12, False, [12], None),
    ([("incremental", m, "SUCCESS", i) for i, m in enumerate(MONTH_NAMES[:11])] + [("incremental", "December", "SKIPPED", 20)], 12, 11, 12, False, list(range(1, 12)), None),
    ([("full_refresh", "full year", "SUCCESS", 1)], None, None, None, True, [], 1),
]


@pytest.mark.parametrize("runs,attempted,successful,completed,complete,loaded,nxt", CASES)
def test_ledger_cases(spark, runs, attempted, successful, completed, complete, loaded, nxt):
    df = ledger(spark, runs)
    assert one(L.last_attempted_month(df), "last_attempted_month") == attempted
    assert one(L.last_successful_month(df), "last_successful_month") == successful
    assert one(L.last_completed_month(df), "last_completed_month") == completed
    assert one(L.year_complete(df), "year_complete") is complete
    assert [r.month for r in L.loaded_months(df).collect()] == loaded
    assert one(L.next_month(df), "next_month") == nxt


def test_twelve_successes_complete_the_year(spark):
    df = ledger(spark, [("incremental", m, "SUCCESS", i) for i, m in enumerate(MONTH_NAMES)])
    assert one(L.year_complete(df), "year_complete") is True
    assert one(L.next_month(df), "next_month") is None


def test_unknown_month_name_maps_to_null_but_counts_as_text(spark):
    runs = [("incremental", m, "SUCCESS", i) for i, m in enumerate(MONTH_NAMES[:11])] + [("incremental", "Month-13", "SUCCESS", 30)]
    df = ledger(spark, runs)
    assert one(L.last_successful_month(df), "last_successful_month") is None
    assert one(L.year_complete(df), "year_complete") is True
    assert one(L.next_month(df), "next_month") == 1


def test_highest_rule_variant(spark):
    df = ledger(spark, [("incremental", "July", "SUCCESS", 1), ("incremental", "February", "SUCCESS", 2)])
    assert one(L.next_month(df, rule="highest"), "next_month") == 8


def test_latest_runs_and_history(spark):
    df = ledger(spark, [("incremental", "May", "SUCCESS", 1), ("full_refresh", "full year", "FAILED", 2), ("incremental", "June", "FAILED", 3)])
    latest = {r.pipeline_name: r.month_loaded for r in L.latest_run_per_job(df).collect()}
    assert latest == {"incremental": "June", "full_refresh": "full year"}
    assert one(L.last_successful_run(df, "incremental"), "month_loaded") == "May"
    assert L.last_successful_run(df, "full_refresh").count() == 0
    assert [r.month_loaded for r in L.run_history(df, 2).collect()] == ["June", "full year"]


def test_period_labels(spark):
    assert (month_label(2), date_range_label(2024, 2)) == ("February", "2024-02-01 to 2024-02-29")
    assert (month_label(None), date_range_label(2024, None)) == ("full year", "2024-01-01 - 2024-12-31")
    assert month_label(13) == "Month-13"
    df = spark.createDataFrame([(2,), (None,), (13,), (12,)], "m int")
    name, rng = period_label_columns(2024, "m")
    got = [(r[0], r[1]) for r in df.select(name, rng).collect()]
    assert got == [
        ("February", "2024-02-01 to 2024-02-29"),
        ("full year", "2024-01-01 - 2024-12-31"),
        ("Month-13", "2024-13-01 to 2024-13-31"),
        ("December", "2024-12-01 to 2024-12-31"),
    ]


def test_ledger_row_defaults(spark):
    (r,) = L.ledger_row(spark, "incremental", "SUCCESS", 5, 2024, 3).collect()
    assert (r.month_loaded, r.date_range, r.runtime, r.error_message) == ("March", "2024-03-01 to 2024-03-31", 0.0, "")
    with pytest.raises(ValueError):
        L.ledger_row(spark, "", "SUCCESS", 0, 2024)


def gaps_by_hand(runs):
    """Brute force: each month's first load, then every month first loaded
    after some later month (or never)."""
    first = {}
    for _, m, s, t in runs:
        if s != "SUCCESS":
            continue
        months = range(1, 13) if m == "full year" else ([MONTH_NAMES.index(m) + 1] if m in MONTH_NAMES else [])
        for n in months:
            first[n] = min(first.get(n, t), t)
    out = []
    for n in range(1, 13):
        later = [first[k] for k in first if k > n]
        if later and (n not in first or min(later) < first[n]):
            out.append((n, min(later), first.get(n)))
    return out


GAP_CASES = [
    [],
    [("incremental", "January", "SUCCESS", 1), ("incremental", "February", "SUCCESS", 2)],
    [("incremental", "March", "SUCCESS", 1), ("incremental", "January", "SUCCESS", 5)],
    [("incremental", "March", "SUCCESS", 1), ("incremental", "January", "FAILED", 2), ("incremental", "Month-13", "SUCCESS", 0)],
    [("incremental", "June", "SUCCESS", 3), ("full_refresh", "full year", "SUCCESS", 9), ("incremental", "May", "SUCCESS", 12)],
    [("full_refresh", "full year", "SUCCESS", 4), ("incremental", "December", "SUCCESS", 1)],
    [("incremental", "April", "SKIPPED", 1), ("incremental", "May", "SUCCESS", 2), ("incremental", "May", "SUCCESS", 2)],
]


@pytest.mark.parametrize("runs", GAP_CASES)
def test_ledger_gaps_match_brute_force(spark, runs):
    df = ledger(spark, runs)
    got = L.ledger_gaps(df).collect()
    start = ledger(spark, [("x", "January", "SUCCESS", 0)]).first().run_timestamp
    want = [
        (n, start + _dt.timedelta(minutes=o), None if c is None else start + _dt.timedelta(minutes=c))
        for n, o, c in gaps_by_hand(runs)
    ]
    assert [(r.month, r.gap_opened_at, r.gap_closed_at) for r in got] == want
    assert [r.month_name for r in got] == [MONTH_NAMES[n - 1] for n, _, _ in want]


def test_ledger_gaps_random_ledgers(spark):
    rng = random.Random(7)
    labels = MONTH_NAMES + ["full year", "Month-13"]
    runs = [
        (rng.choice(["incremental", "full_refresh"]), rng.choice(labels), rng.choice(["SUCCESS", "SKIPPED", "FAILED"]), rng.randrange(60))
        for _ in range(40)
    ]
    df = ledger(spark, runs)
    start = ledger(spark, [("x", "January", "SUCCESS", 0)]).first().run_timestamp
    got = [(r.month, r.gap_opened_at, r.gap_closed_at) for r in L.ledger_gaps(df).collect()]
    want = [
        (n, start + _dt.timedelta(minutes=o), None if c is None else start + _dt.timedelta(minutes=c))
        for n, o, c in gaps_by_hand(runs)
    ]
    assert got == want
