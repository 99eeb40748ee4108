"""Cent-tolerance matching against a brute-force pairwise check, and the
load checks on small hand-built deliveries."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from fareline.operators import reconcile
from fareline.operators.profiling import boundary_rows
from tests.builders import staged, trip, trips

T = dt.datetime


def brute_present(probe: list[dict], table: list[dict]) -> list[bool]:
    keys = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID"]
    out = []
    for p in probe:
        if any(p[k] is None for k in keys + ["trip_distance", "total_amount"]):
            out.append(False)
            continue
        out.append(
            any(
                all(p[k] == t[k] for k in keys)
                and t["trip_distance"] is not None
                and t["total_amount"] is not None
                and abs(Decimal(str(p["trip_distance"])) - Decimal(str(t["trip_distance"]))) < Decimal("0.01")
                and abs(Decimal(str(p["total_amount"])) - Decimal(str(t["total_amount"]))) < Decimal("0.01")
                for t in table
            )
        )
    return out


def random_rows(seed: int, n: int) -> list[dict]:
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot key holds about a third of the rows.
        hot = rnd.random() < 0.33
        minute = 0 if hot else rnd.randrange(5)
        rows.append(
            trip(
                tpep_pickup_datetime=T(2024, 3, 4, 8, minute),
                tpep_dropoff_datetime=T(2024, 3, 4, 9, minute),
                VendorID=rnd.choice([1, 2, None]) if not hot else 1,
                trip_distance=rnd.choice([3.0, 3.005, 3.01, 3.02, 2.99, None, 3.0 + rnd.randrange(5) / 100]),
                total_amount=rnd.choice([20.0, 20.009, 20.01, 19.99, None, 20 + rnd.randrange(4) / 100]),
            )
        )
    return rows


def test_matching_equals_brute_force(spark):
    probe_rows, table_rows = random_rows(1, 60), random_rows(2, 80)
    probe = trips(spark, probe_rows, "trips_2024-03.parquet")
    table = trips(spark, table_rows)
    expected = brute_present(probe_rows, table_rows)
    got_present = reconcile.rows_present(probe, table).count()
    got_absent = reconcile.rows_absent(probe, table).count()
    assert got_present == sum(expected)
    assert got_absent == len(expected) - sum(expected)


def test_tolerance_edges(spark):
    table = trips(spark, [trip()])
    near = trips(spark, [trip(trip_distance=3.005)], "f")
    far = trips(spark, [trip(trip_distance=3.02)], "f")
    cent = trips(spark, [trip(total_amount=20.01)], "f")
    assert reconcile.rows_present(near, table).count() == 1
    assert reconcile.rows_present(far, table).count() == 0
    assert reconcile.rows_present(cent, table).count() == 0
    null_vendor = trips(spark, [trip(VendorID=None)], "f")
    assert reconcile.rows_present(null_vendor, trips(spark, [trip(VendorID=None)])).count() == 0
    assert reconcile.rows_absent(null_vendor, table).count() == 1


def test_a_whole_cent_apart_never_matches(spark):
    cents = [(10.01, 10.00), (0.03, 0.02), (3.02, 3.01), (180000.01, 180000.0), (-5.01, -5.0)]
    for a, b in cents:
        table = trips(spark, [trip(total_amount=b, trip_distance=abs(b))])
        assert reconcile.rows_present(trips(spark, [trip(total_amount=a, trip_distance=abs(b))], "f"), table).count() == 0
        assert reconcile.rows_present(trips(spark, [trip(total_amount=b, trip_distance=abs(a))], "f"), table).count() == 0


def test_boundary_rows_are_whole_rows(spark):
    late, early = T(2024, 5, 9), T(2024, 5, 1)
    rows = [
        trip(tpep_pickup_datetime=early, VendorID=2, fare_amount=9.0),
        trip(tpep_pickup_datetime=early, VendorID=1, fare_amount=7.0),
        trip(tpep_pickup_datetime=None, fare_amount=1.0),
        trip(tpep_pickup_datetime=late, VendorID=1, fare_amount=5.0),
        trip(tpep_pickup_datetime=late, VendorID=2, fare_amount=3.0),
    ]
    got = {r.boundary: (r.tpep_pickup_datetime, r.VendorID, r.fare_amount) for r in boundary_rows(trips(spark, rows, "f")).collect()}
    assert got == {"earliest": (early, 1, 7.0), "latest": (late, 2, 3.0)}


def test_repeated_probe_rows_all_appear(spark):
    probe = trips(spark, [trip(), trip(), trip(fare_amount=1.0)], "f")
    assert reconcile.rows_present(probe, trips(spark, [trip(), trip()])).count() == 3


def _month(day: int, minute: int = 0, **kw) -> dict:
    return trip(tpep_pickup_datetime=T(2024, 5, day, 8, minute), tpep_dropoff_datetime=T(2024, 5, day, 8, minute + 10), **kw)


def test_batch_checks_tell_loaded_partial_and_absent(spark):
    now = T(2024, 6, 1)
    may = [_month(d) for d in (1, 10, 20, 31)]
    name = "trips_2024-05.parquet"
    deliveries = trips(spark, may, name)
    full = staged(spark, may, 5, name, now)
    gap = staged(spark, [may[0], may[2], may[3]], 5, name, now)
    head = staged(spark, may[:2], 5, name, now)
    doubled = staged(spark, may + may, 5, name, now)

    def loaded(st):
        return reconcile.batch_loaded(deliveries, st).collect()[0].loaded

    def counts(st):
        return reconcile.batch_counts_match(deliveries, st).collect()[0].loaded

    assert loaded(full) and counts(full)
    assert loaded(gap) and not counts(gap)
    assert not loaded(head) and not counts(head)
    assert loaded(doubled) and not counts(doubled)
    assert not loaded(staged(spark, [], 5, name, now))


def test_file_without_pickups_is_not_loaded(spark):
    rows = [trip(tpep_pickup_datetime=None)]
    d = trips(spark, rows, "trips_2024-05.parquet")
    assert reconcile.batch_loaded(d, staged(spark, rows, 5, "trips_2024-05.parquet", T(2024, 6, 1))).collect()[0].loaded is False


def test_resent_diff_laws(spark):
    first = trips(spark, [_month(1), _month(2), _month(3)], "trips_2024-05.parquet")
    resent = trips(
        spark,
        [_month(1), _month(2, fare_amount=99.0), _month(3, total_amount=25.0), _month(4)],
        "trips_2024-05.parquet",
    )
    (r,) = reconcile.resent_diff(first, resent).collect()
    assert (r.resent_rows, r.first_rows, r.kept_rows, r.new_rows, r.withdrawn_rows) == (4, 3, 2, 2, 1)


def test_raw_needs_refresh(spark):
    now = T(2024, 6, 1)
    st = staged(spark, [_month(1), _month(2)], 5, "trips_2024-05.parquet", now)
    raw = trips(spark, [_month(1)])
    (r,) = reconcile.raw_needs_refresh(st, raw).collect()
    assert (r.staging_rows, r.raw_rows, r.needs_refresh) == (2, 1, True)
    (r,) = reconcile.raw_needs_refresh(st, raw.limit(0)).collect()
    assert r.needs_refresh is True
    (r,) = reconcile.raw_needs_refresh(st, trips(spark, [_month(1), _month(3)])).collect()
    assert r.needs_refresh is False
