"""Comparing deliveries with staging, and staging with raw.

A delivered row is *present* in a table when that table holds a row with the
same pickup, dropoff and vendor whose distance and total each differ from it
by strictly less than a cent (``tolerance``). A NULL in any of those five
columns matches nothing.

Matching never pairs up all rows that share a pickup/dropoff/vendor key:

1. both sides are reduced to their distinct five-column values;
2. each value is placed on a grid of cells twice the tolerance wide in
   distance and total, so any match lies in the same cell or in the nearer
   neighbour;
3. the probe values are expanded to those 2 x 2 cells and equi-joined on
   (key, cell) with the other side, and the exact tolerance test is applied to
   those few candidates;
4. the original rows are then semi- or anti-joined on the matched values,
   which are unique, so repeats of a row cost nothing extra.

A key held by a third of all rows is thus reduced in step 1 and split by the
cells in step 3; the join is planned by Spark (adaptive execution turns it
into a broadcast join when a side turns out small at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import cents, in_period
from fareline.operators.profiling import boundary_rows
from fareline.schemas import DROPOFF, MATCH_COLUMNS, MONEY_COLUMNS, PICKUP, TRIP_COLUMNS

TOLERANCE = 0.01
MILLION = 1_000_000
KEY_COLUMNS = [PICKUP, DROPOFF, "VendorID"]
NEAR_COLUMNS = ["trip_distance", "total_amount"]


def _values(df: DataFrame, extra: list[str]) -> DataFrame:
    cols = extra + MATCH_COLUMNS
    return df.select(*cols).dropna(subset=MATCH_COLUMNS).distinct()


def _units(value: Column) -> Column:
    """A distance or an amount in whole millionths, which compare exactly where
    differences of doubles do not (10.01 - 10.00 is just under a cent)."""
    return F.round(value * MILLION).cast("long")


def near(a: Column, b: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two values differ by strictly less than the tolerance."""
    return F.abs(_units(a) - _units(b)) < round(tolerance * MILLION)


def _cells(c: str, tolerance: float) -> tuple[Column, Column]:
    """The value's grid cell and the nearer of the two cells beside it."""
    half = round(tolerance * MILLION)
    at = F.floor(_units(F.col(c)) / half)
    cell = F.floor(at / 2)
    return cell, F.when(at == 2 * cell, cell - 1).otherwise(cell + 1)


def matched_pairs(
    left: DataFrame,
    right: DataFrame,
    tolerance: float = TOLERANCE,
    extra: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Pairs of distinct (left value, right value) that match within ``tolerance``.

    ``extra`` columns must also be equal (for example the file name);
    ``carry`` columns of the right side are kept with its values (for example
    where a row came from). Output columns are the left value's columns and
    ``r_``-prefixed right ones."""
    extra = extra or []
    carry = carry or []
    lv = _values(left, extra)
    # Only right rows whose key occurs on the left can match; cut the right
    # side down to those before taking its distinct values.
    keys = lv.select(*extra, *KEY_COLUMNS).distinct()
    rv = (
        right.select(*extra, *carry, *MATCH_COLUMNS)
        .dropna(subset=MATCH_COLUMNS)
        .join(keys, extra + KEY_COLUMNS, "left_semi")
        .distinct()
    )
    rv = rv.select(
        *[F.col(c).alias(f"r_{c}") for c in extra + carry + MATCH_COLUMNS],
        _cells("trip_distance", tolerance)[0].alias("cd"),
        _cells("total_amount", tolerance)[0].alias("ct"),
    )
    lx = lv.select("*", F.explode(F.array(*_cells("trip_distance", tolerance))).alias("cd")).select(
        "*", F.explode(F.array(*_cells("total_amount", tolerance))).alias("ct")
    )
    cond = [F.col(c) == F.col(f"r_{c}") for c in extra + KEY_COLUMNS] + [
        lx["cd"] == rv["cd"],
        lx["ct"] == rv["ct"],
    ]
    joined = lx.join(rv, cond, "inner").where(
        near(F.col("trip_distance"), F.col("r_trip_distance"), tolerance)
        & near(F.col("total_amount"), F.col("r_total_amount"), tolerance)
    )
    return joined.select(*extra, *MATCH_COLUMNS, *[f"r_{c}" for c in carry + MATCH_COLUMNS]).distinct()


def present_values(probe: DataFrame, table: DataFrame, tolerance: float = TOLERANCE, extra: list[str] | None = None) -> DataFrame:
    """Distinct probe values that have a match in ``table``."""
    extra = extra or []
    return matched_pairs(probe, table, tolerance, extra).select(*extra, *MATCH_COLUMNS).distinct()


def rows_present(probe: DataFrame, staging: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Probe rows that staging already holds; repeated probe rows all appear."""
    return probe.join(present_values(probe, staging, tolerance), MATCH_COLUMNS, "left_semi").select(*probe.columns)


def rows_absent(probe: DataFrame, staging: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Probe rows that staging does not hold, including every probe with a NULL
    in a matched column. With ``rows_present`` it makes up the whole probe."""
    return probe.join(present_values(probe, staging, tolerance), MATCH_COLUMNS, "left_anti").select(*probe.columns)


def end_row_matches(ends: DataFrame, table: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The ``source_file`` and ``boundary`` of end rows that ``table`` holds, with
    the other columns of the matching rows. There are two end rows per file, so
    they go to every task and the table is scanned where it lies."""
    near_rows = [near(F.col(f"t.{c}"), F.col(f"e.{c}"), tolerance) for c in NEAR_COLUMNS]
    cond = [F.col(f"t.{c}") == F.col(f"e.{c}") for c in KEY_COLUMNS]
    others = [F.col(f"t.{c}") for c in table.columns if c not in MATCH_COLUMNS and c not in ("source_file", "boundary")]
    joined = table.alias("t").join(F.broadcast(ends.alias("e")), cond).where(near_rows[0] & near_rows[1])
    return joined.select("e.source_file", "e.boundary", *others)


def batch_loaded(deliveries: DataFrame, staging: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per delivered file: loaded when both its earliest- and latest-pickup rows are present.

    Only the two ends are checked, so a file missing middle rows counts as
    loaded; a file without any pickup time is not loaded."""
    ends = boundary_rows(deliveries, MATCH_COLUMNS)
    matches = end_row_matches(ends, staging, tolerance)
    flagged = matches.groupBy("source_file").agg((F.count_distinct("boundary") == 2).alias("loaded"))
    files = deliveries.select("source_file").distinct()
    return files.join(flagged, "source_file", "left").select(
        "source_file", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded")
    )


def batch_counts_match(deliveries: DataFrame, staging: DataFrame) -> DataFrame:
    """Per delivered file: loaded when staging holds exactly as many rows from it.

    Catches partial and doubled loads that the two-ends check cannot see."""
    incoming = deliveries.groupBy("source_file").agg(F.count(F.lit(1)).alias("incoming_rows"))
    staged = staging.groupBy(F.col("source_filename").alias("source_file")).agg(
        F.count(F.lit(1)).alias("staged_rows")
    )
    out = incoming.join(staged, "source_file", "left").select(
        "source_file", "incoming_rows", F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows")
    )
    return out.withColumn("loaded", F.col("incoming_rows") == F.col("staged_rows"))


def raw_needs_refresh(staging: DataFrame, raw: DataFrame, year: int = 2024) -> DataFrame:
    """One row: staging's rows in ``year``, raw's rows, and whether raw must be rebuilt.

    Both counts come from one pass over the union of the two tables, so no
    join is needed. Equal counts are taken as equal contents."""
    s = staging.where(in_period(PICKUP, year)).select(F.lit(1).alias("s"), F.lit(0).alias("r"))
    r = raw.select(F.lit(0).alias("s"), F.lit(1).alias("r"))
    counts = s.unionByName(r).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("staging_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("raw_rows"),
    )
    return counts.withColumn(
        "needs_refresh", (F.col("raw_rows") == 0) | (F.col("raw_rows") != F.col("staging_rows"))
    )


def resent_diff(first: DataFrame, resent: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per re-sent file: rows kept from, new in, and withdrawn since its first delivery.

    Both inputs carry ``source_file`` and are in staging types. A re-sent row
    is kept when it matches some first-delivery row of the same file; a
    first-delivery row is withdrawn when no re-sent row matches it."""
    files = resent.select("source_file").distinct()
    # there is a name for each month, so the first deliveries are filtered where they lie
    first = first.join(F.broadcast(files), "source_file", "left_semi")
    key = ["source_file"]
    pairs = matched_pairs(resent, first, tolerance, key)
    kept_vals = pairs.select(*key, *MATCH_COLUMNS).distinct().withColumn("hit", F.lit(1))
    hit_first = (
        pairs.select(*key, *[F.col(f"r_{c}").alias(c) for c in MATCH_COLUMNS]).distinct().withColumn("hit", F.lit(1))
    )
    rs = resent.join(kept_vals, key + MATCH_COLUMNS, "left").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("resent_rows"), F.count("hit").alias("kept_rows")
    )
    fs = first.join(hit_first, key + MATCH_COLUMNS, "left").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("first_rows"), F.count("hit").alias("matched_first")
    )
    out = rs.join(fs, "source_file", "left")
    return out.select(
        "source_file",
        "resent_rows",
        F.coalesce(F.col("first_rows"), F.lit(0)).cast("long").alias("first_rows"),
        "kept_rows",
        (F.col("resent_rows") - F.col("kept_rows")).alias("new_rows"),
        (F.coalesce(F.col("first_rows"), F.lit(0)) - F.coalesce(F.col("matched_first"), F.lit(0)))
        .cast("long")
        .alias("withdrawn_rows"),
    )


#: What makes rows of two deliveries the same trip when money is in question.
TRIP_KEY = [c for c in TRIP_COLUMNS if c not in MONEY_COLUMNS]


def fare_corrections(first: DataFrame, resent: DataFrame) -> DataFrame:
    """Trips whose total a re-sent file corrected, with the total before and after.

    Both deliveries have staging types and ``source_file``. Of a trip's rows, those
    with the same total on both sides cancel one for one; the rest pair up in order
    of their totals, and rows left over on one side are no corrections. Rows with
    equal totals are counted, not listed, until they are paired, so a trip repeated
    any number of times stays small."""
    key = ["source_file", *TRIP_KEY]
    files = resent.select("source_file").distinct()  # a name for each month
    sides = first.join(F.broadcast(files), "source_file", "left_semi").withColumn("n", F.lit(1)).unionByName(resent.withColumn("n", F.lit(-1)))
    totals = sides.where("total_amount is not null").groupBy(*key, cents("total_amount").alias("total_c")).agg(F.sum("n").alias("n")).where("n != 0")
    was_first, rows = F.col("n") > 0, F.abs("n")
    trip = Window.partitionBy(*key)
    below = F.sum(rows).over(Window.partitionBy(*key, was_first).orderBy("total_c")) - rows
    pairs = F.least(F.sum(F.when(was_first, rows).otherwise(0)).over(trip), F.sum(F.when(was_first, 0).otherwise(rows)).over(trip))
    placed = totals.select("*", below.alias("below"), pairs.alias("pairs")).where("below < pairs")
    place = F.explode(F.sequence("below", F.least(F.col("below") + rows, F.col("pairs")) - 1)).alias("place")
    return (
        placed.select(*key, "n", "total_c", place)
        .groupBy(*key, "place")
        .agg((F.max(F.when(was_first, F.col("total_c"))) / 100.0).alias("total_before"), (F.max(F.when(~was_first, F.col("total_c"))) / 100.0).alias("total_after"))
        .drop("place")
    )
