"""Gapless numbering of the rows of each group, without sending a whole group
to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 50_000


def with_positions(rows: DataFrame, group: str, order: list[str], name: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Number the rows of each group from 0 without gaps in a new column.

    A group is cut into parts by a hash of the order columns, in proportion to
    its size; each part is sorted and numbered on its own and starts where the
    parts before it end. Rows that agree in all order columns may take each
    other's numbers. ``rows`` is read three times, so it should be a stored or
    cheap table; its group column has no nulls.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
    cut = rows.join(parts, group).withColumn("_part", F.pmod(F.xxhash64(*order), F.col("_parts"))).drop("_parts")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within: Column = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        cut.withColumn("_within", within)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_part", "_within", "_start")
    )
