"""Groups of rows in sorted Arrow batches, and groups joined by links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, one table a key, from batches sorted by it. Holds
    one batch and one group at a time; the key has no nulls."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows]).combine_chunks()
        keys = rows.column(key).to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            yield rows.slice(start, stop - start)
        held = rows.slice(starts[-1])
    if held is not None:
        yield held


def linked_groups(links: DataFrame) -> DataFrame:
    """The connected group of every node of ``links`` (``a``, ``b``): ``node``
    and ``group``, the smallest node that it is linked with over any distance.

    In turn each node hands its larger neighbours, then its smaller ones, to its
    smallest neighbour, until every node is linked with the smallest of its
    group alone. No step gathers a group, and links never grow in number.
    """

    def to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        """Pairs (node, neighbour) become links between the node's neighbours
        and the smallest of them and the node."""
        smallest = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("neighbour")).alias("smallest"))
        joined = pairs.join(smallest, "node")
        if larger:
            return joined.filter("neighbour > node").select(F.col("neighbour").alias("a"), F.col("smallest").alias("b"))
        return joined.select(F.col("neighbour").alias("a"), F.col("smallest").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b"))
        )

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links = stored(links, "links")
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("neighbour"))
        )
        large = to_smallest(both, larger=True).filter("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour"))
        links = stored(to_smallest(down, larger=False).filter("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    )
