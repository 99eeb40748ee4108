"""Compressed codes of vectors: one byte-sized codebook entry for each of several
equal parts, with codebooks trained by Lloyd's rounds over all vectors.

Each task arranges its vectors in cover trees, one for each part position. A node
covers all vectors within its radius; running sums in tree order give their sum. In a round,
a node that is nearer to one entry than to any other by more than twice its
radius hands over all its vectors at once, by the triangle inequality; only
other nodes are opened, down to exact comparisons of single vectors. What leaves
a task is a count and a sum for each entry.

All arithmetic on vectors is in whole numbers, so results do not depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component becomes the whole number floor(SCALE * x), within LARGEST.
SCALE = 4096
LARGEST = 2**26
#: Vectors of one tree; and as many in a node as are compared one by one.
TREE_VECTORS = 4096
LEAF_VECTORS = 32
#: How much smaller the radius of a node's children is.
SHRINK = 0.7

TREES = "keys binary, vectors binary, trees array<struct<nodes: binary, points: binary>>"
SUMS = "part int, entry int, members long, sums array<long>"
CODES = "key long, code string, error long"


#: A node covers the points from ``start`` to ``stop`` in tree order, all within
#: ``radius`` of the point ``centre``; its children, from ``child`` on, follow
#: each other.
NODE = np.dtype([("centre", "<i4"), ("radius", "<f4"), ("start", "<i4"), ("stop", "<i4"), ("child", "<i4"), ("children", "<i4")])


@dataclass
class CoverTree:
    """``nodes`` level by level, and the points that they cover in tree ``order``."""

    nodes: np.ndarray
    order: np.ndarray

    def packed(self) -> dict[str, bytes]:
        return {"nodes": self.nodes.tobytes(), "points": self.order.astype("<u2").tobytes()}

    @classmethod
    def unpacked(cls, row: dict[str, bytes]) -> CoverTree:
        return cls(np.frombuffer(row["nodes"], NODE), np.frombuffer(row["points"], "<u2").astype(np.int64))


def cover_tree(points: np.ndarray) -> CoverTree:
    """A cover tree over the rows of ``points`` (whole numbers, one at least).

    The first child of a node keeps its centre; each further one is centred on a
    vector that no child before covers."""
    exact = points.astype(float)
    order = np.arange(len(points))
    level = [(0, len(points), 0, np.sqrt(((exact - exact[0]) ** 2).sum(1)))]
    nodes: list[tuple[int, int, int, float]] = []  # start, stop, centre, radius
    links: list[tuple[int, int]] = []
    while level:
        below = []
        next_level = len(nodes) + len(level)
        for start, stop, centre, distances in level:
            radius = float(distances.max())
            nodes.append((start, stop, centre, radius))
            first = next_level + len(below)
            if stop - start > LEAF_VECTORS and radius > 0:
                members, at = order[start:stop].copy(), start
                reach = SHRINK * radius
                while len(members):
                    near = distances <= reach
                    covered = members[near]
                    order[at : at + len(covered)] = covered
                    below.append((at, at + len(covered), centre, distances[near]))
                    at += len(covered)
                    members = members[~near]
                    if len(members):
                        centre = members[0]
                        distances = np.sqrt(((exact[members] - exact[centre]) ** 2).sum(1))
            links.append((first, next_level + len(below) - first))
        level = below
    found = np.zeros(len(nodes), NODE)
    for name, column in zip(("start", "stop", "centre"), list(zip(*nodes, strict=True))[:3], strict=True):
        found[name] = column
    found["radius"] = np.nextafter(np.array([n[3] for n in nodes], "<f4"), np.float32(np.inf))
    found["child"], found["children"] = zip(*links, strict=True)
    return CoverTree(found, order)


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of the given spans, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number points and entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 2**53:  # exact in floating point too, where products are fast
        points, entries = points.astype(float), entries.astype(float)
        return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)
    return np.stack([((points - entry) ** 2).sum(1) for entry in entries], axis=1)


def assigned(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which nodes go to an entry as a whole, that entry, and the points that
    were compared on their own with theirs; the first of equally near entries."""
    whole, whole_entry, single = [], [], []
    frontier = np.zeros(1, np.int64)
    while len(frontier):
        nodes = tree.nodes[frontier]
        distances = np.sqrt(squared_distances(points[nodes["centre"]], entries))
        rows, best = np.arange(len(frontier)), distances.argmin(1)
        near = distances[rows, best]
        distances[rows, best] = np.inf
        # a little more than twice the radius makes up for rounding
        sure = distances.min(1) - near > 2 * nodes["radius"] + 1e-6 * (1 + near)
        whole.append(frontier[sure])
        whole_entry.append(best[sure])
        opened = nodes[~sure]
        leaves, opened = opened[opened["children"] == 0], opened[opened["children"] > 0]
        single.append(tree.order[_spans(leaves["start"], leaves["stop"] - leaves["start"])])
        frontier = _spans(opened["child"], opened["children"])
    compared = np.concatenate(single)
    return np.concatenate(whole), np.concatenate(whole_entry), compared, squared_distances(points[compared], entries).argmin(1)


def _vectors(row: dict, parts: int) -> np.ndarray:
    """A tree row's vectors, cut into parts: vector, part, component."""
    vectors = np.frombuffer(row["vectors"], "<i4").astype(np.int64)
    return vectors.reshape(len(row["keys"]) // 8, parts, -1)


def _planted(width: int, parts: int):
    """Arranges the vectors of a task in trees, a bounded number at a time."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_VECTORS):
                rows = batch.slice(at, TREE_VECTORS)
                vectors = np.zeros((rows.num_rows, width), np.int64)
                column = rows.column("vector")
                lengths = column.value_lengths().to_numpy(zero_copy_only=False)
                vectors[np.repeat(np.arange(rows.num_rows), lengths), _spans(np.zeros_like(lengths), lengths)] = column.flatten().to_numpy()
                cut = vectors.reshape(rows.num_rows, parts, -1)
                trees = [cover_tree(cut[:, part]).packed() for part in range(parts)]
                keys = rows.column("key").to_numpy().astype("<i8").tobytes()
                planted = pa.array([trees], pa.list_(pa.struct({"nodes": pa.binary(), "points": pa.binary()})))
                yield pa.record_batch([pa.array([keys]), pa.array([vectors.astype("<i4").tobytes()]), planted], names=["keys", "vectors", "trees"])

    return plant


def _summed(codebooks: np.ndarray):
    """Counts and sums what each entry of each part gets from a task's trees."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                vectors = _vectors(row, parts)
                for part in range(parts):
                    tree = CoverTree.unpacked(row["trees"][part])
                    whole, whole_entry, compared, entry = assigned(tree, vectors[:, part], codebooks[part])
                    start, stop = tree.nodes["start"][whole], tree.nodes["stop"][whole]
                    before = np.cumsum(np.concatenate((np.zeros_like(vectors[:1, part]), vectors[tree.order, part])), axis=0)
                    np.add.at(members[part], whole_entry, stop - start)
                    np.add.at(sums[part], whole_entry, before[stop] - before[start])
                    np.add.at(members[part], entry, 1)
                    np.add.at(sums[part], entry, vectors[compared, part])
        part, entry = np.nonzero(members)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(members[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["part", "entry", "members", "sums"])

    return add


def _coded(codebooks: np.ndarray):
    """The entries of each vector and its squared distance from them."""
    parts = len(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                vectors = _vectors(row, parts)
                codes, errors = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
                for part in range(parts):
                    tree = CoverTree.unpacked(row["trees"][part])
                    whole, whole_entry, compared, entry = assigned(tree, vectors[:, part], codebooks[part])
                    sizes = tree.nodes["stop"][whole] - tree.nodes["start"][whole]
                    codes[tree.order[_spans(tree.nodes["start"][whole], sizes)], part] = np.repeat(whole_entry, sizes)
                    codes[compared, part] = entry
                    errors += ((vectors[:, part] - codebooks[part][codes[:, part]]) ** 2).sum(1)
                keys = pa.array(np.frombuffer(row["keys"], "<i8"))
                yield pa.record_batch([keys, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], names=["key", "code", "error"])

    return code


def whole_numbers(vector: Column) -> Column:
    """The components as whole numbers; null where the vector is null or has a
    component that is null or not finite."""
    known = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = F.lit(LARGEST / SCALE)
    return F.when(known, F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double"), -most), most) * SCALE).cast("int")))


def compress_vectors(
    rows: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[list[list[int]]]]:
    """Adds ``code`` (two hexadecimal digits for each part) and ``error`` (the
    squared distance from the coded vector) to the rows, without ``vector``; and
    returns the codebooks as part, entry, component.

    Rows go whose vector is null or has a component that is null or not finite.
    Codebooks start as the vectors of the ``entries`` rows that come first by
    ``order`` (null last, then by vector), fewer if there are no more. Vectors
    shorter than the longest, or whose length is no multiple of ``parts``, are
    filled up with zeros. Components beyond ``LARGEST / SCALE`` (16,384) count
    as that. Columns named ``code`` and ``error`` are replaced. An empty table
    gives no rows and no codebooks.
    """
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    kept = rows.select(F.struct(*[rows[c] for c in others]).alias("row"), rows[order].alias("order"), whole_numbers(rows[vector]).alias("vector"))
    kept = stored(kept.filter("vector is not null").withColumn("key", F.monotonically_increasing_id()), "whole-vectors")
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return kept.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    width = max(-(-longest // parts), 1) * parts
    first = [r["vector"] for r in kept.orderBy(F.asc_nulls_last("order"), "vector").limit(entries).collect()]
    codebooks = np.array([v + [0] * (width - len(v)) for v in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    trees = stored(kept.select("key", "vector").mapInArrow(_planted(width, parts), TREES), "cover-trees")
    for _ in range(rounds):
        sums = [F.sum(F.col("sums")[k]).alias(f"sum_{k}") for k in range(width // parts)]
        found = trees.mapInArrow(_summed(codebooks), SUMS).groupBy("part", "entry").agg(F.sum("members").alias("members"), *sums).collect()
        codebooks = codebooks.copy()
        for part, entry, members, *totals in found:
            codebooks[part, entry] = [total // members for total in totals]
    coded = trees.mapInArrow(_coded(codebooks), CODES)
    return kept.select("key", "row").join(coded, "key").select("row.*", "code", "error"), codebooks.tolist()


def codebooks_digest(codebooks: list[list[list[int]]]) -> str:
    """The SHA-256 of all components in order, joined by commas."""
    return hashlib.sha256(",".join(str(x) for part in codebooks for entry in part for x in entry).encode()).hexdigest()
