"""Vector codes against Lloyd's rounds written out plainly in Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from fareline.llm import jobs
from fareline.llm.vector_codes import assigned, compress_vectors, cover_tree, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, code int, row string"


def plain_codes(rows):
    """(vec_id, code, error, label_error, codebooks' hash) of each row kept."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // 8
    books, codes, errors = [], [""] * len(kept), [0] * len(kept)
    for part in range(8):
        points = [v[part * width : (part + 1) * width] for _, v, _ in kept]
        book = points[:16]

        def nearest(point):
            return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), k) for k, entry in enumerate(book))

        for _ in range(6):
            members = defaultdict(list)
            for point in points:
                members[nearest(point)[1]].append(point)
            book = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else entry for k, entry in enumerate(book)]
        for k, point in enumerate(points):
            error, entry = nearest(point)
            codes[k] += f"{entry:02x}"
            errors[k] += error
        books += [x for entry in book for x in entry]
    of_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors, strict=True):
        of_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(i, code, error, of_label[label], digest) for (i, _, label), code, error in zip(kept, codes, errors, strict=True)]


def vectors(count, size=16, seed=1):
    rnd = random.Random(seed)
    return [(k, [float(np.float32(rnd.gauss(0, 0.2))) for _ in range(size)], k % 3 or None) for k in range(count)]


@pytest.mark.parametrize(
    "rows",
    [
        vectors(700),
        vectors(5),
        vectors(40) + [(100 + k, vectors(1)[0][1], 1) for k in range(300)],
        vectors(30) + [(50, None, 1), (51, [None] * 16, 1), (52, [math.nan] + [0.0] * 15, 2), (53, [math.inf] + [0.0] * 15, None), (54, [300.0] * 16, 2)],
    ],
    ids=["many", "fewer than entries", "copies", "odd"],
)
def test_codes_equal_plain_rounds(spark, tmp_path, rows):
    spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(r) for r in jobs.embedding_codes(spark, str(tmp_path)).collect()) == plain_codes(rows)


def test_tree_assigns_like_a_full_comparison():
    rnd = np.random.default_rng(3)
    for largest, dimensions in ((40, 2), (3000, 8), (2**26, 3)):
        groups = rnd.integers(-largest, largest, (12, dimensions))
        points = np.clip(groups[rnd.integers(0, 12, 3000)] + rnd.integers(-largest // 20, largest // 20 + 1, (3000, dimensions)), -largest, largest)
        entries, tree = points[:9], cover_tree(points)
        whole, entry, compared, single = assigned(tree, points, entries)
        found = np.full(len(points), -1)
        found[compared] = single
        for node, k in zip(tree.nodes[whole], entry, strict=True):
            assert (found[tree.order[node["start"] : node["stop"]]] == -1).all()
            found[tree.order[node["start"] : node["stop"]]] = k
        exact = np.array([((points - e) ** 2).sum(1) for e in entries]).T
        assert (squared_distances(points, entries) == exact).all()
        assert (found == exact.argmin(1)).all()
        assert len(compared) < len(points)


def test_unequal_lengths_and_missing_rows(spark):
    codes, codebooks = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert (codes.columns, codes.count(), codebooks) == (["vec_id", "label", "row", "code", "error"], 0, [])
    rows = [(None, [0.5] * 9, 1, 1, "a"), (1, [], 1, 1, "b"), (1, [0.5], None, 1, "c"), (None, [1e30] * 3, 2, 1, "d")]
    codes, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {r.row: r.error for r in codes.collect()} == dict.fromkeys("abcd", 0)
    assert [len(part[0]) for part in codebooks] == [2] * 8
