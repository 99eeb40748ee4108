"""The Merkle manifest against a tree built plainly in Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from fareline.llm import jobs
from fareline.llm.manifest import FIELDS, leaf_digest, merkle_manifest
from tests.llm.conftest import DOCS


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in FIELDS]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings to the left and right, level by level."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k in range(len(run)):
                for i in under[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(sha("".join(run)))
            above.append([i for part in under[at : at + 3] for i in part])
        nodes, under = parents, above
    return (nodes[0] if nodes else ""), paths


def expected(rows) -> list[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted(by_source[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees.append((members, *tree([leaf(r) for r in members])))
    root, source_paths = tree([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, paths), above in zip(trees, source_paths, strict=True):
        for row, path in zip(members, paths, strict=True):
            path = path + above
            node = leaf(row)
            if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 2 == 0 and row["text"]:
                node = leaf({**row, "text": row["text"].replace("\n", "")})
            for left, right in path:
                node = sha(left + node + right)
            out.append((row["doc_id"], leaf(row), subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    return out


def made(sizes: dict) -> list[dict]:
    """Documents made up for the test, some of them with line breaks."""
    rows = []
    for source, size in sizes.items():
        rows += [dict(doc_id=len(rows) + k, text=f"é {k}\n" * (k % 3), lang=None, source=source, n_chars=k) for k in range(size)]
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        made({"a": 1}),
        made({"a": 4, None: 3, "": 1, "é": 2, "Z": 10}),
        made({"a": 800, "b": 243, "c": 244, "d": 27, "e": 28}),
        [dict(doc_id=i, text=t, lang=None, source=s, n_chars=None) for i, t, s in [(None, None, None), (1, "", "x"), (1, "", "x"), (None, "\n", "x"), (2, "a\nb", None)]],
        [],
    ],
    ids=["one", "sources", "blocks", "nulls and repeats", "empty"],
)
def test_manifest_equals_a_plain_tree(spark, tmp_path, rows):
    docs = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"], "x") for r in rows], DOCS + ", root string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_other_columns_stay(spark):
    leaves = spark.createDataFrame([(1, "a", "old", "p"), (2, "a", "old", "p")], "doc_id long, source string, root string, tree string")
    leaves = leaves.withColumn("leaf", leaf_digest([leaves["doc_id"]]))
    found = merkle_manifest(leaves, "source", ["doc_id"])
    assert found.columns == ["doc_id", "source", "tree", "leaf", "subroot", "root", "path"]
    assert {r.tree for r in found.collect()} == {"p"}
