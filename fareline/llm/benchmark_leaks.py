"""Benchmark items that stand in documents, found by latent semantic retrieval
and confirmed word by word.

1. Words are weighted by how few passages of the corpus hold them (TF-IDF).
2. A distributed randomised singular value decomposition of all passages of the
   corpus, together with the benchmark's items, gives a latent space. Each
   direction is scaled down by its singular value, so that common matters don't
   outweigh what tells items apart. What the space leaves out is kept as a random
   sketch, so that items on matters rare in the corpus are found too.
3. Every document is read in overlapping passages. Those that point the way of an
   item, by their cosine, and reach far enough are candidates.
4. A candidate counts as a leak if the longest common subsequence with the item
   covers most of the item, and most of its end, where the answer stands. So
   edited and paraphrased copies count, and passages on the same matter do not.

Upper and lower case count alike. The corpus is cut into passages once, which are
stored as two bytes a word. The benchmark stays a table: its items are sought a group
of bounded size at a time. Each group reads the stored passages once, to learn its
space, and the corpus once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored, text_or_empty
from fareline.llm.words import text_bytes, text_slices, word_hashes

FEATURE_BITS = 16
BLOCK_WORDS = 32
PASSAGE_BLOCKS = 2
#: Dimensions of the latent space, and of the sketch of what it leaves out.
RANK = 64
SKETCH = 64
#: Directions that hardly more passages than this share, or than this part of all
#: passages, are not scaled down much.
FEW_PASSAGES = 16
FEW_OF_ALL = 1 / 2048
#: Passages multiplied at a time, and tasks that add up the products.
PASSAGES_AT_ONCE = 1024
ADDING_TASKS = 16
#: About how much text of the benchmark is sought at a time.
GROUP_BYTES = 2**20
LEAST_COSINE = 0.35
#: A passage's projection on the item, as a share of the item's own length.
LEAST_COVER = 0.4
ITEM_SHARE = 0.6
ANSWER_SHARE = 0.6
ANSWER_WORDS = 0.25

FEATURES = 2**FEATURE_BITS
LEAKS = "doc_id long, item_id long, first_word long, last_word long, cosine double, item_share double, answer_share double"


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _blocks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``BLOCK_WORDS`` words begins, text by text, and the
    first block of each text (one more than texts)."""
    counts = -(-np.diff(bounds) // BLOCK_WORDS)
    first = np.concatenate(([0], np.cumsum(counts)))
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(bounds[:-1], counts) + BLOCK_WORDS * within, first


def word_rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The weight of each word feature: the logarithm of all blocks of words in
    the corpus over those that hold the feature. Also the number of documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 2, np.int64)  # then all blocks and all texts
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                words, bounds = word_hashes(texts)
                starts, _ = _blocks(bounds)
                held[-2:] += len(starts), len(texts)
                if len(words):
                    ends = np.minimum(starts + BLOCK_WORDS, np.repeat(bounds[1:], -(-np.diff(bounds) // BLOCK_WORDS)))
                    places = starts[:, None] + np.arange(BLOCK_WORDS)
                    rows = np.where(places < ends[:, None], _features(words)[np.minimum(places, len(words) - 1)], -1)
                    rows.sort(axis=1)
                    new = rows >= 0
                    new[:, 1:] &= rows[:, 1:] != rows[:, :-1]
                    held[:-2] += np.bincount(rows[new], minlength=FEATURES)
        found = np.flatnonzero(held)
        yield pa.record_batch([pa.array(found), pa.array(held[found])], names=["feature", "blocks"])

    counts = docs.select(F.lower(text_or_empty(docs)).alias("text")).mapInArrow(counted, "feature long, blocks long")
    totals = counts.groupBy("feature").agg(F.sum("blocks").alias("blocks")).toPandas()  # bounded by the number of features
    held = np.zeros(FEATURES + 2)
    held[totals["feature"]] = totals["blocks"]
    return np.log((held[-2] + 1) / (held[:-2] + 1)).astype(np.float32) + np.float32(0.01), int(held[-1])


def corpus_passages(docs: DataFrame) -> DataFrame:
    """The word features of every passage of every document, as 16-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                words, bounds = word_hashes(texts)
                starts, _ = _blocks(bounds)
                offsets = np.append(starts, len(words)).astype("<i4") * 2
                data = _features(words).astype("<u2")
                passages = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.record_batch([passages], names=["features"])

    return stored(docs.select(F.lower(text_or_empty(docs)).alias("text")).mapInArrow(cut, "features binary"), "corpus-passages")


def _multiplied(features: np.ndarray, bounds: np.ndarray, row_of: np.ndarray, rarity: np.ndarray, basis: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Add to ``total`` the transposed TF-IDF matrix of some passages times the
    matrix times a basis. Passages are given as features and where each begins;
    ``row_of`` has the basis's row of a feature, or -1. Returns the rows added to."""
    rows = row_of[features]
    known = rows >= 0
    entries = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32) * np.int32(len(basis)), np.diff(bounds))[known] + rows[known]
    entries.sort()
    firsts = np.flatnonzero(np.diff(entries, prepend=-1))
    if not len(firsts):
        return firsts
    times = np.diff(firsts, append=len(entries))
    of_passage, rows = np.divmod(entries[firsts], np.int32(len(basis)))
    weights = (times * rarity[rows]).astype(np.float32)
    weights /= np.sqrt(np.bincount(of_passage, weights**2)).astype(np.float32)[of_passage]
    projected = np.zeros((len(bounds) - 1, basis.shape[1]), np.float32)
    firsts = np.flatnonzero(np.diff(of_passage, prepend=-1))
    values = basis[rows]
    values *= weights[:, None]
    projected[of_passage[firsts]] = np.add.reduceat(values, firsts)
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    values = projected[of_passage[order]]
    values *= weights[order, None]
    total[rows[firsts]] += np.add.reduceat(values, firsts)
    return rows[firsts]


def latent_space(passages: DataFrame, used: np.ndarray, rarity: np.ndarray, rank: int = RANK, sketch: int = SKETCH) -> np.ndarray:
    """A row for each of the ``used`` features (sorted): where it points in the
    latent space of the passages' TF-IDF matrix, then in a random sketch of what
    the space leaves out.

    One pass multiplies the transposed matrix, the matrix and a random basis; the
    space follows from this product and the basis (Nyström's method). Tasks multiply
    their own rows; the products, whose size the rank and the number of features
    bound, are added up feature by feature.
    """

    def times_transposed(basis: np.ndarray) -> np.ndarray:
        """The transposed matrix times the matrix times a basis."""

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, held = np.zeros(basis.shape), np.zeros(len(used), bool)
            for batch in batches:
                data, bounds = text_bytes(batch.column("features"))
                features, bounds = data.view("<u2"), bounds // 2
                for at in range(0, len(bounds) - 1, PASSAGES_AT_ONCE):
                    some = bounds[at : at + PASSAGES_AT_ONCE + 1]
                    held[_multiplied(features[some[0] : some[-1]], some, row_of, rarity[used], basis, total)] = True
            yield products(total, held)

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, held = np.zeros(basis.shape), np.zeros(len(used), bool)
            for batch in batches:
                rows = batch.column("row").to_numpy()
                values = text_bytes(batch.column("product"))[0].view("<f4").reshape(len(rows), -1)
                np.add.at(total, rows, values)
                held[rows] = True
            yield products(total, held)

        def products(total: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
            values = [v.astype("<f4").tobytes() for v in total[held]]
            return pa.record_batch([pa.array(np.flatnonzero(held)), pa.array(values, pa.binary())], names=["row", "product"])

        kind = "row long, product binary"
        product = np.zeros(basis.shape)
        for row in passages.mapInArrow(multiplied, kind).repartition(ADDING_TASKS, "row").mapInArrow(added, kind).collect():
            product[row["row"]] = np.frombuffer(row["product"], "<f4")
        return product

    row_of = np.full(FEATURES, -1, np.int32)
    row_of[used] = np.arange(len(used))
    few = max(FEW_PASSAGES, FEW_OF_ALL * passages.count())
    random = np.random.default_rng(20240503)
    basis = np.linalg.qr(random.normal(size=(len(used), min(rank, len(used)))))[0].astype(np.float32)
    product = times_transposed(basis)
    least = 1e-6 * np.linalg.norm(product)  # what rounding may hide
    product += least * basis
    core, turn = np.linalg.eigh(basis.T.astype(float) @ product)
    directions, values, _ = np.linalg.svd(product @ (turn / np.sqrt(np.maximum(core, least))), full_matrices=False)
    squares = np.maximum(values**2 - least, 0)
    strong = squares > 1e-4 * squares[0]
    directions, values = directions[:, strong], np.sqrt(squares[strong] + few)
    rest = random.normal(size=(len(used), sketch)) / math.sqrt(sketch)
    rest -= directions @ (directions.T @ rest)
    return np.hstack([directions / values, rest / values[-1]]).astype(np.float32)


def _common_words(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Which words of the item belong to a longest common subsequence."""
    lengths = np.zeros((len(item) + 1, len(passage) + 1), np.int32)
    for k, word in enumerate(item):
        lengths[k + 1, 1:] = np.maximum.accumulate(np.maximum(lengths[k, 1:], (lengths[k, :-1] + 1) * (passage == word)))
    common, at = np.zeros(len(item), bool), len(passage)
    for k in range(len(item), 0, -1):
        if lengths[k, at] > lengths[k - 1, at]:
            common[k - 1] = True
            at = int(np.searchsorted(lengths[k, : at + 1], lengths[k, at])) - 1
    return common


@dataclass
class Retriever:
    """A group of items in the latent space, and what scoring a passage needs."""

    row_of: np.ndarray  # of each feature in `space`, the last row for those of no item
    space: np.ndarray
    item_ids: np.ndarray
    items: list[np.ndarray]
    of_part: np.ndarray
    parts: np.ndarray
    part_lengths: np.ndarray

    def leaks(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple]:
        """Leaks in each text, given as hashed words and where texts begin: the
        text's number, then the columns after ``doc_id``."""
        starts, first = _blocks(bounds)
        if not len(words) or not len(self.parts):
            return []
        rows = self.row_of[_features(words)]
        known = np.flatnonzero(rows < len(self.space) - 1)
        vectors = np.zeros((len(starts), self.space.shape[1]), np.float32)
        of_block = np.searchsorted(starts, known, "right") - 1
        edges = np.flatnonzero(np.diff(of_block, prepend=-1))
        for at in range(0, len(edges), 512):
            a, b = edges[at], edges[at + 512] if at + 512 < len(edges) else len(known)
            vectors[of_block[edges[at : at + 512]]] = np.add.reduceat(self.space[rows[known[a:b]]], edges[at : at + 512] - a)
        of_text = np.searchsorted(first, np.arange(len(starts)), "right") - 1
        single = vectors.copy()
        for ahead in range(1, PASSAGE_BLOCKS):
            joined = np.flatnonzero(of_text[ahead:] == of_text[: len(of_text) - ahead])
            vectors[joined] += single[joined + ahead]
        lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        best: dict[tuple[int, int], tuple] = {}
        step = max(1, 2**21 // len(self.parts))
        for at in range(0, len(starts), step):
            products = vectors[at : at + step] @ self.parts.T
            cosines = products / lengths[at : at + step, None]
            for block, part in zip(*np.nonzero((cosines >= LEAST_COSINE) & (products >= LEAST_COVER * self.part_lengths)), strict=True):
                text, item = int(of_text[at + block]), int(self.of_part[part])
                sought = self.items[item]
                begin = max(bounds[text], starts[at + block] - len(sought))
                end = min(bounds[text + 1], starts[at + block] + BLOCK_WORDS * PASSAGE_BLOCKS + len(sought))
                passage = words[begin:end]
                if np.isin(sought, passage).mean() < ITEM_SHARE:
                    continue
                common = _common_words(sought, passage)
                answer = common[-max(1, round(ANSWER_WORDS * len(common))) :].mean()
                if common.mean() >= ITEM_SHARE and answer >= ANSWER_SHARE and common.mean() > best.get((text, item), (0,) * 6)[4]:
                    place = (int(begin - bounds[text]), int(end - bounds[text]) - 1)
                    best[text, item] = (int(self.item_ids[item]), *place, float(cosines[block, part]), float(common.mean()), float(answer))
        return [(text, *found) for (text, _), found in best.items()]


def learn_retriever(items: pd.DataFrame, passages: DataFrame, rarity: np.ndarray, rank: int = RANK) -> Retriever | None:
    """The given items (``item_id``, ``text`` in lower case) in the latent space of
    the passages and themselves; none if no item has words. Words that no item
    holds tell nothing about any, so the space leaves them out."""
    words, bounds = word_hashes(pa.array(items["text"], pa.string()))
    if not len(words):
        return None
    kept = np.flatnonzero(np.diff(bounds))
    every = [words[bounds[k] : bounds[k + 1]] for k in kept]
    # the last part of a long item reaches back, so that none is short
    cuts = [(n, max(0, min(at, len(item) - BLOCK_WORDS))) for n, item in enumerate(every) for at in range(0, len(item), BLOCK_WORDS)]
    parts = [_features(every[n][at : at + BLOCK_WORDS]) for n, at in cuts]
    used = np.unique(_features(words))
    own = passages.sparkSession.createDataFrame([(part.astype("<u2").tobytes(),) for part in parts], "features binary")
    space = latent_space(passages.union(own), used, rarity, rank) * rarity[used, None]
    row_of = np.full(FEATURES, len(used), np.int32)
    row_of[used] = np.arange(len(used))
    vectors = np.array([space[row_of[part]].sum(axis=0) for part in parts])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    space = np.concatenate([space, np.zeros((1, space.shape[1]), np.float32)])
    return Retriever(row_of, space, items["item_id"].to_numpy()[kept], every, np.array([n for n, _ in cuts]), vectors / lengths[:, None], lengths)


def _leaks_of(docs: DataFrame, retriever: Retriever) -> DataFrame:
    """The leaks of one group of items, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(retriever)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, texts in text_slices(batch.column("text")):
                rows += [(first + text, *rest) for text, *rest in shared.value.leaks(*word_hashes(texts))]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.float64()] * 3
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("doc_id").take(arrays[0]), *arrays[1:]], names=[c.split()[0] for c in LEAKS.split(", ")])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.lower(text_or_empty(docs)).alias("text"))
    leaks = stored(texts.mapInArrow(found, LEAKS), "benchmark-leaks")
    shared.destroy()
    return leaks


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``first_word`` and ``last_word`` bound the part of the document compared
    with the item, ``cosine`` is that of the passage found, ``item_share`` and
    ``answer_share`` are the shares of the item and of its last quarter in the
    longest common subsequence. Null and empty texts hold nothing. Items without
    words or id are left out, and repeated items are one; an empty benchmark gives
    no rows.
    """
    items = benchmark.select(benchmark["item_id"].cast("long").alias("item_id"), F.lower(text_or_empty(benchmark)).alias("text"))
    items = stored(items.filter("item_id is not null").distinct(), "benchmark-items")
    groups = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / group_bytes)
    found = [docs.sparkSession.createDataFrame([], LEAKS)]
    if groups:
        rarity, _ = word_rarity(docs)
        passages = corpus_passages(docs)
    for group in range(groups):
        listed = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").toPandas()
        retriever = learn_retriever(listed, passages, rarity, rank)
        if retriever:
            found.append(_leaks_of(docs, retriever))
    return reduce(DataFrame.union, found)
