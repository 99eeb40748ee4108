"""Leaked benchmark items against a comparison of every document with every item."""

import random

import numpy as np

from fareline.llm.benchmark_leaks import BLOCK_WORDS, FEATURES, FEW_PASSAGES, benchmark_leaks, corpus_passages, latent_space, word_rarity


def words(rnd, n):
    """Words of which some are far more frequent than others."""
    return [f"w{int(3000 * rnd.random() ** 3)}" for _ in range(n)]


def common_length(a, b):
    """The length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for k, y in enumerate(b):
            before, row[k + 1] = row[k + 1], before + 1 if x == y else max(row[k], row[k + 1])
    return row[-1]


def test_edited_items_are_found_in_groups_of_any_size(spark, docs_of):
    rnd = random.Random(21)
    items = [words(rnd, rnd.randrange(12, 90)) for _ in range(50)]
    texts = []
    for k in range(80):
        item = list(items[k % 50]) if k < 60 else []
        for at in rnd.sample(range(len(item) * 3 // 4), len(item) // 5):  # the answer at the end stays
            item[at] = rnd.choice(["", f"new{at}", f"{item[at]} and"])
        texts.append(" ".join([*words(rnd, rnd.randrange(120)), *item, *words(rnd, rnd.randrange(120))]).split())
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if common_length(item, text) >= 0.6 * len(item)}
    planted = {(k, k % 50) for k in range(60)}
    assert planted <= want
    docs = docs_of([(k, " ".join(text)) for k, text in enumerate(texts)])
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    for group_bytes in (2**20, 4000):
        found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark, group_bytes=group_bytes).collect()}
        assert found <= want and len(found & planted) >= 0.95 * len(planted)


def test_word_rarity_and_sample_of_odd_texts(docs_of, odd_rows):
    docs = docs_of(odd_rows)
    rarity, documents = word_rarity(docs)
    assert len(rarity) == FEATURES and documents == len(odd_rows) and (rarity > 0).all()
    # three texts of one word, two of eight words, every passage of the very long one
    passages = [r.features for r in corpus_passages(docs).collect()]
    assert len(passages) == 3 + 2 + -(-30_000 // BLOCK_WORDS)
    assert sum(map(len, passages)) == 2 * (3 + 2 * 8 + 30_000)


def test_latent_space_is_that_of_every_passage(spark, docs_of):
    rnd = random.Random(5)
    docs = docs_of([(k, " ".join(words(rnd, 400))) for k in range(60)])
    rarity, _ = word_rarity(docs)
    passages = corpus_passages(docs)
    rows = [np.frombuffer(r.features, "<u2") for r in passages.collect()]
    assert len(rows) == 60 * -(-400 // BLOCK_WORDS)
    used = np.unique(np.concatenate(rows))[::3]
    matrix = np.array([np.bincount(row, minlength=FEATURES)[used] * rarity[used] for row in rows])
    matrix /= np.maximum(1e-9, np.linalg.norm(matrix, axis=1, keepdims=True))
    squares, turn = np.linalg.eigh(matrix.T @ matrix)
    strong = squares > 1e-4 * squares[-1]
    want = turn[:, strong] / np.sqrt(squares[strong] + FEW_PASSAGES)
    found = latent_space(passages, used, rarity, rank=len(used), sketch=1)[:, :-1]
    assert np.allclose(found @ found.T, want @ want.T, atol=1e-3 * np.abs(want @ want.T).max())


def test_empty_documents_and_items_without_words(spark, docs_of, odd_rows):
    benchmark = spark.createDataFrame([(1, "some words to look for"), (2, " "), (3, None), (None, "one")], "item_id long, text string")
    assert benchmark_leaks(docs_of(odd_rows).limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs_of(odd_rows), benchmark.filter("item_id > 1")).count() == 0
