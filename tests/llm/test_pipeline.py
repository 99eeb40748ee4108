"""The whole pipeline, and its first and last stage, over small tables made up for
the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from fareline.llm import benchmark_leaks
from tests.llm.conftest import DOCS


def prose(seed: int, words: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("etaoinshrdlu", k=rnd.randrange(2, 9))) for _ in range(words))


def tables(spark, folder, rows, benchmark):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_run_keeps_clean_documents_once(spark, tmp_path, tokenizer, odd_rows):
    leaked, menu = prose(1), "Home | News | Contact"
    rows = [(i, t, None, None, None) for i, t in odd_rows]
    rows += [(100 + k, f"{menu}\n{prose(100 + k)}", None, "s", 1) for k in range(12)]
    rows += [(200, prose(200), None, "s", 1), (201, prose(200), None, "s", 1), (300, f"{prose(300)} {leaked} {prose(301)}", None, "s", 1)]
    folder = tables(spark, tmp_path, rows, [(1, leaked), (2, None), (None, "")])
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id].append(r)
    assert {*range(100, 112), 200, 3, 4, 6} <= pieces.keys() and not {1, 2, 201, 300} & pieces.keys()
    whole = Tokenizer.from_str(tokenizer)
    for doc_id, text in [(100, f"{menu}\n{prose(100)}"), (101, prose(101)), (200, prose(200))]:
        (piece,) = pieces[doc_id]
        assert np.frombuffer(piece.ids, "<u4").tolist()[:-1] == whole.encode(text, add_special_tokens=False).ids


def test_run_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [(1, prose(1))])).count() == 0


def test_unknown_languages_keep_texts_with_letters(docs_of, spark):
    rows = [(1, "12 34"), (2, None), (3, "слово"), (4, "")]
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs_of(rows), "").collect()] == [3]


def test_language_stage_learns_from_every_text(spark, docs_of, monkeypatch):
    networks, identify = [], corpus_pipeline.identify
    monkeypatch.setattr(corpus_pipeline, "identify", lambda docs, network: networks.append(network) or identify(docs, network))
    texts = {"x": [prose(k, 30 * k) for k in range(1, 20)], "y": [prose(k, 400).upper() for k in range(5)]}
    docs = docs_of(enumerate(texts["x"] * 2), "x").union(docs_of(enumerate(texts["y"]), "y")).union(docs_of([(50, prose(50)), (51, None)]))
    assert corpus_pipeline.known_language(spark, docs, "").count() > 0
    assert networks[0].learned_bytes == sum(len(t) for of in texts.values() for t in of)


def test_leak_stage_learns_from_every_passage(spark, tmp_path, docs_of, monkeypatch):
    learned, learn = [], benchmark_leaks.latent_space

    def counted(passages, *rest):
        learned.append(passages.count())
        return learn(passages, *rest)

    monkeypatch.setattr(benchmark_leaks, "latent_space", counted)
    item, blocks = prose(1, benchmark_leaks.BLOCK_WORDS), 20
    docs = docs_of([(k, prose(100 + k, blocks * benchmark_leaks.BLOCK_WORDS)) for k in range(3)] + [(3, f"{prose(200)} {item}")])
    kept = corpus_pipeline.without_benchmark_items(spark, docs, tables(spark, tmp_path, [], [(1, item)]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert learned == [3 * blocks + -(-(80 + benchmark_leaks.BLOCK_WORDS) // benchmark_leaks.BLOCK_WORDS) + 1]
