"""The columns of the ready-made corpus jobs against plain Python, over one small
table with null, empty, wordless, repeated and long texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareline.llm import jobs
from tests.llm.conftest import DOCS

SYLLABLES = {"x": ["ka", "ro", "mi", "tu"], "y": ["sche", "ung", "ein", "orf"]}
INSULT = "You utter zorp."  # made up for the test


def made_up_texts() -> dict[int, tuple[str | None, str | None]]:
    """Text and language of each id. Every fourth prose text holds an insult."""
    rnd = random.Random(21)
    sentence = lambda lang: " ".join("".join(rnd.choices(SYLLABLES[lang], k=3)) for _ in range(7)) + "."
    texts = {0: (None, None), 1: ("", None), 2: (" \t\n", None), 3: ("12 34", "x"), 4: ("É ein Wort", None), 5: ("ka " * 5000, "x")}
    for k in range(6, 366):
        lang = "xy"[k % 2]
        body = [sentence(lang), INSULT if k % 4 < 2 else sentence(lang), sentence(lang)]
        texts[k] = ("\n".join([" Menu " if k % 3 else "menu", *body]), lang)
    for k in range(366, 376):  # white space and case tell these copies apart
        text = texts[k - 300][0]
        texts[k] = ((text.replace("\n", " \r\n") if k % 2 else text.upper()), None)
    return texts


TEXTS = made_up_texts()
PLAIN = {i: text or "" for i, (text, _) in TEXTS.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, lang, None, None) for i, (text, lang) in TEXTS.items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(INSULT in PLAIN[i])) for i in TEXTS if i > 5]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_hold_every_token_once(spark, folder, tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    ids = {i: np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4") for i, text in PLAIN.items()}
    ends, sequences = dict.fromkeys(ids, 0), defaultdict(int)
    pieces = jobs.packed_pieces(spark, folder).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : ends[r.doc_id]].tobytes())
    assert ends == {i: len(found) for i, found in ids.items()}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 2048


def test_lines_that_ten_documents_share_go(spark, folder):
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held = Counter(k for text in PLAIN.values() for k in {key(line) for line in text.split("\n")})
    want = {}
    for i, text in PLAIN.items():
        lines = text.split("\n")
        left = [line for line in lines if not key(line) or held[key(line)] < 10]
        want[i] = (len(lines), len(lines) - len(left), digest("\n".join(left)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_lines_dropped(spark, folder).collect()} == want


def test_context_totals_count_every_document(spark, folder, tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    lengths = [len(whole.encode(text, add_special_tokens=False).ids) for text in PLAIN.values()]
    rows = jobs.context_totals(spark, folder).collect()
    assert {r.length: r.documents for r in rows} == Counter(lengths)
    assert all(r.kept_tokens == sum(min(n, r.length) for n in lengths) for r in rows)


def test_shards_of_documents(spark, folder):
    rows = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in PLAIN.items()}
    assert {r.law for r in rows} == {"key"} and all(0 <= r.shard < 8 and r.grown_shard in (r.shard, 8) for r in rows)
    for shard, size in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_copies_of_documents(spark, folder):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in PLAIN.items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    want = {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), digest(t)) for i, t in plain.items()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.document_copies(spark, folder).collect()} == want


def test_near_copies_of_documents(spark, folder):
    sets = {}
    for i, text in PLAIN.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and first[a] != first[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = {i: low if f == high else f for i, f in first.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_copies(spark, folder).collect()}
    assert found == {i: (len(s), first[i], first[i] == i) for i, s in sets.items()}


def test_languages_of_documents_held_out(spark, folder):
    rows = jobs.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, 4) == 2 for i in TEXTS}
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in PLAIN[r.doc_id])) for r in rows)
    held = [r.lang_pred == TEXTS[r.doc_id][1] for r in rows if r.held_out and 5 < r.doc_id < 366]
    assert np.mean(held) > 0.95


def test_toxicity_of_documents_held_out(spark, folder):
    rows = jobs.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, 5) == 0 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == (INSULT in PLAIN[r.doc_id]) for r in rows if r.held_out and 5 < r.doc_id < 366]) > 0.95
