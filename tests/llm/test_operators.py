"""Corpus operators against brute force, exact round trips and held-out
accuracy, over small tables with nulls, empty texts and repeated rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import one_of_each_group, without_benchmark_items
from fareline.llm.benchmark_leaks import benchmark_leaks
from fareline.llm.exact_dedup import mark_copies, with_possible_repeats
from fareline.llm.groups import linked_groups
from fareline.llm.language import UNKNOWN, Network, Steps, identify, learn_languages, training_segments
from fareline.llm.line_dedup import drop_frequent_lines
from fareline.llm.near_dedup import dealt_between_groups, dealt_once, near_duplicates, shared_bands
from fareline.llm.packing import END_OF_DOCUMENT, pack_documents, placements
from fareline.llm.sharding import shard_documents
from fareline.llm.token_counts import at_limits, length_histogram, token_lengths
from fareline.llm.tokens import WordEncoder
from fareline.llm.toxicity import learn_toxicity, score_toxicity
from fareline.llm.warc import derive_records, parse_record, serialised


def words(rnd, n, size=400):
    return " ".join(f"w{rnd.randrange(size)}" for _ in range(n))


def test_word_encoder_equals_the_tokenizer(tokenizer):
    rnd, whole = random.Random(1), Tokenizer.from_str(tokenizer)
    signs = "aAbÉé́̌JjÅΣσςİıßΩ .,;:!?'s'LL012½²ǅﬁ一한\n\t\x1c\x85 _-<|>"
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(40))) for _ in range(3000)] + ["<|ENDOFTEXT|> <|endoftext|>"]
    for encoder in (WordEncoder(tokenizer), WordEncoder(tokenizer, cached_words=50)):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("keep_encoder", [True, False])
def test_packing_round_trip(docs_of, tokenizer, odd_rows, keep_encoder):
    rnd = random.Random(2)
    rows = odd_rows + [(100 + k, words(rnd, rnd.randrange(1, 60))) for k in range(200)]
    packed = pack_documents(docs_of(rows), tokenizer, 64, keep_encoder=keep_encoder).collect()
    whole, by_doc, by_sequence = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        if doc_id is not None and doc_id != 3:
            ids = b"".join(p.ids for p in sorted(by_doc[doc_id], key=lambda p: p.start))
            assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
    for pieces in by_sequence.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert len(by_sequence) * 64 < 1.02 * sum(p.length for p in packed) + 64
    assert placements({}) == []


def test_frequent_lines_against_brute_force(docs_of, odd_rows):
    rnd = random.Random(3)
    common = ["Menu", " menu\t", "Élan", "élan", ""]
    rows = odd_rows + [(100 + k, "\n".join(rnd.choice(common) if rnd.random() < 0.5 else f"own {k} {n}" for n in range(rnd.randrange(1, 9)))) for k in range(60)]
    key = lambda line: line.encode().lower().strip()
    held = Counter(k for text in {(i, t or "") for i, t in rows} for k in {key(x) for x in text[1].split("\n")})
    want = Counter((i, "\n".join(x for x in (t or "").split("\n") if not key(x) or held[key(x)] < 10)) for i, t in rows)
    assert Counter((r.doc_id, r.text) for r in drop_frequent_lines(docs_of(rows)).collect()) == want
    once = drop_frequent_lines(docs_of(rows), keep_first=True).collect()
    assert sum(key(x) == b"menu" for r in once for x in r.text.split("\n")) >= 1
    assert len({r.doc_id for r in once if b"menu" in [key(x) for x in r.text.split("\n")]}) == 1


def test_copies_against_brute_force(docs_of, odd_rows, monkeypatch):
    rows = odd_rows + [(50 - k, f"text {k % 9}") for k in range(40)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = Counter((i, min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    for bits_per_row in (16, 2000):  # the second makes three slices
        monkeypatch.setattr("fareline.llm.exact_dedup.BITS_PER_ROW", bits_per_row)
        got = mark_copies(docs_of(rows), slice_bits=2**15).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)


def test_sliced_filter_lets_few_unique_keys_through(spark):
    rows = spark.range(6000).selectExpr("CASE WHEN id < 5000 THEN id ELSE id % 50 END AS key")  # 50 keys come 21 times
    for slices in (1, 3):
        found = with_possible_repeats(rows, "key", 2**17 // slices // 2**15 * 2**15, slices).collect()
        assert len(found) == 6000 and all(r.possibly_repeated for r in found if r.key < 50)
        assert sum(r.possibly_repeated for r in found if r.key >= 50) < 0.05 * 5000


def test_shards_grow_into_the_new_one_alone(docs_of, odd_rows):
    rows = odd_rows + [(100 + k, "t") for k in range(3000)]
    got = shard_documents(docs_of(rows), 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) < 1.3 * min(counts.values())
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_context_totals(docs_of, tokenizer, odd_rows):
    lengths = token_lengths(docs_of(odd_rows + [(9, "a b c")] * 3), tokenizer)
    every = [r.length for r in lengths.collect()]
    histogram = length_histogram(lengths)
    for r in histogram.collect():
        assert r.kept_tokens == sum(min(n, r.length) for n in every) and r.fitting == sum(n <= r.length for n in every)
    for r in at_limits(histogram, [0, 2, 5, 10**6]).collect():
        assert r.kept_tokens == sum(min(n, r.limit) for n in every)


def test_near_duplicates_against_brute_force(docs_of, odd_rows, monkeypatch):
    rnd = random.Random(4)
    rows = list(odd_rows)
    for family in range(12):
        base = words(rnd, 120).split()
        for copy in range(12):
            text = list(base)
            for _ in range(copy % 6):
                text[rnd.randrange(120)] = f"new{rnd.random()}"
            rows.append((100 + 20 * family + copy, " ".join(text)))
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))
    for block in (1024, 5):  # the second cuts buckets into blocks
        monkeypatch.setattr("fareline.llm.near_dedup.BLOCK_TEXTS", block)
        got = near_duplicates(docs_of(rows)).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
        assert sum(r.kept for r in got) == len(set(group))


def test_large_family_of_copies_meets_in_proportion_to_its_size(spark, monkeypatch):
    monkeypatch.setattr("fareline.llm.near_dedup.BLOCK_TEXTS", 10)
    sets = [(k.to_bytes(16), b"", 5, [7, 8], (b"family" if k < 400 else k.to_bytes(16))) for k in range(405)]
    texts = spark.createDataFrame(sets, "set_key binary, signature binary, n_shingles long, bands array<long>, group binary")
    bands = shared_bands(texts)
    assert dealt_once(texts, bands).count() == 2 * 405
    assert dealt_between_groups(texts.filter("group = CAST('family' AS BINARY)"), bands).count() == 0
    met = dealt_between_groups(texts, bands)
    assert met.count() == 2 * (400 + 5 * 40)  # each of the family once, each other text with its 40 blocks
    pairs = defaultdict(set)
    for r in met.collect():
        pairs[r.bucket].add(int.from_bytes(r.set_key))
    assert {(a, b) for found in pairs.values() for a in found for b in found if a < 400 <= b} == {(a, b) for a in range(400) for b in range(400, 405)}


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark, docs_of):
    rnd = random.Random(9)
    text = words(rnd, 104, 10**6).split()
    near, apart = list(text), list(text)
    for at in (20, 60):  # 90 of 110 shingles in common
        near[at] = "other"
    for at in (15, 40, 65, 90):  # 80 of 120
        apart[at] = "another"
    docs = docs_of([(k, " ".join(t)) for k, t in enumerate((text, near, apart))])
    assert sorted(r.doc_id for r in one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_links_join_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.group for r in linked_groups(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_language_gradients_and_accuracy(spark, docs_of, odd_rows):
    rnd = np.random.default_rng(5)
    network = Network.untrained(["a", "b"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    segments, labels = rnd.integers(1, 256, (9, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    found, _ = network.gradients(segments, labels)
    for name, at in (("output", (0, 3)), ("forward_gates", (2, 1)), ("backward_state", (1, 2)), ("forward_input", (5, segments[3, 1]))):
        losses = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            losses.append(network.gradients(segments, labels)[1])
        network.weights[name][at] += 1e-3
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.05, abs=2e-4)
    syllables = {"x": ["ka", "ro", "mi"], "y": ["sche", "ung", "ein"]}
    rng = random.Random(6)
    made = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for k in range(120) for lang in "xy"]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = identify(docs, learn_languages(docs.filter("doc_id < 80"))).filter("doc_id >= 80").collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.95
    none = identify(docs_of(odd_rows), learn_languages(docs_of(odd_rows))).collect()
    assert {r.lang_pred for r in none} == {UNKNOWN} and len(none) == len(odd_rows)


def test_language_network_reads_both_directions_at_once():
    rnd = np.random.default_rng(11)
    network, soft = Network.untrained(["a", "b", "c"]), lambda x: x / (1 + np.abs(x))
    segments, labels = rnd.integers(1, 256, (12, 5)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    segments[7:, 3] = 0
    steps = Steps.empty(12, 5, np.float32)
    kept = network.byte_probabilities(segments, steps)
    assert network.byte_probabilities(segments) == pytest.approx(kept, abs=1e-6)
    for way, name in enumerate(("forward", "backward")):
        table, gates_of, state_of = (network.weights[f"{name}_{k}"] for k in ("input", "gates", "state"))
        for segment in range(5):
            state = np.zeros(8)
            for step, byte in enumerate(segments[:: 1 - 2 * way, segment]):
                update, reset = np.split(0.5 + 0.5 * soft(table[:16, byte] + gates_of @ state), 2)
                state = update * state + (1 - update) * soft(table[16:, byte] + state_of @ (reset * state))
                assert steps.states[step + 1, way, segment] == pytest.approx(state, abs=1e-5)
    found, _ = network.gradients(segments, labels)
    for name in ("forward_input", "backward_input"):
        assert set(np.flatnonzero(np.abs(found[name]).sum(0))) == set(segments[segments != 0])


def test_toxicity_finds_the_offending_sentence(spark, docs_of, odd_rows):
    rnd = random.Random(7)
    letters = "abcdefgh"
    sentence = lambda: " ".join("".join(rnd.choices(letters, k=3)) for _ in range(6)) + "."
    rows = [(k, " ".join([sentence(), "You utter zorp." if k % 4 == 0 else sentence(), sentence()])) for k in range(400)]  # an insult made up for the test
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs_of(rows), labels)
    got = {r.doc_id: r for r in score_toxicity(docs_of(rows), model).collect()}
    assert all((got[k].score >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    span = got[300].offending[0]
    assert "zorp" in rows[300][1][span.start : span.end]
    assert all(0 <= r.score < 0.5 for r in score_toxicity(docs_of(odd_rows), model).collect())


def test_toxicity_learns_a_rare_label_from_all_its_documents(spark, docs_of):
    rnd = random.Random(10)
    text = lambda toxic: f"{words(rnd, 6)}. {'You utter zorp' if toxic else words(rnd, 3)}. {words(rnd, 6)}."  # an insult made up for the test
    rows = [(k, text(k % 50 == 0)) for k in range(3000)]
    labels = spark.createDataFrame([(k, int(k % 50 == 0)) for k in range(2500)], "doc_id long, toxic int")
    scored = score_toxicity(docs_of(rows), learn_toxicity(docs_of(rows), labels, documents=100)).filter("doc_id >= 2500").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 50 == 0) for r in scored)
    assert np.mean([r.score for r in scored]) == pytest.approx(0.02, abs=0.015)


def test_language_sample_counts_copies_once(spark):
    rows = [(f"{lang} copied {k % 3}", lang) for k in range(600) for lang in "xy"] + [(f"z text {k}", "z") for k in range(600)]
    segments, labels, languages = training_segments(spark.createDataFrame(rows, "text string, lang string"), documents=50)
    assert languages == ["x", "y", "z"] and np.bincount(labels)[:2].tolist() == [3, 3]
    assert 20 < np.bincount(labels)[2] < 100


def test_benchmark_leaks_whole_and_edited(spark, docs_of, odd_rows):
    rnd = random.Random(8)
    items = [words(rnd, 40, 3000) for _ in range(20)]
    edited = items[1].split()
    edited[5], edited[20] = "other", "words"
    rows = odd_rows + [(100 + k, words(rnd, 300, 3000)) for k in range(30)]
    rows += [(200, f"{words(rnd, 77)} {items[0].upper()} {words(rnd, 50)}"), (201, f"{words(rnd, 31)} {' '.join(edited)} {words(rnd, 50)}")]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (50, None), (0, items[0])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs_of(rows), benchmark).collect()} == {(200, 0), (201, 1)}
    assert benchmark_leaks(docs_of(rows), benchmark.limit(0)).count() == 0


def test_benchmark_leaks_of_more_items_than_dimensions(spark, docs_of):
    rnd = random.Random(11)
    common = [words(rnd, 40, 10**6) for _ in range(30)]  # eight items of each outweigh the others in a single space
    others = [words(rnd, 40, 10**6) for _ in range(10)]
    docs = docs_of([(k, " ".join([*rnd.sample(common, 2), item, *rnd.sample(common, 2)])) for k, item in enumerate(others)])
    benchmark = spark.createDataFrame([*enumerate(others + [f"{text} {k}" for text in common for k in range(8)])], "item_id long, text string")
    found = benchmark_leaks(docs, benchmark, rank=20).filter("item_id < 10").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(10)]


def test_pipeline_drops_leaking_rows_alone(spark, docs_of, tmp_path):
    rnd = random.Random(12)
    item, clean = words(rnd, 40, 3000), [words(rnd, 90, 3000) for _ in range(3)]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of([(None, f"{clean[0]} {item}"), (None, clean[0]), (7, f"{clean[1]} {item}"), (7, clean[1]), (8, clean[2])])
    left = without_benchmark_items(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(None, clean[0]), (7, clean[1]), (8, clean[2])])


def test_web_archive_round_trip(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><p>caf\xe9 &amp; <b>bar</b></p><script>x</script><a href='/y'>z</a>"
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/b", "WARC-Payload-Digest": "sha1:ABC"}
    records = derive_records(spark.createDataFrame([(source, page), (None, None)], "headers map<string,string>, block binary"))
    kept = [parse_record(bytes(r.record)) for r in serialised(records).collect()]
    (metadata, fields), (conversion, text) = kept[:2]
    assert metadata["WARC-Refers-To"] == conversion["WARC-Refers-To"] == "<urn:uuid:1>"
    assert b"source-payload-digest: sha1:ABC" in fields and b"outlink: http://a.example/y" in fields
    assert text.decode() == "café & bar\nz" and len(kept) == 4


def test_empty_tables(spark, docs_of, tokenizer):
    none = docs_of([(1, "x")]).limit(0)
    assert pack_documents(none, tokenizer).count() == 0
    assert near_duplicates(none).count() == mark_copies(none).count() == shard_documents(none, 8).count() == 0
    assert drop_frequent_lines(none).count() == length_histogram(token_lengths(none, tokenizer)).count() == 0
    assert identify(none, learn_languages(none)).count() == 0
