"""Packing whole documents: every token once, no overlap, few sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareline.llm import jobs
from fareline.llm.best_fit import pack_best_fit, patterns
from tests.llm.conftest import DOCS


def fewest_sequences(lengths: list[int], room: int) -> int:
    """The least number of sequences, found by trying every placement."""
    best = len(lengths)

    def place(at: int, free: list[int]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if at == len(lengths):
            best = len(free)
            return
        for k in {space: k for k, space in enumerate(free) if space >= lengths[at]}.values():
            place(at + 1, [*free[:k], free[k] - lengths[at], *free[k + 1 :]])
        place(at + 1, [*free, room - lengths[at]])

    lengths.sort(reverse=True)
    place(0, [])
    return best


def test_patterns_hold_every_length_and_are_near_the_fewest():
    rnd, over = random.Random(5), 0
    for _ in range(150):
        lengths = [rnd.randrange(1, 31) for _ in range(rnd.randrange(1, 11))]
        found = list(patterns(dict(Counter(lengths)), 30))
        held = Counter()
        for sequences, pattern in found:
            assert sequences > 0 and sum(length * n for length, n in pattern.items()) <= 30
            held.update({length: n * sequences for length, n in pattern.items()})
        assert held == Counter(lengths)
        over += sum(sequences for sequences, _ in found) - fewest_sequences(lengths, 30)
    assert over <= 5


def test_large_histograms_leave_no_gaps():
    lengths = Counter(np.random.default_rng(1).lognormal(5.5, 1.2, 10**6).astype(int).clip(1, 2048).tolist())
    sequences = sum(n for n, _ in patterns(lengths))
    assert sequences <= sum(length * n for length, n in lengths.items()) / 2048 * 1.0001 + 1


@pytest.mark.parametrize("long_text", ["word " * 5000, ""])
def test_pieces_against_the_tokenizer(spark, tmp_path, tokenizer, long_text):
    rnd = random.Random(4)
    rows = [(k, " ".join(rnd.choices(["salt", "pepper!", "Über", "a\nb"], k=rnd.randrange(300)))) for k in range(150)]
    rows += [(1000, long_text), (1001, None), (None, "lost id"), (None, "lost id"), (1002, " ")]
    docs = spark.createDataFrame([(i, t, None, "s", 1, 5) for i, t in rows], DOCS + ", sequence_id int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = jobs.whole_documents_packed(spark, str(tmp_path)).collect()
    whole, expected = Tokenizer.from_str(tokenizer), Counter()
    for i, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = np.array(ids[at : at + 2048], "<u4")
            expected[i, at // 2048, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in packed) == expected
    by_sequence = defaultdict(list)
    for p in packed:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for placed in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    assert len(by_sequence) <= sum(p.length for p in packed) / 2048 + 2


def test_no_documents(spark):
    pieces = spark.createDataFrame([], "doc_id long, start long, length long, offset string")
    packed = pack_best_fit(pieces)
    assert packed.columns == ["doc_id", "start", "length", "sequence_id", "offset"] and packed.count() == 0
