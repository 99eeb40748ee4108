"""Lines kept once: only the first document of a shared line keeps it, however
many tasks the line's occurrences are spread over."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from fareline.llm.line_dedup import drop_frequent_lines


def test_first_document_keeps_its_lines(docs_of):
    rnd = random.Random(9)
    rows = [(k, "\n".join(["Home", "home "] * (1 + k % 2) + rnd.choices(["a", "b", f"own {k}", "c", ""], k=4))) for k in range(3, 3000)]
    rows += [(None, "home\nlast"), (None, "home\nlast"), (1, "nothing shared"), (0, None)] + [(5000 + k, "rare\nb") for k in range(9)]
    rnd.shuffle(rows)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip().lower()].add((i is None, i or 0))

    def stays(line: str, i: int | None) -> bool:
        key = line.strip().lower()
        return not key or len(holders[key]) < 10 or (i is None, i or 0) == min(holders[key])

    want = Counter((i, "\n".join(line for line in (text or "").split("\n") if stays(line, i))) for i, text in rows)
    found = drop_frequent_lines(docs_of(rows).repartition(5), keep_first=True)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == want
