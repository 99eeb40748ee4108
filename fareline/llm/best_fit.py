"""Packing whole documents into as few training sequences as possible.

Documents are placed longest first. What is left of a sequence is filled exactly
where one, two or three further lengths add up to it; an index by sum knows such
combinations while documents of their lengths are left. Where none does, the
longest document that fits goes in and the search goes on with the rest.

Only the histogram of lengths is needed for that, so patterns are worked out once
for all sequences that look alike, on at most one row per length. Documents then
find their place by their rank among those of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.packing import SEQUENCE_TOKENS
from fareline.llm.positions import with_positions


#: Ranks stay below this, so that length and rank make one sorted key.
RANKS = 2**40


class Complements:
    """Which one, two or three lengths that are still available add up to a sum.

    Numbers of documents only fall, so a combination that was used up never
    comes back, and a sum without any left needs no second search."""

    def __init__(self, available: np.ndarray):
        self.available = available
        self._known: dict[tuple[int, int], tuple[int, ...]] = {}

    def left(self, lengths: tuple[int, ...], used: Counter[int]) -> bool:
        """Whether these lengths are available beside those already used."""
        return all(self.available[length] >= used[length] + n for length, n in Counter(lengths).items())

    def _search(self, total: int, size: int) -> tuple[int, ...]:
        if size == 2:
            longer = np.arange(total - 1, (total - 1) // 2, -1)
            shorter = total - longer
            fits = (self.available[longer] > (longer == shorter)) & (self.available[shorter] > 0)
            return (int(longer[fits.argmax()]), int(shorter[fits.argmax()])) if fits.any() else ()
        longest_first = np.flatnonzero(self.available[: total - 1])[::-1]
        for longest in longest_first[3 * longest_first >= total].tolist():
            rest = self.combination(total - longest, 2)
            if rest and self.left((longest, *rest), Counter()):
                return (longest, *rest)
        return ()

    def combination(self, total: int, size: int) -> tuple[int, ...]:
        """``size`` available lengths that add up to ``total``, or none."""
        if size == 1:
            return (total,) if self.available[total] else ()
        found = self._known.get((total, size))
        if found is None or found and not self.left(found, Counter()):
            found = self._known[total, size] = self._search(total, size)
        return found


def patterns(histogram: dict[int, int], max_tokens: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, Counter[int]]]:
    """How many sequences hold which lengths. Together they hold each length, 1 to
    ``max_tokens``, as often as ``histogram`` says."""
    available = np.zeros(max_tokens + 1, np.int64)
    for length, count in histogram.items():
        available[length] = count
    index = Complements(available)
    for head in sorted(histogram, reverse=True):
        while available[head]:
            held, gap = Counter([head]), max_tokens - head
            while gap:
                exact = next((c for size in (1, 2, 3) if (c := index.combination(gap, size)) and index.left(c, held)), ())
                if exact:
                    held.update(exact)
                    break
                longest = next((x for x in np.flatnonzero(available[: gap + 1])[::-1].tolist() if available[x] > held[x]), 0)
                if not longest:
                    break
                # of short ones many at once, but for the last few, which may fit exactly
                copies = min(max(gap // longest - 3, 1), int(available[longest]) - held[longest])
                held[longest] += copies
                gap -= copies * longest
            sequences = min(int(available[x]) // n for x, n in held.items())
            for x, n in held.items():
                available[x] -= n * sequences
            yield sequences, held


def placements(histogram: dict[int, int], max_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the documents of each length go, by rank: rows of length, first rank,
    copies in a sequence, first sequence and first offset, sorted. Their number
    depends on that of the lengths, not on that of the documents."""
    ranks, opened, placed = Counter(), 0, []
    for sequences, held in patterns(histogram, max_tokens):
        offset = 0
        for length, copies in held.items():
            placed.append((length, ranks[length], copies, opened, offset))
            ranks[length] += copies * sequences
            offset += copies * length
        opened += sequences
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def pack_best_fit(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose other columns stay.

    The pieces of a sequence follow each other from offset 0 without gaps and
    fill at most ``max_tokens``. ``pieces`` needs ``doc_id``, ``start`` and
    ``length`` (1 to ``max_tokens``) and is read several times. Rows that agree in
    these are pieces of their own. An empty table gives no rows.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    length, first_rank, copies, sequence, offset = placements(histogram, max_tokens).T
    keys = length * RANKS + first_rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, lengths.to_numpy() * RANKS + ranks.to_numpy(), "right") - 1
        sequences, within = np.divmod(ranks.to_numpy() - first_rank[at], copies[at])
        return pd.DataFrame({"sequence_id": sequence[at] + sequences, "offset": offset[at] + within * length[at]})

    others = pieces.drop("sequence_id", "offset")
    ranked = with_positions(others, "length", ["doc_id", "start"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*others.columns, "_place.sequence_id", "_place.offset")
