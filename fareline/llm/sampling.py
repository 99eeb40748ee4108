"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = 1_000_003


def sample_of_each(labelled: DataFrame, label: str, texts: int, column: str = "text") -> tuple[DataFrame, dict]:
    """About ``texts`` different texts of each label, all where it has no more,
    and how many different texts every label has.

    ``labelled`` has the label and ``column``, the text or a key of it, neither
    null. The sample has the same two. Texts are chosen by
    their hash, each label by a share of its own. Copies count once, so they
    neither crowd out other texts nor make the sample larger.
    """
    key = F.xxhash64(column)
    counts = {row[label]: row["texts"] for row in labelled.groupBy(label).agg(F.count_distinct(key).alias("texts")).collect()}
    rows = labelled.select(label, column)
    if counts:
        shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / n))])
        rows = rows.filter(F.pmod(key, F.lit(_SHARES)) < F.element_at(shares, F.col(label)) * _SHARES)
    return rows.distinct(), counts
