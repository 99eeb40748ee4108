"""Token totals for every context limit from one exact histogram of document
lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored, text_or_empty
from fareline.llm.tokens import TOGETHER_BYTES, encoder
from fareline.llm.words import text_slices

LENGTHS_PER_PART = 4096


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The number of token ids of every document, ``length``; 0 for null and
    empty texts. ``tokenizer`` is the text of a tokenizer definition."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            lengths = [len(ids) // 4 for _, texts in text_slices(batch.column("text"), TOGETHER_BYTES) for ids in words.encode(texts.to_pylist())]
            yield pa.record_batch([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select(text_or_empty(docs).alias("text")).mapInArrow(counted, "length long")


def _running(part: Column, values: dict[str, Column], rows: DataFrame) -> DataFrame:
    """Sums of the values over all rows up to each length. Parts of the lengths
    are summed apart and start from the totals of the parts before them."""
    rows = rows.withColumn("_part", part)
    totals = rows.groupBy("_part").agg(*[F.sum(v).alias(f"_{k}") for k, v in values.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", *[F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_{k}") for k in values])
    upto = Window.partitionBy("_part").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", *[F.sum(v).over(upto).alias(k) for k, v in values.items()])
    return sums.join(starts, "_part").select("length", "documents", *[(F.col(k) + F.col(f"_{k}")).alias(k) for k in values])


def length_histogram(lengths: DataFrame) -> DataFrame:
    """The documents of each length, with what a context limit of that length
    would mean:

    ``documents`` of exactly this ``length``; ``fitting`` and ``fitting_tokens``,
    documents no longer than it and their tokens; ``longer``, documents cut by
    it; ``kept_tokens``, what stays of all documents when longer ones are cut to
    it; ``quantile``, the share of documents no longer than it. The totals of a
    limit between two lengths follow from the row below it, see `at_limits`.
    An empty table gives no rows.
    """
    counts = stored(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "length-counts")
    running = _running(
        F.floor(F.col("length") / LENGTHS_PER_PART),
        {"fitting": F.col("documents"), "fitting_tokens": F.col("documents") * F.col("length")},
        counts,
    )
    return (
        running.crossJoin(F.broadcast(counts.agg(F.sum("documents").alias("_all"))))
        .withColumn("longer", F.col("_all") - F.col("fitting"))
        .withColumn("kept_tokens", F.col("fitting_tokens") + F.col("longer") * F.col("length"))
        .withColumn("quantile", F.col("fitting") / F.col("_all"))
        .drop("_all")
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The same totals for any given context limits, one row each."""
    below = [
        F.max(F.when(F.col("length") <= limit, F.struct("length", "fitting", "fitting_tokens", "longer"))).alias(str(k))
        for k, limit in enumerate(limits)
    ]
    total = F.sum("documents").alias("all")
    rows = F.array(
        *[
            F.struct(
                F.lit(limit).cast("long").alias("limit"),
                F.coalesce(F.col(f"`{k}`.fitting"), F.lit(0)).alias("fitting"),
                F.coalesce(F.col(f"`{k}`.longer"), F.col("all")).alias("longer"),
                (F.coalesce(F.col(f"`{k}`.fitting_tokens"), F.lit(0)) + F.coalesce(F.col(f"`{k}`.longer"), F.col("all")) * limit).alias("kept_tokens"),
            )
            for k, limit in enumerate(limits)
        ]
    )
    return histogram.agg(total, *below).select(F.inline(rows))
