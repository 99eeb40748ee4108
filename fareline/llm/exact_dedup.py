"""Exact duplicates by content, found with a two-pass Bloom filter.

The first pass marks the bits that more than one row falls on. In the second, a
row with an unmarked bit has no equal and passes straight through; only the
others are grouped by content. The filter grows with the rows, so it lets as few
unique rows through at any size; a large one is cut into slices, and each row needs
only the slice that its key falls in.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored, text_or_empty

BITS_PER_ROW = 16
#: The bits of one of Spark's bitmaps.
BITMAP_BITS = 2**15
#: The largest slice of the filter, as every executor holds one (128 MB).
SLICE_BITS = 2**30
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _slice(key: str, slices: int) -> Column:
    """The slice of the filter that a row falls in."""
    return F.pmod(F.xxhash64(F.lit(0), F.col(key)), F.lit(slices))


def _bits(key: str, size: int, slices: int) -> list[Column]:
    """The two filter bits of a row, from 1, both in the row's slice."""
    return [_slice(key, slices) * size + F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(size)) + 1 for seed in (1, 2)]


def _repeated_bits(rows: DataFrame, key: str, size: int, slices: int) -> DataFrame:
    """Bits that more than one row falls on, as bitmaps by bucket; those of a
    slice take at most ``size`` / 8 bytes."""
    return (
        rows.select(F.explode(F.array(*_bits(key, size, slices))).alias("bit"))
        .groupBy("bit")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter("rows > 1")
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    )


def with_possible_repeats(rows: DataFrame, key: str, size: int, slices: int = 1) -> DataFrame:
    """Add ``possibly_repeated``: true for every row whose key another row
    shares, and for few others. The filter has ``slices`` slices of ``size`` bits, a
    multiple of the 32,768 bits of a bitmap. ``rows`` is read once for each slice,
    so it should be a stored table."""
    marked = stored(_repeated_bits(rows, key, size, slices), "repeated-bits")
    buckets = size // BITMAP_BITS
    found = []
    for n in range(slices):
        part = rows.filter(_slice(key, slices) == n) if slices > 1 else rows
        own = F.broadcast(marked.filter(F.col("bucket").between(n * buckets + 1, (n + 1) * buckets)))
        hits = []
        for k, bit in enumerate(_bits(key, size, slices)):
            side = own.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bitmap").alias(f"_bitmap{k}"))
            part = part.join(side, F.bitmap_bucket_number(bit) == F.col(f"_bucket{k}"), "left")
            place = F.bitmap_bit_position(bit)
            byte = F.conv(F.hex(F.substring(F.col(f"_bitmap{k}"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            mask = F.element_at(F.array(*[F.lit(1 << b) for b in range(8)]), F.pmod(place, F.lit(8)).cast("int") + 1)
            hits.append(F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False)))
        found.append(part.withColumn("possibly_repeated", hits[0] & hits[1]).drop("_bucket0", "_bitmap0", "_bucket1", "_bitmap1"))
    return reduce(DataFrame.union, found)


def mark_copies(docs: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when identical after each run of ``[\\x20\\x09-\\x0D]`` became
    one space; null counts as empty. ``text_sha256`` is the hash of that form,
    ``group_size`` the number of equal texts and ``keep_id`` the smallest
    ``doc_id`` among them, whose row alone has ``kept``. A null ``doc_id`` counts
    as larger than any other; of rows with the same ``doc_id`` and text, one is
    kept. An empty table gives no rows.
    """
    digests = docs.select(
        docs["doc_id"],
        F.sha2(F.regexp_replace(text_or_empty(docs), WHITE_SPACE, " ").cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("_row"),
    )
    digests = stored(digests, "text-digests")
    bitmaps = math.ceil(BITS_PER_ROW * digests.count() / BITMAP_BITS) or 1
    slices = math.ceil(bitmaps * BITMAP_BITS / slice_bits)
    digests = with_possible_repeats(digests, "text_sha256", math.ceil(bitmaps / slices) * BITMAP_BITS, slices)
    single = digests.filter(~F.col("possibly_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    shared = digests.filter("possibly_repeated")
    groups = shared.groupBy("text_sha256").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")).alias("_first"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = shared.join(groups, "text_sha256").select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256"
    )
    return single.union(grouped)
