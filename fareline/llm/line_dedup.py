"""Lines that many documents share, found by sorting line hashes and removed
by per-document bitmaps.

Only hashes, document keys and positions are sorted. They are range-partitioned
by hash, then document, then position, so the occurrences of a very common line
spread over many tasks; each task streams through its part. What comes back per
document is a compressed bitmap of the lines that stay, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored, text_or_empty
from fareline.llm.words import text_slices

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1

DOCUMENT = ["doc_id", "text_key"]
LINES = "doc_id long, text_key long, high long, low long, position int"
FOUND = "doc_id long, text_key long, high long, low long, position int, leads boolean, state string"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id``, a hash of the text to tell rows of one id apart,
    and the text."""
    text = text_or_empty(docs)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def line_hashes(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """A row per line of at least ``min_characters``: a 128-bit hash of its key,
    the line stripped of ASCII white space with A-Z as a-z, and its position."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                of_row, positions, digests = [], [], []
                for row, text in enumerate(texts.to_pylist(), first):
                    for position, line in enumerate(text.encode().lower().split(b"\n")):
                        key = line.strip()
                        if len(key) >= min_characters and (min_characters <= 1 or len(key.decode()) >= min_characters):
                            of_row.append(row)
                            positions.append(position)
                            digests.append(hashlib.blake2b(key, digest_size=16).digest())
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                rows = pa.array(of_row, pa.int64())
                yield pa.record_batch(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(positions, pa.int32())],
                    names=["doc_id", "text_key", "high", "low", "position"],
                )

    return _keyed(docs).mapInArrow(hashed, LINES)


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row differs from the one before in any column; the first does."""
    changed = np.zeros(rows.num_rows, bool)
    changed[:1] = True
    for name in columns:
        column = rows.column(name)
        values, missing = pc.fill_null(column, 0).to_numpy(), column.is_null().to_numpy()
        changed[1:] |= (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])
    return changed


def _same_document(rows: pa.Table, others: np.ndarray) -> np.ndarray:
    """Whether each row has the document of the row whose number is given."""
    same = np.ones(rows.num_rows, bool)
    for name in DOCUMENT:
        column = rows.column(name)
        values, missing = pc.fill_null(column, 0).to_numpy(), column.is_null().to_numpy()
        same &= (values == values[others]) & (missing == missing[others])
    return same


def _frequent_lines(min_documents: int):
    """Streams through sorted line hashes and returns the lines to drop; ``leads``
    marks those in the first document that the task has for a line.

    A line's rows are held back only until ``min_documents`` documents have been
    seen. The first and last line of a task's part may go on in other parts:
    where the part alone does not settle them, their few rows come back as
    ``open``; where it does, one ``frequent`` row says so.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # rows of the last line so far, or one row of it once it is known as frequent
        known, first_part = False, True

        def found(rows: pa.Table, leads: pa.Array, state: str) -> list[pa.RecordBatch]:
            rows = rows.append_column("leads", leads).append_column("state", pa.array([state] * rows.num_rows, pa.string()))
            return rows.combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            carried = held.num_rows if held is not None else 0
            if carried:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            new_line = _changes(rows, ["high", "low"])
            starts, line = np.flatnonzero(new_line), np.cumsum(new_line) - 1
            new_document = _changes(rows, ["high", "low", *DOCUMENT])
            frequent = np.bincount(line, new_document) >= min_documents
            frequent[0] |= known
            edge = np.zeros(len(starts), bool)
            edge[0], edge[-1] = first_part, True
            lead = pa.array(_same_document(rows, starts[line]))
            drop = frequent[line]
            if known:
                drop[:carried] = False  # returned before
            yield from found(rows.filter(pa.array(drop)), lead.filter(pa.array(drop)), "drop")
            if first_part and len(starts) > 1:
                first = 1 if frequent[0] else starts[1]
                yield from found(rows.slice(0, first), lead.slice(0, first), "frequent" if frequent[0] else "open")
                first_part = False
            known = bool(frequent[-1])
            held = rows.slice(starts[-1], 1 if known else None)
        if held is not None:
            lead = _same_document(held, np.zeros(held.num_rows, int))
            yield from found(held, pa.array(lead), "frequent" if known else "open")

    return stream


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS, keep_first: bool = False) -> DataFrame:
    """For each document that loses lines, ``keep``: a compressed bitmap with a
    bit per line, set where the line stays; lines after its end stay.

    A line goes when its key has at least ``min_characters`` code points and
    occurs in at least ``min_documents`` documents. All its occurrences go; with
    ``keep_first``, those in the first document, by ``doc_id``, stay. Rows that
    agree in ``doc_id`` and text are one document.
    """
    lines = stored(line_hashes(docs, min_characters), "line-hashes")
    order = ["high", "low", F.asc_nulls_last("doc_id"), "text_key", "position"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(
        lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_frequent_lines(min_documents), FOUND), "frequent-lines"
    )
    across = found.filter("state != 'drop'").groupBy("high", "low").agg(
        F.max(F.col("state") == "frequent").alias("known"), F.countDistinct(F.struct(*DOCUMENT)).alias("documents")
    )
    settled = across.filter(F.col("known") | (F.col("documents") >= min_documents)).select("high", "low")
    columns = ["high", "low", *DOCUMENT, "position", "leads"]
    dropped = found.filter("state = 'drop'").select(columns).union(found.filter("state = 'open'").join(settled, ["high", "low"]).select(columns))
    if keep_first:
        # a line's first document is one that leads in some task, so only those rows meet
        document = F.struct(F.col("doc_id").isNull().alias("unknown"), *DOCUMENT)
        leading = dropped.filter("leads")
        firsts = leading.groupBy("high", "low").agg(F.min(document).alias("first"))
        later = leading.join(firsts, ["high", "low"]).filter(document != F.col("first")).select(columns)
        dropped = dropped.filter("not leads").union(later)

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def packed(dropped_lines: np.ndarray) -> bytes:
            keep = np.ones((max(dropped_lines) // 8 + 1) * 8, bool)
            keep[dropped_lines] = False
            return zlib.compress(np.packbits(keep).tobytes())

        return positions.map(packed)

    return dropped.groupBy(*DOCUMENT).agg(F.collect_set("position").alias("positions")).select(*DOCUMENT, bitmap("positions").alias("keep"))


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS, keep_first: bool = False) -> DataFrame:
    """The documents without the lines that ``keep_bitmaps`` drops; the lines
    that stay are joined by line breaks.

    ``text`` changes (empty where nothing stays), ``n_lines`` before dropping and
    ``n_dropped`` are added, replacing columns of these names; all other columns
    and all rows stay. Null and empty texts are one empty line, which stays.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_characters, keep_first).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("keep").alias("_keep")
    )
    texts = docs.drop("n_lines", "n_dropped").withColumn("text", text_or_empty(docs))
    same = (F.xxhash64(texts["text"]) == F.col("_text_key")) & texts["doc_id"].cast("long").eqNullSafe(F.col("_doc_id"))

    @F.pandas_udf("text string, n_dropped long")
    def kept(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keep in zip(texts, keeps, strict=True):
            if keep is None:
                rows.append((None, 0))
                continue
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
            left = [line for k, line in enumerate(lines) if k >= len(bits) or bits[k]]
            rows.append(("\n".join(left), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    # texts that lose nothing stay out of Python
    text, loses = F.col("text"), F.col("_keep").isNotNull()
    left = texts.join(bitmaps, same, "left").withColumn("_kept", kept(F.when(loses, text), "_keep"))
    n_lines = (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    new_text = F.when(loses, F.col("_kept.text")).otherwise(text).alias("text")
    return left.select(*[new_text if c == "text" else F.col(c) for c in texts.columns], n_lines.alias("n_lines"), "_kept.n_dropped")
