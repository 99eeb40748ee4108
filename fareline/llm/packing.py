"""Packing tokenized documents into training sequences of one length.

Lengths are placed longest first, each into the sequences with most room left
(shortest pack first). Only the histogram of lengths is needed for that, so the
placement runs on at most one row per length however many documents there are;
documents then find their sequence by their rank among those of their length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.positions import with_positions
from fareline.llm.tables import stored, text_or_empty
from fareline.llm.tokens import CACHED_WORDS, TOGETHER_BYTES, WordEncoder, encoder
from fareline.llm.words import release_memory, text_slices

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENTS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = SEQUENCE_TOKENS,
    cached_words: int = CACHED_WORDS,
    keep_encoder: bool = True,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces of
    ``max_tokens`` with a shorter rest at the end.

    ``tokenizer`` is the text of a tokenizer definition. Each piece has its
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` (ids of the whole document) and ``ids`` (little-endian
    unsigned 32-bit). Null and empty texts give the end id alone; rows with a
    null or repeated ``doc_id`` are documents of their own.

    With ``keep_encoder``, workers hold the tokenizer and the words it has met
    for their next tasks, which saves time; without, each task frees them, which
    leaves more memory to whatever the workers do later.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, cached_words) if keep_encoder else WordEncoder(tokenizer, cached_words)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text"), TOGETHER_BYTES):
                rows: list[tuple[int, int, int, int, bytes]] = []
                for k, ids in enumerate(words.encode(texts.to_pylist())):
                    ids += end
                    rows += [(first + k, at // 4, len(ids[at : at + step]) // 4, len(ids) // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
                of_doc, start, length, total, ids = zip(*rows, strict=True)
                yield pa.record_batch(
                    [doc_ids.take(pa.array(of_doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )
        del words
        release_memory()

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")).mapInArrow(cut, PIECES)


def placements(histogram: dict[int, int], max_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows of length, first and last rank,
    the sequence of the first rank (the next ranks follow) and the offset there.

    ``histogram`` counts pieces by length, each at most ``max_tokens``.
    Sequences are numbered from 0 in the order in which they are opened.
    """
    open_packs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, count
    rooms: list[int] = []
    opened, placed = 0, []

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not open_packs[room]:
                heapq.heappush(rooms, -room)
            open_packs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if rooms and -rooms[0] >= length:
                room = -rooms[0]
                first, count = open_packs[room].pop()
                if not open_packs[room]:
                    heapq.heappop(rooms)
            else:
                room, first, count = max_tokens, opened, left
                opened += left
            taken = min(left, count)
            placed.append((length, rank, rank + taken - 1, first, max_tokens - room))
            leave(room, first + taken, count - taken)
            leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return placed


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose other columns stay.

    The pieces of a sequence follow each other from offset 0 without gaps and
    fill at most ``max_tokens``. ``pieces`` needs ``doc_id``, ``start`` and
    ``length`` (1 to ``max_tokens``) and is read several times.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(placements(histogram, max_tokens), PLACEMENTS)
    ranked = with_positions(pieces, "length", ["doc_id", "start"], "_rank")
    return (
        ranked.join(plan, (ranked["length"] == plan["length"]) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
        .select(*[ranked[c] for c in pieces.columns], "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, max_tokens: int = SEQUENCE_TOKENS, cached_words: int = CACHED_WORDS, keep_encoder: bool = True
) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its token ids,
    sequence and offset. An empty table gives no rows.

    Places are worked out without the ids, which then move once to join them."""
    pieces = stored(token_pieces(docs, tokenizer, max_tokens, cached_words, keep_encoder).withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.drop("ids"), max_tokens)
    return places.join(pieces.select("_piece", "ids"), "_piece").drop("_piece")
