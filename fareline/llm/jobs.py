"""Ready-made corpus jobs over a folder holding ``documents``, ``benchmark``,
``labels`` and ``pages``. Each takes ``(spark, folder)`` and returns a DataFrame
over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.benchmark_leaks import benchmark_leaks
from fareline.llm.best_fit import pack_best_fit
from fareline.llm.exact_dedup import mark_copies
from fareline.llm.language import identify, learn_languages
from fareline.llm.line_dedup import drop_frequent_lines
from fareline.llm.manifest import FIELDS, folded, digest, leaf_digest, merkle_manifest, siblings
from fareline.llm.near_dedup import near_duplicates
from fareline.llm.packing import SEQUENCE_TOKENS, pack, token_pieces
from fareline.llm.sharding import shard_documents
from fareline.llm.tables import read, stored, text_or_empty
from fareline.llm.token_counts import length_histogram, token_lengths
from fareline.llm.toxicity import learn_toxicity, score_toxicity
from fareline.llm.vector_codes import codebooks_digest, compress_vectors

SHARDS = 8


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens,
    with a checksum of its token ids in place of the ids."""
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer_definition())
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses because at least 10 documents
    share them, with a hash of the text that stays."""
    kept = drop_frequent_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def context_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, from the exact
    histogram of token lengths."""
    return length_histogram(token_lengths(read(spark, folder, "documents"), tokenizer_definition()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among eight, its slot there, and its shard
    once there are nine."""
    docs = read(spark, folder, "documents")
    text = text_or_empty(docs)
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(sized, SHARDS).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the row that stays."""
    return mark_copies(read(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the row that stays."""
    return near_duplicates(read(spark, folder, "documents")).drop("text_key")


def _fold(docs: DataFrame, folds: int) -> Column:
    """The fold of each document, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. Fold 2 of 4 is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = _fold(docs, 4) == 2
    network = learn_languages(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), network).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. Fold 0 of 5 is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = _fold(docs, 5) == 0
    model = learn_toxicity(docs.filter(~held_out), read(spark, folder, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a Merkle tree over all of them, and whether
    its proof still leads to the root. To show that tampering is found, the
    documents whose id has an even checksum lose their line breaks first."""
    docs = read(spark, folder, "documents")
    altered = {"text": F.replace(docs["text"], F.lit("\n"), F.lit(""))}
    tampered = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 2 == 0
    leaves = docs.select(
        "doc_id", "source", leaf_digest([docs[c] for c in FIELDS]).alias("leaf"),
        F.when(tampered, leaf_digest([altered.get(c, docs[c]) for c in FIELDS])).alias("altered_leaf"),
    )
    proofs = merkle_manifest(leaves, "source", ["doc_id"])
    folded_root = folded(F.col("path"), F.coalesce("altered_leaf", "leaf"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"), folded_root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for every embedding, how far it is off, and how far
    those of the same label are off together."""
    rows, codebooks = compress_vectors(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    rows = stored(rows, "vector-codes")
    # stored, so that Spark knows the table's size and broadcasts it only if small
    of_label = stored(rows.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of_label")
    joined = rows.join(of_label, rows["label"].eqNullSafe(of_label["of_label"]))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in sequences of 2048 tokens when only longer ones
    are cut, with a checksum of each piece's token ids in place of the ids."""
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer_definition(), end_id=0)
    number = (F.col("start") / SEQUENCE_TOKENS).cast("int").alias("piece")
    return pack_best_fit(stored(pieces.select("doc_id", number, "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
