"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the columns of ``documents``; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.benchmark_leaks import benchmark_leaks
from fareline.llm.jobs import tokenizer_definition
from fareline.llm.language import UNKNOWN, identify, learn_languages
from fareline.llm.line_dedup import drop_frequent_lines
from fareline.llm.near_dedup import near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.tables import read, stored, text_or_empty

LEAST_LANGUAGE_SCORE = 0.35
#: Workers that went through the other stages have less room for known words.
CACHED_WORDS = 200_000
BATCH_ROWS = 2000
#: Documents are copies of each other from this share of common shingles on.
SIMILAR_PERCENT = 80


def hand_over_few_rows(spark: SparkSession) -> None:
    """Lower the number of rows that Python workers get at a time to
    ``BATCH_ROWS``. Whole texts are long, and both sides hold a batch several
    times over. The setting stays, as Spark reads it only when it runs a stage."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def row_key(docs: DataFrame) -> Column:
    """A number for each id and text; ids may be null or repeated."""
    return F.xxhash64(docs["doc_id"].cast("long"), F.xxhash64(text_or_empty(docs)))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts in a language that the network recognises. Texts without a
    letter go, and so do those that look like no language it has learned. Where
    no document names its language, there is none to learn, and all texts with a
    letter stay."""
    hand_over_few_rows(spark)
    network = learn_languages(docs)
    if not network.languages:
        return docs.filter(text_or_empty(docs).rlike(r"\p{L}"))
    found = identify(docs, network)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def shared_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps lines that many documents share in the first of them alone.
    Documents of which nothing is left go."""
    hand_over_few_rows(spark)
    left = drop_frequent_lines(docs, keep_first=True).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    hand_over_few_rows(spark)
    kept = near_duplicates(docs, SIMILAR_PERCENT).filter("kept").select(F.xxhash64("doc_id", "text_key").alias("_key"))
    keyed = docs.withColumn("_key", row_key(docs))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    hand_over_few_rows(spark)
    keyed = docs.withColumn("_key", row_key(docs))
    leaks = benchmark_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("_key")).distinct(), "leaked")
    return keyed.join(leaked, "_key", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    hand_over_few_rows(spark)
    return pack_documents(docs, tokenizer_definition(), cached_words=CACHED_WORDS, keep_encoder=False)


STAGES = [
    ("language", known_language),
    ("shared lines", shared_lines_once),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
