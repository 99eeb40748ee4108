"""Toxicity scores by multiple-instance learning: a document is toxic if any of
its sentences is.

Only documents are labelled. Each sentence gets a probability from its words,
and a document's probability combines them by noisy-or. Training on document
labels thereby learns sentence scores, which point out the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.sampling import sample_of_each
from fareline.llm.tables import text_or_empty

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
#: The training sample, different texts of each label.
SAMPLE_DOCUMENTS = 4000
#: Words enter the model when this many standard errors tie them to the label.
WORD_EVIDENCE = 5.0
#: The model knows at most this many words, those most tied to the label.
MAX_WORDS = 2000
OFFENDING = 0.5


def _sentence_words(text: str, vocabulary: dict[str, int]) -> Iterator[tuple[int, int, list[int]]]:
    """Sentences holding words of the vocabulary: start, end and the words."""
    for sentence in SENTENCE.finditer(text):
        words = {vocabulary[w] for w in WORD.findall(sentence[0].lower()) if w in vocabulary}
        if words:
            yield sentence.start(), sentence.end(), sorted(words)


@dataclass
class ToxicityModel:
    """Word weights and the sentence bias in log-odds, and ``base``, the chance
    of the label for a document without any offending sentence."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    bias: float
    base: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of each sentence with words of the vocabulary."""
        return [(a, b, float(1 / (1 + np.exp(-self.bias - self.weights[words].sum())))) for a, b, words in _sentence_words(text, self.vocabulary)]

    def document(self, scores: list[float]) -> float:
        """Noisy-or: toxic unless every sentence is harmless."""
        return float(1 - (1 - self.base) * np.prod([1 - s for s in scores]))


def fit(bags: list[list[list[int]]], labels: np.ndarray, vocabulary: list[str], rate: float, steps: int = 400) -> ToxicityModel:
    """Fit the noisy-or model to documents, each a list of sentences, each a
    list of word numbers, by gradient descent on the document labels. Both
    labels must occur; they are weighted so that ``rate`` of all is toxic."""
    sampled = labels.mean()
    weight = np.where(labels == 1, rate / sampled, (1 - rate) / (1 - sampled)) / len(bags)
    decay = 1e-4 * min(1.0, rate / sampled)  # else it would outweigh toxic documents that weigh little
    sentences = [s for bag in bags for s in bag]
    document = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags]).astype(np.int64)
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences]).astype(np.int64)
    word = np.array([w for s in sentences for w in s], np.int64)
    # parameters: word weights, sentence bias, log-odds of the base chance
    now, mean, square = np.zeros(len(vocabulary) + 2), 0.0, 0.0
    now[-1] = -3.0
    for step in range(1, steps + 1):
        odds = now[-2] + np.bincount(sentence, now[word], len(sentences))
        chance = 1 / (1 + np.exp(-odds))
        base = 1 / (1 + np.exp(-now[-1]))
        harmless = np.bincount(document, np.logaddexp(0, odds), len(bags)) + np.logaddexp(0, now[-1])  # minus its logarithm
        toxic = -np.expm1(-harmless)
        slope = np.where(labels == 1, -(1 - toxic) / np.maximum(toxic, 1e-9), 1.0) * weight
        by_sentence = slope[document] * chance
        gradient = np.concatenate([np.bincount(word, by_sentence[sentence], len(vocabulary)), [by_sentence.sum(), (slope * base).sum()]])
        gradient[:-2] += decay * now[:-2]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        now -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel({w: k for k, w in enumerate(vocabulary)}, now[:-2], float(now[-2]), float(1 / (1 + np.exp(-now[-1]))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model fitted to up to about ``documents`` different texts of each label,
    which weigh as much as all of that label. Rows without a label or text are
    left out. The ``MAX_WORDS`` words most tied to the label enter the model."""
    text = text_or_empty(docs)
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).filter("text != ''")
    labelled = texts.select("doc_id", "text_key").join(labels.filter("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    chosen, counts = sample_of_each(labelled, "toxic", documents, "text_key")
    sample = texts.join(F.broadcast(chosen), "text_key").select("toxic", "text").distinct()  # only keys are shuffled to meet the labels
    all_docs, toxic_docs = sample.agg(F.count("toxic"), F.sum("toxic")).first()
    if not toxic_docs or toxic_docs == all_docs:
        return ToxicityModel({}, np.zeros(0), 0.0, 1.0 * bool(toxic_docs))
    rate = toxic_docs / all_docs
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).filter("word != ''")
    excess = (F.sum("toxic") - rate * F.count("toxic")) / F.sqrt(rate * (1 - rate) * F.count("toxic"))
    tied = words.groupBy("word").agg(excess.alias("evidence"), F.count("toxic").alias("documents")).filter((F.col("evidence") >= WORD_EVIDENCE) & (F.col("documents") >= 5))
    vocabulary = sorted(row["word"] for row in tied.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).collect())
    numbers = {w: k for k, w in enumerate(vocabulary)}

    @F.pandas_udf("array<array<int>>")
    def bag(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [list(s) for s in sorted({tuple(words) for _, _, words in _sentence_words(text, numbers)})])

    rows = sample.select("toxic", bag("text").alias("bag")).collect()
    return fit([row["bag"] for row in rows], np.array([row["toxic"] for row in rows]), vocabulary, counts[1] / sum(counts.values()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with their toxicity ``score`` and the ``offending``
    sentences: start and end in code points and the sentence's own score.

    Null and empty texts score as documents without any offending sentence.
    Columns of these names are replaced; all others stay.
    """
    spans = "score double, offending array<struct<start:int,end:int,score:double>>"

    def scored(text: str) -> tuple[float, list[dict]]:
        found = model.sentences(text)
        return model.document([s for _, _, s in found]), [{"start": a, "end": b, "score": s} for a, b, s in found if s >= OFFENDING]

    @F.pandas_udf(spans)
    def scores(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scored(text) for text in texts], columns=["score", "offending"])

    kept = [docs[c] for c in docs.columns if c not in ("score", "offending")]
    return docs.select(*kept, scores(text_or_empty(docs)).alias("_found")).select("*", "_found.score", "_found.offending").drop("_found")
