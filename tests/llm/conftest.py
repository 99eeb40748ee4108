"""Small corpus tables for the tests of corpus operators."""

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with columns that operators add."""

    def made(rows, lang=None):
        return spark.createDataFrame([(i, t, lang, "s", 7, 1, "x") for i, t in rows], DOCS + ", shard int, score string")

    return made


@pytest.fixture(scope="session")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


#: Made up for the tests: nulls in every column, empty texts, repeated rows.
ODD = [(None, None), (1, ""), (2, " \n\t"), (3, "one"), (3, "one"), (None, "one"), (4, "a b c d e f g\nh"), (5, "A b  c d e f g\nH "), (6, "word " * 30_000)]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD
