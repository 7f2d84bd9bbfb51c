import random

import pytest

from rareflow.llm.queries import tokenizer_file

SCHEMA = "doc_id bigint, text string, source string, n_words int, kept string, path string, _text string"


def words(seed: int, n: int) -> list[str]:
    """Invented words, so that unrelated texts share next to nothing."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of the given texts, with columns whose names the operators use themselves."""

    def make(texts):
        return spark.createDataFrame([(k, t, None, 7, "x", None, "y") for k, t in enumerate(texts)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, make_docs):
    """Made-up odd rows: nulls in every column, empty, blank and very long texts, repeated rows."""
    texts = [None, "", " \n\t ", "a", "a", "one two three four", "and " * 30_000, " ".join(words(1, 20_000)),
             "x" * 50_000, "é́ 😀 � ▁ <s>\r\n\x00", "same line\nsame line\nsame line"]
    rows = make_docs(texts)
    null_row = spark.createDataFrame([(None,) * 7, (None, "no id here", None, None, None, None, None)], SCHEMA)
    return rows.union(null_row).union(rows.where("doc_id = 5")).cache()


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_file():
    return tokenizer_file("piece_bpe_32k.model")
