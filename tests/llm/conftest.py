"""Rows that the corpus tests share. All texts are made up for the tests."""

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, keep int, high string, contexts string"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcd é") for _ in range(700)) for _ in range(4)]
    texts = [None, "", " ", "\n\n", "a" * 3000, "b" * 50 + "a" * 130, "ab" * 300, "a" * 99, "a" * 100, "é" * 150, "x y z"]
    texts += ["MIT License\n" * 3, "Licensed under the Apache License, Version 2.0", "one two three four five six " * 9]
    for i in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage, at = rng.choice(passages), rng.randrange(600)
            parts.append(passage[at : at + rng.randint(40, 400)])
            if rng.random() < 0.4:
                parts.append("\nA line that several of the texts share \t\n")
            if rng.random() < 0.2:
                parts.append("abcdefghij" * rng.randint(9, 13))
        texts.append("".join(parts) if i % 10 else texts[-1])
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd texts, copies, and columns whose names the operators use themselves."""
    rows = [(i, text, ["en", None, "de"][i % 3], "hub", "x", i, None, "y") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_rows(spark):
    """Rows that are repeated whole, share an id, or have none."""
    text = "a passage of a good many words that goes on for more than a hundred bytes before it ends, as this one does"
    rows = [(1, text), (1, text), (1, text + " twice"), (None, text), (None, None), (2, text), (3, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA)
