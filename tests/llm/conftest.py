import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """A small table made up for the tests: nulls, empty and long texts, repeated rows, and columns with clashing names."""
    prose = "The river runs past the old mill, and the miller counts sacks of flour until dark."
    long = " ".join(f"word{i % 997} and{i}" for i in range(6000))
    rows = [
        (1, prose, "a"), (2, prose, "a"), (3, prose + " Then he sleeps.", "b"), (4, "", "a"), (5, None, None), (6, " \n\t ", "b"),
        (7, long, "b"), (8, "é ß 漢字  two  spaces\n\nand lines\n", "c"), (9, "word", None), (10, "x " * 300, "a"), (10, "x " * 300, "a"),
    ]
    rows = [(*r, "en", len(r[1]) if r[1] is not None else None, 0, "kept") for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, size int, score string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
