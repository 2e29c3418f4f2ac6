from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from ``(doc_id, text, source)`` rows, with a column whose name clashes with inner ones."""

    def build(rows):
        full = [(i, text, None, source, None, "other") for i, text, source in rows]
        return spark.createDataFrame(full, f"{DOCUMENT}, key string")

    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
