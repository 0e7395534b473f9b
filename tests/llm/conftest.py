"""Helpers of the corpus tests; all texts in them are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds ``doc_id, text`` rows with an extra column whose name clashes with results."""
    def build(texts, first=0, **columns):
        rows = [(first + k, text, "x", *(values[k] for values in columns.values())) for k, text in enumerate(texts)]
        kinds = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string, component_id string{kinds}")

    return build
