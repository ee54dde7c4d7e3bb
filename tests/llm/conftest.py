"""Small tables for the operators. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "a", "  two  spaces\n\n and\ttabs ", "It's 12,345 déjà vu 🙂🙂", "x" * 200_000, "same", "same", "中文字"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Texts with repeated ids, a NULL id, and a column whose name operators use themselves."""
    rows = [(None if i == 3 else i // 2, text, "kept") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string")
