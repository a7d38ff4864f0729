"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import DataFrame

from forgepulse.llm.tables import read_corpus_table
from forgepulse.llm.tokens import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> DataFrame:
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return dict(sample_documents.select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes one whole text at a time, with no optimizations."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
