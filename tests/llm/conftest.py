"""Fixtures for the text operators."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the documents schema."""
    return documents(spark, {})


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path of a byte-level BPE tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
