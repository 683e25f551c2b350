"""Shared Spark config and tokenizer fixtures for the corpus tests."""

import pytest

from keepline.llm.tokens.vocabulary import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    tokenizer_path,
)

LOW_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.leafNodeDefaultParallelism": "3",
}


@pytest.fixture(scope="package")
def spark(spark):
    """Create a low-parallelism session, since each task starts a Python worker for only a few rows."""
    session = spark.newSession()
    for name, value in LOW_PARALLELISM_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL).removeprefix("file:")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(PACKING_TOKENIZER).removeprefix("file:")
