import os

import pytest
from tokenizers import Tokenizer

from apronlog.llm.vocabulary import DEFAULT_VOCABULARY
from apronlog.session import session_settings


@pytest.fixture
def spark(spark):
    """Use three partitions, which is enough to expose partitioning-dependent results."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def encode(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def large_data(small_data):
    return os.path.join(os.path.dirname(small_data), "sf0.1")
