import os

import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Build a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
