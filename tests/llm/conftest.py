import os

import pytest

COLUMNS = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], COLUMNS).repartition(3)
