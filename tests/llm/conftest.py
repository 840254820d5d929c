"""Shared text data and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from neurotab.llm.queries import DOCUMENT_TOKENIZER
from neurotab.llm.vocabulary import tokenizer_file


@pytest.fixture(scope="module")
def given_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="module")
def given_quality(data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row["quality"] for row in labels if row["quality"] is not None
    }


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(DOCUMENT_TOKENIZER)))


@pytest.fixture
def no_broadcasts(monkeypatch, spark):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr("neurotab.llm.lookups.MAX_BROADCAST_KEYS", -1)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test twice: with the default join settings and with `no_broadcasts`."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
