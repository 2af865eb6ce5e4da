import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from footfall.llm.bpe import DEFAULT_TOKENIZER, read_tokenizer
from footfall.llm.vocabulary import Vocabulary
from footfall.operators.joins import BROADCAST_LIMIT_SETTING
from footfall.session import settings


@pytest.fixture(scope="session")
def corpus_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the rows of the sample corpus, keyed by table name."""
    table_names = ("documents", "labels", "pages", "embeddings")
    return {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.of(read_tokenizer())


@pytest.fixture
def without_broadcasts(spark):
    """Disable lookup broadcasts so that every lookup uses the large-table code path."""
    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        yield
