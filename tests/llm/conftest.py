"""Fixtures for small test corpora and the tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ratingflow.llm.queries import read_corpus_table
from ratingflow.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from ratingflow.sources.tables import create_small_dataframe
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture
def docs_of(spark):
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda texts: create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    )


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with null metadata and extra columns that collide with internal column names."""
    extra_columns_ddl = ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    rows = [
        (doc_id, text, None, None, None, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = create_small_dataframe(
        spark,
        rows,
        f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra_columns_ddl}",
    )
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    docs.repartition(3).write.parquet(f"{corpus_dir}/documents.parquet")
    return read_corpus_table(spark, str(corpus_dir))


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_corpus_table(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "labels")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the default vocabulary with the reference ``tokenizers`` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
