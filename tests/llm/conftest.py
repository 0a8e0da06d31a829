"""Fixtures for the corpus operator tests."""

import pytest
import tiktoken
from pyspark.sql.functions import create_map, lit

from registrum.llm.byte_bpe import Vocabulary
from registrum.llm.support import linking, shared_hashes, tables
from tests.llm.corpora import DOCUMENTS_SCHEMA

INTERNAL_COLUMN_NAMES = (
    *(
        "key",
        "order",
        "document",
        "line",
        "found",
        "result",
        "verdict",
        "removals",
        "repeats",
    ),
    *(
        "count",
        "first",
        "features",
        "host",
        "digest",
        "wrapper",
        "column_0",
        "_slices",
        "col",
    ),
)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="session")
def library(vocabulary):
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def documents_of(spark):
    return lambda rows: spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(params=["small", "as if large"])
def any_scale(request, monkeypatch):
    """Run a test with default thresholds, then with very small shards, blocks and slices."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(shared_hashes, "SHARD_ENTRIES", 3_000)
        monkeypatch.setattr(shared_hashes, "PACKED_AT_ONCE", 1)
        monkeypatch.setattr(shared_hashes, "FREQUENT", 2)
        monkeypatch.setattr(linking, "BLOCK_BYTES", 6_000)
        monkeypatch.setattr(linking, "_MATRIX_CELLS", 2_000)
        monkeypatch.setattr(tables, "_SMALLEST_SLICE", 5)


@pytest.fixture
def with_clutter():
    """Add columns that collide with internal column names, plus an unhashable map column."""

    def add_extra_columns(df):
        extra_columns = {name: lit(f"own {name}") for name in INTERNAL_COLUMN_NAMES}
        return df.withColumns({**extra_columns, "a.b": create_map(lit("c"), lit(1))})

    return add_extra_columns
