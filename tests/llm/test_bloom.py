"""Test that the Bloom filter has no false negatives at any size and rejects most non-matches."""

import pytest
from pyspark.sql.functions import col, xxhash64

from registrum.llm.support import bloom
from registrum.llm.support.tables import materialize_stage


@pytest.fixture
def passing_ids(spark):
    """Return a function giving the IDs, out of 20,000, that pass a filter built on the first N."""

    def get_passing_ids(num_keys):
        probe_df = spark.range(20_000).withColumn("key", xxhash64("id"))
        build_table = materialize_stage(probe_df.where(col("id") < num_keys), "wanted")
        return {
            row.id
            for row in bloom.bloom_prefilter(probe_df, build_table, "key").collect()
        }

    return get_passing_ids


def test_keeps_all_matches_with_few_false_positives(passing_ids):
    passed = passing_ids(2_000)
    assert passed >= set(range(2_000))
    assert len(passed) < 2_400


@pytest.mark.parametrize(("words", "stops_some"), [(100, True), (10, False)])
def test_undersized_filter_has_no_false_negatives(
    passing_ids, monkeypatch, words, stops_some
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    passed = passing_ids(2_000)
    assert passed >= set(range(2_000))
    assert (len(passed) < 20_000) == stops_some


def test_empty_build_table_matches_nothing(passing_ids):
    assert passing_ids(0) == set()
