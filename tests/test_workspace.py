"""Tests that scratch tables use the shared directory, record metrics and are cleaned up safely."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from registrum.concurrency import map_concurrently, run_concurrently
from registrum.workspace import clear_scratch, new_scratch_path, store


@pytest.fixture
def shared(tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    return tmp_path


def test_store_collects_metrics_on_write(spark):
    df = spark.range(1000).withColumn("text", repeat(lit("é"), 500))
    stored = store(df, "wide", largest=F.max("id"))
    assert (stored.row_count, stored.metrics) == (1000, {"largest": 999})
    assert (
        stored.select("id").uncompressed_bytes < 1_000_000 < stored.uncompressed_bytes
    )


def test_cleanup_removes_only_current_run_files(spark, shared):
    (shared / "of-another-job").mkdir()
    retained_table = store(spark.range(3), "kept")
    discarded_table = store(spark.range(3), "dropped")
    discarded_table.discard()
    assert retained_table.frame.count() == 3
    assert [path.name.split("-")[0] for path in shared.glob("*/*")] == ["kept"]
    clear_scratch(spark)
    assert [path.name for path in shared.iterdir()] == ["of-another-job"]


@pytest.mark.usefixtures("shared")
def test_cluster_requires_checkpoint_dir(spark, configure, monkeypatch):
    configure("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "anything")


def test_concurrent_actions_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "test")
    results = map_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("purpose")), range(9)
    )
    sc.setLocalProperty("purpose", None)
    assert results == [(item, "test") for item in range(9)]


def test_exception_is_raised_after_other_actions_complete(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failed.wait(60) and spark.range(5).count()),
        )
    assert results == [5]
