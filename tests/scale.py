"""Helpers for exercising large-scale code paths on small test datasets."""

from collections.abc import Callable

from pytest import MonkeyPatch

from registrum.operators import joins, similar_texts
from registrum.operators.graph import components


def lower_size_thresholds(
    monkeypatch: MonkeyPatch, configure: Callable[[str, str], None]
) -> None:
    """Lower the library's size thresholds and pass the matching Spark settings to ``configure``."""
    monkeypatch.setattr(joins, "SLICE_ROWS", 12)
    monkeypatch.setattr(joins, "TILE_ROWS", 12)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 12)
    monkeypatch.setattr(similar_texts, "DIRECT_COMPARISONS", 6)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "5")
