"""Connected components by random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    nvl,
    xxhash64,
)

from registrum.operators.graph.edges import with_endpoint_values
from registrum.operators.joins import lookup_join
from registrum.workspace import Stored, store

# Arrow batches per local union-find pass: a million edges at the default batch size.
BATCHES_AT_ONCE = 100
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the ``smallest`` node and ``size`` of its component.

    Edges are treated as undirected. Each iteration orders the nodes randomly and merges every node
    into the first one that any task finds it connected to. This removes a constant fraction of the
    nodes, so even a long chain needs only O(log n) iterations, each on less data than the last.
    """
    remaining_edges = store(_to_undirected(edges), "edges")
    leader_maps = []
    while remaining_edges.row_count or not leader_maps:
        leader_maps.append(
            store(_choose_leaders(remaining_edges, seed=len(leader_maps)), "leaders")
        )
        contracted_edges = store(_contract(remaining_edges, leader_maps[-1]), "edges")
        remaining_edges.discard()
        remaining_edges = contracted_edges

    assignments = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = lookup_join(
            leader_map, assignments.renamed("group", "later"), ["group"], "left"
        )
        assignments = store(
            joined.select("node", nvl("later", "group").alias("group")), "groups"
        )
    return summarize_components(assignments)


def summarize_components(assignments: Stored) -> DataFrame:
    """Replace each node's arbitrary ``group`` ID with that group's ``smallest`` node and ``size``."""
    agg_exprs = (F.min("node").alias("smallest"), count("*").alias("size"))
    component_stats = assignments.frame.groupBy("group").agg(*agg_exprs)
    return lookup_join(assignments, component_stats, ["group"]).select(
        "node", "smallest", "size"
    )


def union_find_roots(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Map each zero-based node ID to the lowest ID in its component, using local union-find."""
    parent = np.arange(node_count)
    while (parent[src] != parent[dst]).any():
        roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _choose_leaders(edges: Stored, seed: int) -> DataFrame:
    hash_cols = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    node_type = edges.frame.schema["src"].dataType.simpleString()
    # Coalesce small partitions: the more edges a task sees, the more nodes it can merge.
    hashed_edges = edges.frame.coalesce(
        edges.row_count // EDGES_PER_TASK + 1
    ).withColumns(hash_cols)
    candidates = hashed_edges.mapInArrow(
        partial(_propose_leaders, BATCHES_AT_ONCE),
        f"node {node_type}, group {node_type}",
    )
    leader = min_by("group", xxhash64(lit(seed), "group"))
    return candidates.groupBy("node").agg(leader.alias("group"))


def _propose_leaders(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to its lowest-hash connected node in each edge chunk (a map-side combine)."""
    while chunk := list(islice(batches, at_once)):
        endpoints = [
            (batch, endpoint) for endpoint in ("src", "dst") for batch in chunk
        ]
        hash_order = np.argsort(
            np.concatenate([batch[f"{endpoint}_lot"] for batch, endpoint in endpoints])
        )
        node_ids = pa.concat_arrays([batch[endpoint] for batch, endpoint in endpoints])
        # Dictionary codes are assigned in order of appearance, so they increase with the hash.
        encoded = node_ids.take(hash_order).dictionary_encode()
        codes = np.empty_like(hash_order)
        codes[hash_order] = encoded.indices
        nodes = encoded.dictionary
        leaders = nodes.take(union_find_roots(*np.split(codes, 2), len(nodes)))
        yield pa.record_batch({"node": nodes, "group": leaders})


def _contract(edges: Stored, leaders: Stored) -> DataFrame:
    leader_edges = with_endpoint_values(edges, leaders).select("src_value", "dst_value")
    return _to_undirected(leader_edges.toDF("src", "dst"))
