"""Strongly connected components (SCCs) by source/sink trimming and colour propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from registrum.operators.combining import stacked
from registrum.operators.graph.components import summarize_components
from registrum.operators.graph.edges import get_distinct_nodes, with_endpoint_values
from registrum.operators.graph.paths import (
    initialize_jumps,
    shortcut,
    propagate_min_values,
)
from registrum.operators.joins import lookup_join
from registrum.workspace import Stored, store

# Node ID prefixes that distinguish a graph from its reverse when both are traversed together.
_FORWARD, _BACKWARD = ">", "<"


def rings(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the ``smallest`` node and ``size`` of its SCC.

    Each node is labelled with its first ancestor and first descendant in a random order, so all
    nodes in an SCC share both labels. If the two labels are the same node, its SCC is resolved.
    Edges between differently labelled nodes cannot be on a cycle; the rest go to the next iteration.
    """
    edges = store(edges, "edges").frame
    is_self_loop = col("src") == col("dst")
    is_resolved = col("first.ancestor") == col("first.descendant")
    remaining_edges = edges.where(~is_self_loop)
    resolved_dfs = []
    while True:
        pruned_edges = _prune_sources_and_sinks(remaining_edges)
        labels = _first_ancestor_and_descendant(
            pruned_edges.frame, seed=len(resolved_dfs)
        )
        nodes = store(labels, "firsts", undecided=count_if(~is_resolved))
        resolved_dfs.append(
            nodes.frame.where(is_resolved).select("node", "first.ancestor")
        )
        if not nodes.metrics["undecided"]:
            break
        unresolved_edges = with_endpoint_values(pruned_edges, nodes.where(~is_resolved))
        same_label_edges = unresolved_edges.where(col("src_value") == col("dst_value"))
        remaining_edges = store(same_label_edges.select("src", "dst"), "edges").frame

    assignments = store(stacked(resolved_dfs).toDF("node", "group"), "rings")
    multi_node_sccs = summarize_components(assignments).where(col("size") > 1)
    self_loops = (
        edges.where(is_self_loop)
        .select("src", "dst", lit(1).cast("long"))
        .toDF(*multi_node_sccs.columns)
    )
    return multi_node_sccs.union(self_loops.join(multi_node_sccs, "node", "left_anti"))


def _prune_sources_and_sinks(edges: DataFrame) -> Stored:
    """Prune nodes that cannot reach, or be reached from, a cycle.

    Only these nodes can lose all their incoming jumps in one direction during pointer jumping.
    """
    jumps = initialize_jumps(_build_bidirectional_edges(edges))
    is_shrinking = True
    while is_shrinking and jumps.row_count:
        next_jumps = store(shortcut(jumps).withColumn("length", lit(0)), "jumps")
        jumps.discard()
        jumps, is_shrinking = next_jumps, next_jumps.row_count < jumps.row_count
    reached_nodes = jumps.frame.select(
        col("dst").alias("node"), lit(True).alias("value")
    )
    active_nodes = store(
        _pivot_by_direction(reached_nodes).dropna().select("node"), "alive"
    )
    outgoing_edges = lookup_join(
        edges, active_nodes.renamed("src"), ["src"], "left_semi"
    )
    pruned_edges = lookup_join(
        outgoing_edges, active_nodes.renamed("dst"), ["dst"], "left_semi", skew_of=edges
    )
    return store(pruned_edges.select("src", "dst"), "edges")


def _first_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's ``first`` ancestor and descendant (including itself) in a random order."""
    bidirectional_edges = _build_bidirectional_edges(edges)
    node_id = substr("node", lit(2))
    initial_label = struct(
        xxhash64(lit(seed), node_id).alias("lot"), node_id.alias("name")
    )
    labels = propagate_min_values(
        get_distinct_nodes(bidirectional_edges).withColumn("first", initial_label),
        bidirectional_edges,
        col("first"),
    )
    pivoted = _pivot_by_direction(
        labels.select("node", col("first.name").alias("value"))
    )
    return pivoted.select("node", struct("ancestor", "descendant").alias("first"))


def _build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    def prefix_endpoints(prefix: str, *endpoints: str) -> DataFrame:
        return edges.select(
            [concat(lit(prefix), endpoint) for endpoint in endpoints]
        ).toDF("src", "dst")

    return prefix_endpoints(_FORWARD, "src", "dst").union(
        prefix_endpoints(_BACKWARD, "dst", "src")
    )


def _pivot_by_direction(node_values: DataFrame) -> DataFrame:
    """Pivot each node's forward and backward ``value`` into ``ancestor`` and ``descendant``."""
    node = col("node")
    return node_values.groupBy(substr(node, lit(2)).alias("node")).agg(
        F.min(when(node.startswith(_FORWARD), col("value"))).alias("ancestor"),
        F.min(when(node.startswith(_BACKWARD), col("value"))).alias("descendant"),
    )
