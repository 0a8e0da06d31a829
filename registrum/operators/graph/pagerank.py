"""PageRank with a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from registrum.operators.combining import stacked
from registrum.operators.graph.edges import get_distinct_nodes
from registrum.operators.joins import (
    HotKeys,
    find_hot_keys,
    fits_in_broadcast,
    lookup_join,
)
from registrum.workspace import Stored, store

CHECKPOINT_INTERVAL = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, starting from a uniform distribution.

    Scores propagate from ``src`` to ``dst``. Dangling nodes distribute their score to all nodes.

    In each iteration, every node receives the same base score plus its incoming contributions. The
    final score is therefore a weighted sum of the mass at each node after 0, 1, 2, ... steps,
    starting from unit mass. Step k only involves nodes at the end of a length-k walk, a set that
    shrinks quickly in a shallow graph, whereas power iteration rewrites every node every time.
    """
    node_mass = _propagate_mass(edges, iterations, damping)
    # Collects only one row per step.
    mass_by_step = dict(node_mass.groupBy("step").sum("amount").collect())

    # base_scores[k] is the base score from k iterations ago; the latest makes the scores sum to 1.
    base_scores = []
    for _ in range(iterations + 1):
        incoming_mass = sum(
            base * mass_by_step.get(step, 0.0)
            for step, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1.0 - incoming_mass) / mass_by_step.get(0, 1.0))

    contribution = col("amount") * lit(base_scores)[col("step")]
    return node_mass.groupBy("node").agg(F.sum(contribution).alias("score"))


def _propagate_mass(edges: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Return the mass (``amount``) at each ``node`` after each ``step``, starting at 1 per node."""
    stored_edges = store(edges, "edges")
    src_weights = stored_edges.frame.groupBy("src").agg(
        (damping / count("*")).alias("share")
    )
    hot_keys = find_hot_keys(stored_edges, ["src"])
    weighted_edges = store(
        lookup_join(stored_edges, src_weights, ["src"], skew_of=hot_keys), "shares"
    )

    current = get_distinct_nodes(stored_edges.frame).withColumns(
        {"amount": lit(1.0), "step": lit(0)}
    )
    results, pending = [current], []
    for step in range(1, num_steps + 1):
        current = _propagate_one_step(current, weighted_edges, hot_keys).withColumn(
            "step", lit(step)
        )
        pending.append(current)
        if len(pending) < CHECKPOINT_INTERVAL and step < num_steps:
            continue
        is_latest = col("step") == step
        checkpoint = store(stacked(pending), "walks", walking=count_if(is_latest))
        results.append(checkpoint.frame)
        if step == num_steps or not checkpoint.metrics["walking"]:
            break
        current = checkpoint.frame.where(is_latest)
        pending = []
        if not fits_in_broadcast(weighted_edges):
            # The set of nodes with mass never grows, so prune edges whose source has none.
            active_nodes = current.select(col("node").alias("src"))
            weighted_edges = store(
                lookup_join(weighted_edges, active_nodes, ["src"], "left_semi"),
                "shares",
            )
    return stacked(results)


def _propagate_one_step(
    node_mass: DataFrame, weighted_edges: Stored, hot_keys: HotKeys
) -> DataFrame:
    # The next step's join infers this filter. Making it explicit lets both consumers share a shuffle.
    weighted_edges = weighted_edges.where(col("dst").isNotNull())
    src_mass = node_mass.select(col("node").alias("src"), "amount")
    return (
        lookup_join(weighted_edges, src_mass, ["src"], skew_of=hot_keys)
        .groupBy(col("dst").alias("node"))
        .agg(F.sum(col("amount") * col("share")).alias("amount"))
    )
