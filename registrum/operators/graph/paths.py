"""Shortest distances and general minimum-value propagation in directed graphs.

Each iteration propagates values along edges, then applies pointer jumping: an edge whose source
has a single predecessor is rewired to start at that predecessor. Chains, trees and cycles thus
need O(log n) iterations, and the edge table never grows, even around high-degree nodes. Only newly
improved values are sent and written, so the cost of an iteration scales with its frontier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from registrum.concurrency import run_concurrently
from registrum.operators.joins import fits_in_broadcast, lookup_join, tiled_join
from registrum.workspace import Stored, store

# Compact the accumulated results after this many iterations to keep query plans small.
STEPS_PER_MERGE = 16


def shortest_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` per ``node`` and ``label`` from any seed with that label.

    ``seeds`` has the columns ``node`` and ``label``. Labels can have any type and may be null.
    """
    initial_distances = (
        seeds.select("node", "label")
        .distinct()
        .withColumn("distance", lit(0).cast("long"))
    )
    return propagate_min_values(
        initial_distances, edges, passed_on=col("distance") + col("length")
    )


def propagate_min_values(
    start: DataFrame, edges: DataFrame, passed_on: Column
) -> DataFrame:
    """Propagate values with pointer jumping until the minimum for every key converges.

    ``start`` has a ``node`` column, any additional key columns, and the value column last.
    ``passed_on`` computes the value sent along a jump of a given ``length``.

    Each new jump replaces two previous ones. Any values it missed have already crossed the first
    of the two, so the frontier also follows the previous jumps once more and nothing is resent.
    """
    spark, (*keys, value_col) = start.sparkSession, start.columns
    frontier, jumps = run_concurrently(
        spark, lambda: store(start, "known"), lambda: initialize_jumps(edges)
    )
    # Jumps around a full cycle cannot improve a value, and their lengths would double indefinitely.
    is_useful = (col("src") != col("dst")) & (col("length") <= jumps.row_count)

    def run_iteration(
        frontier: Stored, known_values: Stored, routes: Stored, jumps: Stored
    ) -> list[Stored]:
        return run_concurrently(
            spark,
            lambda: _find_improved_values(
                _sent(frontier, routes, passed_on), known_values
            ),
            lambda: store(shortcut(jumps).where(is_useful), "jumps"),
        )

    def get_min_per_key(values: Stored) -> DataFrame:
        return values.frame.groupBy(keys).agg(F.min(value_col).alias(value_col))

    known_values, routes, iteration = frontier, jumps, 0
    while frontier.row_count and jumps.row_count:
        frontier, next_jumps = run_iteration(frontier, known_values, routes, jumps)
        known_values, routes, jumps = (
            known_values.union(frontier),
            jumps.union(next_jumps),
            next_jumps,
        )
        if (iteration := iteration + 1) % STEPS_PER_MERGE == 0:
            known_values = store(get_min_per_key(known_values), "known")
    return get_min_per_key(known_values)


def initialize_jumps(edges: DataFrame) -> Stored:
    """Materialize edges as jumps of length 1. A jump represents a path of ``length`` edges."""
    return store(
        edges.select("src", "dst", lit(1).cast("long").alias("length")), "jumps"
    )


def shortcut(jumps: Stored) -> DataFrame:
    """Apply one round of pointer jumping, assuming every node has propagated its current value.

    Jumps from a node with no predecessor are dropped because its value cannot change. Jumps from
    a node with a single predecessor are rewired to start at that predecessor.
    """
    has_one_predecessor = F.min("src") == F.max("src")
    origins = jumps.frame.groupBy("dst").agg(
        when(has_one_predecessor, F.min("src")).otherwise(col("dst")),
        when(has_one_predecessor, F.min("length")).otherwise(0),
    )
    return lookup_join(jumps, origins.toDF("src", "origin", "extra"), ["src"]).select(
        col("origin").alias("src"),
        "dst",
        (col("length") + col("extra")).alias("length"),
    )


def _sent(frontier: Stored, routes: Stored, passed_on: Column) -> DataFrame:
    """Propagate the frontier's values along ``routes`` and return the minimum received per key."""
    _, *extra_keys, value_col = frontier.frame.columns
    messages = tiled_join(
        frontier.renamed("src", *extra_keys, value_col), routes, ["src"]
    )
    return messages.groupBy(col("dst").alias("node"), *extra_keys).agg(
        F.min(passed_on).alias(value_col)
    )


def _find_improved_values(candidates: DataFrame, known_values: Stored) -> Stored:
    """Return the candidates that are smaller than every known value for their key.

    To avoid a full shuffle, the known values are broadcast or filtered to the candidate keys.
    """
    *keys, value_col = candidates.columns
    if fits_in_broadcast(known_values):
        known_df = broadcast(known_values.frame)
    else:
        stored_candidates = store(candidates, "sent")
        candidates = stored_candidates.frame
        known_df = lookup_join(
            known_values,
            stored_candidates.select(*keys),
            keys,
            "left_semi",
            nulls_match=True,
        )
    known_df = known_df.toDF(*(f"known_{name}" for name in candidates.columns))
    key_conditions = [col(name).eqNullSafe(col(f"known_{name}")) for name in keys]
    join_conditions = [*key_conditions, col(f"known_{value_col}") <= col(value_col)]
    return store(candidates.join(known_df, join_conditions, "left_anti"), "known")
