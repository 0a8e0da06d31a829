"""Verify candidate buckets with exact Jaccard similarity and cluster the linked texts.

Candidate pairs are never materialized. Overlapping buckets are merged into cells, each text is
shuffled to the few cells it belongs to, and a task compares a cell's texts by matrix multiplication.
A pair that appears in several cells is counted only in the first.

A cell too large for one task is split into blocks, and each pair of blocks is compared as a tile.
Such a cell usually holds many near-duplicates of one text. Most of them form a core that needs no
pairwise comparison, which keeps their cost linear. When links are counted, the core is the texts
within half the maximum distance of the cell's consensus set, which are all linked by the triangle
inequality. When only components are needed, it is all texts connected through a few pivots.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from registrum.llm.support.arrays import Ragged, run_start_mask
from registrum.llm.support.bloom import bloom_prefilter
from registrum.llm.support.tables import (
    detect_hot_keys,
    hint_sort_merge_join,
    materialize_stage,
)
from registrum.llm.support.texts import chunk_bounds, iter_batch_chunks
from registrum.operators.graph.components import connected_components, union_find_roots
from registrum.operators.joins import HotKeys, lookup_join
from registrum.workspace import Stored

# Target block size in bytes. Each text counts as its own size plus TEXT_BYTES of overhead.
BLOCK_BYTES = 1 << 19
TEXT_BYTES = 512

# Approximate sample size for finding a large cell's core. Affects only the cost, not the result.
CORE_SAMPLE_SIZE = 24

_BOTH_SIDES, _LEFT, _RIGHT = range(3)
_MATRIX_CELLS = 1_000_000


@dataclass(frozen=True)
class Jaccard:
    """Links two texts if the Jaccard similarity of their ``sets_of`` sets reaches ``threshold``."""

    sets_of: Callable[[pa.Array], Ragged]
    threshold: Fraction

    def reached(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        union_size = total_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def as_threshold(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError(
            f"A similarity must be above 0 and at most 1, not {similarity}."
        )
    return Fraction(similarity).limit_denominator(10_000)


def cluster_texts(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    hot_keys: HotKeys,
    rule: Jaccard,
    *,
    count_links: bool,
) -> Stored:
    """Return each ``key`` that is linked to another, with its ``component`` and ``n_links``.

    ``candidates_df`` has one row per ``key`` and bucket, with buckets identified by ``leader``.
    ``texts_df`` has the ``text`` of each key, one row per copy, and ``hot_keys`` lists the keys with
    many copies. ``n_links`` counts all copies of the linked texts. If ``count_links`` is false, it
    is an arbitrary positive number; the components are the same, and large groups of
    near-duplicates are much cheaper to process.
    """
    members = _assign_cells(candidates_df, texts_df, hot_keys)
    assignments_df = members.frame.select(
        "*", posexplode("cells").alias("place", "cell")
    ).select(
        "cell",
        "key",
        "text",
        "copies",
        "weight",
        F.slice("cells", 1, "place").alias("earlier"),
    )
    sizes_df = assignments_df.groupBy("cell").agg(
        F.sum("weight").alias("weight"), count("*").alias("seats")
    )
    block_count = ceil(col("weight") / BLOCK_BYTES).alias("blocks")
    large_cells = materialize_stage(
        sizes_df.select("cell", "seats", block_count).where("blocks > 2"), "large-cells"
    )

    small_cells_df = lookup_join(assignments_df, large_cells, ["cell"], "left_anti")
    tiles_df = small_cells_df.withColumns(
        {"tile": col("cell"), "side": lit(_BOTH_SIDES)}
    )
    links_df = _compared(tiles_df, rule)
    temp_tables = [members, large_cells]
    if large_cells.row_count:
        with_core = _with_close_core if count_links else _with_connected_core
        flagged_df = with_core(lookup_join(assignments_df, large_cells, ["cell"]), rule)
        large_cell_members = materialize_stage(
            flagged_df.drop("seats", "blocks"), "crowded-seats"
        )
        links_df = links_df.unionByName(
            _linked_in_large_cells(large_cell_members, rule)
        )
        temp_tables.append(large_cell_members)
    links = materialize_stage(links_df, "links")

    link_counts_df = links.frame.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    result = materialize_stage(
        link_counts_df.join(_resolve_components(links.frame), "key"), "linked-texts"
    )
    for table in (*temp_tables, links):
        table.discard()
    return result


def _resolve_components(links_df: DataFrame) -> DataFrame:
    """Compute the connected ``component`` of each ``key`` from ``(key, root)`` edges."""
    components_df = connected_components(
        links_df.select("key", "root").toDF("src", "dst")
    )
    return components_df.select(
        col("node").alias("key"), col("smallest").alias("component")
    )


def _assign_cells(
    candidates_df: DataFrame, texts_df: DataFrame, hot_keys: HotKeys
) -> Stored:
    """Return each candidate with its text and its sorted ``cells``.

    Each bucket is assigned to a single cell, identified by the smallest leader of any of its
    members. A cell therefore groups near-duplicates but cannot grow transitively along a chain.
    """
    leaders_df = candidates_df.groupBy("key").agg(
        collect_set("leader").alias("leaders")
    )
    labelled_df = leaders_df.select(
        "key", "leaders", array_min("leaders").alias("label")
    )
    exploded_df = labelled_df.select("key", "label", explode("leaders").alias("leader"))
    buckets = materialize_stage(exploded_df, "buckets")
    bucket_cells_df = (
        buckets.frame.groupBy("leader")
        .agg(F.min("label").alias("cell"), count("*").alias("size"))
        .where("size > 1")
    )
    assignments_df = lookup_join(
        buckets, bucket_cells_df, ["leader"], skew_of=detect_hot_keys(buckets, "leader")
    )
    sorted_cells = sort_array(collect_set("cell")).alias("cells")
    cells = materialize_stage(assignments_df.groupBy("key").agg(sorted_cells), "cells")
    buckets.discard()

    per_key_values = (any_value(name).alias(name) for name in ("text", "cells"))
    members_df = (
        lookup_join(
            bloom_prefilter(texts_df, cells, "key"),
            hint_sort_merge_join(cells),
            ["key"],
            skew_of=hot_keys,
        )
        .groupBy("key")
        .agg(*per_key_values, count("*").alias("copies"))
        .withColumn(
            "weight", least(octet_length("text") + TEXT_BYTES, lit(BLOCK_BYTES))
        )
    )
    members = materialize_stage(members_df, "candidate-texts")
    cells.discard()
    return members


def _is_sampled() -> Column:
    return pmod(xxhash64("cell", "key"), "seats") < CORE_SAMPLE_SIZE


def _with_connected_core(seats: DataFrame, rule: Jaccard) -> DataFrame:
    """Add an ``in_core`` flag for each cell's largest component connected through its pivots.

    ``seats`` has one row per cell and key. Each block is compared only with its cell's pivots.
    """
    all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
    assigned_block = array(pmod(xxhash64("key"), "blocks"))
    target_blocks = when(_is_sampled(), all_blocks).otherwise(assigned_block)
    tiles_df = (
        seats.withColumn("block", explode(target_blocks))
        .withColumn("tile", xxhash64("cell", "block"))
        .withColumn("side", when(_is_sampled(), _LEFT).otherwise(_RIGHT))
        .withColumn("earlier", F.slice("earlier", 1, 0))
    )
    components_df = seats.join(
        _resolve_components(_compared(tiles_df, rule)), "key", "left"
    )
    sizes_df = (
        components_df.dropna(subset="component").groupBy("cell", "component").count()
    )
    largest_component = F.max(struct("count", "component"))["component"].alias("core")
    cores = materialize_stage(sizes_df.groupBy("cell").agg(largest_component), "cores")
    in_core = coalesce(col("component") == col("core"), lit(False))
    joined_df = lookup_join(components_df, cores, ["cell"], "left", skew_of=seats)
    return joined_df.withColumn("in_core", in_core).drop("component", "core")


def _with_close_core(seats: DataFrame, rule: Jaccard) -> DataFrame:
    """Add an ``in_core`` flag for texts that are close to their cell's consensus set.

    The consensus set holds the elements found in a majority of a small sample of texts. A text can
    only be in the core of its first cell, where all of its pairs in that cell are counted.
    """
    core_rule = Jaccard(rule.sets_of, (1 + rule.threshold) / 2)

    @arrow_udf("binary")
    def compute_consensus(samples: pa.Array) -> pa.Array:
        def pack_majority_elements(texts: pa.Array) -> bytes:
            elements, counts = np.unique(rule.sets_of(texts).values, return_counts=True)
            return elements[2 * counts > len(texts)].tobytes()

        return pa.array(
            [pack_majority_elements(sample.values) for sample in samples], pa.binary()
        )

    @arrow_udf("boolean")
    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        results = []
        for bounds in chunk_bounds(texts):
            sets = rule.sets_of(texts[bounds])
            for elements, packed_centre in zip(
                np.split(sets.values, sets.offsets[1:-1]), centres[bounds]
            ):
                centre = np.frombuffer(packed_centre.as_py() or b"", np.uint64)
                intersection_size = len(
                    np.intersect1d(elements, centre, assume_unique=True)
                )
                results.append(
                    core_rule.reached(intersection_size, len(elements) + len(centre))
                )
        return pa.array(results, pa.bool_())

    samples_df = (
        seats.where(_is_sampled())
        .groupBy("cell")
        .agg(collect_list("text").alias("sample"))
    )
    centres = materialize_stage(
        samples_df.select("cell", compute_consensus("sample").alias("centre")),
        "centres",
    )
    in_core = (size("earlier") == 0) & is_near_centre("text", "centre")
    joined_df = lookup_join(seats, centres, ["cell"], "left")
    return joined_df.withColumn("in_core", in_core).drop("centre")


def _linked_in_large_cells(seats: Stored, rule: Jaccard) -> DataFrame:
    """Link core members directly, and compare each non-core block with every block in its cell."""
    in_core = col("in_core")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / BLOCK_BYTES)

    layout_df = seats.frame.groupBy("cell").agg(
        count_blocks(~in_core).alias("outer_blocks"),
        count_blocks(in_core).alias("core_blocks"),
        F.min(when(in_core, col("key"))).alias("root"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    joined_df = lookup_join(
        seats, materialize_stage(layout_df, "cell-layouts"), ["cell"]
    )
    core_link_count = (col("core_copies") - col("copies")).alias("n_links")
    core_links_df = joined_df.where(in_core).select("key", "root", core_link_count)

    outer_blocks = col("outer_blocks")
    key_hash = xxhash64("key")
    assigned_block = when(
        in_core, outer_blocks + pmod(key_hash, "core_blocks")
    ).otherwise(pmod(key_hash, outer_blocks))
    target_block_count = when(in_core, outer_blocks).otherwise(
        outer_blocks + col("core_blocks")
    )
    block = col("block")
    other_block = col("other")
    side = (
        when(block < other_block, _LEFT)
        .when(block > other_block, _RIGHT)
        .otherwise(_BOTH_SIDES)
    )
    tile = xxhash64("cell", least(block, other_block), greatest(block, other_block))
    tiles_df = (
        joined_df.where(outer_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn(
            "other", explode(sequence(lit(0).cast("long"), target_block_count - 1))
        )
        .withColumns({"tile": tile, "side": side})
    )
    return core_links_df.unionByName(_compared(tiles_df, rule))


def _compared(tiles: DataFrame, rule: Jaccard) -> DataFrame:
    """Return each linked ``key`` per tile, with its ``n_links`` and union-find ``root``."""
    return (
        tiles.select("tile", "side", "key", "copies", "earlier", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "key")
        .mapInArrow(partial(_compare_tiles, rule), "key long, root long, n_links long")
    )


def _compare_tiles(
    rule: Jaccard, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        keys, copies, sides = (
            batch[name].to_numpy() for name in ("key", "copies", "side")
        )
        sets = rule.sets_of(batch["text"])
        earlier_cells = Ragged.of_lists(batch["earlier"])
        tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()

        pairs = []
        for start, end in zip(tile_starts, [*tile_starts[1:], len(keys)]):
            left = right = slice(0, end - start)
            if sides[start] != _BOTH_SIDES:
                left_count = np.count_nonzero(sides[start:end] == _LEFT)
                left = slice(0, left_count)
                right = slice(left_count, end - start)
            tile = sets.between(start, end), earlier_cells.between(start, end)
            pairs.append(start + _find_similar_pairs(rule, *tile, left, right))

        src, dst = np.concatenate(pairs, axis=1)
        n_links = np.zeros(len(keys), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = keys[union_find_roots(src, dst, len(keys))]
        yield pa.record_batch({"key": keys, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )


def _find_similar_pairs(
    rule: Jaccard, sets: Ragged, earlier_cells: Ragged, left: slice, right: slice
) -> np.ndarray:
    """Return similar pairs across a tile's two sides, excluding pairs that share an earlier cell."""
    sizes = sets.sizes
    is_linked = rule.reached(
        _intersection_sizes(sets, left, right), sizes[left, None] + sizes[right]
    )
    if len(earlier_cells.values) > 1:
        is_linked &= _intersection_sizes(earlier_cells, left, right) == 0
    pairs = np.array(is_linked.nonzero())
    pairs[1] += right.start
    return pairs[:, pairs[0] < pairs[1]]


def _intersection_sizes(sets: Ragged, left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of each left and right set. Not valid for a set with itself."""
    order = sets.values.argsort()
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~is_run_start
    is_shared[:-1] |= is_shared[1:]
    rows = sets.rows()[order[is_shared]]
    columns = is_run_start[is_shared].cumsum()

    set_count, start = len(sets.offsets) - 1, 0
    overlaps = np.zeros((left.stop, set_count - right.start), np.int64)
    while start < len(columns):
        first_column = columns[start]
        end = columns.searchsorted(first_column + _MATRIX_CELLS // set_count)
        incidence_matrix = np.zeros(
            (set_count, columns[end - 1] - first_column + 1), np.float32
        )
        incidence_matrix[rows[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence_matrix[left] @ incidence_matrix[right].T).astype(
            np.int64
        )
        start = end
    return overlaps


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches without splitting a tile across batches."""
    pending = []
    for batch in iter_batch_chunks(batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (pending and pending[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
