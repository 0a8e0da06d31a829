"""An exact edit-distance join that avoids all-pairs comparison within large blocks."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from registrum.operators.combining import stacked
from registrum.operators.joins import lookup_join, tiled_join
from registrum.workspace import Stored, store

MAX_EDITS = 2
NUM_SEGMENTS = 4

# Maximum rows in a block, or on the smaller side of a bucket, for direct pairwise comparison.
DIRECT_COMPARISONS = 64

_TEXT_KEY_COLUMNS = ("block", "side", "text")


def find_similar_texts(
    df: DataFrame, block: str, key: str, text: str, side: str | None = None
) -> DataFrame:
    """Find all pairs of keys whose texts share a block and are at most two edits apart.

    Returns ``key_a`` < ``key_b`` and their minimum Levenshtein ``distance``. With a ``side``
    column, texts are compared only if their sides sum to zero: 0 with 0, and 1 with -1.

    Small blocks are compared pairwise. In large blocks only distinct texts are compared, and
    their keys are joined back afterwards. Each text is indexed in a bucket by length, and probes
    the buckets for its own length and the next two shorter ones. Oversized buckets are split
    without losing matches: after stripping the common prefix and suffix, the remainder is divided
    into four segments. Two edits affect at most two segments, so the other two must match
    exactly. This repeats until no oversized bucket remains.
    """
    renamed_df = df.select(block, key, text, side or lit(0)).toDF(
        "block", "key", "text", "side"
    )
    records = store(renamed_df.dropna().distinct(), "named-keys")
    block_sizes_df = records.frame.groupBy("block").count()
    large_block_sizes = store(
        block_sizes_df.where(col("count") > DIRECT_COMPARISONS), "large-blocks"
    )
    large_blocks = large_block_sizes.select("block")

    small_block_records = lookup_join(records, large_blocks, ["block"], "left_anti")
    pairs_df = _filter_by_edit_distance(
        _find_candidates_in_small_blocks(small_block_records), "key_a", "key_b"
    )
    if large_blocks.row_count:
        large_block_records = store(
            lookup_join(records, large_blocks, ["block"], "left_semi"), "named-keys"
        )
        (max_block_size,) = large_block_sizes.frame.agg(F.max("count")).first()
        pairs_df = pairs_df.unionByName(
            _find_pairs_in_large_blocks(large_block_records, max_block_size)
        )
    return pairs_df.groupBy("key_a", "key_b").agg(F.min("distance").alias("distance"))


def _find_pairs_in_large_blocks(records: Stored, largest: int) -> DataFrame:
    """Match the distinct texts in large blocks, then join their keys back.

    Every join key includes the block, so the maximum block size, ``largest``, bounds the skew.
    """
    is_shared = (count("*") > 1) | (col("side") > 0)
    texts_df = store(
        records.frame.groupBy(*_TEXT_KEY_COLUMNS).agg(is_shared.alias("is_shared")),
        "texts",
    ).frame
    exact_matches_df = texts_df.where("is_shared").select(
        *_TEXT_KEY_COLUMNS, col("text").alias("other_text"), lit(0)
    )
    text_pairs = store(
        _find_inexact_matches(texts_df.drop("is_shared"), largest).union(
            exact_matches_df
        ),
        "text-pairs",
    )

    first_key_df = tiled_join(
        text_pairs, records, _TEXT_KEY_COLUMNS, most_rows=largest
    ).select("block", -col("side"), "other_text", "key", "distance")
    partial_pairs = store(
        first_key_df.toDF(*_TEXT_KEY_COLUMNS, "other_key", "distance"), "half-pairs"
    )
    key_a = least("key", "other_key")
    key_b = greatest("key", "other_key")
    return (
        tiled_join(partial_pairs, records, _TEXT_KEY_COLUMNS, most_rows=largest)
        .where(key_a != key_b)
        .select(key_a.alias("key_a"), key_b.alias("key_b"), "distance")
    )


def _find_inexact_matches(texts_df: DataFrame, largest: int) -> DataFrame:
    """Pair each text with every ``other_text`` one or two edits away, in one direction only."""
    return _filter_by_edit_distance(
        _find_candidates_in_buckets(texts_df, largest), *_TEXT_KEY_COLUMNS, "other_text"
    ).distinct()


def _filter_by_edit_distance(candidates_df: DataFrame, *kept: str) -> DataFrame:
    distance = levenshtein("text", "other_text", MAX_EDITS)
    return candidates_df.where(distance >= 0).select(*kept, distance.alias("distance"))


def _find_candidates_in_small_blocks(records_df: DataFrame) -> DataFrame:
    # With the block as the only join key, both sides share one scan and one shuffle.
    joined_df = records_df.alias("a").join(records_df.alias("b"), "block")
    return joined_df.where("a.key < b.key AND a.side + b.side = 0").selectExpr(
        "a.key AS key_a", "b.key AS key_b", "a.text", "b.text AS other_text"
    )


def _find_candidates_in_buckets(texts_df: DataFrame, largest: int) -> DataFrame:
    entries_df = _refine_oversized_buckets(_assign_initial_buckets(texts_df))
    probe_df = entries_df.where("probes").select("bucket", *_TEXT_KEY_COLUMNS, "excess")
    index_df = entries_df.where("NOT probes").select(
        "bucket", "block", col("text").alias("other_text")
    )
    text = col("text")
    other_text = col("other_text")
    # Texts of equal length probe each other, so keep only one direction.
    is_canonical_pair = (text < other_text) | (col("excess") > 0)
    joined_df = tiled_join(probe_df, index_df, ["bucket", "block"], most_rows=largest)
    return joined_df.where(is_canonical_pair).drop("bucket", "excess")


def _refine_oversized_buckets(entries_df: DataFrame) -> DataFrame:
    finalized_dfs = []
    while (oversized_buckets := _find_oversized_buckets(entries_df)).row_count:
        finalized_dfs.append(
            lookup_join(entries_df, oversized_buckets, ["bucket"], "left_anti")
        )
        split_df = _split_buckets(
            _strip_common_affixes(
                lookup_join(entries_df, oversized_buckets, ["bucket"])
            )
        )
        entries_df = store(split_df, "buckets").frame
    return stacked([*finalized_dfs, entries_df])


def _assign_initial_buckets(texts_df: DataFrame) -> DataFrame:
    """Create index and probe entries for each text, bucketed by block, side and length.

    ``rest`` is the substring still to be matched, and ``span`` is its length in an index entry.
    In a probe entry, ``rest`` is ``excess`` characters longer than ``span``.
    """
    # Use a union so that a join side that needs one entry type does not compute the other.
    index_df = texts_df.withColumns({"probes": lit(False), "excess": lit(0)})
    probe_df = texts_df.select("*", lit(True), explode(lit(list(range(MAX_EDITS + 1)))))
    span = length("text") - col("excess")
    index_side = when(col("probes"), -col("side")).otherwise(col("side"))
    return index_df.union(probe_df).withColumns(
        {
            "bucket": xxhash64("block", index_side, span),
            "span": span,
            "rest": col("text"),
        }
    )


def _find_oversized_buckets(entries_df: DataFrame) -> Stored:
    """Find the buckets that are too large for pairwise comparison and can be split.

    ``head`` and ``tail`` are the lengths of the common prefix and suffix of a bucket's ``rest``
    values. If at most ``MAX_EDITS`` characters lie between them, any pair could match, so the
    bucket is not split.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        char_matches = array_append(
            zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b)), False
        )
        return array_position(char_matches, False).cast("int") - 1

    min_length = least(F.min("span"), F.min(length("rest")))
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        least(count_if("probes"), count_if(~col("probes"))).alias("size"),
        min_length.alias("room"),
        common_prefix_length(col("rest")).alias("head"),
        common_prefix_length(reverse("rest")).alias("tail"),
    )
    stripped_length = col("room") - col("head") - col("tail")
    oversized_df = bucket_stats_df.where(
        (col("size") > DIRECT_COMPARISONS) & (stripped_length > MAX_EDITS)
    )
    return store(oversized_df.select("bucket", "head", "tail"), "crowded")


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    affix_length = col("head") + col("tail")
    stripped_text = col("rest").substr(col("head") + 1, length("rest") - affix_length)
    return entries_df.withColumns(
        {"rest": stripped_text, "span": col("span") - affix_length}
    ).drop("head", "tail")


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to a sub-bucket for every pair of segments that could contain the edits.

    In a probe entry, the text between the two segments may be offset by ``shift`` characters,
    and the text after both is offset by ``excess``.
    """
    alignments = [
        {"first": first, "second": second, "shift": shift}
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for shift in ((0,) if second == first + 1 else (-1, 0, 1))
    ]
    first, second, shift, excess = map(col, ("first", "second", "shift", "excess"))
    is_valid_alignment = when(
        col("probes"), (second == first + 1) | (F.abs(excess - shift) <= 1)
    ).otherwise(shift == 0)

    def get_offset(segment: Column) -> Column:
        return (col("span") * segment / NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return col("rest").substr(start + 1, end - start)

    first_start = get_offset(first)
    first_end = get_offset(first + 1) + shift
    second_start = get_offset(second) + shift
    second_end = get_offset(second + 1) + excess
    unedited_parts = (
        get_substring(lit(0), first_start),
        get_substring(first_end, second_start),
        get_substring(second_end, length("rest")),
    )
    column_updates = {
        "bucket": xxhash64("bucket", first, second, *unedited_parts),
        "span": first_end - first_start + second_end - second_start - excess,
        "rest": concat(
            get_substring(first_start, first_end),
            get_substring(second_start, second_end),
        ),
    }
    exploded_df = entries_df.select(
        "*", inline(_literal_struct_array(alignments))
    ).where(is_valid_alignment)
    return exploded_df.withColumns(column_updates).select(entries_df.columns)


def _literal_struct_array(rows: list[dict]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )
