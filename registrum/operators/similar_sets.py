"""An exact set-overlap join that avoids pairing all the sets that share one frequent member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from registrum.operators.joins import lookup_join, tiled_join
from registrum.workspace import Stored, store

_SET_COLUMNS = ("key", "size", "anchor")


def find_overlapping_sets(df: DataFrame, key_col: str, member_col: str) -> DataFrame:
    """Find all pairs of keys with at least two members in common.

    Returns ``key_a`` < ``key_b``, the intersection size (``shared``) and the Jaccard similarity
    (``overlap``).

    Uses prefix filtering: each set's most frequent member, its anchor, is excluded from candidate
    generation. Two sets with two common members always share one that is the anchor of neither,
    so no pair is missed, and even a member found in a third of all sets generates no candidates
    on its own. Anchors are then checked for each candidate pair.
    """
    members_df = (
        df.select(key_col, member_col).toDF("key", "member").dropna().distinct()
    )
    non_anchor_members = _get_shared_non_anchor_members(store(members_df, "members"))
    candidates_df = _find_pairs_with_common_member(non_anchor_members)

    # If the anchors differ, only the lower one by (frequency, member) can be in both sets.
    is_anchor_a_lower = col("anchor_a") < col("anchor_b")
    lookup_keys = {
        "key": when(is_anchor_a_lower, col("key_b")).otherwise(col("key_a")),
        "member": least("anchor_a", "anchor_b")["member"],
    }
    joined_df = lookup_join(
        store(candidates_df.withColumns(lookup_keys), "candidates"),
        non_anchor_members.select("key", "member", "size").renamed(
            "key", "member", "found"
        ),
        ["key", "member"],
        "left",
    )
    shares_anchor = (col("anchor_a") == col("anchor_b")) | col("found").isNotNull()
    intersection_size = col("count") + shares_anchor.cast("int")
    jaccard = intersection_size / (col("size_a") + col("size_b") - intersection_size)
    return joined_df.where(intersection_size >= 2).select(
        "key_a", "key_b", intersection_size.alias("shared"), jaccard.alias("overlap")
    )


def _get_shared_non_anchor_members(members: Stored) -> Stored:
    """Return non-anchor members that occur in multiple sets, with their set's size and anchor."""
    frequencies_df = (
        members.frame.groupBy("member")
        .agg(count("*").alias("reach"))
        .where("reach > 1")
    )
    shared_members = store(lookup_join(members, frequencies_df, ["member"]), "common")
    anchors_df = shared_members.frame.groupBy("key").agg(
        F.max(struct("reach", "member")).alias("anchor")
    )
    sizes_df = members.frame.groupBy("key").agg(count("*").alias("size"))
    joined_df = lookup_join(shared_members, anchors_df.join(sizes_df, "key"), ["key"])
    return store(
        joined_df.where(col("member") != col("anchor.member")), "beside-anchor"
    )


def _find_pairs_with_common_member(members: Stored) -> DataFrame:
    def select_with_suffix(suffix: str) -> Stored:
        suffixed_cols = (name + suffix for name in _SET_COLUMNS)
        return members.select("member", *_SET_COLUMNS).renamed("member", *suffixed_cols)

    return (
        tiled_join(select_with_suffix("_a"), select_with_suffix("_b"), ["member"])
        .where(col("key_a") < col("key_b"))
        .groupBy([name + suffix for suffix in ("_a", "_b") for name in _SET_COLUMNS])
        .count()
    )
