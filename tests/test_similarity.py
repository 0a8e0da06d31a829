"""Test that similarity joins return exactly the same pairs as a brute-force comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import concat, greatest, least, lit, md5

from registrum.operators import similar_texts
from registrum.operators.similar_sets import find_overlapping_sets
from registrum.operators.similar_texts import find_similar_texts
from registrum.workspace import store
from tests.crosscheck import assert_same_rows
from tests.plans import executed_plan


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def random_misspelling(rng, words):
    word = rng.choice(words)
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(word))
        word = (
            word[:position]
            + rng.choice(["", *"ABÉÃ🍕 "])
            + word[position + rng.randint(0, 1) :]
        )
    return word


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "stems", [["", "AB", "ABAB", "AAAAAA"], ["BAR DO ZÉ", "PADARIA SÃO JOÃO LTDA"]]
)
def test_finds_texts_within_edit_distance_two(spark, stems):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("xxxy"),
            f"k{rng.randrange(300):03d}",
            random_misspelling(rng, stems),
        )
        for _ in range(260)
    ]
    pair_distances = defaultdict(list)
    for (block, key, text), (other_block, other_key, other_text) in combinations(
        rows, 2
    ):
        if (
            block == other_block
            and key != other_key
            and abs(len(text) - len(other_text)) <= 2
        ):
            pair_distances[min(key, other_key), max(key, other_key)].append(
                edit_distance(text, other_text)
            )
    expected = [
        (*pair, min(distances))
        for pair, distances in pair_distances.items()
        if min(distances) <= 2
    ]
    null_rows = [("x", None, "AB"), ("x", "k", None)]
    df = spark.createDataFrame(rows + null_rows, "b string, k string, t string")
    assert_same_rows(find_similar_texts(df, "b", "k", "t"), expected)


def test_scales_to_large_block_of_names_with_common_suffix(spark):
    """An all-pairs comparison of these 40,000 names would compute 800 million edit distances."""
    prefix = md5(least("id", lit(39_998)).cast("string")).substr(1, 16)
    name = concat(prefix, lit(" COMERCIO E SERVICOS"))
    names_df = spark.range(40_000).select(lit("x").alias("b"), "id", name.alias("t"))
    assert_same_rows(
        find_similar_texts(names_df, "b", "id", "t"), [(39_998, 39_999, 0)]
    )


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row counts of intermediate tables stored by the edit-distance join."""
    row_counts = []

    def store_spy(*args):
        stored = store(*args)
        row_counts.append(stored.row_count)
        return stored

    monkeypatch.setattr(similar_texts, "store", store_spy)
    return row_counts


def test_duplicate_long_names_keep_intermediate_tables_small(spark, stored_sizes):
    names_df = spark.range(300).select(
        lit("x").alias("b"), "id", lit("NOME " * 40).alias("t")
    )
    expected = [(*pair, 0) for pair in combinations(range(300), 2)]
    assert_same_rows(find_similar_texts(names_df, "b", "id", "t"), expected)
    assert max(stored_sizes) <= 300


def test_matches_long_names_differing_only_in_serial_number(spark, stored_sizes):
    serials = [str(7 * index**2) for index in range(300)]
    rows = [
        ("x", key, f"{'LOJA ' * 20}{serial}{' LTDA' * 20}")
        for key, serial in enumerate(serials)
    ]
    pairs = (
        (a, b, edit_distance(serials[a], serials[b]))
        for a, b in combinations(range(300), 2)
    )
    result = find_similar_texts(
        spark.createDataFrame(rows, ["b", "k", "t"]), "b", "k", "t"
    )
    assert_same_rows(result, [pair for pair in pairs if pair[2] <= 2])
    assert max(stored_sizes) <= 300 * 100


def test_small_blocks_are_paired_in_one_scan(spark, stored_sizes, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(key // 2, key, f"BAR {key % 2}") for key in range(200)]
    result = find_similar_texts(
        spark.createDataFrame(rows, ["b", "k", "t"]), "b", "k", "t"
    )
    assert executed_plan(result).count("FileScan") == 1
    assert sum(stored_sizes) == len(rows)
    assert_same_rows(result, [(key, key + 1, 1) for key in range(0, 200, 2)])


@pytest.mark.parametrize("direct", [2, 64], ids=["large", "small"])
def test_handles_join_sides_duplicates_and_nulls_at_any_block_size(
    spark, monkeypatch, direct
):
    monkeypatch.setattr(similar_texts, "DIRECT_COMPARISONS", direct)
    self_join_rows = [
        ("x", 1, "AB", 0),
        ("x", 1, "ABC", 0),
        ("x", 2, "ABC", 0),
        ("x", 3, "", 0),
    ]
    two_sided_rows = [
        ("x", 4, "AB", -1),
        ("x", 5, "AB", 1),
        ("x", 6, "ABCD", -1),
        ("x", 7, "AB", -1),
    ]
    null_rows = [
        (None, 8, "A", 0),
        (None, 9, "A", 0),
        ("x", None, "A", 0),
        ("x", 8, None, 0),
    ]
    rows = [*self_join_rows, *two_sided_rows, *null_rows, ("x", 9, "AB", None)] * 2
    df = spark.createDataFrame(rows, "b string, k int, t string, s int")
    result = find_similar_texts(df, "b", "k", "t", "s")
    assert_same_rows(result, [(1, 2, 0), (1, 3, 2), (4, 5, 0), (5, 6, 2), (5, 7, 0)])


@pytest.mark.usefixtures("as_if_large")
def test_finds_sets_sharing_at_least_two_members(spark):
    rng = random.Random(6)
    rows = [
        (f"s{rng.randrange(70):02d}", f"m{int(rng.paretovariate(0.5))}")
        for _ in range(420)
    ]
    sets = defaultdict(set)
    for key, member in rows:
        sets[key].add(member)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    df = spark.createDataFrame(
        [*rows, (None, "m1"), ("s01", None)], "k string, m string"
    )
    assert_same_rows(find_overlapping_sets(df, "k", "m"), expected)


def test_scales_with_hot_member_and_very_large_set(spark):
    """Pairing the 100,000 sets that share one member would generate five billion candidates."""
    ids = spark.range(100_000)
    hot_member_df = ids.select("id", lit(-1))
    rare_members_df = ids.select("id", greatest("id", lit(1)))
    large_set_df = ids.select(lit(-7), "id")
    df = hot_member_df.union(rare_members_df).union(large_set_df).toDF("k", "m")
    assert_same_rows(find_overlapping_sets(df, "k", "m"), [(0, 1, 2, 1.0)])
