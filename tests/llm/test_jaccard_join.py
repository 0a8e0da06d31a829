"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from registrum.llm import jaccard_join
from registrum.llm.jaccard_join import (
    PartEnum,
    drop_near_duplicates,
    find_jaccard_components,
)
from registrum.llm.support import linking, shared_hashes
from registrum.llm.support.arrays import Ragged
from tests.crosscheck import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    connected_components,
    lower,
    numbered,
    random_words,
    shingle_set,
    similar_pairs,
    tokenize,
)


def brute_force(rows, width=5, threshold_pct=75):
    shingle_sets = [shingle_set(tokenize(lower(text)), width) for _, text in rows]
    pairs = similar_pairs(shingle_sets, threshold_pct)
    degrees = Counter(node for pair in pairs for node in pair)
    member_ids = [
        [rows[member][0] for member in component]
        for component in connected_components(len(rows), pairs)
    ]
    component_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_corpus():
    base = random_words("base", 120)
    passage = random_words("passage", 60)
    window_source = random_words("ribbon", 400)
    texts = [
        *(apply_random_edits(base, seed, seed % 6) for seed in range(70)),
        *(passage + random_words(seed, seed) for seed in range(30)),
        *(window_source[start : start + 74] for start in range(0, 300, 10)),
        *(random_words("growing", length) for length in range(1, 60)),
        *[random_words("copied", 40)] * 100,
        *(
            apply_random_edits(random_words("long", 20_000), seed, 150)
            for seed in range(2)
        ),
        *["A b\tC", "a  B c\n", "É", "é", "", " \n", None, "a " * 50, "a " * 6],
    ]
    rows = numbered(texts)
    id_edge_cases = [
        (None, rows[0][1]),
        (None, "alone"),
        (rows[1][0], "another text"),
        (None, None),
    ]
    return [*rows, rows[2], rows[-3], *id_edge_cases]


@pytest.mark.usefixtures("any_scale")
def test_matches_brute_force(documents_of):
    assert_same_rows(
        find_jaccard_components(documents_of(make_corpus())), brute_force(make_corpus())
    )


@pytest.mark.usefixtures("any_scale")
def test_dedup_keeps_lowest_id_per_component(documents_of):
    rows = list(enumerate(text for _, text in make_corpus()))
    expected = [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force(rows)
        if doc_id == component_id
    ]
    assert_same_rows(
        drop_near_duplicates(documents_of(rows)).select("doc_id"), expected
    )


def test_custom_shingle_size_and_threshold(documents_of):
    result_df = find_jaccard_components(
        documents_of(make_corpus()), shingle_words=2, threshold=0.4
    )
    assert_same_rows(result_df, brute_force(make_corpus(), 2, 40))


@pytest.mark.parametrize("per_difference, extra", [(0.75, 12), (0.5, 1)])
def test_signature_overlap_exceeds_spare_count_at_threshold(
    monkeypatch, per_difference, extra
):
    monkeypatch.setattr(jaccard_join, "PARTITIONS_PER_DIFFERENCE", per_difference)
    monkeypatch.setattr(jaccard_join, "EXTRA_PARTITIONS", extra)
    rng = random.Random(1)
    scheme = PartEnum(5, Fraction(3, 4))
    for _ in range(2_000):
        union = np.array(
            [rng.getrandbits(64) for _ in range(rng.randint(1, 300))], np.uint64
        )
        num_differences = len(union) // 4
        offset = rng.randint(0, num_differences)
        pair = union[offset:], union[: len(union) - num_differences + offset]
        signatures = scheme.sign(
            Ragged.of_sizes(np.concatenate(pair), list(map(len, pair)))
        )
        band = max(signatures.band[signatures.set_number == i].min() for i in (0, 1))
        rows = np.flatnonzero(signatures.band == band)
        left, right = (
            set(signatures.hashes.between(row, row + 1).values) for row in rows
        )
        assert len(left & right) > signatures.spare[rows].max()


def test_near_identical_documents_avoid_pairwise_comparison(documents_of, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_BYTES", 20_000)
    tile_row_counts = []
    original_compare = linking._compared

    def compare_spy(tiles, rule):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, rule)

    monkeypatch.setattr(linking, "_compared", compare_spy)
    monkeypatch.setattr(shared_hashes, "SHARD_ENTRIES", 20_000)
    rows = numbered(
        [[*random_words("form letter", 100), f"name{i}"] for i in range(2_000)]
    )
    result_df = (
        find_jaccard_components(documents_of(rows))
        .select("component_id", "n_links")
        .distinct()
    )
    assert_same_rows(result_df, [(min(rows)[0], 1_999)])
    assert sum(tile_row_counts) < 100


def test_dedup_keeps_one_row_per_component_and_preserves_columns(
    documents_of, with_clutter
):
    text = " ".join(random_words(1, 80))
    other_text = " ".join(random_words(2, 80))
    retained_rows = [
        (3, text),
        (4, other_text),
        (7, None),
        (7, None),
        (8, ""),
        (None, "unlike the rest"),
    ]
    duplicate_rows = [
        (3, text),
        (9, text.upper().replace("É", "é").replace("Ñ", "ñ")),
        (None, f"{other_text} more"),
    ]
    result_df = drop_near_duplicates(
        with_clutter(documents_of(duplicate_rows + retained_rows))
    )
    expected_df = with_clutter(documents_of(retained_rows))
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_empty_table(documents_of):
    assert find_jaccard_components(documents_of([])).count() == 0
    assert drop_near_duplicates(documents_of([])).count() == 0


def test_rejects_invalid_threshold(documents_of):
    with pytest.raises(ValueError, match="similarity"):
        find_jaccard_components(documents_of([]), threshold=0)
