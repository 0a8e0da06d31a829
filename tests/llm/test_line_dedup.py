"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from registrum.llm.line_dedup import MinHash, dedup_lines
from registrum.llm.support import linking
from tests.crosscheck import assert_same_rows
from tests.llm.conftest import INTERNAL_COLUMN_NAMES
from tests.llm.corpora import (
    apply_random_edits,
    connected_components,
    numbered,
    random_words,
    shingle_set,
    similar_pairs,
)


def brute_force(rows):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines_by_row = {row: (row[1] or "").split("\n") for row in sorted_rows}
    line_keys = [
        (row, i)
        for row in sorted_rows
        for i, line in enumerate(lines_by_row[row])
        if line.strip()
    ]
    shingle_sets = [shingle_set(lines_by_row[row][i], 7) for row, i in line_keys]
    components = connected_components(len(line_keys), similar_pairs(shingle_sets, 80))
    duplicate_keys = {
        key for node, key in enumerate(line_keys) if node != min(components[node])
    }
    retained_lines = (
        [
            line
            for i, line in enumerate(lines_by_row[row])
            if (row, i) not in duplicate_keys
        ]
        for row in rows
    )
    return [(row[0], "\n".join(lines)) for row, lines in zip(rows, retained_lines)]


def make_corpus():
    rng = random.Random(3)
    notice = random_words("notice", 40)
    window_source = random_words("ribbon", 120)
    lines = [
        *(apply_random_edits(notice, seed, seed % 5) for seed in range(80)),
        *(window_source[start : start + 40] for start in range(0, 80, 2)),
        *(random_words(seed, 1 + seed % 30) for seed in range(150)),
        *(
            apply_random_edits(random_words("long", 8_000), seed, 40)
            for seed in range(2)
        ),
        *[["Accept", "all", "cookies"]] * 140,
        *[["Yes"], ["Yes."], ["日本語"], [], [" ", "\t"]] * 3,
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, len(lines), 6)
    ]
    rows = numbered([*texts, texts[0], "", None, "\n\n", "same\nsame\n"])
    return [*rows, rows[1], (None, texts[2])]


@pytest.mark.usefixtures("any_scale")
def test_matches_brute_force(documents_of):
    result_df = dedup_lines(documents_of(make_corpus())).select("doc_id", "text")
    assert_same_rows(result_df, brute_force(make_corpus()))


def test_large_transitive_cluster_avoids_pairwise_comparison(documents_of, monkeypatch):
    """Lines built from eight suffixes are transitively connected but far from their centroid."""
    notice = " ".join(random_words("notice", 60))[:200]
    suffixes = [" ".join(random_words(f"ending {i}", 20))[:24] for i in range(8)]
    lines = [
        f"{notice} {suffixes[n % 8]} {suffixes[n // 8 % 8]} {n}" for n in range(600)
    ]
    rows = numbered([*lines, f"{notice} {' '.join(random_words('stranger', 40))[:70]}"])
    original_compare = linking._linked_in_large_cells
    non_core_ratios = []

    def compare_spy(cell_members, rule):
        non_core_ratios.append(
            cell_members.frame.where("NOT in_core").count() / cell_members.row_count
        )
        return original_compare(cell_members, rule)

    monkeypatch.setattr(linking, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(linking, "_linked_in_large_cells", compare_spy)
    assert_same_rows(
        dedup_lines(documents_of(rows)).select("doc_id", "text"), brute_force(rows)
    )
    assert non_core_ratios[0] < 0.1


@pytest.mark.parametrize("length", [5, 12, 100])
def test_lsh_bands_match_lines_at_threshold_but_not_unrelated_lines(length):
    lines = [" ".join(random_words(seed, length)) for seed in range(2_000)]
    truncated = [line[: len(line) - (len(line) - 6) // 5] for line in lines]
    minhash = MinHash()
    donors = minhash.donors()
    line_hashes, truncated_hashes = (
        minhash.band_hashes(pa.array(batch), donors) for batch in (lines, truncated)
    )
    assert (line_hashes == truncated_hashes).any(axis=1).mean() > 0.985
    assert not (line_hashes[1:] == truncated_hashes[:-1]).any()


def test_reports_line_counts_and_preserves_extra_columns(documents_of, with_clutter):
    docs_df = with_clutter(documents_of([(1, "menu\n\nstory\nmenu"), (2, None)]))
    first, second = (
        dedup_lines(docs_df.withColumn("n_lines", docs_df.text))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.n_lines, first.removed_lines) == ("menu\n\nstory", 4, [3])
    assert (second.text, second.n_lines, second.removed_lines) == ("", 0, [])
    assert all(first[name] == f"own {name}" for name in INTERNAL_COLUMN_NAMES)


def test_deduplicates_lines_across_documents_with_same_id(documents_of):
    result_rows = dedup_lines(
        documents_of([(1, "menu\none"), (1, "menu\ntwo")])
    ).collect()
    assert sorted(line for row in result_rows for line in row.text.split("\n")) == [
        "menu",
        "one",
        "two",
    ]


def test_empty_table(documents_of):
    assert dedup_lines(documents_of([])).count() == 0
