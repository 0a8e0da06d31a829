"""Test substring deduplication against a brute-force sliding-window scan."""

import random

import pytest

from registrum.llm.substring_dedup import DifferenceCover, dedup_substrings
from tests.llm.conftest import INTERNAL_COLUMN_NAMES
from tests.llm.corpora import apply_random_edits, numbered, random_words, tokenize


def brute_force(rows, window=20):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = tokenize(row[1]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results[row] = (row[0], len(words), len(removed_positions), retained_words)
    return sorted((results[row] for row in rows), key=repr)


def summary(result_df):
    rows = result_df.collect()
    return sorted(
        ((r.doc_id, r.n_words, r.n_removed, tokenize(r.text)) for r in rows), key=repr
    )


def make_corpus():
    rng = random.Random(5)
    offset_pairs = [(left, right) for left in range(13) for right in range(left, 13)]
    texts = [
        *(
            random_words(f"{pair} {i}", pair[i]) + random_words(f"{pair}", 20)
            for pair in offset_pairs
            for i in (0, 1)
        ),
        *(
            random_words(seed, seed)
            + random_words("too short", 19)
            + random_words(-seed, 1)
            for seed in range(1, 14)
        ),
        *(
            random_words(seed, seed % 17) + random_words("licence", 55)
            for seed in range(100, 250)
        ),
        *(
            apply_random_edits(random_words("long", 20_000), seed, 400)
            for seed in range(2)
        ),
        *(rng.choices("ab", k=1_500) for _ in range(3)),
        *["x " * 100, "x " * 20, "x " * 19, "y" * 99 + "a", "", " \n", None],
        *([f"{'z' * 80}{suffix}", *random_words("after", 19)] for suffix in "ab"),
    ]
    rows = numbered(texts)
    return [*rows, *[rows[200]] * 150, (None, rows[0][1])]


@pytest.mark.usefixtures("any_scale")
def test_matches_brute_force_at_every_offset(documents_of):
    assert summary(dedup_substrings(documents_of(make_corpus()))) == brute_force(
        make_corpus()
    )


def test_custom_window_and_difference_cover(documents_of):
    result_df = dedup_substrings(
        documents_of(make_corpus()), window=9, cover=DifferenceCover(7, (1, 2, 4))
    )
    assert summary(result_df) == brute_force(make_corpus(), 9)


def test_reports_spans_and_preserves_whitespace_and_extra_columns(
    documents_of, with_clutter
):
    passage = " ".join(random_words(1, 21))
    rows = [(1, passage), (2, f" Één\ttwee\n{passage}\n\ndrie  vier {passage} ")]
    first, second = (
        dedup_substrings(with_clutter(documents_of(rows))).orderBy("doc_id").collect()
    )
    assert (first.text, first.removed_spans) == (passage, [])
    assert second.text == " Één\ttwee\ndrie  vier "
    assert second.removed_spans == [(2, 23), (25, 46)]
    assert all(second[name] == f"own {name}" for name in INTERNAL_COLUMN_NAMES)


def test_deduplicates_passages_across_documents_with_same_id(documents_of):
    passage = " ".join(random_words(1, 25))
    result_df = dedup_substrings(
        documents_of([(1, f"a {passage}"), (1, f"b {passage}")])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 25]


def test_empty_table(documents_of):
    assert dedup_substrings(documents_of([])).count() == 0


def test_rejects_settings_that_would_miss_duplicates(documents_of):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))
    with pytest.raises(ValueError, match="period"):
        dedup_substrings(documents_of([]), window=12)
