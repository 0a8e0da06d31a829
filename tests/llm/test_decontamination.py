"""Test suffix-array decontamination against a brute-force search."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from registrum.llm import decontamination
from registrum.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from registrum.llm.support.suffix_array import SuffixArray
from tests.crosscheck import assert_same_rows
from tests.llm.corpora import lower, numbered, random_words
from tests.plans import executed_plan

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(doc_id, text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture(params=["one block", "many blocks and shards"])
def any_blocks(request, monkeypatch):
    if request.param != "one block":
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 500)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)


def test_suffixes_are_sorted_up_to_sentinel():
    codes = [*random.Random(1).choices([0, 1, 2], [1, 40, 9], k=3_000), *[1] * 500, 0]
    order = SuffixArray(np.array(codes, np.int32)).order
    suffixes = [codes[start : codes.index(0, start)] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(np.flatnonzero(codes))


@pytest.mark.usefixtures("any_blocks")
def test_matches_brute_force(spark, documents_of):
    rng = random.Random(2)
    question = random_words("question", 30)
    items = [
        question,
        question[5:20],
        "Yes, no?",
        "É",
        "a " * 25,
        rng.choices("ab", k=40),
        "?",
    ]
    items = [
        *numbered([*items, None]),
        (None, "nameless"),
        (2, "one id"),
        (2, "twice"),
        (100, "é"),
    ]
    rows = numbered(
        [
            *(
                random_words(n, n) + question[n : 2 * n + 4] + random_words(-n, 2)
                for n in range(1, 14)
            ),
            *(rng.choices("ab", k=size) for size in range(0, 200, 10)),
            *[
                "YES_no! É é",
                "one id, twice",
                "nameless",
                "a " * 9,
                "a " * 30_000,
                "",
                None,
            ],
            *[question[:6], question[6:12], random_words("long", 20_000) + question],
        ]
    )
    rows += [rows[9], (None, rows[9][1])]
    result_df = find_contamination(
        documents_of(rows), spark.createDataFrame(items * 2, BENCHMARK_SCHEMA)
    )
    expected = [brute_force(*row, items) for row in rows]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


@pytest.mark.usefixtures("any_blocks")
def test_finds_longest_match_lengths_and_offsets(spark, documents_of):
    rng = random.Random(3)
    items = numbered([rng.choices("abcx", k=40) for _ in range(5)])
    rows = numbered([*(rng.choices("abc", k=size) for size in range(90)), None])
    expected = []
    for item_id, item in items:
        for start in range(40):
            neg_length, doc_id, offset = min(
                (
                    -len(commonprefix([item.split()[start:], words[offset:]])),
                    doc_id,
                    offset,
                )
                for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows)
                for offset in range(len(words))
            )
            expected += [(str(item_id), start, -neg_length, doc_id, offset)] * bool(
                neg_length
            )
    result_df = find_longest_matches(
        documents_of(rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(result_df, expected)


def test_decontaminate_preserves_columns_without_shuffle(
    spark, documents_of, with_clutter
):
    question = " ".join(random_words(1, 12))
    benchmark_df = spark.createDataFrame([(1, question)], BENCHMARK_SCHEMA)
    docs_df = with_clutter(
        documents_of([(1, f"so {question} then"), (2, "clean"), (3, None)])
    )
    hit_row = find_contamination(docs_df, benchmark_df).where("n_hit > 0").first()
    assert (hit_row.hit_spans, hit_row.longest_match, hit_row.found) == (
        [(1, 13)],
        (12, 1),
        "own found",
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert (
        clean_df.collect() == docs_df.where("doc_id > 1").collect()
        and clean_df.columns == docs_df.columns
    )
    plan = executed_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark, documents_of):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert decontaminate(documents_of([(1, "text")]), empty_benchmark_df).count() == 1
    assert find_contamination(documents_of([]), empty_benchmark_df).count() == 0
    assert (
        find_longest_matches(documents_of([(1, "text")]), empty_benchmark_df).count()
        == 0
    )
