"""Test quality metrics against a Python reference, and filter policies against labeled data."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col, lit

from registrum.llm import quality
from registrum.llm.jobs import read_table
from tests.crosscheck import assert_same_rows
from tests.llm.corpora import numbered, random_words, tokenize
from tests.plans import executed_plan

GOOD = " ".join(random_words(1, 80))

# Each text deliberately violates the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(random_words(2, 49)),
    "repeated_phrases": f"{GOOD} {GOOD}",
    "repeated_lines": "\nok\n".join(random_words(3, 60)) + "\nok" * 9,
    "symbol_noise": GOOD.replace(" ", "# "),
    "few_letters": GOOD.replace(" ", "0123456789 "),
    "letterless_words": GOOD.replace(" ", " - "),
    "shouting": GOOD.upper(),
    "odd_word_length": GOOD.replace(" ", "x" * 30 + " "),
    "broken_encoding": GOOD.replace("é", "\ufffd"),
}


def compute_expected_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(documents_of):
    rng = random.Random(1)
    noisy_texts = (
        "".join(rng.choices("ab 😀#<\n\t\x0b\xa0\x1c ", k=size)) for size in range(300)
    )
    long_texts = ["a " * 60_000, random_words(1, 60_000), "a b\n" * 20_000]
    rows = numbered(
        [
            *noisy_texts,
            *long_texts,
            *LOW_QUALITY_TEXTS.values(),
            None,
            "a a a",
            "a a a a",
            "ab c a bc a b",
        ]
    )
    rows += [rows[-1], (None, GOOD)]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_df = quality.with_quality_metrics(documents_of(rows)).select(
        "doc_id", *metric_columns
    )
    assert_same_rows(
        metrics_df, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )


def test_rule_bitmasks_and_ablation_counts(documents_of, tmp_path):
    rows = list(enumerate([*LOW_QUALITY_TEXTS.values(), GOOD, None, "A B"]))
    metrics_df = quality.write_quality_metrics(documents_of(rows), f"{tmp_path}/ledger")
    failure_flags = [row.failed_rules for row in metrics_df.orderBy("doc_id").collect()]
    standard_flags = [flags & quality.STANDARD_POLICY.mask for flags in failure_flags]
    assert standard_flags[:-1] == [
        *map(quality.bit_of, LOW_QUALITY_TEXTS),
        0,
        quality.bit_of("too_few_words"),
    ]

    policies = {
        policy.version: policy
        for policy in (quality.BASE_POLICY, quality.STRICT_POLICY)
    }
    ablations = quality.compute_rule_ablations(
        metrics_df, list(policies.values())
    ).collect()
    assert len(ablations) == 2 * len(quality.RULES)
    for row in ablations:
        mask, bit = policies[row.policy].mask, quality.bit_of(row.rule)
        assert row.n_failed == sum(flags & bit > 0 for flags in failure_flags)
        assert row.n_kept_with == sum(
            not flags & (mask | bit) for flags in failure_flags
        )
        assert row.n_kept_without == sum(
            not flags & mask & ~bit for flags in failure_flags
        )


def test_keeps_all_good_documents_with_at_least_fifty_words(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample("sf0.01"), name) for name in ("documents", "labels")
    )
    evaluated_df = quality.apply_policy(quality.with_quality_metrics(docs_df)).join(
        labels_df, "doc_id"
    )
    pass_rates_df = (
        evaluated_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] == 1 and pass_rates[0] < 0.1


def test_filter_preserves_columns_and_computes_metrics_once_without_udfs(
    documents_of, with_clutter
):
    docs_df = with_clutter(documents_of([(1, GOOD), (2, None)])).withColumn(
        "n_words", lit("own")
    )
    result_df = quality.filter_by_policy(docs_df)
    assert (
        result_df.collect() == docs_df.where("doc_id = 1").collect()
        and result_df.columns == docs_df.columns
    )
    plan = executed_plan(result_df)
    assert (
        plan.count("sort_array") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )


def test_empty_table(documents_of):
    metrics_df = quality.with_quality_metrics(documents_of([]))
    assert metrics_df.count() == 0
    assert {
        row.n_failed for row in quality.compute_rule_ablations(metrics_df).collect()
    } == {0}
