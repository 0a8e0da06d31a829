"""Text quality rules, stored as a table of metrics and a bitmask of failed rules.

The texts are scanned once to build the metrics table. A policy is just a mask over the failure
bits, so new policies and rule ablations can be evaluated from the stored metrics without rereading
the texts. This module uses only built-in Spark SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    coalesce,
    col,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from registrum.llm.support.tables import let, text_or_empty, with_struct_fields

# Failure condition for each rule. A rule's position determines its bit, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbol_noise": "100 * n_symbols > 50 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "letterless_words": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "broken_encoding": "100 * n_replacements > word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "too_many_words": "n_words > 100000",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Policy:
    """A named set of rules. A document is kept only if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(bit_of(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        return col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("1-base", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "2-standard",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbol_noise",
        "few_letters",
        "letterless_words",
        "shouting",
        "odd_word_length",
        "broken_encoding",
    ),
)
STRICT_POLICY = Policy(
    "3-strict",
    (*STANDARD_POLICY.rules, "some_repeated_lines", "some_symbols", "too_many_words"),
)


def bit_of(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def with_quality_metrics(documents_df: DataFrame) -> DataFrame:
    """Add quality metrics for each full text and a ``failed_rules`` bitmask with one bit per rule.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows are preserved.
    A null or blank text gets zero for every metric and fails only ``too_few_words``.
    """
    metrics_df = with_struct_fields(
        documents_df, _compute_text_metrics(text_or_empty())
    )
    bits = (
        when(expr(condition), bit_of(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn("failed_rules", sum(bits, lit(0).cast("long")))


def write_quality_metrics(documents_df: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics to Parquet, without the text column, and return the stored table."""
    metrics_df = with_quality_metrics(documents_df.select("doc_id", "text")).drop(
        "text"
    )
    metrics_df.write.parquet(path)
    return documents_df.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column with the version of the policy applied."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(), "policy": lit(policy.version)}
    )


def filter_by_policy(
    documents_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with exactly the input columns."""
    nested_df = documents_df.select("text", struct("*").alias("document"))
    return with_quality_metrics(nested_df).where(policy.keeps()).select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = (STANDARD_POLICY,)
) -> DataFrame:
    """For each policy and rule, count the failing documents and those kept with and without it.

    For a rule outside the policy, ``n_kept_with`` is the number that would remain if it were added.
    ``fails_along_with`` is a bitmask of the other rules that all the failing documents also fail.
    """
    failed_rules = col("failed_rules")

    def count_documents(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_ablation(policy: Policy, rule: str) -> Column:
        bit = bit_of(rule)
        fails_rule = failed_rules.bitwiseAND(bit) != 0
        return struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            count_documents(fails_rule).alias("n_failed"),
            count_documents(failed_rules.bitwiseAND(policy.mask | bit) == 0).alias(
                "n_kept_with"
            ),
            count_documents(failed_rules.bitwiseAND(policy.mask & ~bit) == 0).alias(
                "n_kept_without"
            ),
            bit_and(when(fails_rule, failed_rules.bitwiseAND(~bit))).alias(
                "fails_along_with"
            ),
        )

    ablations = array(
        *(build_ablation(policy, rule) for policy in policies for rule in RULES)
    )
    mask_counts_df = metrics_df.groupBy("failed_rules").count()
    return mask_counts_df.agg(ablations.alias("effects")).select(inline("effects"))


def _compute_text_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics_struct(
        words: Column, lines: Column, word_chars: Column
    ) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
            "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_replacements": count_matches("\N{REPLACEMENT CHARACTER}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def compute_from_words(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        inputs = struct(
            lines.alias("lines"), length(array_join(words, "")).alias("chars")
        )
        return let(
            inputs, lambda x: build_metrics_struct(words, x["lines"], x["chars"])
        )

    return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_from_words)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting the trigrams by hash makes duplicates adjacent, so this is O(n log n) at any length.
    """

    def hash_trigram(position: Column) -> Column:
        trigram_hash = xxhash64(
            words[position], words[position + 1], words[position + 2]
        )
        return struct(trigram_hash.alias("hash"), position.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_trigrams, index + step)["hash"] for step in (-1, 1)
            )
            return (trigram["hash"] == prev_hash) | (trigram["hash"] == next_hash)

        def get_word_positions(trigram: Column) -> Column:
            return array(trigram["at"], trigram["at"] + 1, trigram["at"] + 2)

        duplicates = F.filter(sorted_trigrams, is_duplicate)
        return size(array_distinct(flatten(transform(duplicates, get_word_positions))))

    trigrams = transform(sequence(lit(0), size(words) - 3), hash_trigram)
    return when(
        size(words) > 3, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)
