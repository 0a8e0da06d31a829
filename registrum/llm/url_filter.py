"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches.

The model's features derive only from the URL string, so it can also score unlisted hosts.
"""

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from registrum.llm.support.tables import (
    detect_hot_keys,
    let,
    materialize_stage,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from registrum.operators.joins import lookup_join
from registrum.workspace import Stored

# Number of labelled hosts at which a suffix's block rate has the same weight as the global rate.
SUFFIX_SMOOTHING = 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 25_000


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing A-Z."""
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, keyed by feature name."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "host_depth": count_matches(host, r"\."),
        "host_hyphens": count_matches(host, "-"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "host_entropy": _entropy(host),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "entropy": _entropy(url),
        "escapes": count_matches(url, "%"),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)$", 1)),
    }


@dataclass(frozen=True)
class UrlModel:
    """A GBT model (None unless the training data has both labels) and host suffix statistics."""

    trees: GBTClassificationModel | None
    suffixes: Stored
    block_rate: float

    def with_features(self, urls_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to rows with a ``url``, ``host`` and ``path``."""
        joined_df = lookup_join(
            urls_df.withColumn("suffix", _host_suffix()),
            self.suffixes,
            ["suffix"],
            "left",
        )
        host_count, blocked_count = (
            nvl(name, lit(0)) for name in ("suffix_hosts", "suffix_blocked")
        )
        smoothed_rate = (blocked_count + SUFFIX_SMOOTHING * self.block_rate) / (
            host_count + SUFFIX_SMOOTHING
        )
        lexical_cols = lexical_features(
            F.col("url"), F.col("host"), F.col("path")
        ).values()
        features = array(
            *(
                col.cast("double")
                for col in (*lexical_cols, smoothed_rate, log1p(host_count))
            )
        )
        return joined_df.select(
            *urls_df.columns, array_to_vector(features).alias("features")
        )

    def with_block_chance(self, urls_df: DataFrame) -> DataFrame:
        """Add the ``block_chance`` probability to rows with a ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls_df.withColumn("block_chance", lit(self.block_rate))
        probability = vector_to_array(F.col("probability"))[1].alias("block_chance")
        return self.trees.transform(self.with_features(urls_df)).select(
            *urls_df.columns, probability
        )


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train the URL model on rows with a ``url`` and a boolean ``blocked`` label.

    Duplicates and rows with nulls are dropped. Suffix statistics cover all remaining rows; the
    trees are fitted on a hash-based sample of up to about ``max_examples`` rows. If only one label
    occurs, the model always predicts it. With no training data, it allows every URL.
    """
    valid_df = (
        labelled_df.select("url", F.col("blocked").cast("double")).dropna().distinct()
    )
    examples = materialize_stage(
        _with_url_parts(valid_df), "labelled-urls", block_rate=avg("blocked")
    )
    hosts_df = examples.frame.groupBy("host").agg(avg("blocked").alias("blocked"))
    aggregates = count("*").alias("suffix_hosts"), F.sum("blocked").alias(
        "suffix_blocked"
    )
    suffix_stats = materialize_stage(
        hosts_df.groupBy(_host_suffix().alias("suffix")).agg(*aggregates),
        "url-suffixes",
    )
    model = UrlModel(None, suffix_stats, examples.metrics["block_rate"] or 0.0)

    if 0 < model.block_rate < 1:
        hash_bucket = pmod(xxhash64("url"), examples.row_count)
        num_partitions = min(examples.row_count, max_examples) // _EXAMPLES_PER_TASK + 1
        sample = materialize_stage(
            model.with_features(examples.frame.where(hash_bucket < max_examples)),
            "url-sample",
        )
        classifier = GBTClassifier(
            labelCol="blocked", maxIter=num_trees, maxDepth=max_depth, stepSize=0.3
        )
        gbt_model = classifier.setSeed(0).fit(
            sample.frame.coalesce(num_partitions).sortWithinPartitions("url")
        )
        model = UrlModel(gbt_model, suffix_stats, model.block_rate)
        sample.discard()
    examples.discard()
    return model


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, model: UrlModel
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` to rows with a ``url``.

    ``rules_df`` has a lower-case ``host``, a ``path`` and a ``verdict`` (``allow`` or ``block``). A
    rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule applies, and ``block`` takes precedence in a tie. Rules with nulls are
    ignored. If no rule matches, the URL is blocked when ``block_chance`` exceeds 0.5.

    A null URL, or one without ``://``, has an empty host and path. Each row is classified
    independently by its full URL, so null ids, duplicate ids and duplicate rows are preserved.
    """
    urls_df = _with_url_parts(pages_df.select("url", struct("*").alias("page")))
    hosts = materialize_stage(
        urls_df.groupBy("host").count(), "hosts", urls=F.sum("count")
    )
    hot_keys = detect_hot_keys(urls_df, "host", hosts.metrics["urls"] or 0)
    joined_df = with_lookup(
        model.with_block_chance(urls_df),
        "listed",
        F.col("host"),
        _rules_by_host(hosts, rules_df),
        hot_keys,
    )

    matching_rules = F.filter(
        F.col("listed.rules"), lambda rule: F.col("path").startswith(rule["path"])
    )
    best_rule = array_max(matching_rules)
    model_verdict = when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    verdict = coalesce(best_rule["verdict"], model_verdict).alias("verdict")
    result = struct(
        "host", "path", best_rule["name"].alias("rule"), verdict, "block_chance"
    )
    name = unique_column_name(pages_df, "result")
    return with_struct_fields(
        joined_df.select("page.*", result.alias(name)), F.col(name)
    ).drop(name)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = text_or_empty("url")
    return df.withColumns(
        {"url": url, "host": extract_host(url), "path": extract_path(url)}
    )


def _host_suffix() -> Column:
    return substring_index("host", ".", -1)


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def entropy_from_runs(ends: Column) -> Column:
        def run_probability(end: Column, index: Column) -> Column:
            return (end - nvl(get(ends, index - 1), lit(0))) / element_at(ends, -1)

        return aggregate(
            transform(ends, run_probability), lit(0.0), lambda acc, p: acc - p * log2(p)
        )

    def find_run_ends(sorted_chars: Column) -> Column:
        ends = sequence(lit(1), size(sorted_chars))
        return F.filter(
            ends, lambda end: ~sorted_chars[end - 1].eqNullSafe(get(sorted_chars, end))
        )

    return let(let(sort_array(split(text, "")), find_run_ends), entropy_from_runs)


def _rules_by_host(hosts: Stored, rules_df: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs that sort by precedence."""
    name = concat("host", "path").alias("name")
    rule_struct = struct(length(name).alias("length"), "verdict", name, "path").alias(
        "rule"
    )
    valid_rules_df = rules_df.dropna(subset=["host", "path", "verdict"])
    domain_rules_df = valid_rules_df.select(F.col("host").alias("domain"), rule_struct)
    max_depth = valid_rules_df.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    domains = array(
        *(substring_index("host", ".", -1 - depth) for depth in range(max_depth))
    )
    host_domains_df = hosts.frame.select(
        "host", explode(array_distinct(domains)).alias("domain")
    )
    matched_df = lookup_join(host_domains_df, domain_rules_df, ["domain"])
    return matched_df.groupBy("host").agg(collect_set("rule").alias("rules"))
