"""Tests for rule-based and tree-based URL filtering. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from registrum.llm.url_filter import (
    extract_host,
    classify_urls,
    lexical_features,
    extract_path,
    train_url_model,
)
from tests.crosscheck import assert_same_rows
from tests.llm.conftest import INTERNAL_COLUMN_NAMES

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"
WORDS = "news garden recipe travel library school museum weather".split()


def labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        site, topic, title = rng.sample(WORDS, 3)
        random_domain = "".join(
            rng.choices(string.ascii_lowercase + string.digits, k=14)
        )
        yield f"https://{site}.{rng.choice(['org', 'com'])}/{topic}/{title}.html", False
        blocked_urls = (
            f"{random_domain}.com/{topic}",
            f"{site}.biz/{topic}/{title}.html",
            f"{site}.com/?a&b&c",
        )
        yield f"https://{rng.choice(blocked_urls)}", True


@pytest.fixture(scope="module")
def untaught(spark):
    return train_url_model(spark.createDataFrame([], LABELLED_URLS_SCHEMA))


def test_model_classifies_held_out_urls_accurately(spark):
    train_rows = [
        *labelled_urls(1, 1_500),
        (None, True),
        ("no label", None),
        ("", False),
    ]
    model = train_url_model(
        spark.createDataFrame(train_rows, LABELLED_URLS_SCHEMA), max_examples=800
    )
    test_df = spark.createDataFrame(list(labelled_urls(2, 500)), LABELLED_URLS_SCHEMA)
    classified_df = classify_urls(
        test_df, spark.createDataFrame([], RULES_SCHEMA), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 980


def test_longest_matching_rule_takes_precedence(spark, untaught, with_clutter):
    rules = [
        ("block", "net", "/"),
        ("allow", "example.net", "/en/"),
        ("block", "a.example.net", "/en/x"),
        *[(verdict, "tie.org", "") for verdict in ("allow", "block", "block")],
        ("block", None, "/"),
    ]
    subdomains = "a." * 50_000
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        (
            "http://a.example.net/en/xy",
            "a.example.net",
            "/en/xy",
            "a.example.net/en/x",
            "block",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("x://Élanet/a://b.net/", "Élanet", "/a://b.net/", None, "allow"),
        ("ftp://tie.org", "tie.org", "", "tie.org", "block"),
        (f"http://{subdomains}net/", f"{subdomains}net", "/", "net/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    pages_df = with_clutter(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    classified_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), untaught
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    first_row = classified_df.first()
    assert all(
        first_row[name] == f"own {name}"
        for name in {*INTERNAL_COLUMN_NAMES} - {"host", "verdict"}
    )


def test_lexical_features(spark):
    url = "http://a-1.b.org/x/y%20z.html?p=1&q#f"
    features = lexical_features(
        lit(url), extract_host(lit(url)), extract_path(lit(url))
    )
    row = spark.range(1).withColumns(features).first()
    probabilities = [count / len(url) for count in Counter(url).values()]
    assert row.entropy == pytest.approx(-sum(p * math.log2(p) for p in probabilities))
    assert (row.host_depth, row.path_depth, row.parameters, row.extension_length) == (
        2,
        2,
        2,
        4,
    )


def test_single_class_model_and_empty_input(spark):
    model = train_url_model(
        spark.createDataFrame([("http://a.biz/", True)], LABELLED_URLS_SCHEMA)
    )
    pages_df = spark.createDataFrame([("x",)], ["url"])
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert classify_urls(pages_df, empty_rules_df, model).first().verdict == "block"
    assert classify_urls(pages_df.limit(0), empty_rules_df, model).count() == 0
