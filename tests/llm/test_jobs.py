"""Test the jobs on the sample corpus against reference SQL or Python implementations."""

import hashlib
import html
import re

import pytest

from registrum.llm import jobs
from tests.crosscheck import assert_matches_job_sql, assert_same_rows, sql_rows
from tests.llm import test_quality, test_substring_dedup
from tests.llm.corpora import tokenize


@pytest.fixture(scope="module")
def data_dir(sample):
    return sample("sf0.01")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(data_dir):
    return sql_rows(data_dir, "SELECT doc_id, text FROM documents")


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_components, jobs.benchmark_contamination]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_job_sql(job(spark, data_dir), data_dir, job)


def test_main_text_matches_article_element(spark, data_dir):
    expected = []
    for page_id, url, page_html in sql_rows(
        data_dir, "SELECT page_id, url, html FROM pages"
    ):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page_html)[1])
        tokenized_blocks = (
            tokenize(html.unescape(re.sub("<[^>]*>", "", block))) for block in blocks
        )
        text = "\n".join(" ".join(words) for words in tokenized_blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_main_texts(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir):
    metrics = [
        (doc_id, *test_quality.compute_expected_metrics(text))
        for doc_id, text in documents(data_dir)
    ]
    result_df = jobs.quality_verdicts(spark, data_dir)
    expected = [(*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in metrics]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.where("base_failed AND kept").isEmpty()


def test_repeated_passages(spark, data_dir):
    reference_rows = test_substring_dedup.brute_force(documents(data_dir))
    expected = [
        (*fields, sha256(" ".join(retained_words)))
        for *fields, retained_words in reference_rows
    ]
    assert_same_rows(
        jobs.repeated_passages(spark, data_dir).drop("removed_spans"), expected
    )


def test_token_round_trip(spark, data_dir, library):
    encoded = (
        (doc_id, text, library.encode_ordinary(text))
        for doc_id, text in documents(data_dir)
    )
    expected = [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in encoded
    ]
    assert_same_rows(jobs.token_round_trip(spark, data_dir), expected)


def test_archive_round_trip_resolves_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 40_000, "x" * 99
    pages = [
        (5, large_html),
        (3, large_html),
        (3, large_html),
        (None, large_html),
        (7, small_html),
        (8, small_html),
        (9, None),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "'u' AS url"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(
        jobs.archive_round_trip(spark, str(tmp_path)),
        [
            *[(3, 80_000, sha256(large_html), "response", None, 3, None)] * 2,
            *(
                (page_id, 80_000, sha256(large_html), "revisit", 3, 1, None)
                for page_id in (5, None)
            ),
            *(
                (page_id, 99, sha256(small_html), "response", None, 1, None)
                for page_id in (7, 8)
            ),
            (9, 0, sha256(""), "response", None, 1, None),
        ],
    )
