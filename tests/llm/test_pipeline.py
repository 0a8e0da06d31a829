"""Test that the pipeline removes exactly the bad data injected into a synthetic corpus."""

import pytest

import corpus_pipeline
from tests.crosscheck import assert_same_rows
from tests.llm.corpora import random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def lines(words, per_line):
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, len(words), per_line)
    )


def table(spark, texts):
    rows = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = [(1, " ".join(random_words("question", 15)))]
    spark.createDataFrame(items, ["item_id", "text"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_removes_only_injected_bad_data(spark, data_dir, library):
    clean_texts = {
        doc_id: lines(random_words(doc_id, 120), 30) for doc_id in range(1, 6)
    }
    footer = " ".join(random_words("footer", 20))
    expected_texts = {**clean_texts, 1: f"{clean_texts[1]}\n{footer}"}
    injected_texts = {
        2: f"{clean_texts[2]}\n{footer}!",
        10: "too short",
        11: None,
        12: clean_texts[3],
        13: lines(random_words(4, 120), 7),
        14: lines(random_words(14, 90) + random_words("question", 12), 40),
    }
    texts = [*(expected_texts | injected_texts).items(), (5, clean_texts[5])]
    table(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    encoded = (
        (doc_id, library.encode_ordinary(text))
        for doc_id, text in expected_texts.items()
    )
    expected = [
        (doc_id, len(token_ids), token_ids, True) for doc_id, token_ids in encoded
    ]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, data_dir, with_clutter, name
):
    long_text = lines(random_words(1, 20_000), 50)
    texts = [(1, f"{long_text}\nend\nend"), (2, None), (2, None), (3, ""), (None, None)]
    docs_df = with_clutter(table(spark, texts)).selectExpr("*", "'own' AS row")
    result_df = STAGES[name](spark, docs_df, data_dir)
    rows = result_df.collect()
    assert len(rows) == (1 if name == "quality_rules" else 5)
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert all((row.n_chars or 0) == len(row.text or "") for row in rows)


def test_empty_corpus(spark, data_dir):
    table(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
