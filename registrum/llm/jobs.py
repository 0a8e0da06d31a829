"""Jobs that run the corpus operators on full tables in a data folder and produce audit reports.

The folder contains the ``documents``, ``pages`` and ``benchmark`` Parquet tables. Large outputs are
reported as SHA-256 digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from registrum.llm import byte_bpe, quality, secret_scan, url_filter, warc
from registrum.llm.decontamination import find_contamination
from registrum.llm.html_extraction import extract_main_text
from registrum.llm.jaccard_join import find_jaccard_components
from registrum.llm.line_dedup import dedup_lines
from registrum.llm.substring_dedup import dedup_substrings
from registrum.llm.support.tables import detect_hot_keys, materialize_stage, with_lookup
from registrum.workspace import resolve_output_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the template learned from its host's pages."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", _cast_to_long(length("text"), "n_chars")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the quality metrics and evaluate each document against the standard policy."""
    path = resolve_output_folder(spark, output_dir, "quality_ledger")
    metrics = quality.write_quality_metrics(
        read_table(spark, data_dir, "documents"), path
    )
    return quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "policy", "failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = _cast_to_long(size("removed_lines"), "n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document by deduplicating 20-word passages."""
    deduplicated = dedup_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def secret_report(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Train on labelled ``samples``, then count and list the secrets in every document."""
    scanned = secret_scan.scan_secrets(
        documents, secret_scan.train_randomness_model(samples)
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return scanned.select(
        "doc_id",
        *(_cast_to_long(size(filter_secrets(kind)), f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _cast_to_long(size(filter_secrets(secret_scan.RANDOM)), "n_random"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim overlap with the benchmark, in words and matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        _cast_to_long(size("item_ids"), "n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _cast_to_long(nvl("longest_match.length", lit(0)), "longest_match"),
    )


def url_report(
    pages: DataFrame, rules: DataFrame, labelled_urls: DataFrame
) -> DataFrame:
    """Train on ``labelled_urls``, then classify each page as allowed or blocked."""
    model = url_filter.train_url_model(labelled_urls)
    classified = url_filter.classify_urls(pages.select("page_id", "url"), rules, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str = ""
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(ranks_file)
    tokenized = byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        _cast_to_long(size("token_ids"), "n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and resolve revisit records to their payloads."""
    path = resolve_output_folder(spark, output_dir, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    record_summaries = warc.read_warc(spark, path).select(
        *("record_id", "record_type", "page_id", "refers_to", "n_segments", "problem"),
        _cast_to_long(octet_length("payload"), "payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    # Responses use their own id as the join key to avoid skew from null keys.
    records = materialize_stage(
        record_summaries.withColumn("source", nvl("refers_to", "record_id")), "records"
    )
    responses = records.frame.where("record_type = 'response'").dropDuplicates(
        ["record_id"]
    )
    payloads = responses.select(
        "record_id", "page_id", "payload_bytes", "payload_digest"
    )
    hot_keys = detect_hot_keys(records, "source")
    return with_lookup(
        records.frame, "response", col("source"), payloads, hot_keys
    ).select(
        *(
            "page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "record_type",
        ),
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
        *("n_segments", "problem"),
    )


def _cast_to_long(number: Column, name: str) -> Column:
    return number.cast("long").alias(name)
