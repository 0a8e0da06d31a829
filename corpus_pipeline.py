"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last preserve their input columns. Null texts are
treated as empty and dropped by the first stage; see the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from registrum.llm.byte_bpe import Vocabulary, round_trip
from registrum.llm.decontamination import decontaminate
from registrum.llm.jaccard_join import drop_near_duplicates
from registrum.llm.jobs import read_table
from registrum.llm.line_dedup import dedup_lines
from registrum.llm.quality import filter_by_policy
from registrum.llm.support.tables import materialize_stage, text_or_empty


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, evaluating each independently."""
    return filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate equivalent lines, keeping the first occurrence, and update ``n_chars``.

    Documents left blank by deduplication are dropped. Null texts become empty, and rows with the
    same id and text get the same result.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", passthrough_struct))
    filtered_df = deduped_df.where(
        col("text").rlike(r"\S") | (size("removed_lines") == 0)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Blank documents are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.75)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a whole benchmark item or share a 10-word n-gram with one."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text has no tokens."""
    return round_trip(docs, Vocabulary.read()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing intermediates as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES[:-1]:
        stage_output = materialize_stage(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    _, final_stage = STAGES[-1]
    return final_stage(spark, docs, sf_dir)
