"""Strict validation of a CSV delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from registrum.concurrency import map_concurrently
from registrum.datasets import DATASETS, Dataset
from registrum.functions.delimited import has_fields
from registrum.functions.text import is_blank
from registrum.operators.cleaning import clean
from registrum.operators.combining import union_with_labels
from registrum.sinks.layouts import PARQUET
from registrum.sources.delivery import Delivery
from registrum.sources.lines import FILE, TEXT, is_csv_line
from registrum.sources.records import validate
from registrum.workspace import resolve_output_folder


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate a delivery's CSV lines and quarantine those that a lenient load would corrupt.

    Writes cleaned valid rows to ``accepted/<dataset>`` and invalid lines, with their source file
    and reason, to ``quarantine/<dataset>``. Returns the quarantined lines of all datasets.
    """
    accepted_folder = resolve_output_folder(spark, output_dir, "accepted")
    quarantine_folder = resolve_output_folder(spark, output_dir, "quarantine")

    def validate_and_write(dataset: Dataset) -> tuple[str, DataFrame]:
        result = validate(Delivery(spark, data_dir, dataset).lines(), dataset)
        accepted = clean(result.accepted.select(*dataset.columns), dataset)
        PARQUET.write(accepted, f"{accepted_folder}/{dataset.name}")
        return dataset.name, PARQUET.publish(
            result.rejected, f"{quarantine_folder}/{dataset.name}"
        )

    return union_with_labels(
        "dataset", dict(map_concurrently(spark, validate_and_write, DATASETS))
    )


def delivery_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, accepted and rejected lines in each delivered file.

    This identifies corrupt files so they can be requested again before loading.
    """

    def build_manifest(dataset: Dataset) -> tuple[str, DataFrame]:
        lines = Delivery(spark, data_dir, dataset).lines().where(is_csv_line())
        blank_count = count_if(is_blank(TEXT))
        accepted_count = count_if(has_fields(TEXT, len(dataset.columns)))
        return dataset.name, lines.groupBy(FILE).agg(
            count("*").alias("lines"),
            blank_count.alias("blank_lines"),
            accepted_count.alias("accepted_lines"),
            (count("*") - blank_count - accepted_count).alias("rejected_lines"),
        )

    return union_with_labels(
        "dataset", dict(map_concurrently(spark, build_manifest, DATASETS))
    )
