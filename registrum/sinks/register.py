"""Writer for new versions of the register's tables."""

from pyspark.sql import DataFrame

from registrum import filesystem
from registrum.datasets import Dataset
from registrum.operators.cleaning import clean
from registrum.sinks.layouts import PARQUET
from registrum.sources.register import Register, get_table_file_name
from registrum.workspace import resolve_output_folder


def publish_version(
    raw_df: DataFrame, dataset: Dataset, source: Register, output_dir: str | None
) -> DataFrame:
    """Write ``raw_df`` as the dataset's table in ``output_dir`` and return the cleaned table.

    The output folder can be used as the input register for any job, including the next update.
    ``source`` is never overwritten, so a failed update can be safely retried.
    """
    check_output_not_source(source, output_dir)
    folder = resolve_output_folder(
        source.spark, output_dir, get_table_file_name(dataset.name)
    )
    return clean(PARQUET.publish(raw_df, folder), dataset)


def check_output_not_source(source: Register, output_dir: str | None) -> None:
    """Raise ``ValueError`` if ``output_dir`` is the same path as the source folder."""
    if output_dir and filesystem.is_same_path(source.spark, output_dir, source.folder):
        raise ValueError(
            f"{output_dir} is being read; the new version needs another folder."
        )
