"""Read a dataset's pending CSV delivery from a folder or a Parquet archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from registrum import filesystem
from registrum.datasets import Dataset
from registrum.operators.cleaning import clean
from registrum.sources.delimited import parse_lines, read_folder, read_folder_stream
from registrum.sources.lines import (
    FILE,
    LINE_SCHEMA,
    TEXT,
    UNPACKED_OPTIONS,
    is_csv_line,
    read_lines,
    source_file_name,
    unpack_lines,
    unpack_new_files,
)
from registrum.sources.register import get_batch_limit_options
from registrum.workspace import new_scratch_path

# Session config key for the character encoding of delivered files.
ENCODING_SETTING = "spark.registrum.encoding"


@dataclass(frozen=True)
class Delivery:
    """The files ``<dataset>/*.csv`` in ``data_dir``, or their archive ``<dataset>_csv.parquet``.

    The archive is a line table. Each method accepts either form and converts it where needed.
    """

    spark: SparkSession
    data_dir: str
    dataset: Dataset

    def raw(self) -> DataFrame:
        """Read each non-blank line of the delivered or unpacked files as a row of string columns."""
        if not self._is_archived():
            return read_folder(
                self.spark, self._folder, self.dataset, encoding=self._encoding
            )
        unpacked_folder = new_scratch_path(self.spark, self.dataset.name)
        unpack_lines(self.lines(), unpacked_folder)
        return read_folder(
            self.spark, unpacked_folder, self.dataset, **UNPACKED_OPTIONS
        )

    def raw_in_place(self) -> DataFrame:
        """Return the same rows as ``raw``, parsing an archive directly without unpacking it."""
        if not self._is_archived():
            return self.raw()
        return parse_lines(self.lines().where(is_csv_line()), TEXT, self.dataset)

    def cleaned(self) -> DataFrame:
        """Return the ``raw`` rows with amounts and dates parsed."""
        return clean(self.raw(), self.dataset)

    def lines(self) -> DataFrame:
        """Read the delivery as a line table."""
        if self._is_archived():
            return self.spark.read.schema(LINE_SCHEMA).parquet(self._archive)
        return read_lines(self.spark, self._folder, self._encoding)

    def stream(self, inbox: str) -> DataFrame:
        """Stream the ``cleaned`` rows with their source file name as files arrive.

        Archived files are unpacked into ``inbox``. A stream tracks files by path, so it must be
        given the same inbox whenever it resumes.
        """
        folder = self._folder
        options = {"encoding": self._encoding}
        if self._is_archived():
            unpack_new_files(self.lines(), inbox)
            folder, options = inbox, UNPACKED_OPTIONS
        raw_df = read_folder_stream(
            self.spark,
            folder,
            self.dataset,
            **options,
            **get_batch_limit_options(self.spark),
        )
        return clean(raw_df.withColumn(FILE, source_file_name()), self.dataset)

    @property
    def _folder(self) -> str:
        return f"{self.data_dir}/{self.dataset.name}"

    @property
    def _archive(self) -> str:
        return f"{self._folder}_csv.parquet"

    @property
    def _encoding(self) -> str:
        return self.spark.conf.get(ENCODING_SETTING, "UTF-8")

    def _is_archived(self) -> bool:
        archive_exists = filesystem.exists(self.spark, self._archive)
        if archive_exists and filesystem.exists(self.spark, f"{self._folder}/*.csv"):
            raise ValueError(
                f"Both {self._folder} and {self._archive} hold a delivery; keep one."
            )
        return archive_exists
