"""Read the stored register, a folder with one Parquet table per dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from registrum.datasets import (
    CHANGE_ID,
    CHANGED_AT,
    COMPANIES,
    ENTRY_DATE,
    ESTABLISHMENTS,
    MAIN_ACTIVITY,
    OPERATION,
    PARTNERS,
    PUBLISHED_AT,
    START_DATE,
    Dataset,
)
from registrum.operators.cleaning import clean

CHANGE_FEED = "alteracoes"
CHANGE_SCHEMA = StructType(
    [
        StructField(CHANGE_ID, LongType()),
        StructField(OPERATION, StringType()),
        StructField(CHANGED_AT, TimestampType()),
        StructField(PUBLISHED_AT, TimestampType()),
        *ESTABLISHMENTS.raw_schema,
    ]
)

# Session config key for the maximum input bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.registrum.bytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 1024**3


def get_table_file_name(table_name: str) -> str:
    """Return the name of a table's file or folder within a register."""
    return f"{table_name}.parquet"


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that split a backlog into micro-batches of bounded size."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
    }


@dataclass(frozen=True)
class Register:
    """Reader for the tables in ``folder``; each ``<name>.parquet`` is a file or a folder of files.

    Schemas are explicit, so opening a table does not trigger a Spark job.
    """

    spark: SparkSession
    folder: str

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a snapshot table with its fields as they were delivered."""
        return self._read(dataset.name, dataset.raw_schema)

    @property
    def companies(self) -> DataFrame:
        """Companies with the share capital parsed as a number."""
        return clean(self.raw(COMPANIES), COMPANIES)

    @property
    def establishments(self) -> DataFrame:
        """Head offices and branches with their three date columns parsed."""
        return clean(self.raw(ESTABLISHMENTS), ESTABLISHMENTS)

    @property
    def partners(self) -> DataFrame:
        """Partners with the entry date parsed."""
        return clean(self.raw(PARTNERS), PARTNERS)

    def opened_since(self, year: int) -> DataFrame:
        """Return the ``establishments`` with a valid opening date in or after ``year``."""
        return self._since(ESTABLISHMENTS, START_DATE, year)

    def joined_since(self, year: int) -> DataFrame:
        """Return the ``partners`` with a valid entry date in or after ``year``."""
        return self._since(PARTNERS, ENTRY_DATE, year)

    @property
    def changes(self) -> DataFrame:
        """The change feed of establishment inserts, updates and deletes."""
        return self._read(CHANGE_FEED, CHANGE_SCHEMA)

    @property
    def change_files(self) -> DataFrame:
        """The ``path``, ``name``, ``length`` and ``modified`` time of each change feed file."""
        feed_name = get_table_file_name(CHANGE_FEED)
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.folder}/{feed_name}"
        )
        name = substring_index("path", feed_name, -1).alias("name")
        return files_df.select(
            "path", name, "length", col("modificationTime").alias("modified")
        )

    @property
    def municipalities(self) -> DataFrame:
        """Lookup table of municipality names by code."""
        return self._read("municipios", "municipio string, nome_do_municipio string")

    @property
    def activities(self) -> DataFrame:
        """Lookup table of activity descriptions, with ``MAIN_ACTIVITY`` as the join key."""
        activities_df = self._read("cnaes", "cnae string, descricao string")
        return activities_df.withColumnRenamed("cnae", MAIN_ACTIVITY)

    def establishment_stream(self) -> DataFrame:
        """Read ``establishments`` as a stream that picks up files added to the table."""
        return clean(
            self._watch(ESTABLISHMENTS.name, ESTABLISHMENTS.raw_schema), ESTABLISHMENTS
        )

    def change_stream(self) -> DataFrame:
        """Read ``changes`` as a stream that picks up files added to the feed."""
        return self._watch(CHANGE_FEED, CHANGE_SCHEMA)

    def _since(self, dataset: Dataset, date_col: str, year: int) -> DataFrame:
        # Valid date strings sort chronologically, and only a filter on the raw string is pushed down.
        candidates_df = self.raw(dataset).where(col(date_col) >= f"{year:04d}0101")
        return clean(candidates_df, dataset).dropna(subset=[date_col])

    def _read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{get_table_file_name(table_name)}"
        )

    def _watch(self, table_name: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(
            **get_batch_limit_options(self.spark)
        )
        # A file stream requires a folder or a glob; the braces make a single-file table a glob.
        return reader.parquet(f"{self.folder}/{{{get_table_file_name(table_name)}}}")
