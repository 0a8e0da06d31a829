"""Convert a delivery between a folder of files and a table of physical lines.

A line table has the columns ``linha_id`` (unique, increasing within a file), ``arquivo`` (the file
name) and ``texto`` (the line without its terminator). It is used to archive deliveries and to
validate individual lines.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from registrum import filesystem
from registrum.operators.ordering import with_row_number_by_chunk
from registrum.sources.delimited import DATA_FILE_OPTIONS, decode_line
from registrum.workspace import unique_name

LINE_ID = "linha_id"
FILE = "arquivo"
TEXT = "texto"
LINE_SCHEMA = (
    StructType()
    .add(LINE_ID, LongType())
    .add(FILE, StringType())
    .add(TEXT, StringType())
)

# Reader options for the output of ``unpack_lines``.
UNPACKED_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*",
}

_FOLDER_PREFIX = f"{FILE}="


def read_lines(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a folder's ``*.csv`` files into a line table. Large files are read in parallel."""
    lines_df = spark.read.text(folder, **DATA_FILE_OPTIONS).select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        source_file_name().alias(FILE),
        decode_line(encoding).alias(TEXT),
    )
    return with_row_number_by_chunk(lines_df, "split", LINE_ID)


def unpack_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a line table's ``*.csv`` files to a new folder, to be read with ``UNPACKED_OPTIONS``.

    Each file becomes a partition ``arquivo=<name>`` of unordered part files. This needs no shuffle
    and avoids sending an entire file through a single task.
    """
    lines_df.where(is_csv_line()).select(FILE, TEXT).write.partitionBy(FILE).text(
        folder
    )


def unpack_new_files(lines_df: DataFrame, inbox: str) -> None:
    """Unpack files missing from the watched ``inbox``, staging each until it is fully written."""
    spark = lines_df.sparkSession
    existing_partitions = filesystem.glob_names(spark, f"{inbox}/{_FOLDER_PREFIX}*")
    existing_files = [
        unquote(folder.removeprefix(_FOLDER_PREFIX)) for folder in existing_partitions
    ]
    staging = f"{inbox}/{unique_name('_staging')}"
    unpack_lines(lines_df.where(~col(FILE).isin(existing_files)), staging)
    for folder in filesystem.glob_names(spark, f"{staging}/{_FOLDER_PREFIX}*"):
        filesystem.move(spark, f"{staging}/{folder}", f"{inbox}/{folder}")


def source_file_name() -> Column:
    """Return a row's original file name, whether read from a delivered or an unpacked file."""
    path = _percent_decode(substring_index("_metadata.file_path", "/", -2))
    parent = substring_index(path, "/", 1)
    partition_value = _percent_decode(substr(parent, lit(len(_FOLDER_PREFIX) + 1)))
    file_name = substring_index(path, "/", -1)
    return when(parent.startswith(_FOLDER_PREFIX), partition_value).otherwise(file_name)


def is_csv_line() -> Column:
    """Check whether a line comes from one of the delivery's ``*.csv`` files."""
    return col(FILE).endswith(".csv")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
