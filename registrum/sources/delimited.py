"""Read a folder of headerless, semicolon-separated ``*.csv`` files as one table.

``options``, such as ``lineSep``, are passed to Spark's text source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, decode, inline_outer, make_valid_utf8

from registrum.datasets import Dataset
from registrum.functions.delimited import parse_record
from registrum.functions.text import is_blank

# Skip any partial uploads and notes in the delivery folder.
DATA_FILE_OPTIONS = {"pathGlobFilter": "*.csv"}


def read_folder(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    encoding: str = "UTF-8",
    **options: str
) -> DataFrame:
    """Read each non-blank line as a row of string columns, in a single splittable scan.

    Parsing is permissive: extra fields are dropped, missing or empty fields become null, and an
    unclosed quote runs to the end of its line.
    """
    lines_df = spark.read.options(**DATA_FILE_OPTIONS).options(**options).text(folder)
    return parse_lines(
        lines_df.withColumn("value", decode_line(encoding)), "value", dataset
    )


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    encoding: str = "UTF-8",
    **options: str
) -> DataFrame:
    """Stream the same rows as ``read_folder``, picking up new files as they arrive."""
    lines_df = (
        spark.readStream.options(**DATA_FILE_OPTIONS).options(**options).text(folder)
    )
    return parse_lines(
        lines_df.withColumn("value", decode_line(encoding)), "value", dataset
    )


def parse_lines(
    lines_df: DataFrame, text_col: str, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Parse each non-blank ``text_col`` value into the dataset's columns, matched by position."""
    # Filters are not pushed below a generator, so each line is parsed once however its fields are used.
    fields = inline_outer(array(parse_record(text_col, dataset.raw_schema)))
    return lines_df.where(~is_blank(text_col)).select(fields, *passthrough_cols)


def decode_line(encoding: str) -> Column:
    """Decode the text source's ``value`` column using ``encoding``."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value")
    return decode(col("value").cast("binary"), encoding)
