"""Load CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from registrum.datasets import PARTNERS
from registrum.sources.delivery import Delivery
from registrum.streaming.running import run_available_now
from registrum.workspace import resolve_output_folder


def build_landing_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that appends a file stream's rows to the Parquet table ``<folder>/table``.

    The checkpoint tracks the files read and the sink's metadata log tracks the files written, so
    each input file is ingested exactly once, even after a failure.
    """
    writer = stream_df.writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/table", checkpointLocation=f"{folder}/checkpoint"
    )


def stream_partner_files_landing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load partner CSV files as they arrive and append each one's cleaned rows exactly once.

    Returns the landing table, in which ``arquivo`` holds each row's source file name.
    """
    folder = resolve_output_folder(spark, output_dir, "landed-partners")
    partners_df = Delivery(spark, data_dir, PARTNERS).stream(inbox=f"{folder}/inbox")
    run_available_now(spark, build_landing_writer(partners_df, folder))
    return spark.read.schema(partners_df.schema).parquet(f"{folder}/table")
