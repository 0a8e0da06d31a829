"""Incrementally update the yearly openings report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructType

from registrum.datasets import COMPANY_ID, START_DATE
from registrum.operators.joins import lookup_join
from registrum.plans.reports.openings import OPENING_YEAR, OPENINGS, opened_since
from registrum.sinks.batched import BatchedTable, open_running_totals_table
from registrum.sources.register import Register
from registrum.streaming.running import run_available_now, for_each_batch
from registrum.workspace import resolve_output_folder, store

REPORT_SCHEMA = StructType().add(OPENING_YEAR, IntegerType()).add(OPENINGS, LongType())


def open_openings_report_table(spark: SparkSession, folder: str) -> BatchedTable:
    """Open the report table that ``build_openings_report_writer`` targets."""
    return open_running_totals_table(spark, f"{folder}/report", REPORT_SCHEMA)


def build_openings_report_writer(
    establishments_df: DataFrame, companies_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that adds each micro-batch's openings to the report, never dropping late rows.

    Each batch is aggregated and materialized first to measure its size, so a small one can be
    broadcast and joined to the companies without a shuffle.
    """

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(COMPANY_ID, OPENING_YEAR).agg(
            count("*").alias(OPENINGS)
        )
        stored_counts = store(counts_df, "arrived")
        matched_df = lookup_join(
            companies_df.select(COMPANY_ID), stored_counts, [COMPANY_ID]
        )
        open_openings_report_table(batch_df.sparkSession, folder).add(
            matched_df, batch_id
        )
        stored_counts.discard()

    openings_df = opened_since(establishments_df).select(
        COMPANY_ID, year(START_DATE).alias(OPENING_YEAR)
    )
    return for_each_batch(openings_df, folder, update_report)


def stream_openings_per_year(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the yearly openings report as establishment records stream in.

    Each run reads only the files added since the last run. The result matches ``openings_per_year``.
    """
    register = Register(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-openings")
    writer = build_openings_report_writer(
        register.establishment_stream(), register.companies, folder
    )
    run_available_now(spark, writer)
    return open_openings_report_table(spark, folder).read().orderBy(OPENING_YEAR)
