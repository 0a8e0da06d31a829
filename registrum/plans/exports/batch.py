"""End-to-end batch job: load three CSV folders, write thirteen exports and the standard reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from registrum.concurrency import map_concurrently
from registrum.datasets import DATASETS, Dataset
from registrum.filesystem import write_text
from registrum.operators.combining import stacked
from registrum.operators.profiling import count_nulls
from registrum.plans.exports.loading import SUMMARY_FILE, Export, export_delivery
from registrum.plans.reports import companies as company_reports
from registrum.plans.reports import partners as partner_reports
from registrum.plans.reports import views
from registrum.plans.reports.establishments import (
    describe_joined_schema,
    select_opening_months,
)
from registrum.plans.reports.openings import (
    OPENING_YEAR,
    add_total_row,
    count_yearly_openings,
)
from registrum.sinks.layouts import PARQUET
from registrum.sources.delivery import Delivery
from registrum.workspace import new_scratch_path, store

log = logging.getLogger(__name__)


def register_batch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_files: bool = True,
    verify: bool = False,
    preview_rows: int = 0,
) -> DataFrame:
    """Load and clean the three CSV folders, write thirteen outputs and produce every report.

    Exports go to ``<output_dir>/<dataset>/<layout>`` and reports to ``<output_dir>/reports``,
    overwriting any previous run; ``summary.txt`` contains the loaded row counts and the joined
    schema. ``verify`` requires the export checksums to match, and ``preview_rows`` prints the
    summary and that many rows of each report. Returns a reconciliation of each export's
    read-back row count against the loaded row count.
    """
    output_dir = output_dir or new_scratch_path(spark, "batch")

    def export_dataset(dataset: Dataset) -> Export:
        export = export_delivery(
            Delivery(spark, data_dir, dataset), output_dir, single_files
        )
        if verify:
            export.verify()
        return export

    exports = map_concurrently(spark, export_dataset, DATASETS)
    companies, establishments, partners = (export.read() for export in exports)
    load_summaries = (export.summary for export in exports)
    summary = "\n".join(
        [*load_summaries, describe_joined_schema(establishments, companies)]
    )
    write_text(spark, f"{output_dir}/{SUMMARY_FILE}", summary)

    reports = build_standard_reports(companies, establishments, partners)
    folder = f"{output_dir}/reports"
    map_concurrently(
        spark, lambda name: PARQUET.write(reports[name], f"{folder}/{name}"), reports
    )
    log.info("Wrote %d reports to %s", len(reports), folder)
    if preview_rows:
        print(summary)
        for name, report in reports.items():
            print(name)
            report.show(preview_rows, truncate=False)
    return _reconcile_exports(exports)


def build_standard_reports(
    companies: DataFrame, establishments: DataFrame, partners: DataFrame
) -> dict[str, DataFrame]:
    """Build the standard reports from cleaned datasets, keyed by name, and publish the SQL views.

    The two DataFrame reports on openings share one join, which is materialized here. The two SQL
    reports share a separate join through the views, so the implementations cross-check each other.
    """
    spark = companies.sparkSession
    views.publish_joined_view(establishments, companies)
    openings = store(count_yearly_openings(establishments, companies), "openings").frame
    views.publish_openings_view(establishments, companies)
    sql_openings, sql_openings_with_total = views.build_openings_reports(spark)
    return {
        "openings_per_year": openings.orderBy(OPENING_YEAR),
        "openings_with_total": add_total_row(openings),
        "sql_openings_per_year": sql_openings,
        "sql_openings_with_total": sql_openings_with_total,
        "companies_capital_listing": company_reports.select_capital_columns(companies),
        "companies_capital_equal_50": company_reports.filter_by_capital(companies),
        "companies_named_restaurant": company_reports.filter_by_name_keyword(companies),
        "capital_by_size_class": company_reports.compute_mean_capital_by_size_class(
            companies
        ),
        "capital_summary": company_reports.compute_capital_statistics(companies),
        "sql_companies_preview": spark.sql(views.COMPANIES_PREVIEW_SQL),
        "sql_companies_capital_equal_50": spark.sql(views.COMPANIES_WITH_CAPITAL_SQL),
        "sql_mean_capital_by_size_class": spark.sql(views.MEAN_CAPITAL_SQL),
        "establishments_start_year_month": select_opening_months(establishments),
        "partners_entry_year": partner_reports.select_entry_years(partners),
        "partners_null_profile": count_nulls(partners),
        "partners_latest_top3": partner_reports.get_latest_entries(partners),
        "partners_name_prefix_suffix": partner_reports.filter_by_name_affixes(partners),
        "partners_per_entry_year": partner_reports.count_entries_per_year(partners),
    }


def _reconcile_exports(exports: Sequence[Export]) -> DataFrame:
    return stacked(
        export.read(layout).select(
            lit(export.dataset.name).alias("dataset"),
            lit(layout).alias("layout"),
            count("*").alias("row_count"),
            lit(export.loaded_text).alias("loaded_text"),
        )
        for export in exports
        for layout in export.layouts
    )
