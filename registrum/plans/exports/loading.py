"""Load a dataset's CSV folder, clean it and publish it in several file layouts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from registrum.concurrency import map_concurrently
from registrum.datasets import (
    COMPANIES,
    DATASETS,
    ESTABLISHMENTS,
    PARTNERS,
    SIZE_CLASS,
    Dataset,
)
from registrum.filesystem import write_text
from registrum.operators.cleaning import clean
from registrum.operators.profiling import compute_fingerprint, with_inferred_types
from registrum.plans.quality.columns import register_row_counts
from registrum.plans.reports.establishments import log_joined_schema
from registrum.plans.reports.openings import add_total_row, count_yearly_openings
from registrum.sinks.layouts import PARQUET, Layout
from registrum.sources.delimited import parse_lines
from registrum.sources.delivery import Delivery
from registrum.sources.lines import TEXT
from registrum.sources.records import parse_multiline_records, merge_multiline_records
from registrum.sources.register import get_table_file_name
from registrum.workspace import resolve_output_folder, new_scratch_path

log = logging.getLogger(__name__)

# Folder names that downstream consumers expect for each layout.
CSV_PARTS = "csv-particionado"
CSV_SINGLE = "csv-unico"
PARQUET_PARTS = "parquet-particionado"
PARQUET_SINGLE = "parquet-unico"
PARQUET_BY_SIZE_CLASS = "parquet-particionado-categoria"
SUMMARY_FILE = "summary.txt"

# A size class with 5% of the rows yields a reasonably sized file from each input split.
SIZE_CLASS_LAYOUT = Layout("parquet", partition_by=SIZE_CLASS, common_share=0.05)


@dataclass(frozen=True)
class Export:
    """A published dataset, with one subfolder of ``folder`` per layout."""

    spark: SparkSession
    dataset: Dataset
    folder: str
    layouts: Mapping[str, Layout]
    loaded: int

    @property
    def loaded_text(self) -> str:
        """The loaded row count, formatted with dots as thousands separators."""
        return format(self.loaded, "_").replace("_", ".")

    @property
    def summary(self) -> str:
        """A one-line summary of the load."""
        return f"Loaded {self.loaded_text} rows of {self.dataset.name}"

    def read(self, layout: str = PARQUET_PARTS) -> DataFrame:
        """Read the output for the given layout."""
        return self.layouts[layout].read(
            self.spark, f"{self.folder}/{layout}", self.dataset.schema
        )

    def verify(self) -> None:
        """Read every output in full and raise ``OSError`` if their fingerprints differ."""
        fingerprints = map_concurrently(
            self.spark, lambda name: compute_fingerprint(self.read(name)), self.layouts
        )
        by_layout = dict(zip(self.layouts, fingerprints))
        if mismatched := [
            name for name in by_layout if by_layout[name] != by_layout[PARQUET_PARTS]
        ]:
            raise OSError(
                f"In {self.folder}, {PARQUET_PARTS} differs from {', '.join(mismatched)}."
            )


def get_standard_layouts(
    dataset: Dataset, *, single_files: bool = True
) -> dict[str, Layout]:
    """Return a dataset's layouts by folder name. Disable ``single_files`` for large datasets."""
    layouts = {CSV_PARTS: Layout("csv"), PARQUET_PARTS: PARQUET}
    if single_files:
        layouts[CSV_SINGLE] = Layout("csv", single_file=True)
        layouts[PARQUET_SINGLE] = Layout("parquet", single_file=True)
    if dataset == COMPANIES:
        layouts[PARQUET_BY_SIZE_CLASS] = SIZE_CLASS_LAYOUT
    return layouts


def export(
    df: DataFrame, dataset: Dataset, folder: str, layouts: Mapping[str, Layout]
) -> Export:
    """Publish cleaned rows, fully overwriting each output so an interrupted run is safe to retry.

    Rows are computed and counted once, while writing ``PARQUET_PARTS``, which is always included.
    The count is logged and written to ``summary.txt``, and the other layouts are copied from that
    output concurrently. Single files are written last to reuse the part files of the same format.
    """
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    parquet_df = PARQUET.publish(observed_df, f"{folder}/{PARQUET_PARTS}")
    layouts = {**layouts, PARQUET_PARTS: PARQUET}
    result = Export(spark, dataset, folder, layouts, observation.get["rows"])
    log.info("%s", result.summary)
    write_text(spark, f"{folder}/{SUMMARY_FILE}", f"{result.summary}\n")

    layout_paths = {layout: f"{folder}/{name}" for name, layout in layouts.items()}

    def write_single_file(name: str) -> None:
        parts_path = layout_paths.get(Layout(layouts[name].format))
        layouts[name].write(parquet_df, f"{folder}/{name}", parts_path)

    single_file_layouts = [name for name in layouts if layouts[name].single_file]
    multi_file_layouts = [
        name for name in layouts if name not in (PARQUET_PARTS, *single_file_layouts)
    ]
    map_concurrently(
        spark,
        lambda name: layouts[name].write(parquet_df, f"{folder}/{name}"),
        multi_file_layouts,
    )
    map_concurrently(spark, write_single_file, single_file_layouts)
    return result


def export_delivery(
    delivery: Delivery, output_dir: str | None, single_files: bool
) -> Export:
    """Load and clean a delivery, and publish its standard layouts in ``<output_dir>/<dataset>``."""
    dataset = delivery.dataset
    folder = resolve_output_folder(delivery.spark, output_dir, dataset.name)
    layouts = get_standard_layouts(dataset, single_files=single_files)
    return export(delivery.cleaned(), dataset, folder, layouts)


def companies_load_and_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_files: bool = True,
) -> DataFrame:
    """Load the company files, clean the share capital and publish five file layouts.

    Returns the rows read back from the output partitioned by size class.
    """
    delivery = Delivery(spark, data_dir, COMPANIES)
    return export_delivery(delivery, output_dir, single_files).read(
        PARQUET_BY_SIZE_CLASS
    )


def establishments_load_and_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_files: bool = True,
) -> DataFrame:
    """Load the establishment files, parse the three date columns and publish four file layouts.

    Returns the rows read back from the multi-file Parquet output.
    """
    delivery = Delivery(spark, data_dir, ESTABLISHMENTS)
    return export_delivery(delivery, output_dir, single_files).read(PARQUET_PARTS)


def partners_load_and_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    single_files: bool = True,
) -> DataFrame:
    """Load the partner files, parse the entry date and publish four file layouts.

    Returns the rows read back from CSV, using the single-file output if one was written.
    """
    published = export_delivery(
        Delivery(spark, data_dir, PARTNERS), output_dir, single_files
    )
    return published.read(CSV_SINGLE if single_files else CSV_PARTS)


def establishments_load_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load establishment files, preserving multiline records with line breaks in quoted fields.

    The default loader reads one row per line, which splits such records into malformed rows.
    """
    lines = Delivery(spark, data_dir, ESTABLISHMENTS).lines()
    return clean(parse_multiline_records(lines, ESTABLISHMENTS), ESTABLISHMENTS)


def companies_load_inferring_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company files with schema inference.

    This is for consumers who expect numeric codes: ``00000123`` becomes the number 123.
    """
    raw_df = Delivery(spark, data_dir, COMPANIES).raw_in_place()
    return clean(with_inferred_types(raw_df), COMPANIES)


def register_initial_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the three CSV folders into the register tables used by reports and audits.

    Raw field values are preserved, including quoted line breaks. Returns the row count of each
    new table.
    """
    folder = output_dir or new_scratch_path(spark, "register")

    def load_dataset(dataset: Dataset) -> None:
        df = parse_lines(
            merge_multiline_records(Delivery(spark, data_dir, dataset).lines()),
            TEXT,
            dataset,
        )
        PARQUET.write(df, f"{folder}/{get_table_file_name(dataset.name)}")

    map_concurrently(spark, load_dataset, DATASETS)
    return register_row_counts(spark, folder)


def openings_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly openings since 2010, with a total row, directly from the raw CSV folders.

    This gives a delivery's key metric without publishing any export first.
    """
    deliveries = [
        Delivery(spark, data_dir, dataset) for dataset in (ESTABLISHMENTS, COMPANIES)
    ]
    establishments, companies = map_concurrently(spark, Delivery.cleaned, deliveries)
    log_joined_schema(establishments, companies)
    return add_total_row(count_yearly_openings(establishments, companies))
