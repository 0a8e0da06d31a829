"""Assertions on exported files."""

from pathlib import Path

import pyarrow.parquet as pq

from registrum.plans.exports.loading import CSV_SINGLE, PARQUET_SINGLE


def assert_single_files_written_in_parallel(export_dir: Path, row_count: int) -> None:
    """Assert both single-file exports are complete and no task wrote over half the Parquet rows."""
    (csv_path,), (parquet_path,) = (
        export_dir.glob(f"{name}/part-*") for name in (CSV_SINGLE, PARQUET_SINGLE)
    )
    assert len(csv_path.read_text().splitlines()) == 1 + row_count
    footer = pq.read_metadata(parquet_path)
    row_group_sizes = [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ]
    assert (
        sum(row_group_sizes) == row_count and max(row_group_sizes) <= row_count / 2
    ), row_group_sizes
