"""Tests for writing a single output file in parallel. All test data is synthetic."""

import duckdb
import pyarrow.parquet as pq
import pytest

from registrum import filesystem
from registrum.plans.exports.loading import establishments_load_and_export
from registrum.sinks import single_file
from registrum.sinks.layouts import Layout
from registrum.workspace import new_scratch_path, unique_name
from tests.crosscheck import assert_same_rows
from tests.exports import assert_single_files_written_in_parallel
from tests.registers import write_files


@pytest.fixture(params=["csv", "parquet"])
def layout(request):
    return Layout(request.param, single_file=True)


@pytest.fixture
def table(spark, monkeypatch):
    """Return a DataFrame with five partitions (the first empty) spanning several byte ranges."""
    monkeypatch.setattr(single_file, "STRETCH_BYTES", 16 * 1024)
    ids_df = spark.range(1_250, numPartitions=5).where("id >= 250")
    return ids_df.selectExpr(
        "id",
        "sha2(string(id), 256) AS digest",
        """if(id % 3 = 0, NULL, ' Açaí;"🍕" ') AS name""",
        "date_add(DATE '1500-01-01', int(id)) AS day",
    )


def get_single_file(directory):
    (file,) = (path for path in directory.iterdir() if "_SUCCESS" not in path.name)
    assert file.name.startswith("part-") and (directory / "_SUCCESS").exists()
    return file


def test_write_avoids_shuffle_and_uses_one_task_per_byte_range(
    spark, tmp_path, layout, table
):
    sc = spark.sparkContext
    job_group = unique_name("write")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        written_df = layout.publish(table, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(written_df, table.collect())

    tracker = sc.statusTracker()
    stages = [
        list(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(job_group)
    ]
    assert {len(job_stages) for job_stages in stages} == {1}
    num_full_ranges = (
        get_single_file(tmp_path).stat().st_size // single_file.STRETCH_BYTES
    )
    assert tracker.getStageInfo(*max(stages)).numTasks >= num_full_ranges > 1


def test_csv_is_byte_identical_to_single_writer_output(tmp_path, table):
    Layout("csv", single_file=True).write(table, f"{tmp_path}/many [1] 50%")
    Layout("csv").write(table.coalesce(1), f"{tmp_path}/one")
    (expected,) = tmp_path.glob("one/part-*")
    assert (
        get_single_file(tmp_path / "many [1] 50%").read_bytes() == expected.read_bytes()
    )


def test_parquet_supports_splits_filters_and_external_readers(
    tmp_path, table, configure
):
    configure("parquet.block.size", "1024")
    configure("parquet.bloom.filter.enabled#id", "true")
    configure("spark.sql.files.maxPartitionBytes", "16k")
    written_df = Layout(single_file=True).publish(table, str(tmp_path))
    rows = table.collect()
    assert_same_rows(written_df, rows)
    assert_same_rows(
        written_df.where("id = 1111"), [row for row in rows if row.id == 1111]
    )

    file = get_single_file(tmp_path)
    footer = pq.read_metadata(file)
    assert footer.num_rows == len(rows) and footer.num_row_groups > 5
    assert pq.read_table(file).to_pylist() == [row.asDict() for row in rows]
    assert duckdb.read_parquet(str(file)).fetchall() == rows


def test_establishments_export_is_written_in_parallel(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    write_files(
        tmp_path / "estabelecimentos", {f"{n}.csv": [f"{n};0001"] * 5 for n in range(4)}
    )
    establishments_load_and_export(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert_single_files_written_in_parallel(tmp_path / "out" / "estabelecimentos", 20)


def test_empty_table_overwrites_existing_output(tmp_path, layout, table):
    layout.write(table, str(tmp_path))
    assert layout.publish(table.where("id < 0"), str(tmp_path)).collect() == []
    assert get_single_file(tmp_path).stat().st_size


def test_interrupted_write_is_hidden_then_overwritten(
    spark, tmp_path, layout, table, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(single_file, "_fill", raise_interrupted)
        layout.write(table, str(tmp_path))
    assert [path.name[:6] for path in tmp_path.iterdir()] == ["_part-"]

    assert_same_rows(layout.publish(table, str(tmp_path)), table.collect())
    scratch_dir = filesystem.mounted_path(spark, new_scratch_path(spark, "any")).parent
    assert get_single_file(tmp_path) and not list(scratch_dir.glob("parts-*"))


def test_writes_single_file_to_unmounted_filesystem(tmp_path, layout, table, configure):
    mount_table = unique_name("store")
    configure(f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri())
    assert_same_rows(
        layout.publish(table, f"viewfs://{mount_table}/out/table"), table.collect()
    )
    assert len(list(tmp_path.glob("table/part-*"))) == 1


def test_concatenated_csv_matches_single_writer_bytes(
    tmp_path, table, joining_store, caplog
):
    Layout("csv", single_file=True).write(table, f"{tmp_path}/many [1] 50%")
    Layout("csv").write(table.coalesce(1), f"{tmp_path}/one")
    (expected,) = tmp_path.glob("one/part-*")
    assert (
        get_single_file(tmp_path / "many [1] 50%").read_bytes() == expected.read_bytes()
    )
    assert "did not join" not in caplog.text


def test_concatenated_parquet_supports_splits_filters_and_external_readers(
    tmp_path, table, configure, joining_store
):
    configure("parquet.bloom.filter.enabled#id", "true")
    configure("parquet.bloom.filter.expected.ndv#id", "250")
    configure("spark.sql.files.maxPartitionBytes", "16k")
    written_df = Layout(single_file=True).publish(table, str(tmp_path))
    rows = table.collect()
    assert_same_rows(written_df, rows)
    assert_same_rows(
        written_df.where("id = 1111"), [row for row in rows if row.id == 1111]
    )

    file = get_single_file(tmp_path)
    footer = pq.read_metadata(file)
    assert (footer.num_rows, footer.num_row_groups) == (len(rows), 4)
    assert pq.read_table(file).to_pylist() == [row.asDict() for row in rows]
    assert duckdb.read_parquet(str(file)).fetchall() == rows


def test_empty_table_overwrites_concatenated_output(
    tmp_path, layout, table, joining_store, caplog
):
    layout.write(table, str(tmp_path))
    assert layout.publish(table.where("id < 0"), str(tmp_path)).collect() == []
    assert (
        get_single_file(tmp_path).stat().st_size and "did not join" not in caplog.text
    )


def test_writes_single_file_when_concat_fails(
    tmp_path, layout, table, joining_store, monkeypatch, caplog
):
    def raise_permission_error(*_):
        raise PermissionError("not in this zone")

    monkeypatch.setattr(filesystem, "concatenate", raise_permission_error)
    assert_same_rows(layout.publish(table, str(tmp_path)), table.collect())
    assert get_single_file(tmp_path) and "not in this zone" in caplog.text


def test_concatenates_part_files_through_mount_table(
    tmp_path, table, joining_store, linked_folder
):
    written_df = Layout(single_file=True).publish(table, f"{linked_folder}/50% off")
    assert_same_rows(written_df, table.collect())
    assert pq.read_metadata(get_single_file(tmp_path / "50% off")).num_row_groups == 4
    assert not list(tmp_path.rglob("parts-*"))


def test_resolve_path_follows_only_innermost_single_target_link(
    spark, tmp_path, configure
):
    name = unique_name("cluster")
    root = f"file:{tmp_path}"
    configure(f"fs.viewfs.mounttable.{name}.link./a", f"{root}/outer")
    configure(f"fs.viewfs.mounttable.{name}.link./a/b", f"{root}/inner")
    configure(
        f"fs.viewfs.mounttable.{name}.linkNfly.minReplication=2./two",
        f"{root}/x,{root}/y",
    )
    assert (
        filesystem.resolve_path(spark, f"viewfs://{name}/a/b/c d")
        == f"{root}/inner/c d"
    )
    assert (
        filesystem.resolve_path(spark, f"viewfs://{name}/a/bc/d")
        == f"{root}/outer/bc/d"
    )
    for path in (
        root,
        *(f"viewfs://{name}/{suffix}" for suffix in ("a/b", "two/c", "unknown/c")),
    ):
        assert filesystem.resolve_path(spark, path) == path


def test_writes_single_file_when_concat_is_unsupported(
    tmp_path, layout, table, monkeypatch
):
    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    monkeypatch.setattr(filesystem, "can_concatenate", lambda *_: False)
    assert_same_rows(layout.publish(table, str(tmp_path)), table.collect())
    assert len(list(tmp_path.glob("part-*"))) == 1
