"""Tests for loading and exporting datasets. All names and malformed lines are synthetic."""

import logging
import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from registrum.catalog import all_jobs, get_reference_sql
from registrum.datasets import COMPANIES, DATASETS, ESTABLISHMENTS
from registrum.plans.exports import loading
from registrum.plans.exports.batch import register_batch_run
from registrum.plans.exports.directory import active_directory_export
from registrum.plans.quality.quarantine import csv_line_quarantine
from registrum.sinks.layouts import Layout
from registrum.sources.delivery import ENCODING_SETTING, Delivery
from tests.crosscheck import assert_matches_job_sql, assert_same_rows
from tests.exports import assert_single_files_written_in_parallel
from tests.registers import make_line_table, write_delivered_files, write_files

LAYOUTS = loading.get_standard_layouts(COMPANIES)
TEXTS = [
    'O "BOM"',
    '"',
    '""',
    "a;b",
    "ends in \\",
    '\\"',
    " padded ",
    "  ",
    "#1",
    "Açaí 🍕",
    None,
]
DAYS = [date(1, 1, 1), date(1500, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]


def list_subfolders(directory):
    return {path.name for path in directory.iterdir() if path.is_dir()}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_layout_round_trip(spark, tmp_path, layout):
    rows = [
        (text, size_class, amount, day)
        for text in TEXTS
        for size_class, amount in [("01", 0.1), ("1", -1e21), (None, None)]
        for day in DAYS
    ]
    schema = "name string, porte_da_empresa string, amount double, day date"
    df = spark.createDataFrame(rows * 2, schema)
    assert_same_rows(layout.publish(df, str(tmp_path / "out")), rows * 2)
    assert (len(list(tmp_path.rglob("part-*"))) == 1) == layout.single_file


def test_every_csv_part_file_has_header(spark, tmp_path):
    Layout("csv").write(
        spark.range(6, numPartitions=3).selectExpr("id", "1 one"), str(tmp_path)
    )
    assert [part.read_text().splitlines()[0] for part in tmp_path.glob("*.csv")] == [
        "id;one"
    ] * 3


@pytest.mark.parametrize(
    "common, rare", [("01", None), (None, "01"), ("", "1"), ("01", "1")]
)
def test_compacts_only_rare_size_class_partitions(
    spark, tmp_path, configure, common, rare
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    rows = [(str(n), common if n else rare) for n in range(50)] * 4
    schema = "name string, porte_da_empresa string"
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), schema)
    source_df = Layout().publish(df, f"{tmp_path}/stored")
    output_df = LAYOUTS[loading.PARQUET_BY_SIZE_CLASS].publish(
        source_df, f"{tmp_path}/out"
    )
    assert_same_rows(
        output_df, [(name, size_class or None) for name, size_class in rows]
    )
    for size_class, expected_file_count in [(common, 4), (rare, 1)]:
        partition_dir = (
            tmp_path
            / f"out/porte_da_empresa={size_class or '__HIVE_DEFAULT_PARTITION__'}"
        )
        assert len(list(partition_dir.glob("part-*"))) == expected_file_count


def test_compacts_all_partitions_when_every_size_class_is_rare(spark, tmp_path):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id", "string(id % 25) porte_da_empresa"
    )
    output_df = LAYOUTS[loading.PARQUET_BY_SIZE_CLASS].publish(df, str(tmp_path))
    assert_same_rows(output_df, df.collect())
    assert len(list(tmp_path.rglob("part-*"))) == 25


def test_export_fully_overwrites_previous_output(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    partitioned_dir = tmp_path / "out" / "empresas" / loading.PARQUET_BY_SIZE_CLASS

    def run_export(*lines):
        write_files(tmp_path / "empresas", {"a.csv": lines})
        return loading.companies_load_and_export(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )

    run_export("1;OLD;;;1,00;05;", "2;OLD;;;1,00;01;")
    write_files(partitioned_dir / "_temporary", {"part-unfinished": ["cut o"]})
    result_df = run_export("007;NEW;;;2,50;01;", "008")
    assert_same_rows(
        result_df, [("007", "NEW", None, None, 2.5, "01", None), ("008", *[None] * 6)]
    )
    assert list_subfolders(partitioned_dir.parent) == LAYOUTS.keys()
    assert list_subfolders(partitioned_dir) == {
        "porte_da_empresa=01",
        "porte_da_empresa=__HIVE_DEFAULT_PARTITION__",
    }


def test_verification_detects_value_in_wrong_column(spark, tmp_path):
    df = spark.createDataFrame([("1", "A", *[None] * 5)] * 2, COMPANIES.schema)
    published = loading.export(df, COMPANIES, str(tmp_path), {"copy": Layout("csv")})
    published.verify()
    misaligned_df = spark.createDataFrame(
        [("1", None, "A", *[None] * 4)] * 2, COMPANIES.schema
    )
    Layout("csv").write(misaligned_df, f"{tmp_path}/copy")
    with pytest.raises(OSError, match="differs from copy"):
        published.verify()


def test_export_without_single_files_logs_row_count(spark, tmp_path, configure, caplog):
    configure(ENCODING_SETTING, "ISO-8859-1")
    write_files(tmp_path / "socios", {"a.csv": ["1;2;JOÃO"] * 1234}, encoding="latin-1")
    with caplog.at_level(logging.INFO, "registrum"):
        result_df = loading.partners_load_and_export(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out", single_files=False
        )
    assert_same_rows(result_df, [("1", "2", "JOÃO", *[None] * 8)] * 1234)
    assert list_subfolders(tmp_path / "out" / "socios") == {
        loading.CSV_PARTS,
        loading.PARQUET_PARTS,
    }
    assert "Loaded 1.234 rows of socios" in caplog.text


def test_batch_run_on_raw_files_writes_every_report(spark, sample, tmp_path, capsys):
    input_dir = write_delivered_files(sample("sf0.01"), tmp_path / "in")
    outputs_df = register_batch_run(
        spark, input_dir, output_dir=f"{tmp_path}/out", verify=True, preview_rows=3
    )
    assert_matches_job_sql(outputs_df, sample("sf0.01"), register_batch_run)

    summary = (tmp_path / "out" / "summary.txt").read_text()
    for output in outputs_df.collect():
        assert f"Loaded {output.loaded_text} rows of {output.dataset}" in summary
    assert re.findall(r"\|-- (\w+)", summary) == [
        *ESTABLISHMENTS.columns,
        *COMPANIES.columns[1:],
    ]
    assert "data_de_inicio_atividade: date" in summary

    for dataset in DATASETS:
        Delivery(spark, input_dir, dataset).raw().write.parquet(
            f"{input_dir}/{dataset.name}.parquet"
        )
    report_names = list_subfolders(tmp_path / "out" / "reports")
    stdout = capsys.readouterr().out
    assert len(report_names) == 18 and all(name in stdout for name in report_names)
    for name in report_names:
        job = all_jobs()[name]
        report_df = spark.read.parquet(f"{tmp_path}/out/reports/{name}")
        if get_reference_sql(job):
            assert_matches_job_sql(report_df, input_dir, job)
        else:
            assert report_df.count() == job(spark, input_dir).count()


@pytest.mark.parametrize("copies", [0, 2])
def test_single_file_exports_reuse_existing_part_files(
    spark, tmp_path, monkeypatch, copies
):
    saved_layouts = []
    original_save = DataFrameWriter.save

    def spy_on_save(writer, path, *args, **kwargs):
        saved_layouts.append(path.rpartition("/")[2])
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_on_save)
    rows = [(key, text, *[None] * 5) for key in ("01", None) for text in TEXTS] * copies
    df = spark.createDataFrame(rows, COMPANIES.schema)
    with_empty_partition_df = spark.createDataFrame([], COMPANIES.schema).union(df)
    published = loading.export(
        with_empty_partition_df, COMPANIES, str(tmp_path), LAYOUTS
    )
    assert sorted(saved_layouts) == sorted(LAYOUTS)
    for name in LAYOUTS:
        assert_same_rows(published.read(name), rows)
    (csv_file,) = (tmp_path / loading.CSV_SINGLE).glob("part-*")
    assert len(csv_file.read_bytes().splitlines()) == 1 + len(rows)


def test_batch_run_writes_single_files_in_parallel_for_every_dataset(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    for dataset in DATASETS:
        write_files(
            tmp_path / dataset.name, {f"{n}.csv": [f"{n};1"] * 5 for n in range(4)}
        )
    outputs_df = register_batch_run(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    assert [output.row_count for output in outputs_df.collect()] == [20] * 13
    for dataset in DATASETS:
        assert_single_files_written_in_parallel(tmp_path / "out" / dataset.name, 20)


def test_batch_run_writes_single_files_in_parallel_to_object_store(
    spark, tmp_path, configure, joining_store
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    for dataset in DATASETS:
        write_files(
            tmp_path / dataset.name, {f"{n}.csv": [f"{n};1"] * 5 for n in range(4)}
        )
    outputs_df = register_batch_run(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out", verify=True
    )
    assert [output.row_count for output in outputs_df.collect()] == [20] * 13
    for dataset in DATASETS:
        assert_single_files_written_in_parallel(tmp_path / "out" / dataset.name, 20)


def test_infers_numeric_type_only_when_all_values_are_numeric(spark, register_of):
    lines = [
        "00000123;007;2062;3000000000;1,50;01;",
        "00000124;ACME;-1.5;49;N/D;;",
        "125",
    ]
    data_dir = register_of(empresas_csv=make_line_table({"a.csv": lines}))
    typed_df = loading.companies_load_inferring_types(spark, data_dir)
    dtypes = [dtype for _, dtype in typed_df.dtypes]
    assert dtypes == ["int", "string", "double", "bigint", "double", "int", "string"]
    expected = [
        (123, "007", 2062.0, 3_000_000_000, 1.5, 1, None),
        (124, "ACME", -1.5, 49, None, None, None),
        (125, *[None] * 6),
    ]
    assert_same_rows(typed_df, expected)


def test_quarantine_separates_valid_rows_from_malformed_lines(
    spark, register_of, tmp_path
):
    lines = ["1;GOOD;;;1,50;01;", "2;SHORT", '3;"OPEN;;;;;', ""]
    archive = [
        {"linha_id": n, "arquivo": "a.csv", "texto": text}
        for n, text in enumerate(lines)
    ]
    csv_line_quarantine(
        spark, register_of(empresas_csv=archive), output_dir=str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/accepted/empresas"),
        [("1", "GOOD", None, None, 1.5, "01", None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/empresas"),
        [
            (1, "a.csv", "too_few_fields", 2, lines[1]),
            (2, "a.csv", "quoting", None, lines[2]),
        ],
    )


def test_directory_export_partitions_by_state_and_drops_stale_partitions(
    spark, register_of, tmp_path
):
    for states in (["RJ", "SP"], ["sp", "SP", "MG", "?"]):
        rows = [{"situacao_cadastral": "02", "uf": state} for state in states]
        active_directory_export(
            spark, register_of(estabelecimentos=rows), output_dir=str(tmp_path)
        )
    expected = {"uf=SP", "uf=MG", "uf=__HIVE_DEFAULT_PARTITION__"}
    assert list_subfolders(tmp_path / "active-directory") == expected
