"""Tests for the command-line interface."""

import pytest

from registrum.catalog import all_jobs
from registrum.cli import main
from tests.crosscheck import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in all_jobs())


def test_job_accepts_options_and_saves_result(spark, register_of, tmp_path, capsys):
    entry_dates = ["20140101", "20150101", "20150601"]
    data_dir = register_of(
        socios=[{"data_de_entrada_sociedade": date} for date in entry_dates]
    )
    main(
        [
            "partners_per_entry_year",
            data_dir,
            "--first-year=2015",
            f"--save={tmp_path}/out",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(2015, 2)])
    assert "2015" in capsys.readouterr().out


def test_custom_sql_queries_cleaned_tables(spark, register_of, tmp_path):
    data_dir = register_of(
        empresas=[{"cnpj_basico": "01", "capital_social_da_empresa": "1,25"}],
        socios=[{"cnpj_basico": "01"}] * 2,
    )
    query = "SELECT sum(capital_social_da_empresa) FROM df_empresas_view NATURAL JOIN socios"
    main(["sql", data_dir, "--query", query, f"--save={tmp_path}/out"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(2.5,)])


def test_publishing_job_requires_output_dir(empty_dir, capsys):
    with pytest.raises(SystemExit):
        main(["company_profile", empty_dir])
    assert "--output-dir" in capsys.readouterr().err
