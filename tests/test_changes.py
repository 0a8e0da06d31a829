"""Tests that updates are idempotent and can be batched and chained. All rows are synthetic."""

import shutil
from pathlib import Path

import pytest

from registrum.datasets import COMPANIES, PARTNERS
from registrum.plans.changes.deliveries import (
    companies_delivery_upsert,
    establishments_delivery_upsert,
    partners_delivery_merge,
)
from registrum.plans.changes.feed import ChangeLog, establishments_apply_changes
from registrum.plans.exports.loading import register_initial_load
from registrum.plans.reports.companies import companies_capital_listing
from registrum.sinks.batched import BatchedTable, open_running_totals_table
from tests.crosscheck import assert_matches_job_sql, assert_same_rows, collect_rows
from tests.registers import change, make_line_table, number, person, write_table


@pytest.mark.parametrize(
    ("job", "dataset"),
    [(companies_delivery_upsert, COMPANIES), (partners_delivery_merge, PARTNERS)],
    ids=["companies", "partners"],
)
def test_delivery_merge_is_idempotent(spark, awkward_dir, tmp_path, job, dataset):
    first_run_df = job(spark, awkward_dir, output_dir=str(tmp_path))
    archive = f"{dataset.name}_csv.parquet"
    shutil.copytree(f"{awkward_dir}/{archive}", tmp_path / archive)
    assert_same_rows(
        job(spark, str(tmp_path)).drop("origin"),
        collect_rows(first_run_df.drop("origin")),
    )


def test_upsert_output_is_readable_by_reports_and_invalid_lines_are_quarantined(
    spark, register_of, tmp_path
):
    lines = ["1;A;;;2,00;01;", "1;A;;;3,00;01;", ";NO KEY;;;;;", "2;SHORT"]
    data_dir = register_of(
        empresas=[{"cnpj_basico": "1", "capital_social_da_empresa": "1,00"}] * 2,
        empresas_csv=make_line_table({"a.csv": lines}),
    )
    companies_delivery_upsert(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        companies_capital_listing(spark, str(tmp_path)), [(None, "01", 3.0)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected-empresas").select(
        "texto", "reason"
    )
    assert_same_rows(rejected_df, zip(lines[2:], ["missing_key", "too_few_fields"]))


def test_upsert_refuses_to_overwrite_source(spark, register_of):
    data_dir = register_of(empresas=[{"cnpj_basico": "1"}])
    with pytest.raises(ValueError, match="another folder"):
        companies_delivery_upsert(spark, data_dir, output_dir=f"file://{data_dir}/")
    assert companies_capital_listing(spark, data_dir).count() == 1


def test_feed_can_be_replayed_with_different_batch_count(spark, awkward_dir, tmp_path):
    for num_batches in (5, 1):
        result_df = establishments_apply_changes(
            spark, awkward_dir, output_dir=str(tmp_path), batches=num_batches
        )
        assert_matches_job_sql(result_df, awkward_dir, establishments_apply_changes)


def test_late_arriving_changes_do_not_override_newer_updates_or_deletes(
    spark, register_of, tmp_path
):
    initial_changes = [change(1, "D", 1, hour=5), change(2, "U", 2, hour=5, uf="SP")]
    late_changes = [change(3 + n, "U", n, hour=4, delay=90, uf="RJ") for n in (1, 2, 3)]
    for feed in (initial_changes, late_changes):
        data_dir = register_of(alteracoes=feed)
        result_df = establishments_apply_changes(
            spark, data_dir, output_dir=str(tmp_path)
        )
    expected = [(number(2), "SP", 2), (number(3), "RJ", 6)]
    assert_same_rows(result_df.select("cnpj_basico", "uf", "last_change_id"), expected)


def test_chained_incremental_runs_match_full_run(spark, register_of, tmp_path):
    initial_changes = [change(1, "D", 1, hour=5), change(2, "U", 2, hour=5, uf="SP")]
    late_changes = [change(3 + n, "U", n, hour=4, delay=90, uf="RJ") for n in (1, 2, 3)]
    establishments_apply_changes(
        spark, register_of(alteracoes=initial_changes), output_dir=f"{tmp_path}/b"
    )
    write_table(tmp_path / "b" / "alteracoes.parquet", "alteracoes", late_changes)
    incremental_df = establishments_apply_changes(
        spark, f"{tmp_path}/b", output_dir=f"{tmp_path}/c"
    )
    full_run_df = establishments_apply_changes(
        spark, register_of(alteracoes=initial_changes + late_changes)
    )
    assert_same_rows(incremental_df, collect_rows(full_run_df))
    assert_same_rows(
        incremental_df.select("uf", "last_change_id"), [("SP", 2), ("RJ", 6)]
    )


def test_rerun_reads_only_new_files_and_logs_only_new_changes(
    spark, register_of, tmp_path
):
    changes = [change(n, "U", n, hour=n) for n in range(9)]
    data_dir = register_of(alteracoes=changes)
    change_log = ChangeLog(spark, f"{tmp_path}/change-log")

    def run_and_get_log_counts():
        establishments_apply_changes(spark, data_dir, output_dir=str(tmp_path))
        return change_log.entries().count(), change_log.files().count()

    assert run_and_get_log_counts() == run_and_get_log_counts() == (9, 3)
    redelivered_changes = [*changes, change(9, "D", 0, hour=9)]
    write_table(
        Path(data_dir, "alteracoes.parquet", "later.parquet"),
        "alteracoes",
        redelivered_changes,
    )
    assert run_and_get_log_counts() == (10, 4)


def test_merge_retains_existing_partners_of_company_with_rejected_line(
    spark, register_of
):
    existing_partners = [
        person(company_id, name) for company_id in (1, 2, 3) for name in ("ANA", "BIA")
    ]
    lines = [f"{number(company_id)};2;ANA;***123456**;;;;;;;" for company_id in (1, 2)]
    delivery = make_line_table({"a.csv": [*lines, f'"{number(1)}";2;BIA']})
    merged_df = partners_delivery_merge(
        spark, register_of(socios=existing_partners, socios_csv=delivery)
    )
    assert_same_rows(
        merged_df.select("cnpj_basico", "nome_do_socio_ou_razao_social", "origin"),
        [
            (number(1), "ANA", "delivered"),
            (number(1), "BIA", "unconfirmed"),
            (number(2), "ANA", "delivered"),
            (number(3), "ANA", "kept"),
            (number(3), "BIA", "kept"),
        ],
    )


def test_multiline_records_are_parsed_as_single_rows(spark, register_of, tmp_path):
    empty_fields = ";" * 25
    lines = [
        '1;0001;;;"TWO',
        f'LINES"{empty_fields}',
        '2;0001;;;"STRAY',
        f"3;0001;;;AFTER{empty_fields}",
    ]
    data_dir = register_of(estabelecimentos_csv=make_line_table({"a.csv": lines}))
    merged_df = establishments_delivery_upsert(spark, data_dir).select("nome_fantasia")
    assert_same_rows(merged_df, [("TWO\nLINES",), ("AFTER",)])
    register_initial_load(spark, data_dir, output_dir=str(tmp_path))
    loaded_df = spark.read.parquet(f"{tmp_path}/estabelecimentos.parquet").select(
        "nome_fantasia"
    )
    assert_same_rows(loaded_df, [("TWO\nLINES",), ("STRAY",), ("AFTER",)])


def test_batched_table_handles_replays_with_bounded_storage(spark, tmp_path):
    table = BatchedTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df, period=3
    )
    for batch_id in (0, 0, 1, 2, 3, 3, 4, 5, 5, 6, 7):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch_id + 1)
        )
    assert len(list(tmp_path.iterdir())) == 5
    with pytest.raises(ValueError, match="expects batch 8"):
        table.add(spark.range(1), 9)


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    batch_df = spark.createDataFrame([("a", 2), ("b", 1)], "key string, count long")
    totals = open_running_totals_table(spark, str(tmp_path), batch_df.schema)
    totals.add(batch_df, 0)
    with pytest.raises(Exception, match="broken"):
        totals.add(
            batch_df.selectExpr(
                "key", "if(key = 'a', 1, raise_error('broken')) AS count"
            ),
            1,
        )
    assert_same_rows(totals.read(), [("a", 2), ("b", 1)])
    totals.add(batch_df.selectExpr("key", "-1 AS count"), 1)
    assert_same_rows(totals.read(), [("a", 1)])
