"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from registrum.sources.register import BATCH_BYTES_SETTING, Register
from registrum.streaming.daily_changes import stream_daily_changes
from registrum.streaming.landing import stream_partner_files_landing
from registrum.streaming.openings import stream_openings_per_year
from registrum.streaming.running import start
from registrum.streaming.statuses import (
    build_current_status_writer,
    read_latest_statuses,
    open_status_counts_table,
    stream_current_status,
)
from tests.crosscheck import assert_same_rows
from tests.registers import change, make_line_table, write_files, write_table

STREAMED_TABLE = {
    stream_daily_changes: "alteracoes",
    stream_current_status: "alteracoes",
    stream_openings_per_year: "estabelecimentos",
}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_status_counts_update_incrementally(spark, tmp_path):
    def apply_changes(name, *changes):
        write_table(
            tmp_path / "alteracoes.parquet" / f"{name}.parquet", "alteracoes", changes
        )
        return stream_current_status(spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    inserts = [
        change(n, "I", n, hour=1, uf="SP", situacao_cadastral="02") for n in (1, 2)
    ]
    assert_same_rows(apply_changes("opened", *inserts), [("SP", "02", 2)])
    update = change(3, "U", 1, hour=5, uf="RJ")
    delete = change(4, "D", 2, hour=5)
    assert_same_rows(apply_changes("moved", update, delete), [("RJ", None, 1)])
    late_update = change(5, "U", 2, hour=4, delay=99, uf="MG")
    assert_same_rows(apply_changes("stale", late_update, *inserts), [("RJ", None, 1)])
    latest_df = read_latest_statuses(spark, f"{tmp_path}/out/current-status")
    assert_same_rows(latest_df.select("alteracao_id", "operacao"), [(3, "U"), (4, "D")])


def test_micro_batch_updates_only_affected_state_rows(spark, tmp_path):
    def run_and_get_metrics(name, changes):
        write_table(
            tmp_path / "alteracoes.parquet" / f"{name}.parquet", "alteracoes", changes
        )
        stream_df = Register(spark, str(tmp_path)).change_stream()
        writer = build_current_status_writer(stream_df, f"{tmp_path}/out").trigger(
            availableNow=True
        )
        (query := start(spark, writer)).awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return state_metrics.numRowsUpdated, state_metrics.numRowsTotal

    assert run_and_get_metrics(
        "many", [change(n, "I", n, hour=1) for n in range(500)]
    ) == (500, 500)
    assert run_and_get_metrics("one", [change(500, "D", 7, hour=2)] * 900) == (1, 500)


def append_and_run_status_stream(spark, data_dir, name, changes):
    """Add a change file to ``data_dir``, run the status stream and return the finished query."""
    write_table(
        data_dir / "alteracoes.parquet" / f"{name}.parquet", "alteracoes", changes
    )
    stream_df = Register(spark, str(data_dir)).change_stream()
    writer = build_current_status_writer(stream_df, f"{data_dir}/out").trigger(
        availableNow=True
    )
    (query := start(spark, writer)).awaitTermination()
    return query


def test_status_stream_uses_state_store_without_pandas_udf(spark, tmp_path, capsys):
    append_and_run_status_stream(
        spark, tmp_path, "one", [change(1, "I", 1, hour=1)]
    ).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_cdc_edge_cases_in_multi_file_batches(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")

    def apply_changes(name, *changes):
        for index, row in enumerate(changes[1:]):
            file = tmp_path / "alteracoes.parquet" / f"{name}-{index}.parquet"
            write_table(file, "alteracoes", [row])
        append_and_run_status_stream(spark, tmp_path, name, changes[:1])
        return open_status_counts_table(spark, f"{tmp_path}/out").read()

    null_key = {"cnpj_basico": None, "cnpj_ordem": None}
    inserts = [
        change(1, "I", 1, hour=1, uf="SP"),
        change(2, "I", 2, hour=1, uf="SP", **null_key),
        change(3, "I", 3, hour=1, uf="SP", alterado_em=None),
        change(4, "I", 4, hour=1, uf=""),
    ]
    assert_same_rows(
        apply_changes("opened", *inserts), [("SP", None, 3), ("", None, 1)]
    )

    same_time_updates = [
        change(10 + n, "U", 1, hour=2, uf=uf) for n, uf in enumerate(["RS", "RJ", "MG"])
    ]
    same_id_updates = [
        change(20, "U", 2, hour=2, uf=uf, **null_key) for uf in ("AC", "BA")
    ]
    timestamped_update = change(0, "U", 3, hour=0)
    expected = [("MG", None, 1), ("BA", None, 1), (None, None, 1), ("", None, 1)]
    assert_same_rows(
        apply_changes(
            "moved", *same_time_updates, *same_id_updates, timestamped_update
        ),
        expected,
    )
    assert_same_rows(
        apply_changes("resent", *inserts, *same_time_updates, *same_id_updates),
        expected,
    )
    assert_same_rows(apply_changes("empty"), expected)
    removals = change(30, "D", 1, hour=3), change(31, None, 2, hour=3, **null_key)
    assert_same_rows(apply_changes("gone", *removals), expected[2:])


@pytest.mark.parametrize("archived", [False, True], ids=["plain", "archived"])
def test_each_file_is_ingested_exactly_once(spark, tmp_path, configure, archived):
    configure(BATCH_BYTES_SETTING, "1")

    def ingest(files):
        if archived:
            part_file = tmp_path / "socios_csv.parquet" / f"{min(files)}.parquet"
            write_table(part_file, "socios_csv", make_line_table(files))
        else:
            write_files(tmp_path / "socios", files)
        landing_df = stream_partner_files_landing(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        return landing_df.select("cnpj_basico", "arquivo")

    initial_rows = [("01", "a b.csv"), ("01", "a b.csv"), ("02", "b.csv")]
    assert_same_rows(
        ingest({"a b.csv": ["01", "", "01"], "b.csv": ["02"]}), initial_rows
    )
    assert_same_rows(ingest({"c.csv.tmp": ["03"]}), initial_rows)
    assert_same_rows(
        ingest({"c.csv": ["03", "\t"]}),
        [*initial_rows, ("03", "c.csv"), ("\t", "c.csv")],
    )
