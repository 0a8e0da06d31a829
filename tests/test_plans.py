"""Test that physical plans prune columns, push down filters and avoid unnecessary work."""

import re

import pytest

from registrum.plans.reports import companies, openings, partners, views
from registrum.sinks.layouts import PARQUET
from registrum.sources.register import Register
from tests.plans import executed_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


@pytest.mark.parametrize(
    "job", [openings.openings_with_total, views.sql_openings_with_total]
)
def test_openings_prune_columns_and_scan_each_table_once(spark, sample, job):
    result = job(spark, sample("sf0.1"))
    assert executed_plan(result).count("FileScan") == 2
    scanned_columns = get_scanned_columns(executed_plan(result, "formatted"))
    assert scanned_columns == {"cnpj_basico", "data_de_inicio_atividade"}


def test_name_filter_is_pushed_down(spark, sample):
    result = partners.partners_name_prefix_suffix(spark, sample("sf0.001"))
    plan = executed_plan(result, "formatted")
    assert "StringStartsWith" in plan and "StringEndsWith" in plan
    assert get_scanned_columns(plan) == {"nome_do_socio_ou_razao_social"}


def test_year_filter_is_pushed_down_on_date_columns(spark, sample, tmp_path):
    parquet_df = PARQUET.publish(
        Register(spark, sample("sf0.001")).partners, str(tmp_path / "out")
    )
    plan = executed_plan(partners.count_entries_per_year(parquet_df), "formatted")
    assert "GreaterThanOrEqual(data_de_entrada_sociedade,2010-01-01)" in plan


@pytest.mark.parametrize(
    "job",
    [
        openings.openings_per_year,
        views.sql_openings_per_year,
        partners.partners_per_entry_year,
    ],
)
def test_year_filter_is_pushed_down_on_raw_string_columns(spark, sample, job):
    plan = executed_plan(job(spark, sample("sf0.001")), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(data_de_\w+,20100101\)", plan
    )


def test_top_n_avoids_full_sort(spark, sample):
    plan = executed_plan(partners.partners_latest_top3(spark, sample("sf0.001")))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_listings_do_not_shuffle(spark, sample):
    result = companies.companies_named_restaurant(spark, sample("sf0.001"))
    assert "Exchange" not in executed_plan(result)


def test_row_numbering_avoids_single_partition(spark, sample):
    plan = executed_plan(partners.partners_sorted_by_entry(spark, sample("sf0.001")))
    assert "SinglePartition" not in plan and "Window" not in plan
