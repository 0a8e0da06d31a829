"""Test report behavior that unordered comparisons miss: ordering, ties, options and views."""

import re
from collections import Counter

import pytest

from registrum.catalog import get_reference_sql
from registrum.plans.reports import companies, openings, partners, views
from registrum.plans.reports.establishments import establishments_join_companies
from registrum.sources.register import Register
from tests.crosscheck import (
    assert_matches_job_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
)
from tests.plans import executed_plan


def query_partners_latest_first(data_dir):
    reference_sql = get_reference_sql(partners.partners_entry_year)
    order_by = "ano_de_entrada DESC NULLS LAST, faixa_etaria DESC NULLS LAST"
    return sql_rows(data_dir, f"SELECT * FROM ({reference_sql}) ORDER BY {order_by}")


@pytest.mark.parametrize(
    "job",
    [
        companies.capital_by_size_class,
        openings.openings_per_year,
        openings.openings_with_total,
        partners.partners_per_entry_year,
        views.sql_openings_per_year,
        views.sql_openings_with_total,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_sort_ascending_with_nulls_first_and_total_last(
    spark, awkward_dir, job
):
    keys = [row[0] for row in job(spark, awkward_dir).collect()]
    assert len(keys) > 3 and keys == sorted(keys, key=lambda key: str(key or ""))


def test_latest_partners_match_top_rows_of_global_sort(spark, any_register):
    expected = query_partners_latest_first(any_register)
    top_rows = collect_rows(partners.partners_latest_top3(spark, any_register))
    assert [row[1:] for row in top_rows] == [row[1:] for row in expected[:3]]
    assert Counter(top_rows) <= Counter(expected)


def test_row_numbers_follow_global_sort_without_gaps(spark, any_register):
    expected = query_partners_latest_first(any_register)
    numbered_rows = sorted(
        collect_rows(partners.partners_sorted_by_entry(spark, any_register))
    )
    assert [row[0] for row in numbered_rows] == list(range(1, len(expected) + 1))
    assert [row[2:] for row in numbered_rows] == [row[1:] for row in expected]
    assert_same_rows([row[1:] for row in numbered_rows], expected)


def test_preview_is_subset_of_full_companies_view(spark, any_register):
    all_companies = collect_rows(Register(spark, any_register).companies)
    preview = collect_rows(views.sql_companies_preview(spark, any_register))
    assert len(preview) == min(3, len(all_companies)) and Counter(preview) <= Counter(
        all_companies
    )
    assert_same_rows(spark.table("df_empresas_view"), all_companies)


def test_views_remain_queryable_after_job(spark, awkward_dir):
    views.sql_openings_with_total(spark, awkward_dir)
    joined_df = spark.table("df_estabelecimentos_join_empresas_view")
    assert_matches_job_sql(joined_df, awkward_dir, establishments_join_companies)
    yearly_counts = collect_rows(spark.table("df_frequencia_view"))
    assert yearly_counts == collect_rows(openings.openings_per_year(spark, awkward_dir))


@pytest.mark.parametrize(
    "job", [openings.openings_with_total, views.sql_openings_with_total]
)
def test_many_to_many_hot_key_is_counted_without_join_explosion(
    spark, register_of, job
):
    record = {"cnpj_basico": "1", "data_de_inicio_atividade": "20200101"}
    data_dir = register_of(
        empresas=[record] * 300_000, estabelecimentos=[record] * 300_000
    )
    assert collect_rows(job(spark, data_dir)) == [
        ("2020", 9 * 10**10),
        ("Total", 9 * 10**10),
    ]


def test_sql_uses_same_views_regardless_of_company_record_count(spark, register_of):
    def get_subquery_aliases(num_records):
        record = {"cnpj_basico": "1", "data_de_inicio_atividade": "20200101"}
        data_dir = register_of(
            empresas=[record] * num_records, estabelecimentos=[record]
        )
        result = views.sql_openings_per_year(spark, data_dir)
        assert collect_rows(result) == [(2020, num_records)]
        return re.findall(r"SubqueryAlias (\w+)", executed_plan(result, "extended"))

    aliases = get_subquery_aliases(100)
    assert aliases == get_subquery_aliases(3_000) and {
        views.OPENINGS_VIEW,
        views.JOINED_COUNTS_VIEW,
    } <= set(aliases)


def test_searches_accept_custom_filter_values(spark, register_of):
    # These names are synthetic.
    data_dir = register_of(
        empresas=[
            {
                "razao_social_nome_empresarial": "100% Pão",
                "capital_social_da_empresa": "0,10",
            },
            {
                "razao_social_nome_empresarial": "1000 PÃO",
                "capital_social_da_empresa": "50",
            },
        ],
        socios=[
            {"nome_do_socio_ou_razao_social": name}
            for name in ("ANA", "ANA LUZ", "ana")
        ],
    )
    assert (
        companies.companies_capital_equal_50(spark, data_dir, amount=0.1).count() == 1
    )
    assert (
        companies.companies_named_restaurant(spark, data_dir, word="0% pão").count()
        == 1
    )
    result = partners.partners_name_prefix_suffix(
        spark, data_dir, prefix="AN", suffix="NA"
    )
    assert_same_rows(result, [("ANA",)])
