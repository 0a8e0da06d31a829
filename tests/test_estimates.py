"""Tests that sketches and samples stay within their documented error bounds of exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from registrum.operators.profiling import summarize_numeric_column
from registrum.operators.sampling import stratified_sample
from registrum.operators.sketches import find_frequent_items
from registrum.plans.reports.capital import approx_capital_quantiles
from registrum.plans.reports.companies import capital_summary, stratified_company_sample
from registrum.plans.reports.partners import approx_distinct_partners_by_state
from registrum.workspace import store
from tests.crosscheck import assert_same_rows, collect_rows, sql_rows

CAPITALS_SQL = """
    SELECT natureza_juridica, porte_da_empresa,
        TRY_CAST(replace(capital_social_da_empresa, ',', '.') AS DOUBLE) AS capital
    FROM empresas WHERE capital IS NOT NULL ORDER BY capital
"""

PERSONS_BY_STATE_SQL = """
    SELECT uf, count(DISTINCT (nome_do_socio_ou_razao_social, cnpj_ou_cpf_do_socio))
    FROM socios JOIN (SELECT DISTINCT cnpj_basico, uf FROM estabelecimentos) USING (cnpj_basico)
    WHERE identificador_de_socio = '2' AND uf IS NOT NULL
        AND nome_do_socio_ou_razao_social IS NOT NULL AND cnpj_ou_cpf_do_socio IS NOT NULL
    GROUP BY ROLLUP (uf)
"""

COMPANIES_BY_CLASS_SQL = """
    SELECT size_class, list(cnpj_basico ORDER BY cnpj_basico)
    FROM (SELECT cnpj_basico, min(porte_da_empresa) AS size_class FROM empresas GROUP BY ALL)
    WHERE cnpj_basico IS NOT NULL GROUP BY ALL
"""


def assert_quantile(value, sorted_values, probability, tolerance):
    """Assert that ``value`` occurs in the data at a rank within tolerance of the target quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    max_error = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error
        <= probability * len(sorted_values)
        <= max_rank + max_error
    )


def assert_summary_matches(summary_df, sorted_values):
    actual = dict(summary_df.collect())
    for label, probability in {"25%": 0.25, "50%": 0.5, "75%": 0.75}.items():
        assert_quantile(actual.pop(label), sorted_values, probability, tolerance=0.0001)
    moments = {
        "mean": statistics.fmean(sorted_values),
        "stddev": statistics.stdev(sorted_values),
    }
    count_and_range = {
        "count": len(sorted_values),
        "min": sorted_values[0],
        "max": sorted_values[-1],
    }
    assert actual == pytest.approx(moments | count_and_range, rel=1e-9)


def test_capital_summary(spark, sample, awkward_dir):
    for data_dir in (sample("sf0.1"), awkward_dir):
        capitals = [capital for *_, capital in sql_rows(data_dir, CAPITALS_SQL)]
        assert_summary_matches(capital_summary(spark, data_dir), capitals)


def test_quartiles_stay_within_tolerance_after_merging_many_sketches(spark):
    df = spark.range(300_007, numPartitions=40).selectExpr(
        "id * 7919 % 300007 AS value"
    )
    assert_summary_matches(summarize_numeric_column(df, "value"), range(300_007))


def test_capital_summary_of_empty_and_single_value_input(spark, register_of, empty_dir):
    labels = ["mean", "min", "25%", "50%", "75%", "max"]
    empty_summary = dict(capital_summary(spark, empty_dir).collect())
    assert empty_summary == {"count": 0, "stddev": None, **dict.fromkeys(labels)}
    data_dir = register_of(empresas=[{"capital_social_da_empresa": "7,5"}, {}])
    single_value_summary = dict(capital_summary(spark, data_dir).collect())
    assert single_value_summary == {
        "count": 1,
        "stddev": None,
        **dict.fromkeys(labels, 7.5),
    }


def test_capital_quantiles(spark, any_register):
    groups = defaultdict(list)
    for legal_form, size_class, capital in sql_rows(any_register, CAPITALS_SQL):
        groups[legal_form, size_class].append(capital)
    estimates = collect_rows(approx_capital_quantiles(spark, any_register))
    assert len(estimates) == len(groups)
    for legal_form, size_class, count, *quantiles in estimates:
        assert count == len(groups[legal_form, size_class]) and quantiles == sorted(
            quantiles
        )
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_quantile(
                value, groups[legal_form, size_class], probability, tolerance=0.001
            )


def assert_person_estimates_match(spark, data_dir):
    exact_counts = dict(sql_rows(data_dir, PERSONS_BY_STATE_SQL))
    estimates = collect_rows(approx_distinct_partners_by_state(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for level, state, approx_count in estimates:
        assert level == ("total" if state is None else "state")
        assert approx_count == pytest.approx(exact_counts[state], rel=0.05, abs=2)


def test_distinct_partners(spark, any_register):
    assert_person_estimates_match(spark, any_register)


def test_distinct_partners_with_saturated_sketches(spark, sample):
    assert_person_estimates_match(spark, sample("sf0.1"))


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS item"
    )
    df = spark.range(200_000, numPartitions=9).selectExpr("'all' AS kind", item_expr)
    assert_same_rows(
        find_frequent_items(df, "kind", "item", one_in=100), [("all", -1, 2_000)]
    )


def test_samples_five_percent_of_each_size_class_uniformly(spark, any_register):
    samples = defaultdict(list)
    for company_id, size_class, weight in collect_rows(
        stratified_company_sample(spark, any_register)
    ):
        samples[size_class].append((company_id, weight))
    strata = dict(sql_rows(any_register, COMPANIES_BY_CLASS_SQL))
    assert samples.keys() == strata.keys()
    for size_class, members in strata.items():
        weights = dict(samples[size_class])
        sample_size = math.ceil(len(members) / 20)
        assert (
            len(samples[size_class])
            == len(weights.keys() & set(members))
            == sample_size
        )
        assert set(weights.values()) == {len(members) / sample_size}
        if len(members) >= 2000:
            assert (
                0.3
                <= len(weights.keys() & set(members[: len(members) // 2])) / sample_size
                <= 0.7
            )


def test_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    df = spark.range(900).selectExpr("id", "nullif(id % 3, 0) AS stratum")
    hash_sorted_rows = collect_rows(df.orderBy(xxhash64(lit(7), "id")))
    strata = [
        [row for row in hash_sorted_rows if row[1] == stratum]
        for stratum in (None, 1, 2)
    ]
    repartitioned_df = store(df.repartition(5), "population")
    sampled_df = stratified_sample(
        repartitioned_df, "id", "stratum", Fraction(1, 3), seed=7
    )
    assert_same_rows(
        sampled_df, [(*row, 3.0) for members in strata for row in members[:100]]
    )
