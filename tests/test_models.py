"""Test model quality on held-out rows and the handling of edge-case and empty tables."""

import string
from itertools import islice, product

import numpy as np
import pandas as pd
import pytest

from registrum.plans.models.classification import (
    classify_division_from_name,
    impute_size_class,
    predict_early_closure,
)
from registrum.plans.models.clustering import cluster_municipalities
from registrum.plans.models.forecasting import forecast_monthly_openings
from tests.crosscheck import assert_same_rows, collect_rows, sql_rows
from tests.registers import number

PARSED_DATES_SQL = """
    SELECT *,
        try_strptime(regexp_extract(data_de_inicio_atividade, '^[0-9]{8}$'), '%Y%m%d') AS opened,
        try_strptime(regexp_extract(data_situacao_cadastral, '^[0-9]{8}$'), '%Y%m%d') AS changed
    FROM estabelecimentos
"""

HELD_OUT_CLOSURES_SQL = f"""
    SELECT cnpj_basico, cnpj_ordem, coalesce(
        situacao_cadastral = '08' AND date_diff('day', opened, changed) BETWEEN 0 AND 1095, false
    )
    FROM ({PARSED_DATES_SQL}) JOIN empresas USING (cnpj_basico)
    WHERE identificador_matriz_filial = '1' AND year(opened) < 2022
        AND cnpj_basico[-1] IN ('0', '1')
"""

RECORDS_TO_IMPUTE_SQL = """
    SELECT cnpj_basico, if(porte_da_empresa IN ('01', '03', '05'), 'held_out', 'missing') AS subset,
        porte_da_empresa
    FROM empresas
    WHERE cnpj_basico IS NOT NULL AND (subset = 'missing' OR cnpj_basico[-1] IN ('0', '1'))
"""

HELD_OUT_NAMES_SQL = """
    SELECT cnpj_basico, nome_fantasia, cnae_fiscal_principal[1:2] FROM estabelecimentos
    WHERE identificador_matriz_filial = '1' AND nome_fantasia IS NOT NULL
        AND regexp_full_match(cnae_fiscal_principal, '[0-9]{7}') AND cnpj_basico[-1] IN ('0', '1')
"""

DIVISIONS_BY_MUNICIPALITY_SQL = """
    SELECT municipio, cnae_fiscal_principal[1:2] FROM estabelecimentos
    WHERE municipio IS NOT NULL AND regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')
    QUALIFY count(*) OVER (PARTITION BY municipio) >= 10
"""

MONTHLY_OPENINGS_SQL = f"""
    SELECT uf, year(opened) AS year, month(opened), count(*) FROM ({PARSED_DATES_SQL})
    WHERE uf IS NOT NULL AND year >= 2010 GROUP BY ALL
"""


def make_head_offices(offices):
    return [
        {
            "cnpj_basico": number(company_id),
            "identificador_matriz_filial": "1",
            "nome_fantasia": name,
            "cnae_fiscal_principal": f"{division}00000",
        }
        for company_id, name, division in offices
    ]


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def monthly_openings(data_dir):
    return {
        tuple(key): count for *key, count in sql_rows(data_dir, MONTHLY_OPENINGS_SQL)
    }


@pytest.mark.parametrize(
    ("job", "expected", "is_valid"),
    [
        (
            predict_early_closure,
            HELD_OUT_CLOSURES_SQL,
            lambda probability: 0 <= probability <= 1,
        ),
        (
            impute_size_class,
            RECORDS_TO_IMPUTE_SQL,
            lambda code: code in ("01", "03", "05"),
        ),
        (classify_division_from_name, HELD_OUT_NAMES_SQL, lambda code: len(code) == 2),
    ],
    ids=["closure", "size class", "division"],
)
def test_every_eligible_row_gets_a_valid_prediction(
    spark, any_register, job, expected, is_valid
):
    rows = collect_rows(job(spark, any_register))
    assert_same_rows([row[:-1] for row in rows], sql_rows(any_register, expected))
    assert all(is_valid(row[-1]) for row in rows)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.63), ("sf0.1", 0.70)])
def test_closure_risk_is_calibrated_and_meets_minimum_auc(spark, sample, scale, least):
    scored = predict_early_closure(spark, sample(scale)).toPandas()
    assert scored.probability.mean() == pytest.approx(
        scored.closed_early.mean(), abs=0.06
    )
    assert area_under_curve(scored.closed_early, scored.probability) >= least


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_imputation_beats_majority_class_baseline(spark, sample, scale):
    scored = (
        impute_size_class(spark, sample(scale)).where("subset = 'held_out'").toPandas()
    )
    baseline_accuracy = scored.porte_da_empresa.value_counts(normalize=True).max()
    assert (
        scored.porte_da_empresa == scored.predicted_class
    ).mean() >= baseline_accuracy + 0.10


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.55), ("sf0.1", 0.68)])
def test_division_classifier_meets_minimum_accuracy(spark, sample, scale, least):
    scored = classify_division_from_name(spark, sample(scale)).toPandas()
    assert (scored.division == scored.predicted_division).mean() >= least


@pytest.mark.parametrize(("count_repeats", "workshop"), [(True, "77"), (False, "45")])
def test_classifier_honors_count_repeats_and_ignores_formatting_and_held_out_labels(
    spark, register_of, count_repeats, workshop
):
    # These trade names are synthetic. Company IDs ending in 0 or 1 are held out.
    names = [(2, "PADARIA SOL", "10"), (3, "OFICINA SOL", "45"), (1, "PADARIA", "99")]
    offices = [
        (10 * index + last_digit, name, division)
        for index in range(5)
        for last_digit, name, division in names
    ]
    offices += [
        (10, "  padaria ", "99"),
        (10, "Oficina", "99"),
        *[(4, "OFICINA", "77")] * 500,
    ]
    data_dir = register_of(estabelecimentos=make_head_offices(offices))
    scored = classify_division_from_name(spark, data_dir, count_repeats=count_repeats)
    predictions = {
        row.nome_fantasia: row.predicted_division for row in scored.collect()
    }
    assert predictions == {"PADARIA": "10", "  padaria ": "10", "Oficina": workshop}


def test_classifier_learns_every_word_in_large_vocabulary(spark, register_of):
    words = map("".join, islice(product(string.ascii_uppercase, repeat=4), 60_000))
    offices = [
        (10 * index + last_digit, word, str(10 + index % 80))
        for index, word in enumerate(words)
        for last_digit in (1, 2, 3, 4)
    ]
    scored = classify_division_from_name(
        spark, register_of(estabelecimentos=make_head_offices(offices))
    )
    assert scored.where("division = predicted_division").count() == 60_000


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clustering_converges_to_compact_clusters(spark, sample, awkward_dir, scale):
    data_dir = awkward_dir if scale == "awkward" else sample(scale)
    result = (
        cluster_municipalities(spark, data_dir)
        .toPandas()
        .set_index("municipio")
        .sort_index()
    )
    counts = pd.crosstab(
        *map(np.array, zip(*sql_rows(data_dir, DIVISIONS_BY_MUNICIPALITY_SQL)))
    )
    assert result.row_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(result.row_count, axis=0)
    centroids = profiles.groupby(result.cluster_id).mean()
    sq_dists = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assigned_sq_dists = [
        sq_dists.at[cluster, municipality]
        for municipality, cluster in result.cluster_id.items()
    ]
    assert result.squared_distance.tolist() == pytest.approx(assigned_sq_dists)
    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    assert np.isclose(result.squared_distance, sq_dists.min()).mean() >= 0.98
    assert (
        sum(assigned_sq_dists)
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_five_distinct_profiles_use_all_five_clusters(spark, register_of):
    retail_counts = [0] * 30 + [97, 98, 99, 100]
    rows = [
        {
            "municipio": str(municipality),
            "cnae_fiscal_principal": "4700000" if i < retail_count else "0100000",
        }
        for municipality, retail_count in enumerate(retail_counts)
        for i in range(100)
    ]
    result = cluster_municipalities(
        spark, register_of(estabelecimentos=rows)
    ).toPandas()
    assert (
        set(result.cluster_id) == set(range(5))
        and result.squared_distance.max() < 1e-20
    )


def test_clustering_returns_no_rows_for_empty_input(spark, empty_dir):
    assert cluster_municipalities(spark, empty_dir).count() == 0


def test_forecast_covers_every_month_of_every_known_state(spark, any_register):
    counts = monthly_openings(any_register)
    states = {state for state, year, _ in counts if year < 2024}
    months = [(state, month) for state in states for month in range(1, 13)]
    rows = collect_rows(forecast_monthly_openings(spark, any_register))
    expected = [
        (state, month, counts.get((state, 2024, month), 0)) for state, month in months
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] < np.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    counts = monthly_openings(sample("sf0.1"))
    rows = collect_rows(forecast_monthly_openings(spark, sample("sf0.1")))
    naive_errors = (
        abs(actual - counts.get((state, 2023, month), 0))
        for state, month, actual, _ in rows
    )
    assert sum(abs(actual - forecast) for *_, actual, forecast in rows) < sum(
        naive_errors
    )


def test_forecast_does_not_leak_future_data(spark, register_of):
    def run_forecast(dates):
        rows = [{"uf": "SP", "data_de_inicio_atividade": date} for date in dates]
        return forecast_monthly_openings(
            spark, register_of(estabelecimentos=rows)
        ).drop("actual")

    history = ["20210301", "20220301", "20220401", "20231231"]
    assert_same_rows(
        run_forecast(history + ["20240101", "20250101"] * 9),
        collect_rows(run_forecast(history)),
    )


def test_forecast_is_robust_to_bulk_registration_outlier(spark, register_of):
    baseline = [
        f"{year}{month:02d}01" for year in range(2010, 2024) for month in range(1, 13)
    ] * 10
    rows = [
        {"uf": "SP", "data_de_inicio_atividade": date}
        for date in baseline + ["20190501"] * 900
    ]
    result = forecast_monthly_openings(
        spark, register_of(estabelecimentos=rows)
    ).toPandas()
    assert result.forecast.sum() == pytest.approx(120, rel=0.05)


def test_forecast_preserves_volume_of_highly_seasonal_state(spark, register_of):
    dates = [
        f"{year}{month:02d}01"
        for year in range(2010, 2025)
        for month in range(1, 6)
        for _ in range(round(500 * 1.06 ** (year - 2010)))
    ]
    data_dir = register_of(
        estabelecimentos=[
            {"uf": "SP", "data_de_inicio_atividade": date} for date in dates
        ]
    )
    counts = monthly_openings(data_dir)
    rows = collect_rows(forecast_monthly_openings(spark, data_dir))
    naive_errors = (
        abs(actual - counts.get((state, 2023, month), 0))
        for state, month, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        < sum(naive_errors) / 4
    )
