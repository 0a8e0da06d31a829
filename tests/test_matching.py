"""Tests for successor and duplicate company matching. People, names and addresses are synthetic."""

import random
from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from registrum.operators import joins
from registrum.plans.matching import circles
from registrum.plans.matching.names import similar_company_names
from registrum.plans.matching.successors import successor_companies
from tests.crosscheck import assert_matches_job_sql, assert_same_rows
from tests.registers import number, person


def make_head_office(company_id, street_number, opened, closed=None):
    """Build a head office record. ``opened`` and ``closed`` are day offsets from 2015-01-01."""

    def format_date(offset):
        return (
            None if offset is None else f"{date(2015, 1, 1) + timedelta(offset):%Y%m%d}"
        )

    return {
        "cnpj_basico": number(company_id),
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "02" if closed is None else "08",
        "data_situacao_cadastral": format_date(closed),
        "data_de_inicio_atividade": format_date(opened),
        "cep": "01000-000",
        "logradouro": "DAS FLORES",
        "numero": str(street_number),
    }


def test_successor_must_open_within_one_year_after_closure(spark, register_of):
    gaps = {1: -1, 2: 0, 3: 365, 4: 366}
    offices = [
        make_head_office(company_id, 1, opened=500 + gap)
        for company_id, gap in gaps.items()
    ]
    offices += [
        make_head_office(0, 1, opened=0, closed=500),
        make_head_office(5, 2, 501),
        make_head_office(6, 1, 501),
    ]
    partners = [person(company_id, "ANA") for company_id in range(6)] + [
        person(6, "BIA")
    ]
    result = successor_companies(
        spark, register_of(estabelecimentos=offices, socios=partners)
    )
    assert_same_rows(result, [(number(0), number(2), 0), (number(0), number(3), 365)])


@pytest.mark.usefixtures("as_if_large")
def test_successors_match_sql_with_many_offices_and_partners(
    spark, register_of, monkeypatch
):
    monkeypatch.setattr(circles, "SPRAWL", 4)
    rng = random.Random(4)

    def random_company_id():
        return rng.randrange(rng.choice([4, 60]))

    def random_day():
        return rng.randrange(1500)

    data_dir = register_of(
        estabelecimentos=[
            make_head_office(
                random_company_id(), rng.randrange(9), random_day(), random_day()
            )
            for _ in range(200)
        ],
        socios=[
            person(random_company_id(), f"PERSON {rng.randrange(60)}")
            for _ in range(200)
        ],
    )
    assert_matches_job_sql(
        successor_companies(spark, data_dir), data_dir, successor_companies
    )


@pytest.mark.usefixtures("as_if_large")
def test_similar_names_match_sql_with_many_names_and_postal_codes(
    spark, register_of, monkeypatch
):
    monkeypatch.setattr(circles, "SPRAWL", 4)
    rng = random.Random(5)

    def random_company_key():
        return {"cnpj_basico": number(rng.randrange(rng.choice([4, 90, 90])))}

    def random_company_record():
        name = "BAR " + "".join(rng.choices("ABCD", k=rng.randint(5, 7)))
        return {**random_company_key(), "razao_social_nome_empresarial": name}

    def random_head_office():
        postal_code = number(rng.randrange(50))
        return {
            **random_company_key(),
            "identificador_matriz_filial": "1",
            "cep": postal_code,
        }

    data_dir = register_of(
        empresas=[random_company_record() for _ in range(200)],
        estabelecimentos=[random_head_office() for _ in range(150)],
    )
    assert_matches_job_sql(
        similar_company_names(spark, data_dir), data_dir, similar_company_names
    )


@pytest.mark.parametrize("tile_rows, samples", [(40, 0), (39, 2)])
def test_samples_hot_keys_only_if_a_company_may_exceed_tile_size(
    spark, register_of, monkeypatch, tile_rows, samples
):
    hot_keys_spy = Mock(wraps=joins.find_hot_keys)
    monkeypatch.setattr(joins, "find_hot_keys", hot_keys_spy)
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    names = [("1", "Bar  A"), ("2", "BAR B"), ("3", None), ("4", " "), (None, "BAR A")]
    postal_codes = [(key, 0) for key, _ in names] + [("1", code) for code in range(40)]
    records = [
        {"cnpj_basico": key, "razao_social_nome_empresarial": name}
        for key, name in names
    ]
    offices = [
        {"cnpj_basico": key, "identificador_matriz_filial": "1", "cep": number(code)}
        for key, code in postal_codes
    ]
    data_dir = register_of(empresas=records * 2, estabelecimentos=offices)
    assert_same_rows(similar_company_names(spark, data_dir), [("1", "2", 1)])
    assert hot_keys_spy.call_count == samples
