"""Tests for extraction, scoring and the leads table on small synthetic registries."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo import ScoreWeights, Sector, schemas
from garimpo.operators import segments
from garimpo.operators.exclusion import excluded, qualified, with_exclusion_reason
from garimpo.operators.extract import extract_partners, extract_sector
from garimpo.operators.features import score_leads
from garimpo.operators.leads import build_leads
from garimpo.operators.ranking import compare_weights
from garimpo.plans.scratch import materialize
from tests.support import (
    SCORING,
    company,
    establishment,
    make_extract,
    make_leads,
    partner,
    collect_plan_metrics,
    collect_rows,
    table,
)

FIELDS = ("data_inicio_atividade", "matriz_filial", "uf", "email", "telefone1")

# Case name -> (capital, values for FIELDS, expected (age, score, exclusion reasons)).
CASES = {
    "perfect": (
        "50000000,00",
        ("20000101", "1", "SP", "a@alfa.example", "33334444"),
        (26.2, 100.0, None),
    ),
    "blank": (
        None,
        ("00000000", "2", "EX", None, None),
        (None, 0.0, "capital<50k | sem contato"),
    ),
    "ageless": ("100000,00", (None, "2", "BA", None, "33334444"), (None, 26.2, None)),
    "halves": (
        "1250000,00",
        ("20190901", "1", "DF", "a_b@GMAIL.COM", "1234567"),
        (6.5, 56.3, None),
    ),
    "email only": (
        "10000000,00",
        ("20110301", "1", "PR", "a@beta.example", None),
        (15.0, 82.7, None),
    ),
    "too young": (
        "499999,00",
        ("20250918", "1", "RS", None, "33334444"),
        (0.4, 48.9, "nova+capital<500k"),
    ),
    "a day older": (
        "499999,00",
        ("20250917", "1", "RS", None, "33334444"),
        (0.5, 49.0, None),
    ),
}


@pytest.fixture(scope="module")
def extract(spark):
    establishments = [
        establishment(name, **dict(zip(FIELDS, values)))
        for name, (_, values, _) in CASES.items()
    ]
    return make_extract(
        spark,
        establishments,
        [company(name, capital) for name, (capital, _, _) in CASES.items()],
    )


def test_computes_age_score_and_exclusion_reason(extract):
    leads = with_exclusion_reason(score_leads(extract, SCORING))
    actual = collect_rows(
        leads, "cnpj_basico", "idade_anos", "lead_score", "motivo_exclusao"
    )
    assert set(actual) == {
        (name, *expected) for name, (_, _, expected) in CASES.items()
    }


def test_score_explanations_list_positive_signals(extract):
    reasons = dict(
        collect_rows(score_leads(extract, SCORING), "cnpj_basico", "lead_score_motivos")
    )
    assert (
        reasons["perfect"]
        == "Capital R$50.0M ✓ | Matriz ✓ | 26 anos ✓ | Email corporativo ✓ | Tel ✓ | SP ✓"
    )
    assert reasons["halves"] == "Capital R$1.2M | Matriz ✓ | 6 anos ✓ | Email genérico"
    assert reasons["blank"] == "Sem sinais positivos"


def test_lead_with_only_corporate_email_is_contactable_in_delivery_but_not_in_view(
    extract,
):
    leads = score_leads(extract, SCORING)
    assert collect_rows(
        segments.VIEWS["contataveis"].listing(leads, ["cnpj_basico"])
    ) == [("perfect",)]
    assert collect_rows(
        segments.DELIVERY_SEGMENTS["contataveis"].listing(leads, ["cnpj_basico"])
    ) == [("perfect",), ("email only",)]


def test_as_of_date_weights_and_free_mail_domains_are_configurable(spark, extract):
    scoring = replace(
        SCORING,
        as_of=date(2003, 1, 1),
        weights=ScoreWeights(0, 50, 0, 0, 0, 7, 0, 0),
        free_mail_domains=table(
            spark, schemas.FREE_MAIL_DOMAINS, [("alfa.example",), ("alfa.example",)]
        ),
    )
    scores = collect_rows(
        score_leads(extract, scoring).filter("lead_score > 0"),
        "cnpj_basico",
        "lead_score",
    )
    assert sorted(scores) == [("email only", 7.0), ("perfect", 10.0)]


def test_default_weights_preserve_scores_and_ranks(extract):
    comparison = compare_weights(
        score_leads(extract.union(extract), SCORING), ScoreWeights()
    )
    assert collect_rows(comparison, "lead_score", "default_rank") == collect_rows(
        comparison, "custom_score", "custom_rank"
    )
    assert {rank for (rank,) in collect_rows(comparison, "default_rank")} == set(
        range(1, 14, 2)
    )


def test_sector_activity_code_and_status_are_configurable(spark):
    establishments = [
        establishment("1", cnae_principal="5611201", situacao_cadastral="08"),
        establishment("2", cnae_secundario="1,5611201", situacao_cadastral="08"),
        establishment("3", cnae_principal="5611201"),
        establishment("4", situacao_cadastral="08"),
    ]
    companies = table(spark, schemas.COMPANIES, map(company, "1234"))
    extract = extract_sector(
        table(spark, schemas.ESTABLISHMENTS, establishments),
        companies,
        Sector("5611201", ("08",)),
    )
    assert sorted(collect_rows(extract, "cnpj_basico")) == [("1",), ("2",)]


def test_partners_need_no_company_row_and_deduplicate_ignoring_representative_id(spark):
    establishments = table(
        spark,
        schemas.ESTABLISHMENTS,
        [establishment("1"), establishment("1"), establishment(None)],
    )
    rows = [
        partner("1", "p001", cpf_representante="a"),
        partner("1", "p001"),
        partner(None, "p001"),
        partner("2", "p002"),
    ]
    partners = extract_partners(
        establishments, table(spark, schemas.RAW_PARTNERS, rows)
    )
    assert collect_rows(partners, "cnpj_basico", "cpf_cnpj_socio") == [("1", "p001")]


def test_capital_percentile_uses_average_rank_for_ties(spark):
    capitals = {"a": "10", "b": "20", "c": "20", "d": "30", "stateless": "15"}
    establishments = [
        establishment(root, uf=None if root == "stateless" else "SP")
        for root in capitals
    ]
    leads = make_leads(
        spark, establishments, [company(*entry) for entry in capitals.items()]
    )
    percentiles = dict(collect_rows(leads, "cnpj_basico", "percentil_capital_uf"))
    assert percentiles == {"a": 0.25, "b": 0.62, "c": 0.62, "d": 1.0, "stateless": None}
    assert leads.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.LEADS
    ]


def test_groups_require_valid_partner_id_shared_by_companies_with_leads(spark):
    partner_ids_by_root = {
        "A": "p001",
        "B": "p001 p002",
        "C": "p002",
        "D": "p003 p003",
        "E": "***",
        "F": "***",
    }
    partner_ids_by_root |= {
        "I": "p004",
        "outsider": "p004 p005",
        "J": "p005",
        "K": "p006",
        "L": "p006",
    }
    roots = [root for root in partner_ids_by_root if root != "outsider"]
    companies = [company(root) for root in roots if root != "K"]
    companies += [
        company("B", "9000000,00", razao_social="BETA"),
        company("K", razao_social=None),
    ]
    partners = [
        partner(root, partner_id)
        for root, partner_ids in partner_ids_by_root.items()
        for partner_id in partner_ids.split()
    ]

    leads = make_leads(spark, map(establishment, roots), companies, partners)
    assert set(
        collect_rows(leads, "cnpj_basico", "nome_grupo_economico", "qtd_empresas_grupo")
    ) == {
        *((root, "GRUPO 1: BETA", 3) for root in "ABC"),
        *((root, None, 0) for root in "DEFIJ"),
        *((root, "GRUPO 2: ", 2) for root in "KL"),
    }


any_text = st.none() | st.text(max_size=12)
any_capital = any_text | st.floats().map(
    lambda amount: f"{amount:.2f}".replace(".", ",")
)
any_start = any_text | st.dates().map(lambda day: day.isoformat().replace("-", ""))
any_fields = st.tuples(
    any_start,
    any_text,
    any_text,
    any_text | st.emails(),
    any_text | st.integers(0, 10**12).map(str),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(any_capital, any_fields), min_size=15, max_size=30))
def test_any_input_is_scored_and_either_qualified_or_excluded(spark, inputs):
    establishments = [
        establishment(str(i), **dict(zip(FIELDS, values)))
        for i, (_, values) in enumerate(inputs)
    ]
    companies = [company(str(i), capital) for i, (capital, _) in enumerate(inputs)]
    leads = score_leads(make_extract(spark, establishments, companies), SCORING)

    classified_rows = collect_rows(
        qualified(leads).unionByName(excluded(leads), allowMissingColumns=True),
        "cnpj_basico",
        "lead_score",
    )
    assert sorted(int(root) for root, _ in classified_rows) == list(range(len(inputs)))
    assert all(0 <= score <= 100 for _, score in classified_rows)


def test_passthrough_string_columns_are_not_shuffled_individually(awkward, as_if_large):
    extract = materialize(awkward.extract)
    leads = build_leads(extract, awkward.partners, awkward.scoring)
    assert (
        collect_plan_metrics(leads, "ShuffleExchangeExec", "dataSize", "logradouro")
        == []
    )
    passthrough_columns = [
        "cnpj",
        "nome_fantasia",
        "logradouro",
        "complemento",
        "municipio",
    ]
    assert sorted(collect_rows(leads, *passthrough_columns), key=repr) == sorted(
        collect_rows(extract, *passthrough_columns), key=repr
    )
