"""Test campaigns, dossiers, drill-downs and contact suppression against hand-computed results.

All companies, people and sales contacts are synthetic.
"""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from garimpo import Rules, Sector, schemas
from garimpo.errors import MissingInputError
from garimpo.jobs.campaigns import Campaign, run_campaigns
from garimpo.jobs.dossiers import write_dossiers
from garimpo.jobs.exports import export_calling_lists
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import QualificationReport, load_current_run
from garimpo.operators.accounts import build_sales_accounts
from garimpo.operators.features import score_leads
from garimpo.operators.integrity import build_integrity_report
from garimpo.operators.suppression import compute_calling_status
from tests.support import (
    SCORING,
    assert_same_rows,
    company,
    read_csv_records,
    current,
    establishment,
    make_extract,
    partner,
    collect_rows,
    table,
)

HOTELS_CAMPAIGN = Campaign(
    "hotels",
    Sector("5510801"),
    replace(
        SCORING,
        rules=Rules(
            ("BA",), (), (5, 20, 30), capital_limits=(10, 1500, 2e6), least_capital=500
        ),
    ),
)


@pytest.fixture(scope="module")
def registry(spark):
    """Companies 1 to 3 share a partner. Company 3 has low capital and also runs a hotel; company 4 has no partners."""
    address = {
        "logradouro": "RUA A",
        "numero": "7",
        "bairro": "SÉ",
        "municipio": "7107",
    }
    establishments = [
        establishment("1", **address),
        establishment("1", "0002", matriz_filial="2"),
        establishment("2"),
    ]
    establishments += [
        establishment("3", uf="BA", cnae_secundario="5510801"),
        establishment("4"),
    ]
    companies = [
        company("1", razao_social="A & B"),
        company("2", "50000000,00"),
        company("3", "1000,00"),
        company("4"),
    ]
    partners = [partner(root, "p001", "ZÉ LIMA") for root in "123"] + [
        partner("1", "p002"),
        partner("1", "p003", None),
    ]
    table_schemas = schemas.ESTABLISHMENTS, schemas.COMPANIES, schemas.RAW_PARTNERS
    return [
        table(spark, schema, rows)
        for schema, rows in zip(table_schemas, (establishments, companies, partners))
    ]


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return Workspace(str(tmp_path_factory.mktemp("campaigns")))


@pytest.fixture(scope="module")
def reports(registry, workspace):
    return run_campaigns(
        *registry,
        [Campaign("developers", Sector(), SCORING), HOTELS_CAMPAIGN],
        workspace,
    )


@pytest.fixture(scope="module")
def developers(spark, workspace, reports):
    return load_current_run(spark, workspace.campaign("developers"))


def ids(spark, *values: str):
    return table(spark, schemas.WATCHLIST, [(value,) for value in values])


def test_each_campaign_applies_its_own_rules(spark, workspace, reports):
    assert reports == {
        "developers": QualificationReport(5, 4, 5, 1),
        "hotels": QualificationReport(1, 1, 1, 0),
    }
    hotels_run = load_current_run(spark, workspace.campaign("hotels"))
    assert hotels_run.rules == HOTELS_CAMPAIGN.scoring.rules
    assert collect_rows(
        hotels_run.leads,
        "bucket_idade",
        "bucket_capital",
        "lead_score",
        "lead_score_motivos",
    ) == [
        (
            "crescimento (5-20y)",
            "pequena (10-1.5k)",
            59.7,
            "Matriz ✓ | 16 anos ✓ | Tel ✓ | BA ✓",
        )
    ]


def test_rerun_replaces_only_its_own_campaign(spark, registry, workspace, developers):
    run_campaigns(
        *registry, [replace(HOTELS_CAMPAIGN, sector=Sector("0000000"))], workspace
    )
    assert load_current_run(spark, workspace.campaign("hotels")).leads.isEmpty()
    assert load_current_run(spark, workspace.campaign("developers")) == developers


def test_rejects_invalid_campaign_names_and_rules():
    for factory in (
        lambda: replace(HOTELS_CAMPAIGN, name="../up"),
        lambda: Rules(age_limits=(7, 2, 15)),
        lambda: Rules(("S'",)),
    ):
        with pytest.raises(ValueError):
            factory()


def test_writes_dossiers_for_all_qualified_leads(spark, workspace, developers):
    summary = write_dossiers(spark, workspace.campaign("developers"))
    assert_same_rows(
        summary.select("cnpj", *summary.columns[7:]),
        [
            ("1000100", 5, 3, "ZÉ LIMA", 2, 3, "2000100", 5e7),
            ("1000200", 5, 3, "ZÉ LIMA", 2, 3, "2000100", 5e7),
            ("2000100", 4, 1, "ZÉ LIMA", 2, 3, "1000100", 1e6),
            ("4000100", 3, 0, None, None, 0, None, None),
        ],
    )
    output_dir = current(spark, workspace.campaign("developers").dossiers)
    assert pq.read_table(output_dir / "groups")["cnpj"].to_pylist() == [
        "2000100",
        "1000100",
        "1000200",
        "3000100",
    ]
    assert [
        pq.read_table(output_dir / name).num_rows
        for name in ("profiles", "links", "rosters")
    ] == [4, 17, 4]
    with pytest.raises(MissingInputError, match="Run the qualification"):
        write_dossiers(spark, workspace)


def test_sales_account_counts_capital_once_per_company(developers):
    accounts = build_sales_accounts(developers.leads, developers.partners)
    assert_same_rows(
        accounts,
        [
            ("1", 3, 4, 3, 51_001_000.0, "2000100", 80.0),
            ("4", 1, 1, 1, 1e6, "4000100", 74.5),
        ],
    )


def test_integrity_report_counts_violations_per_check(spark):
    establishments = [
        establishment("1"),
        establishment("1"),
        establishment("1", uf="RJ"),
        establishment("1", None),
    ]
    establishments += [establishment("9", data_inicio_atividade="20100231")]
    report = build_integrity_report(
        table(spark, schemas.ESTABLISHMENTS, establishments),
        table(
            spark,
            schemas.COMPANIES,
            [company("1"), company("1", "muito"), company(None, None)],
        ),
        table(
            spark,
            schemas.RAW_PARTNERS,
            [partner("1", "p001"), partner("8", "p001"), partner("8", "p001")],
        ),
    )
    violations = {
        "estabelecimentos": {
            "repeated_row": 1,
            "null_key": 1,
            "repeated_key": 2,
            "no_company": 1,
            "bad_start_date": 1,
        },
        "empresas": {
            "repeated_row": 0,
            "null_key": 1,
            "repeated_key": 1,
            "bad_capital": 1,
        },
        "socios_raw": {"repeated_row": 1, "no_company": 2},
    }
    assert_same_rows(
        report.drop("total_rows"),
        [
            (name, *violation)
            for name in violations
            for violation in violations[name].items()
        ],
    )


def test_suppression_assigns_first_matching_status(spark, tmp_path):
    phones = {"a": "1", "b": "2", "c": "3", "d": "4", "e": "5", "x": "3"}
    establishments = [
        establishment(root, telefone1=digit * 8) for root, digit in phones.items()
    ]
    establishments += [
        establishment("a", "0002", telefone1="66666666", matriz_filial="2")
    ] * 2
    companies = [
        *map(company, "abcd"),
        company("e", "9000000,00"),
        company("x", "1,00"),
    ]
    cutoff = datetime(2026, 3, 1, tzinfo=UTC)
    day = timedelta(days=1)
    outcomes = [
        *[(1, "a000200", cutoff - 90 * day, cutoff - day, True)] * 2,
        (2, "a000100", cutoff - day, cutoff - day, False),
        (3, "b000100", cutoff - 30 * day, cutoff - day, None),
        (4, "x000100", cutoff - day, cutoff - day, False),
        (5, "d000100", cutoff - 31 * day, cutoff - day, False),
        (6, "e000100", cutoff - day, cutoff, True),
    ]
    leads = score_leads(make_extract(spark, establishments, companies), SCORING)
    status_df = compute_calling_status(
        leads, table(spark, schemas.LEAD_OUTCOMES, outcomes), cutoff
    )

    assert sorted(
        collect_rows(
            export_calling_lists(status_df, str(tmp_path)),
            "cnpj",
            "status",
            "company_contacts",
        )
    ) == [
        ("a000100", "customer", 2),
        ("a000200", "customer", 2),
        ("b000100", "company_contacted", 1),
        ("c000100", "phone_contacted", 0),
        ("d000100", "open", 1),
        ("e000100", "open", 0),
    ]
    assert [lead["cnpj"] for lead in read_csv_records(tmp_path / "open.csv")] == [
        "e000100",
        "d000100",
    ]
    assert [
        lead["status"] for lead in read_csv_records(tmp_path / "withheld.csv")
    ].count("customer") == 2
