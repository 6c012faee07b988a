"""Build the leads table that every segment, search and report reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.config import Scoring
from garimpo.graph.groups import find_economic_groups
from garimpo.operators.companies import roll_up_companies, with_partner_profile
from garimpo.operators.features import fill_missing_capital, with_features, with_score
from garimpo.operators.ranking import (
    compute_capital_percentiles,
    with_capital_percentile,
)
from garimpo.plans.bundles import apply_with_packed_strings
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import MIN_HOT_KEY_ROWS, find_hot_keys, salted_join
from garimpo.plans.scratch import materialize_with_metrics

# Extract and partner columns used to compute derived columns. All others are passed through unchanged.
LEAD_SOURCE_COLUMNS = """
    cnpj razao_social capital_social matriz_filial data_inicio_atividade uf telefone1 email cnpj_basico
""".split()
PARTNER_SOURCE_COLUMNS = "cnpj_basico tipo_socio nome_socio cpf_cnpj_socio".split()


def _build_company_attributes(
    extract: DataFrame, partners: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return each company's branch counts, partner profile and economic group, plus the hot ``cnpj_basico`` keys."""
    branch_count = F.col("qtd_estabelecimentos")
    is_hot_key = branch_count >= MIN_HOT_KEY_ROWS
    companies, metrics = materialize_with_metrics(
        roll_up_companies(extract), chains=F.count_if(is_hot_key)
    )
    groups = find_economic_groups(companies, partners)
    company_attributes = (
        with_partner_profile(companies.drop("razao_social", "capital_social"), partners)
        .join(
            groups.select("cnpj_basico", "nome_grupo_economico", "qtd_empresas_grupo"),
            "cnpj_basico",
            "left",
        )
        .fillna({"qtd_empresas_grupo": 0})
    )
    return company_attributes, (
        find_hot_keys(companies.filter(is_hot_key), "cnpj_basico", branch_count)
        if metrics["chains"]
        else []
    )


def enrich_leads(
    extract: DataFrame, partners: DataFrame, scoring: Scoring
) -> DataFrame:
    """Score leads and add their company's branch counts, partner profile and economic group.

    These attributes are computed over the whole extract, so filter the result rather than the input. They are built
    at company grain and added to the leads in a single join. A company in no group has a null group name and size 0.
    """
    (company_attributes, hot_keys), lead_features = run_concurrently(
        extract.sparkSession,
        [
            lambda: _build_company_attributes(extract, partners),
            lambda: with_features(extract, scoring),
        ],
    )
    # Compute features before the join and the score after it, so each stage's generated code is small enough to compile.
    leads = salted_join(
        lead_features,
        company_attributes,
        ["cnpj_basico"],
        hot_keys,
        spread_by="cnpj",
        how="left",
    )
    return with_score(leads, scoring.weights)


def build_leads(extract: DataFrame, partners: DataFrame, scoring: Scoring) -> DataFrame:
    """Build the full leads table: the ``enrich_leads`` output plus each lead's capital percentile within its state."""

    def enrich_and_rank(df: DataFrame) -> DataFrame:
        leads, percentiles = run_concurrently(
            df.sparkSession,
            [
                lambda: enrich_leads(df, partners, scoring),
                lambda: compute_capital_percentiles(fill_missing_capital(df)),
            ],
        )
        return with_capital_percentile(leads, percentiles)

    return apply_with_packed_strings(
        extract, LEAD_SOURCE_COLUMNS, enrich_and_rank
    ).select(*schemas.LEADS.names)
