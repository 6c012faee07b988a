"""Queries that each return one group of lead features."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.config import ScoreWeights
from garimpo.operators import features
from garimpo.operators.companies import roll_up_companies, with_partner_profile
from garimpo.operators.ranking import (
    compute_capital_percentiles,
    compare_weights,
    with_capital_percentile,
)
from garimpo.queries.inputs import AS_OF, QueryInputs

# An alternative to the default weights that puts more emphasis on capital and contact quality.
TRIAL_WEIGHTS = ScoreWeights(35, 5, 10, 10, 15, 15, 5, 5)


def age_and_capital_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's start date, age and capital, with its age and capital bands."""
    leads = features.with_age_and_bands(QueryInputs(spark, data_dir).extract, AS_OF)
    return leads.select(
        "cnpj",
        "data_inicio_atividade",
        "idade_anos",
        "bucket_idade",
        "capital_social",
        "bucket_capital",
    )


def lead_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's region and its priority-state and bonus-state flags."""
    leads = features.with_geography(QueryInputs(spark, data_dir).extract)
    return leads.select("cnpj", "uf", "regiao", "uf_top_imobiliario", "uf_bonus")


def capital_percentile_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's capital percentile among the leads in its state."""
    leads = features.fill_missing_capital(QueryInputs(spark, data_dir).extract)
    ranked = with_capital_percentile(leads, compute_capital_percentiles(leads))
    return ranked.select("cnpj", "uf", "capital_social", "percentil_capital_uf")


def branch_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's extracted establishments and their states."""
    return roll_up_companies(QueryInputs(spark, data_dir).extract).drop(
        "razao_social", "capital_social"
    )


def partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's partner count and whether it has a corporate partner."""
    inputs = QueryInputs(spark, data_dir)
    return with_partner_profile(
        inputs.companies.select("cnpj_basico").distinct(), inputs.partners
    )


def special_purpose_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag leads whose legal name suggests a special-purpose entity (SPE) for a single building project."""
    return features.with_structure_flags(QueryInputs(spark, data_dir).extract).select(
        "cnpj", "razao_social", "parece_spe"
    )


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's contact quality flags (valid e-mail, valid phone, corporate domain) and their sum."""
    inputs = QueryInputs(spark, data_dir)
    return features.with_contact_quality(
        inputs.extract, inputs.table("free_mail_domains")
    ).select(
        "cnpj",
        "tem_email_valido",
        "tem_telefone_valido",
        "email_dominio",
        "email_dominio_proprio",
        "score_contato",
    )


def lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's score, from 0 to 100."""
    return QueryInputs(spark, data_dir).scored_leads.select(
        "cnpj", "cnpj_basico", "eh_matriz", "lead_score"
    )


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's score with a one-line explanation for the salesperson."""
    return QueryInputs(spark, data_dir).scored_leads.select(
        "cnpj", "lead_score", "lead_score_motivos"
    )


def reweighted_scores(
    spark: SparkSession, data_dir: str, weights: ScoreWeights = TRIAL_WEIGHTS
) -> DataFrame:
    """Return each lead's change in rank under alternative score weights."""
    return compare_weights(QueryInputs(spark, data_dir).scored_leads, weights)
