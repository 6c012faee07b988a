"""Row-level lead features and the score derived from them.

None of these transformations aggregates the leads, so they also work on streaming DataFrames.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules, ScoreWeights, Scoring
from garimpo.functions.bands import age_bands, age_in_years, band_label, capital_bands
from garimpo.functions.contacts import (
    FREE_MAIL_PROVIDERS,
    email_domain,
    is_valid_email,
    is_valid_phone,
)
from garimpo.functions.geography import region
from garimpo.functions.registry import HEAD_OFFICE, looks_special_purpose, parse_date
from garimpo.functions.scoring import lead_score, score_explanation
from garimpo.functions.text import is_one_of
from garimpo.plans.joins import skew_join


def fill_missing_capital(extract: DataFrame) -> DataFrame:
    """Replace null ``capital_social`` with zero."""
    return extract.withColumn(
        "capital_social", F.coalesce("capital_social", F.lit(0.0))
    )


def with_age_and_bands(
    extract: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the start date, fill null capital, and add ``idade_anos``, ``bucket_idade`` and ``bucket_capital``."""
    return (
        fill_missing_capital(extract)
        .withColumn("data_inicio_atividade", parse_date(F.col("data_inicio_atividade")))
        .withColumn("idade_anos", age_in_years(F.col("data_inicio_atividade"), as_of))
        .withColumns(
            {
                "bucket_idade": band_label(F.col("idade_anos"), age_bands(rules)),
                "bucket_capital": band_label(
                    F.col("capital_social"), capital_bands(rules)
                ),
            }
        )
    )


def with_geography(extract: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``regiao`` and flags for priority states (``uf_top_imobiliario``) and bonus states (``uf_bonus``)."""
    state = F.col("uf")
    return extract.withColumns(
        {
            "regiao": region(state),
            "uf_top_imobiliario": is_one_of(state, rules.priority_states),
            "uf_bonus": is_one_of(state, rules.bonus_states),
        }
    )


def with_structure_flags(extract: DataFrame) -> DataFrame:
    """Add flags for head offices (``eh_matriz``) and likely special-purpose entities (``parece_spe``)."""
    return extract.withColumns(
        {
            "eh_matriz": F.col("matriz_filial").eqNullSafe(HEAD_OFFICE),
            "parece_spe": looks_special_purpose(F.col("razao_social")),
        }
    )


def with_contact_quality(
    extract: DataFrame, free_mail_domains: DataFrame | None = None
) -> DataFrame:
    """Add e-mail and phone validity flags, the e-mail domain, a corporate domain flag and ``score_contato``."""
    leads = extract.withColumns(
        {
            "tem_email_valido": is_valid_email(F.col("email")),
            "tem_telefone_valido": is_valid_phone(F.col("telefone1")),
            "email_dominio": email_domain(F.col("email")),
        }
    )
    is_free_mail = F.col("email_dominio").isin(*FREE_MAIL_PROVIDERS)
    if free_mail_domains is not None:
        domain_lookup = free_mail_domains.select(
            F.col("mail_domain").alias("email_dominio")
        ).distinct()
        leads = skew_join(
            leads,
            domain_lookup.withColumn("_listed", F.lit(True)),
            "email_dominio",
            "left",
        )
        is_free_mail |= F.col("_listed").isNotNull()

    flags = ("tem_email_valido", "tem_telefone_valido", "email_dominio_proprio")
    return (
        leads.withColumn(
            "email_dominio_proprio", F.col("tem_email_valido") & ~is_free_mail
        )
        .withColumn("score_contato", sum(F.col(flag).cast("long") for flag in flags))
        .drop("_listed")
    )


def with_features(extract: DataFrame, scoring: Scoring) -> DataFrame:
    """Add the age, capital, geography, structure and contact quality features."""
    leads = with_geography(
        with_age_and_bands(extract, scoring.as_of, scoring.rules), scoring.rules
    )
    return with_contact_quality(with_structure_flags(leads), scoring.free_mail_domains)


def with_score(leads: DataFrame, weights: ScoreWeights) -> DataFrame:
    """Add ``lead_score`` and its explanation, ``lead_score_motivos``. Requires the ``with_features`` columns."""
    return leads.withColumns(
        {"lead_score": lead_score(weights), "lead_score_motivos": score_explanation()}
    )


def score_leads(extract: DataFrame, scoring: Scoring) -> DataFrame:
    """Add the features and the score."""
    return with_score(with_features(extract, scoring), scoring.weights)
