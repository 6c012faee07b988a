"""Partner-level aggregates and per-company partner rosters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import (
    normalize_partner_name,
    is_corporate_partner,
    is_usable_partner_id,
)
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import ascending_order, descending, first_per_group

ROSTER_COLUMNS = "cnpj_basico nome_socio tipo_socio qualificacao_socio data_entrada faixa_etaria cpf_cnpj_socio".split()


def summarize_partner_ids(partners: DataFrame) -> DataFrame:
    """Count companies and distinct names per partner ID, and flag whether it is corporate and usable for linking.

    Many names under one ID indicate a placeholder value, or different people with the same masked ID.
    """
    return (
        partners.filter("cpf_cnpj_socio IS NOT NULL")
        .groupBy("cpf_cnpj_socio")
        .agg(
            F.count_distinct("cnpj_basico").alias("companies"),
            F.count_distinct(normalize_partner_name(F.col("nome_socio"))).alias(
                "distinct_names"
            ),
            F.bool_or(is_corporate_partner(F.col("tipo_socio"))).alias("is_corporate"),
        )
        .withColumn("usable_id", is_usable_partner_id(F.col("cpf_cnpj_socio")))
    )


def build_rosters(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the given companies' partner rows, each with the number of other companies that share the partner ID."""
    company_counts = (
        summarize_partner_ids(partners)
        .select("cpf_cnpj_socio", "companies")
        .filter("companies > 1")
    )
    company_partners = skew_join(
        partners, companies.select("cnpj_basico").distinct(), "cnpj_basico", "left_semi"
    )
    other_company_count = F.coalesce(F.col("companies") - 1, F.lit(0))
    return skew_join(company_partners, company_counts, "cpf_cnpj_socio", "left").select(
        *ROSTER_COLUMNS, other_company_count.alias("qtd_outras_empresas")
    )


def summarize_rosters(rosters: DataFrame) -> DataFrame:
    """Aggregate ``build_rosters`` output per company: the partner count and the partner in the most other companies."""
    top_rows = first_per_group(
        rosters,
        ["cnpj_basico"],
        descending("qtd_outras_empresas") + ascending_order("nome_socio"),
    )
    top_partners = top_rows.selectExpr(
        "cnpj_basico",
        "nome_socio AS top_partner",
        "qtd_outras_empresas AS top_partner_others",
    )
    return (
        rosters.groupBy("cnpj_basico")
        .agg(F.count("*").alias("partners"))
        .join(top_partners, "cnpj_basico")
    )
