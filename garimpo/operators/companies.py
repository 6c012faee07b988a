"""Company-level attributes aggregated from leads and partner rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import is_corporate_partner


def roll_up_companies(leads: DataFrame) -> DataFrame:
    """Aggregate leads to one row per company with its minimum legal name, maximum capital and branch counts.

    The counts are of extracted establishments (``qtd_estabelecimentos``) and their distinct states (``ufs_distintas``).
    """
    return (
        leads.groupBy("cnpj_basico")
        .agg(
            F.min("razao_social").alias("razao_social"),
            F.max(F.coalesce("capital_social", F.lit(0.0))).alias("capital_social"),
            F.count("cnpj").alias("qtd_estabelecimentos"),
            F.count_distinct("uf").alias("ufs_distintas"),
        )
        .withColumn("multi_estado", F.col("ufs_distintas") > 1)
    )


def with_partner_profile(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the count of partner rows with a name (``qtd_socios``) and a corporate partner flag (``tem_socio_pj``).

    ``companies`` has one row per company, so the join key is not skewed.
    """
    profile = partners.groupBy("cnpj_basico").agg(
        F.count("nome_socio").alias("qtd_socios"),
        F.bool_or(is_corporate_partner(F.col("tipo_socio"))).alias("tem_socio_pj"),
    )
    return companies.join(profile, "cnpj_basico", "left").fillna(
        {"qtd_socios": 0, "tem_socio_pj": False}
    )
