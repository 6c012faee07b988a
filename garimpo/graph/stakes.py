"""Build the edges of the ownership graph.

A *stake* is a distinct pair of a company (``cnpj_basico``) and a ``partner``. The graph is always kept in
bipartite form: a partner in d companies takes d rows rather than d^2 company pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.registry import normalize_partner_name, is_usable_partner_id
from garimpo.plans.joins import skew_join


def partner_key_by_id() -> Column:
    """Return a partner key based on the id alone. Masked and placeholder ids can link unrelated partners."""
    partner_id = F.col("cpf_cnpj_socio")
    return F.when(is_usable_partner_id(partner_id), partner_id)


def partner_key_by_id_and_name() -> Column:
    """Return a composite partner key of id and name, prefixed with the id's length to prevent collisions."""
    return F.concat(
        F.length(partner_key_by_id()).cast("string"),
        F.lit(":"),
        partner_key_by_id(),
        normalize_partner_name(F.col("nome_socio")),
    )


def extract_stakes(
    partners: DataFrame,
    companies: DataFrame | None = None,
    identity: Column | None = None,
) -> DataFrame:
    """Return the distinct company-partner edges in the partner rows.

    Args:
        partners: Raw or extracted partner rows.
        companies: If given, restrict the edges to these companies.
        identity: Partner key expression, ``partner_key_by_id`` by default. Rows with a null key are dropped.
    """
    partner_key = partner_key_by_id() if identity is None else identity
    stakes = partners.select("cnpj_basico", partner_key.alias("partner"))
    stakes = stakes.filter("cnpj_basico IS NOT NULL AND partner IS NOT NULL")
    if companies is not None:
        stakes = skew_join(
            stakes,
            companies.select("cnpj_basico").distinct(),
            "cnpj_basico",
            "left_semi",
        )
    return stakes.distinct()


def filter_shared_stakes(stakes: DataFrame) -> DataFrame:
    """Keep the stakes of partners in more than one company, adding the company count as ``reach``."""
    partner_degrees = (
        stakes.groupBy("partner").agg(F.count("*").alias("reach")).filter("reach > 1")
    )
    return skew_join(stakes, partner_degrees, "partner")


def compute_set_signatures(
    stakes: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Compute the ``size`` and ``signature`` of the set of ``member_col`` values for each ``group_col`` value.

    Sets are never collected: the signature is an order-independent 128-bit hash of the members.
    """
    signature = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), member_col)) for seed in (0, 1))
    )
    return stakes.groupBy(group_col).agg(
        F.count("*").alias("size"), signature.alias("signature")
    )


def deduplicate_sets(signatures: DataFrame, group_col: str) -> DataFrame:
    """Deduplicate ``compute_set_signatures`` output, keeping the minimum ``group_col`` and the count as ``weight``."""
    return signatures.groupBy("size", "signature").agg(
        F.min(group_col).alias(group_col), F.count("*").alias("weight")
    )
