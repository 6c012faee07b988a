"""Queries on partners and the economic groups formed by shared ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.functions.registry import CORPORATE_PARTNER
from garimpo.graph import co_ownership
from garimpo.graph.communities import find_communities
from garimpo.graph.distances import compute_leader_distances
from garimpo.graph.groups import find_economic_groups, find_groups
from garimpo.graph.holdings import trace_holdings
from garimpo.graph.identity import with_person_ids
from garimpo.graph.influence import compute_pagerank
from garimpo.graph.stakes import (
    partner_key_by_id_and_name,
    filter_shared_stakes,
    extract_stakes,
)
from garimpo.operators.accounts import build_sales_accounts
from garimpo.operators.browsing import with_ids
from garimpo.operators.partners import summarize_partner_ids, build_rosters
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize
from garimpo.queries.inputs import QueryInputs


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sector's companies connected by shared partner IDs, naming each group after its leader."""
    inputs = QueryInputs(spark, data_dir)
    return find_economic_groups(inputs.companies, inputs.table("socios_raw"))


def economic_groups_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by partner ID and name, so that masked and placeholder IDs do not merge unrelated partners."""
    inputs = QueryInputs(spark, data_dir)
    return find_groups(
        extract_stakes(
            inputs.table("socios_raw"),
            inputs.companies,
            identity=partner_key_by_id_and_name(),
        )
    )


def economic_groups_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by resolved person ID, which handles both ID collisions and spelling variants."""
    inputs = QueryInputs(spark, data_dir)
    resolved_partners = with_person_ids(inputs.table("socios_raw"))
    return find_groups(
        extract_stakes(resolved_partners, inputs.companies, identity=F.col("person_id"))
    )


def registry_wide_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups across the whole registry, including links through closed companies and other sectors."""
    return find_groups(extract_stakes(QueryInputs(spark, data_dir).table("socios_raw")))


def group_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sales account per economic group or standalone company, with its best lead."""
    inputs = QueryInputs(spark, data_dir)
    return build_sales_accounts(inputs.scored_leads, inputs.table("socios_raw"))


def group_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each grouped company to a community: its whole group if small, otherwise a densely connected subgroup."""
    inputs = QueryInputs(spark, data_dir)
    return find_communities(inputs.companies, inputs.table("socios_raw"))


def hops_from_group_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-partner hops between each company and its group's leader."""
    inputs = QueryInputs(spark, data_dir)
    return compute_leader_distances(inputs.stakes, inputs.companies)


def holding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all direct and indirect corporate owners of each company in the sector."""
    inputs = QueryInputs(spark, data_dir)
    return trace_holdings(inputs.table("socios_raw"), inputs.companies)


def co_ownership_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company, count the other companies that directly share a partner with it."""
    inputs = QueryInputs(spark, data_dir)
    return co_ownership.count_neighbours(inputs.stakes, inputs.companies)


def co_ownership_strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pairs with two or more shared partners, which a single ID collision cannot explain."""
    return co_ownership.find_strong_pairs(QueryInputs(spark, data_dir).stakes)


def co_owned_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company on the watchlist, find the companies that directly share a partner with it."""
    inputs = QueryInputs(spark, data_dir)
    return co_ownership.find_direct_neighbours(
        inputs.stakes, with_ids(inputs.extract, inputs.table("watchlist"))
    )


def partner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of partners and companies as a measure of their influence in the ownership graph."""
    return compute_pagerank(QueryInputs(spark, data_dir).stakes)


def partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each partner ID's companies in the sector and the number of distinct names that share the ID."""
    return summarize_partner_ids(QueryInputs(spark, data_dir).partners)


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per partner ID and company, with the portfolio size, for IDs linked to two or more companies."""
    portfolios = filter_shared_stakes(QueryInputs(spark, data_dir).stakes).select(
        "partner", "cnpj_basico", "reach"
    )
    return portfolios.toDF("cpf_cnpj_socio", "cnpj_basico", "portfolio_size")


def partner_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's partners, with the number of other sector companies in which each holds a stake."""
    inputs = QueryInputs(spark, data_dir)
    return build_rosters(inputs.partners, inputs.companies)


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each partner row to a person or company and report the basis for the match."""
    columns = "cnpj_basico tipo_socio nome_socio cpf_cnpj_socio faixa_etaria".split()
    return with_person_ids(
        QueryInputs(spark, data_dir).table("socios_raw").select(*columns)
    )


def filing_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manually entered partner in a filing to a person, and flag whether they are in the registry."""
    inputs = QueryInputs(spark, data_dir)
    filings = inputs.table("partner_filings")
    # Filings have no partner type, so infer it from the ID: only company IDs are unmasked.
    partner_type = F.when(~F.col("cpf_cnpj_socio").contains("*"), CORPORATE_PARTNER)
    filing_partners = filings.withColumns(
        {"tipo_socio": partner_type, "is_filing": F.lit(True)}
    )
    registry_partners = inputs.table("socios_raw").withColumn("is_filing", F.lit(False))
    resolved = materialize(
        with_person_ids(
            filing_partners.union(registry_partners.select(*filing_partners.columns))
        )
    )
    registry_ids = (
        resolved.filter("NOT is_filing")
        .select("person_id", F.lit(True).alias("in_registry"))
        .distinct()
    )
    matched = skew_join(
        resolved.filter("is_filing"), registry_ids, "person_id", "left"
    ).fillna(False, "in_registry")
    return matched.select(*filings.columns, "person_id", "match_basis", "in_registry")
