"""Queries that list, search and drill into leads."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.operators import profiles, segments
from garimpo.operators.browsing import LeadFilter, all_pages, filter_leads
from garimpo.operators.exclusion import excluded, qualified, sample_excluded_leads
from garimpo.operators.features import (
    with_age_and_bands,
    with_contact_quality,
    with_structure_flags,
)
from garimpo.operators.saved_sql import run_saved_query
from garimpo.operators.search import batch_search_leads, batch_search_partners
from garimpo.plans.ordering import top_k_with_position, top_k_per_group
from garimpo.queries.inputs import AS_OF, QueryInputs

# Contactable, high-scoring group members in the South and Southeast, excluding micro and newly opened companies.
ESTABLISHED_GROUP_MEMBERS_FILTER = LeadFilter(
    regions=("Sudeste", "Sul"),
    size_classes=("03", "05"),
    age_range=(2, 15),
    score_range=(60, 100),
    least_contact_score=2,
    in_group=True,
)


def top_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-ranked leads, in call order."""
    view = segments.TOP_LEADS
    columns = segments.CALL_COLUMNS
    leads = QueryInputs(spark, data_dir).scored_leads.select(*columns)
    return top_k_with_position(
        leads, segments.add_tiebreakers(view.order, columns), view.limit
    )


def new_company_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads opened within the last year with substantial capital, which are likely to buy soon."""
    return segments.NEW_COMPANIES.listing(
        with_age_and_bands(QueryInputs(spark, data_dir).extract, AS_OF),
        segments.SIZE_COLUMNS,
    )


def large_established_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value prospects: head offices with large capital and over ten years in business."""
    leads = with_structure_flags(
        with_age_and_bands(QueryInputs(spark, data_dir).extract, AS_OF)
    )
    return segments.LARGE_COMPANIES.listing(leads, segments.SIZE_COLUMNS)


def contactable_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-scoring leads with both a valid email address and a valid phone number."""
    return segments.CONTACTABLE.listing(
        QueryInputs(spark, data_dir).scored_leads, segments.CALL_COLUMNS
    )


def grouped_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leads that belong to an economic group, ordered by descending group size."""
    return segments.GROUP_MEMBERS.listing(
        QueryInputs(spark, data_dir).leads_showing(segments.DISPLAY_COLUMNS)
    )


def larger_group_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads in groups of three or more companies, using the saved query of the same name."""
    return run_saved_query(
        "larger_group_leads", {"leads": QueryInputs(spark, data_dir).leads_showing()}
    )


def excluded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the automatically excluded leads with all their exclusion reasons."""
    return excluded(QueryInputs(spark, data_dir).scored_leads).select(
        *"motivo_exclusao lead_score razao_social cnpj capital_social idade_anos uf telefone1 email".split()
    )


def exclusion_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of 50 excluded IDs per reason for manual review."""
    leads = with_contact_quality(
        with_age_and_bands(QueryInputs(spark, data_dir).extract, AS_OF)
    )
    return sample_excluded_leads(leads, seed=seed)


def qualified_lead_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all qualified leads, sorted by score and paginated for display."""
    return all_pages(
        QueryInputs(spark, data_dir).leads_showing(segments.DISPLAY_COLUMNS),
        segments.BASE_VIEW,
    )


def attribute_filter(
    spark: SparkSession,
    data_dir: str,
    criteria: LeadFilter = ESTABLISHED_GROUP_MEMBERS_FILTER,
    sort_by: str = "qtd_estabelecimentos",
) -> DataFrame:
    """Return the leads that match ``criteria``, sorted by the ``sort_by`` column."""
    columns = """
        cnpj razao_social uf regiao porte idade_anos lead_score score_contato qtd_estabelecimentos qtd_empresas_grupo
    """.split()
    return filter_leads(
        QueryInputs(spark, data_dir).leads_showing(columns), criteria, sort_by, columns
    )


def top_leads_per_town(
    spark: SparkSession, data_dir: str, per_town: int = 10
) -> DataFrame:
    """Return the top qualified leads per municipality, as a call list for each sales territory."""
    group_keys = ["uf", "municipio"]
    columns = ["lead_score", "cnpj", "razao_social", "capital_social"]
    leads = qualified(QueryInputs(spark, data_dir).scored_leads).dropna(
        subset=group_keys
    )
    ranked_leads = top_k_per_group(
        leads,
        group_keys,
        segments.add_tiebreakers(segments.BY_SCORE, columns),
        per_town,
    )
    return ranked_leads.select(*group_keys, "position", *columns)


def lead_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for each search request by company name and partial ID."""
    inputs = QueryInputs(spark, data_dir)
    leads = inputs.scored_leads.select(
        "cnpj", "razao_social", "nome_fantasia", "uf", "lead_score"
    )
    return batch_search_leads(
        leads, inputs.table("search_requests").filter("partner_term IS NULL")
    )


def partner_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested partner name, return the top 100 leads of companies with a matching partner."""
    inputs = QueryInputs(spark, data_dir)
    return batch_search_partners(
        inputs.scored_leads, inputs.partners, inputs.table("search_requests")
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company profile of each qualified lead that users selected."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.detail_sheets(
        inputs.leads_showing(profiles.SHEET_SOURCES), inputs.table("lead_selections")
    )


def research_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web, company, news and partner search links for each lead with a company profile."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.search_links(
        inputs.scored_leads, inputs.partners, inputs.table("lead_selections")
    )


def group_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist lead, return all other establishments in its economic group."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.siblings(inputs.leads_showing(), inputs.table("watchlist"))
