"""Search leads by company name, partial CNPJ or partner name.

Search terms are always passed as values, never interpolated into SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.text import ascii_upper, null_to_empty, strip
from garimpo.plans.matching import MAX_INLINE_SEARCHES, match_searches
from garimpo.plans.ordering import ascending_order, descending, top_k_per_group

MAX_PARTNER_HITS = 100
PARTNER_HIT_COLUMNS = "razao_social cnpj uf capital_social lead_score nome_socio qualificacao_socio".split()
PARTNER_HIT_ORDER = descending("lead_score") + ascending_order(
    "cnpj", "nome_socio", "qualificacao_socio", "razao_social", "uf", "capital_social"
)


def _with_searchable_text(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {
            "_legal_name": F.upper(null_to_empty("razao_social")),
            "_trade_name": F.upper(null_to_empty("nome_fantasia")),
            "_id": null_to_empty("cnpj"),
        }
    )


def _normalize_company_terms(name_term: Column, id_term: Column) -> list[Column]:
    return [
        F.upper(strip(null_to_empty(name_term))).alias("name_term"),
        strip(null_to_empty(id_term)).alias("id_term"),
    ]


def _company_matches(search: Column) -> Column:
    name_term = search["name_term"]
    name_matches = F.col("_legal_name").contains(name_term) | F.col(
        "_trade_name"
    ).contains(name_term)
    return name_matches & F.col("_id").contains(search["id_term"])


def search_leads(
    leads: DataFrame, name_term: str | None = None, id_term: str | None = None
) -> DataFrame:
    """Return leads whose legal or trade name contains ``name_term`` and whose ``cnpj`` contains ``id_term``.

    Terms are trimmed and matched literally; an empty term matches every row.
    Matching is case-insensitive but accent-sensitive.
    """
    search = F.struct(*_normalize_company_terms(F.lit(name_term), F.lit(id_term)))
    return (
        _with_searchable_text(leads)
        .filter(_company_matches(search))
        .select(*leads.columns)
    )


def batch_search_leads(
    leads: DataFrame, searches: DataFrame, max_inline: int = MAX_INLINE_SEARCHES
) -> DataFrame:
    """Apply ``search_leads`` to a table of searches (``search_id``, ``name_term``, ``id_term``) in a single pass."""
    terms = searches.select(
        "search_id", *_normalize_company_terms(F.col("name_term"), F.col("id_term"))
    )
    longer_term = F.when(
        F.length("name_term") >= F.length("id_term"), F.col("name_term")
    ).otherwise(F.col("id_term"))
    searchable_text = F.concat_ws(" ", "_legal_name", "_trade_name", "_id")
    hits = match_searches(
        _with_searchable_text(leads),
        terms,
        _company_matches,
        longer_term,
        searchable_text,
        max_inline,
    )
    return hits.select("search_id", *leads.columns)


def _longest_literal(pattern: Column) -> Column:
    """Return the longest wildcard-free substring of a LIKE pattern."""
    literals = F.transform(
        F.split(pattern, "[%_]"),
        lambda literal: F.struct(F.length(literal), literal.alias("text")),
    )
    return F.array_max(literals)["text"]


def _partner_matches(search: Column) -> Column:
    name = F.col("_name")
    return name.contains(search["literal"]) & F.like(name, search["pattern"])


def batch_search_partners(
    leads: DataFrame,
    partners: DataFrame,
    searches: DataFrame,
    limit: int = MAX_PARTNER_HITS,
    max_inline: int = MAX_INLINE_SEARCHES,
) -> DataFrame:
    """Return the top ``limit`` matching (lead, partner) pairs for each search (``search_id``, ``partner_term``).

    Terms support the LIKE wildcards ``%`` and ``_``; matching is case-insensitive for ASCII letters only.
    A pair can be in the top ``limit`` only if both its lead and its partner row are in their company's top
    ``limit``. Both sides are pruned to those rows before the join, which bounds fan-out even for the largest chain.
    """
    term = ascii_upper(F.col("partner_term"))
    pattern = F.concat(
        F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    terms = searches.filter("partner_term IS NOT NULL").select(
        "search_id", pattern.alias("pattern"), _longest_literal(term).alias("literal")
    )
    partner_columns = ["nome_socio", "qualificacao_socio"]
    named_partners = partners.filter("nome_socio IS NOT NULL").select(
        "cnpj_basico", *partner_columns, ascii_upper(F.col("nome_socio")).alias("_name")
    )
    matched_partners = match_searches(
        named_partners,
        terms,
        _partner_matches,
        F.col("literal"),
        F.col("_name"),
        max_inline,
    )

    lead_order = tuple(
        key for key in PARTNER_HIT_ORDER if key.name not in partner_columns
    )
    top_partners = top_k_per_group(
        matched_partners,
        ["search_id", "cnpj_basico"],
        ascending_order(*partner_columns),
        limit,
    )
    top_leads = top_k_per_group(leads, ["cnpj_basico"], lead_order, limit)
    pairs = top_leads.drop("position").join(
        top_partners.drop("position"), "cnpj_basico"
    )
    hits = top_k_per_group(pairs, ["search_id"], PARTNER_HIT_ORDER, limit)
    return hits.select("search_id", "position", *PARTNER_HIT_COLUMNS)
