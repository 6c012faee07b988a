"""Tests for searching, filtering and paginating the leads table."""

import pytest
from garimpo.operators.search import (
    batch_search_leads,
    batch_search_partners,
    search_leads,
)
from garimpo.operators.segments import VIEWS
from tests.awkward_data import COMPANY_SEARCHES
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def test_batch_over_inline_limit_falls_back_to_join_with_same_result(
    awkward, awkward_leads
):
    searches = awkward.table("search_requests")
    leads = awkward_leads.select("cnpj", "razao_social", "nome_fantasia")
    joined_df = batch_search_leads(leads, searches, max_inline=2)
    assert_same_rows(joined_df, batch_search_leads(leads, searches))
    assert "HashJoin" in get_executed_plan(joined_df)

    search_args = (awkward_leads, awkward.partners, searches)
    assert_same_rows(
        batch_search_partners(*search_args, max_inline=2),
        batch_search_partners(*search_args),
    )


def test_per_company_pruning_preserves_top_ranked_pairs(awkward, awkward_leads):
    search_args = (awkward_leads, awkward.partners, awkward.table("search_requests"))
    unpruned_df = batch_search_partners(*search_args, limit=10**6)
    assert_same_rows(
        batch_search_partners(*search_args, limit=5),
        unpruned_df.filter("position <= 5"),
    )


def test_single_search_matches_batch_search(awkward, awkward_leads):
    leads = awkward_leads.select("cnpj", "razao_social", "nome_fantasia")
    hits = collect_rows(batch_search_leads(leads, awkward.table("search_requests")))
    for search_id, terms in enumerate(COMPANY_SEARCHES):
        assert_same_rows(
            search_leads(leads, *terms),
            [hit[1:] for hit in hits if hit[0] == search_id],
        )


def test_listing_skips_missing_display_columns(awkward):
    columns = VIEWS["blacklist"].listing(awkward.scored_leads).columns
    assert (
        columns[:2] == ["motivo_exclusao", "lead_score"] and "qtd_socios" not in columns
    )
