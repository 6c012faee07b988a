"""Input tables for the built-in queries."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from garimpo.config import Scoring
from garimpo.graph.stakes import extract_stakes
from garimpo.jobs.layout import Workspace
from garimpo.operators.extract import (
    deduplicate_partners,
    extract_companies,
    extract_partners,
    extract_sector,
    semi_join_companies,
)
from garimpo.operators.features import score_leads
from garimpo.operators.leads import (
    LEAD_SOURCE_COLUMNS,
    PARTNER_SOURCE_COLUMNS,
    enrich_leads,
)
from garimpo.plans.scratch import materialize, new_scratch_path
from garimpo.sources.tables import DataFolder

# Reference date for age calculations in the built-in queries.
AS_OF = date(2026, 3, 1)

# Prefix of the catalog schemas that queries publish to, so they never overwrite real tables or each other's output.
SCRATCH_SCHEMA = "garimpo_scratch"


class QueryInputs(DataFolder):
    """A data directory plus the tables derived from it for the default sector. Each is built on first access."""

    @cached_property
    def scoring(self) -> Scoring:
        return Scoring(AS_OF, free_mail_domains=self.table("free_mail_domains"))

    @cached_property
    def extract(self) -> DataFrame:
        return extract_sector(self.table("estabelecimentos"), self.table("empresas"))

    @cached_property
    def companies(self) -> DataFrame:
        """The sector's company rows with name and capital, materialized because graph jobs read them repeatedly."""
        companies = extract_companies(
            self.table("estabelecimentos"), self.table("empresas")
        )
        return materialize(
            companies.select("cnpj_basico", "razao_social", "capital_social")
        )

    @cached_property
    def partners(self) -> DataFrame:
        return extract_partners(
            self.table("estabelecimentos"), self.table("socios_raw")
        )

    @cached_property
    def stakes(self) -> DataFrame:
        return extract_stakes(self.table("socios_raw"), self.companies)

    @cached_property
    def scored_leads(self) -> DataFrame:
        """Leads with their row-level features and score, which need no grouping."""
        return score_leads(self.extract, self.scoring)

    def leads_showing(self, columns: Collection[str] = ()) -> DataFrame:
        """Return scored leads enriched with company attributes and economic groups, reading each registry table once.

        Pass-through registry columns are pruned before materializing unless they are listed in ``columns``.
        """
        selected_cols = (
            name
            for name in self.extract.columns
            if name in LEAD_SOURCE_COLUMNS or name in columns
        )
        extract = materialize(self.extract.select(*selected_cols))
        partners = deduplicate_partners(
            semi_join_companies(self.table("socios_raw"), extract)
        ).select(*PARTNER_SOURCE_COLUMNS)
        return enrich_leads(extract, materialize(partners), self.scoring)

    @cached_property
    def workspace(self) -> Workspace:
        """A new scratch workspace for the query's output."""
        return Workspace(new_scratch_path(self.spark, "workspace"))
