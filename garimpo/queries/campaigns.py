"""Sales campaign queries: multi-sector runs, dossiers for a stored run, and contact suppression."""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.config import BUILDING_CONSTRUCTION, DEVELOPERS_SECTOR, Rules, Sector
from garimpo.functions.bands import age_bands, band_number, capital_bands
from garimpo.jobs.campaigns import Campaign, run_campaigns
from garimpo.jobs.dossiers import write_dossiers
from garimpo.jobs.exports import export_calling_lists
from garimpo.jobs.qualification import StoredRun, qualify, load_current_run
from garimpo.operators.exclusion import build_exclusion_rules
from garimpo.operators.extract import extract_partners, extract_sector
from garimpo.operators.suppression import compute_calling_status
from garimpo.queries.inputs import QueryInputs

BUILDERS_SECTOR = Sector(BUILDING_CONSTRUCTION)
# Builders are smaller and younger than developers, and are targeted in different states.
BUILDER_RULES = Rules(
    priority_states=("BA", "GO", "PE", "SP"),
    bonus_states=("CE", "DF", "SP"),
    age_limits=(1, 5, 10),
    capital_limits=(5e4, 5e5, 5e6),
    least_capital=20_000,
    new_age=1,
    least_capital_if_new=200_000,
)
DOSSIERS_AS_OF = date(2026, 6, 30)
CONTACT_CUTOFF = datetime(2026, 3, 1, tzinfo=UTC)

_REGISTRY_TABLES = ("estabelecimentos", "empresas", "socios_raw")


def _normalize_campaign_leads(name: str, run: StoredRun) -> DataFrame:
    """Project a campaign's leads onto a schema common to all campaigns: band numbers and a flag per exclusion rule."""
    return run.leads.select(
        F.lit(name).alias("campaign"),
        *"cnpj cnpj_basico uf capital_social idade_anos".split(),
        band_number(F.col("bucket_idade"), age_bands(run.rules)).alias("age_band"),
        band_number(F.col("bucket_capital"), capital_bands(run.rules)).alias(
            "capital_band"
        ),
        *"percentil_capital_uf uf_top_imobiliario lead_score lead_score_motivos".split(),
        *"nome_grupo_economico qtd_empresas_grupo".split(),
        *(
            F.expr(f"({rule.condition}) IS TRUE").alias(rule.name)
            for rule in build_exclusion_rules(run.rules)
        ),
    )


def sector_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualify developers and builders in one run, each under its own rules, and return the union of their leads."""
    inputs = QueryInputs(spark, data_dir)
    campaigns = [
        Campaign("developers", DEVELOPERS_SECTOR, inputs.scoring),
        Campaign(
            "builders", BUILDERS_SECTOR, replace(inputs.scoring, rules=BUILDER_RULES)
        ),
    ]
    names = run_campaigns(
        *map(inputs.table, _REGISTRY_TABLES), campaigns, inputs.workspace
    )
    leads = (
        _normalize_campaign_leads(
            name, load_current_run(spark, inputs.workspace.campaign(name))
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, leads)


def stored_lead_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a qualification run for builders, write a dossier per qualified lead, and return a summary."""
    inputs = QueryInputs(spark, data_dir)
    establishments, companies, partners = map(inputs.table, _REGISTRY_TABLES)
    sector_tables = extract_sector(
        establishments, companies, BUILDERS_SECTOR
    ), extract_partners(establishments, partners, BUILDERS_SECTOR)
    qualify(
        *sector_tables, inputs.workspace, replace(inputs.scoring, as_of=DOSSIERS_AS_OF)
    )
    return write_dossiers(spark, inputs.workspace)


def contact_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split qualified leads into those to call and those suppressed as existing customers or recent contacts."""
    inputs = QueryInputs(spark, data_dir)
    leads_with_status = compute_calling_status(
        inputs.scored_leads, inputs.table("lead_outcomes"), CONTACT_CUTOFF
    )
    return export_calling_lists(leads_with_status, inputs.workspace.exports)
