"""Build dossiers for a stored run's qualified leads: profile, research links, partner roster and economic group."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.jobs.layout import Workspace
from garimpo.jobs.lookups import LAYOUTS, LookupTables, write_layouts
from garimpo.jobs.qualification import StoredRun, load_current_run
from garimpo.operators import profiles
from garimpo.operators.exclusion import qualified
from garimpo.operators.partners import summarize_rosters, build_rosters
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize
from garimpo.sources.formats import read_parquet, write_parquet
from garimpo.sources.versions import VersionedFolder

_DOSSIER_LAYOUTS = ("leads", "leads_by_group", "partners", "partners_by_id")
_SUMMARY_LEAD_COLUMNS = "cnpj razao_social lead_score capital_text idade_anos nome_grupo_economico qtd_empresas_grupo".split()
_SUMMARY_DETAIL_COLUMNS = "links partners top_partner top_partner_others siblings top_sibling_cnpj top_sibling_capital".split()


def _materialize_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write the tables to Parquet concurrently and read them back."""

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, f"{folder}/{name}")
        return read_parquet(df.sparkSession, f"{folder}/{name}", df.schema)

    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, [partial(write_and_reload, name, df) for name, df in tables.items()]
    )


def _get_or_create_lookup_tables(run: StoredRun) -> LookupTables:
    """Return the run's lookup tables by id, company, group and partner id, storing them with the run on first use."""
    write = partial(write_layouts, run.leads, run.partners, names=_DOSSIER_LAYOUTS)
    return LookupTables(
        run.spark,
        VersionedFolder(run.spark, f"{run.folder}/lookups").once(write),
        schemas.LEADS,
    )


def _find_related_partners(lookup_tables: LookupTables, leads: DataFrame) -> DataFrame:
    """Return the partner rows of the leads' companies, plus all other rows that share a partner id with them."""
    direct_partners = materialize(lookup_tables.lookup("partner_company", leads))
    return direct_partners.filter("cpf_cnpj_socio IS NULL").unionByName(
        lookup_tables.lookup("partner_id", direct_partners)
    )


def write_dossiers(
    spark: SparkSession, workspace: Workspace, ids: DataFrame | None = None
) -> DataFrame:
    """Commit dossiers to ``workspace.dossiers`` and return one summary row per dossier.

    Only the stored run is read, and its rules determine which leads qualify. Each version contains ``profiles`` and
    ``links`` keyed by ``cnpj``. Data shared by a company's branches or a group's members is written once: ``rosters``
    keyed by ``cnpj_basico``, and ``groups`` with all leads of each group in descending order of capital. The first
    request for a run builds its lookup tables; after that, a request for a few ids reads only a few row groups.

    Args:
        ids: The ``cnpj`` values to build dossiers for. Defaults to all.

    Raises:
        MissingInput: If the workspace has no stored leads.
    """
    run = load_current_run(spark, workspace)
    lookup_tables = _get_or_create_lookup_tables(run)
    requested_leads = (
        run.leads.filter("cnpj IS NOT NULL")
        if ids is None
        else materialize(lookup_tables.lookup("cnpj", ids))
    )
    qualified_leads = qualified(requested_leads, run.rules)
    partners = (
        run.partners
        if ids is None
        else _find_related_partners(lookup_tables, qualified_leads)
    )
    ids = qualified_leads.select("cnpj")
    with VersionedFolder(spark, workspace.dossiers).new_version() as folder:
        lead_profiles, links, rosters, group_members = _materialize_tables(
            folder,
            profiles=profiles.detail_sheets(
                qualified_leads, ids, run.rules, also=["cnpj_basico"]
            ),
            links=profiles.search_links(qualified_leads, partners, ids, run.rules),
            rosters=build_rosters(partners, qualified_leads),
            groups=LAYOUTS["leads_by_group"].arrange(
                lookup_tables.lookup("nome_grupo_economico", qualified_leads)
            ),
        )
    summary = lead_profiles.join(
        links.groupBy("cnpj").agg(F.count("*").alias("links")), "cnpj"
    )
    summary = summary.join(
        profiles.sibling_summaries(group_members, ids, run.rules), "cnpj", "left"
    )
    summary = skew_join(summary, summarize_rosters(rosters), "cnpj_basico", "left")
    return summary.select(*_SUMMARY_LEAD_COLUMNS, *_SUMMARY_DETAIL_COLUMNS).fillna(
        0, ["partners", "siblings"]
    )
