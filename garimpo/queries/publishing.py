"""Queries that run the qualification, delivery, serving and export jobs and return what those wrote."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.jobs import exports
from garimpo.jobs.delivery import deliver_segments
from garimpo.jobs.extraction import write_extraction
from garimpo.jobs.lookups import ValueRange
from garimpo.jobs.pages import get_or_create_views
from garimpo.jobs.qualification import qualify, qualify_extract, load_current_run
from garimpo.jobs.serving import (
    load_latest_publication,
    publish_workspace,
    run_read_only,
)
from garimpo.operators.exclusion import qualified
from garimpo.operators.segments import DELIVERY_COLUMNS, DISPLAY_COLUMNS
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize
from garimpo.queries.inputs import SCRATCH_SCHEMA, QueryInputs

EXPORT_LIMITS = (50, 100, 500, 1000, None)

# Example ad hoc query: partner roles at high-scoring companies, by region.
PARTNER_ROLES_BY_REGION_SQL = """
    WITH well_scored AS (
        SELECT cnpj_basico, regiao, max(lead_score) AS lead_score
        FROM leads
        WHERE lead_score >= :least_score AND capital_social >= :least_capital
        GROUP BY cnpj_basico, regiao
    )
    SELECT regiao, qualificacao_socio,
           count(*) AS partner_rows, count(DISTINCT cnpj_basico) AS companies, max(lead_score) AS best_score
    FROM well_scored JOIN partners USING (cnpj_basico)
    GROUP BY regiao, qualificacao_socio
    ORDER BY regiao, partner_rows DESC, qualificacao_socio
"""
HIGH_SCORE_PARAMS = MappingProxyType({"least_score": 60, "least_capital": 500_000})
PROSPECT_RANGES = MappingProxyType(
    {"lead_score": ValueRange(at_least=60.0), "capital_social": ValueRange(above=1e7)}
)


def _publish_default_sector(inputs: QueryInputs, schema_suffix: str) -> str:
    """Qualify and publish the default sector, and return the catalog schema name."""
    schema = f"{SCRATCH_SCHEMA}_{schema_suffix}"
    qualify(inputs.extract, inputs.partners, inputs.workspace, inputs.scoring)
    publish_workspace(inputs.spark, inputs.workspace, schema)
    return schema


def lead_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sector extract as CSV, qualify it, and read back the stored leads with all 45 columns."""
    inputs = QueryInputs(spark, data_dir)
    write_extraction(inputs.workspace, inputs.extract, inputs.partners)
    qualify_extract(spark, inputs.workspace, inputs.scoring)
    return load_current_run(spark, inputs.workspace).leads


def segment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve sales segments and read them back, one row per segment and lead."""
    inputs = QueryInputs(spark, data_dir)
    return deliver_segments(
        materialize(inputs.leads_showing(DELIVERY_COLUMNS)), inputs.workspace.delivery
    )


def serving_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``leads`` and ``partners`` tables, and return each published lead with its partner row count."""
    schema = _publish_default_sector(QueryInputs(spark, data_dir), "tables")
    leads = spark.table(f"{schema}.leads")
    partners = spark.table(f"{schema}.partners")
    partner_counts = partners.groupBy("cnpj_basico").agg(
        F.count("*").alias("partner_rows")
    )
    columns = """
        cnpj cnpj_basico razao_social uf municipio regiao data_inicio_atividade bucket_idade bucket_capital
        capital_social lead_score nome_grupo_economico partner_rows
    """.split()
    return (
        skew_join(leads, partner_counts, "cnpj_basico", "left")
        .fillna(0, "partner_rows")
        .select(*columns)
    )


def served_lookups(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, ValueRange] = PROSPECT_RANGES,
) -> DataFrame:
    """Publish the tables and run all nine lookups against them, returning one row per ``lookup`` and match.

    Leads are looked up by the IDs, companies, states, municipalities and groups of the watchlist leads, and by score
    and capital ranges. Partners are looked up by the watchlist companies, and then by the IDs of those partners.
    """
    inputs = QueryInputs(spark, data_dir)
    _publish_default_sector(inputs, "lookups")
    tables = load_latest_publication(spark, inputs.workspace)
    watchlist_leads = materialize(tables.lookup("cnpj", inputs.table("watchlist")))
    lookup_inputs = {
        **dict.fromkeys(
            [
                "cnpj",
                "cnpj_basico",
                "uf",
                "municipio",
                "nome_grupo_economico",
                "partner_company",
            ],
            watchlist_leads,
        ),
        **ranges,
        "partner_id": tables.lookup("partner_company", watchlist_leads),
    }

    def run_lookup(name: str) -> DataFrame:
        return tables.lookup(name, lookup_inputs[name]).withColumn(
            "lookup", F.lit(name)
        )

    columns = """
        lookup cnpj_basico cnpj razao_social uf municipio nome_grupo_economico lead_score capital_social
        nome_socio cpf_cnpj_socio qualificacao_socio
    """.split()
    results = run_concurrently(
        spark, [partial(run_lookup, name) for name in lookup_inputs]
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    ).select(*columns)


def view_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve paginated views, and return each page's size and its first and last sort keys."""
    inputs = QueryInputs(spark, data_dir)
    qualify(inputs.extract, inputs.partners, inputs.workspace, inputs.scoring)
    return get_or_create_views(spark, inputs.workspace).index.drop(
        "first_group_size", "last_group_size"
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = PARTNER_ROLES_BY_REGION_SQL,
    parameters: Mapping[str, Any] = HIGH_SCORE_PARAMS,
) -> DataFrame:
    """Publish the tables and run an ad hoc, read-only SQL statement with named parameters against them."""
    return run_read_only(
        spark,
        statement,
        parameters,
        _publish_default_sector(QueryInputs(spark, data_dir), "sql"),
    )


def view_export(
    spark: SparkSession, data_dir: str, limits: Sequence[int | None] = EXPORT_LIMITS
) -> DataFrame:
    """Export the qualified leads, deduplicated by phone, at each row limit, and return the union of the exports."""
    inputs = QueryInputs(spark, data_dir)
    columns = [*DISPLAY_COLUMNS, "ddd1", "tem_email_valido", "tem_telefone_valido"]
    leads = materialize(inputs.leads_showing(columns).select(*columns))

    def export_with_limit(limit: int | None) -> DataFrame:
        label = "all" if limit is None else str(limit)
        result = exports.export_view(
            leads, f"{inputs.workspace.exports}/{label}", limit=limit
        )
        return result.rows.select(F.lit(label).alias("export_limit"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(export_with_limit, limit) for limit in limits]
        ),
    )


def crm_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the qualified leads as a CRM contact list, deduplicated by phone number."""
    inputs = QueryInputs(spark, data_dir)
    return exports.export_contacts(
        qualified(inputs.scored_leads), inputs.workspace.exports
    ).rows


def dialler_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct phone numbers of the qualified leads, ordered by lead rank."""
    inputs = QueryInputs(spark, data_dir)
    return exports.export_phones(
        qualified(inputs.scored_leads), inputs.workspace.exports
    ).rows


def email_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct valid email addresses of the qualified leads, ordered by lead rank."""
    inputs = QueryInputs(spark, data_dir)
    return exports.export_emails(
        qualified(inputs.scored_leads), inputs.workspace.exports
    ).rows


def selection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the display rows of the qualified leads in each user selection."""
    inputs = QueryInputs(spark, data_dir)
    leads = inputs.leads_showing(DISPLAY_COLUMNS)
    return exports.export_selections(
        leads, inputs.table("lead_selections"), inputs.workspace.exports
    )
