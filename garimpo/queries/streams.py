"""Queries that replay a table through a streaming job in several micro-batches and return its final output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from garimpo.queries.inputs import QueryInputs
from garimpo.sources.tables import INPUT_SCHEMAS
from garimpo.streaming.archives import ArchiveIngestion
from garimpo.streaming.conversions import ConversionMonitor
from garimpo.streaming.leads import CallList, LeadRouter, OpeningCounts, ShardScorer
from garimpo.streaming.runner import replay_table

# The establishment columns these jobs read; the rest can be pruned from the replay.
_SECTOR_COLUMNS = """
    cnpj_basico cnpj_ordem cnpj_dv situacao_cadastral cnae_principal cnae_secundario data_inicio_atividade uf
""".split()
_SCORED_COLUMNS = [*_SECTOR_COLUMNS, "matriz_filial", "ddd1", "telefone1", "email"]


def _replay_input_table(
    inputs: QueryInputs, table_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return replay_table(
        inputs.spark, inputs.path(table_name), INPUT_SCHEMAS[table_name], columns
    )


def _run_scoring_replay(inputs: QueryInputs, job: LeadRouter | CallList) -> DataFrame:
    scorer = ShardScorer(inputs.table("empresas"), inputs.scoring)
    job.start(
        _replay_input_table(inputs, "estabelecimentos", _SCORED_COLUMNS), scorer
    ).awaitTermination()
    return job.read()


def stream_archive_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they land, and count archives, records, rejects and companies per month and family."""
    inputs = QueryInputs(spark, data_dir)
    job = ArchiveIngestion(spark, inputs.workspace.raw)
    job.start(_replay_input_table(inputs, "landed_files")).awaitTermination()
    return job.store.summary()


def stream_lead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score establishments as their shards arrive, routing them to the qualified or the excluded output."""
    inputs = QueryInputs(spark, data_dir)
    return _run_scoring_replay(inputs, LeadRouter(spark, inputs.workspace.folder))


def stream_sector_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of sector establishments by state and opening month, deduplicating redelivered rows."""
    inputs = QueryInputs(spark, data_dir)
    job = OpeningCounts(spark, inputs.workspace.folder)
    shards = _replay_input_table(inputs, "estabelecimentos", _SECTOR_COLUMNS)
    job.start(shards).awaitTermination()
    return job.read()


def stream_best_lead_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the call list as shards arrive, keeping the top-ranked qualified lead per phone number."""
    inputs = QueryInputs(spark, data_dir)
    return _run_scoring_replay(inputs, CallList(spark, inputs.workspace.folder))


def stream_conversion_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly conversions by score band, updating them as sales outcomes arrive."""
    inputs = QueryInputs(spark, data_dir)
    job = ConversionMonitor(spark, inputs.workspace.folder)
    outcomes = _replay_input_table(inputs, "lead_outcomes")
    job.start(outcomes, inputs.scored_leads).awaitTermination()
    return job.read()
