"""Ingestion queries on the archives in the landing zone."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.jobs.extraction import extract_snapshot, load_latest, load_extraction
from garimpo.jobs.ingestion import RawStore
from garimpo.queries.inputs import QueryInputs
from garimpo.sources import landing
from garimpo.sources.archives import audit_members

FIRST_RUN_AT = datetime(2026, 2, 1, tzinfo=UTC)


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest month's archives and their families, including incomplete ones."""
    landed_files = QueryInputs(spark, data_dir).table("landed_files")
    archives = landing.select_month_archives(
        landed_files, landing.get_latest_month(landed_files)
    )
    return archives.select(
        "file_path", "competencia", "family", "file_name", "advertised_bytes"
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive against its advertised size, reporting ready months and files to download again."""
    return landing.audit_sizes(QueryInputs(spark, data_dir).table("landed_files"))


def archive_transcoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode all complete archives to clean UTF-8 text and report the bytes removed and replaced per member."""
    inputs = QueryInputs(spark, data_dir)
    archives = landing.select_family_archives(inputs.table("landed_files"))
    transcoded = RawStore(spark, inputs.workspace.raw).convert(archives)
    return audit_members(reduce(DataFrame.unionByName, transcoded.values()))


def _load_latest_family(
    inputs: QueryInputs, family: landing.ArchiveFamily
) -> DataFrame:
    return load_latest(
        inputs.table("landed_files"),
        RawStore(inputs.spark, inputs.workspace.raw),
        family,
    )


def establishment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest month's establishment records. Malformed records are counted and quarantined."""
    return _load_latest_family(QueryInputs(spark, data_dir), landing.ESTABLISHMENTS)


def company_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest month's company records. Malformed records are counted and quarantined."""
    return _load_latest_family(QueryInputs(spark, data_dir), landing.COMPANIES)


def partner_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest month's partner records. A malformed record fails the job."""
    return _load_latest_family(QueryInputs(spark, data_dir), landing.PARTNERS)


def resumable_ingestion(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the ingestion log after three runs: one at ``first_run_at``, one over all files, and a no-op rerun."""
    inputs = QueryInputs(spark, data_dir)
    archives = landing.select_family_archives(inputs.table("landed_files"))
    store = RawStore(spark, inputs.workspace.raw)
    for available_archives in (
        archives.filter(F.col("landed_at") < first_run_at),
        archives,
        archives,
    ):
        store.load(available_archives)
    return store.log().select(
        "file_path", "competencia", "family", "ingest_run", "records", "rejected"
    )


def snapshot_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sector from the latest month's archives to CSV files and read the extract back."""
    inputs = QueryInputs(spark, data_dir)
    extract_snapshot(inputs.table("landed_files"), inputs.workspace)
    return load_extraction(spark, inputs.workspace).extract
