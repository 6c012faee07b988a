"""Build the sector's extract and partner files from the latest month's archives."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.config import DEVELOPERS_SECTOR, Sector
from garimpo.errors import MalformedRecordsError
from garimpo.functions.registry import in_sector
from garimpo.jobs.ingestion import RawStore
from garimpo.jobs.layout import Workspace
from garimpo.operators.extract import deduplicate_partners, join_companies
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.key_filter import build_bloom_filter
from garimpo.plans.scratch import materialize_with_metrics, observe_metrics
from garimpo.sources import files, landing
from garimpo.sources.archives import (
    is_plain_record,
    split_records,
    with_fields,
    with_first_field,
)
from garimpo.sources.formats import create_empty_df, read_csv, write_counting, write_csv
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionReport:
    """The extracted month, its output row counts, and data quality metrics for its archives."""

    month: str
    extract_rows: int
    partner_rows: int
    nul_bytes: int
    rejected_records: int


def load_latest(
    landed_archives: DataFrame, store: RawStore, family: landing.ArchiveFamily
) -> DataFrame:
    """Load one archive family of the latest month into the store and return its records.

    Raises:
        SnapshotNotReady: If no month is available, or one of the family's archives is incomplete.
    """
    month = landing.get_latest_month(landed_archives)
    archives = landing.select_month_archives(landed_archives, month).filter(
        F.col("family") == family.name
    )
    landing.require_complete(archives)
    store.load(archives)
    return store.snapshot(family, month)


class _FilterResult(NamedTuple):
    records: DataFrame
    rejected: int
    nul_bytes: int


def _filter_and_validate_records(
    blocks: DataFrame,
    family: landing.ArchiveFamily,
    may_be_wanted: Column,
    is_wanted: Column,
) -> _FilterResult:
    """Validate all of a family's records and materialize those matching ``is_wanted``, in a single pass.

    A plain record is parsed only if it passes ``may_be_wanted``, a prefilter on its raw text and ``first_field``.
    """
    blocks, observation = observe_metrics(
        blocks.select("file_path", "records", "nul_bytes"), nul_bytes=F.sum("nul_bytes")
    )
    candidates = with_first_field(split_records(blocks)).filter(
        ~is_plain_record(family.schema) | may_be_wanted
    )
    is_malformed = F.isnotnull("malformed")
    parsed_records, metrics = materialize_with_metrics(
        with_fields(candidates.drop("first_field"), family.schema).filter(
            is_malformed | is_wanted
        ),
        rejected=F.count("malformed"),
        offender=F.min(F.when(is_malformed, F.col("file_path"))),
    )
    if family.strict and metrics["rejected"]:
        raise MalformedRecordsError(metrics["offender"])
    valid_records = parsed_records.filter(~is_malformed).drop("file_path", "malformed")
    return _FilterResult(
        valid_records, metrics["rejected"], observation.get.get("nul_bytes") or 0
    )


def _filter_sector_records(
    blocks_by_family: Mapping[landing.ArchiveFamily, DataFrame], sector: Sector
) -> list[_FilterResult]:
    """Return the sector's establishments, and the companies and partners that pass a Bloom filter on their keys.

    A sector is a small fraction of the registry, so the text is scanned once without a shuffle, and little more than
    that fraction is materialized.
    """
    family = landing.ESTABLISHMENTS
    contains_activity_code = F.col("record").contains(sector.activity_code)
    establishments = _filter_and_validate_records(
        blocks_by_family[family], family, contains_activity_code, in_sector(sector)
    )
    predicates = build_bloom_filter(establishments.records, "cnpj_basico")(
        F.col("first_field")
    ), F.isnotnull("cnpj_basico")
    filter_tasks = [
        partial(
            _filter_and_validate_records, blocks_by_family[family], family, *predicates
        )
        for family in (landing.COMPANIES, landing.PARTNERS)
    ]
    return [
        establishments,
        *run_concurrently(establishments.records.sparkSession, filter_tasks),
    ]


class Extraction(NamedTuple):
    extract: DataFrame
    partners: DataFrame


def write_extraction(
    workspace: Workspace, extract: DataFrame, partners: DataFrame | None = None
) -> list[int]:
    """Commit an extract and its optional partners as CSV in one version, and return each table's row count."""
    tables = (
        {"extract": extract}
        if partners is None
        else {"extract": extract, "partners": partners}
    )
    with VersionedFolder(
        extract.sparkSession, workspace.extraction
    ).new_version() as version:
        write_tasks = [
            partial(write_counting, write_csv, df, f"{version}/{name}")
            for name, df in tables.items()
        ]
        return run_concurrently(extract.sparkSession, write_tasks)


def load_extraction(spark: SparkSession, workspace: Workspace) -> Extraction:
    """Load the workspace's current extract and partners. Partners are empty if their optional file is missing.

    Raises:
        MissingInput: If the workspace has no completed extraction.
    """
    version = VersionedFolder(spark, workspace.extraction).require(
        "extract", "Run the extraction first."
    )
    extract = read_csv(spark, f"{version}/extract", schemas.EXTRACT)
    partners_path = f"{version}/partners"
    if not files.exists(spark, partners_path):
        return Extraction(extract, create_empty_df(spark, schemas.PARTNERS))
    return Extraction(extract, read_csv(spark, partners_path, schemas.PARTNERS))


def extract_month(
    landed_archives: DataFrame,
    month: str,
    workspace: Workspace,
    sector: Sector = DEVELOPERS_SECTOR,
) -> ExtractionReport:
    """Replace the workspace's extract and partner CSV with the sector's snapshot for the given month.

    The month is validated before anything is replaced. A month without partner archives produces an empty partner
    file, so stale partners from an older month are not retained. Reruns skip archive members already unpacked.

    Raises:
        SnapshotNotReady: If an archive is incomplete, or a required family is missing.
        MalformedRecordsError: If a partner record is malformed.
    """
    spark = landed_archives.sparkSession
    archives = landing.select_month_archives(landed_archives, month)
    landing.require_complete(archives, landing.REQUIRED_FAMILIES)
    blocks_by_family = RawStore(spark, workspace.raw).convert(archives)
    (establishments, companies, partners), rejected_counts, nul_byte_counts = zip(
        *_filter_sector_records(blocks_by_family, sector)
    )

    partners = skew_join(
        partners,
        establishments.select("cnpj_basico").distinct(),
        "cnpj_basico",
        "left_semi",
    )
    tables = join_companies(establishments, companies), deduplicate_partners(partners)
    report = ExtractionReport(
        month,
        *write_extraction(workspace, *tables),
        sum(nul_byte_counts),
        sum(rejected_counts),
    )
    logger.info("Extracted %s", report)
    return report


def extract_snapshot(
    landed_archives: DataFrame, workspace: Workspace, sector: Sector = DEVELOPERS_SECTOR
) -> ExtractionReport:
    """Run ``extract_month`` for the latest month as a standalone job, then release its unpacked text for cleanup."""
    report = extract_month(
        landed_archives, landing.get_latest_month(landed_archives), workspace, sector
    )
    RawStore(landed_archives.sparkSession, workspace.raw).release([report.month])
    return report
