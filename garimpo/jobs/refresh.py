"""End-to-end monthly pipeline, from landed archives to serving tables and sales segments."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from garimpo.config import DEVELOPERS_SECTOR, Scoring, Sector
from garimpo.jobs.delivery import deliver_segments
from garimpo.jobs.extraction import ExtractionReport, extract_month
from garimpo.jobs.ingestion import RawStore
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import (
    QualificationReport,
    qualify_extract,
    load_current_run,
)
from garimpo.jobs.serving import publish_workspace
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.scratch import scratch_scope
from garimpo.sources.landing import get_latest_month


@dataclass(frozen=True)
class RefreshReport:
    extraction: ExtractionReport
    qualification: QualificationReport


def refresh(
    landed_files: DataFrame,
    workspace: Workspace,
    scoring: Scoring,
    sector: Sector = DEVELOPERS_SECTOR,
    schema: str | None = None,
    publish: bool = True,
) -> RefreshReport:
    """Extract, qualify and publish the latest month, replacing the previous month's outputs.

    Nothing is replaced unless the month's archives are complete and readable. An interrupted run is safe to retry:
    archive members already converted are skipped, and each output stays at its last completed version. The serving
    tables are published to the catalog ``schema`` (default: the session's current schema), or left unchanged if
    ``publish`` is false. After the run completes, ``clean_workspace`` can delete its unzipped text and scratch tables.
    """
    spark = landed_files.sparkSession
    month = get_latest_month(landed_files)
    with scratch_scope(spark, workspace.scratch_notes):
        extraction = extract_month(landed_files, month, workspace, sector)
        qualification = qualify_extract(spark, workspace, scoring, month)
        deliver = partial(
            deliver_segments,
            load_current_run(spark, workspace).leads,
            workspace.delivery,
            rules=scoring.rules,
        )
        run_concurrently(
            spark,
            (
                [deliver, partial(publish_workspace, spark, workspace, schema)]
                if publish
                else [deliver]
            ),
        )
    RawStore(spark, workspace.raw).release([month])
    return RefreshReport(extraction, qualification)
