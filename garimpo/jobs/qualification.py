"""Qualification job: turn the extract and partner files into a stored run of leads, partners and the rules applied."""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.config import Rules, Scoring
from garimpo.graph.groups import parse_group_number
from garimpo.jobs.extraction import load_extraction
from garimpo.jobs.layout import Workspace
from garimpo.operators.exclusion import is_qualified
from garimpo.operators.leads import build_leads
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.scratch import materialize, observe_metrics
from garimpo.sources import files
from garimpo.sources.formats import read_parquet, write_counting, write_parquet
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualificationReport:
    leads: int
    qualified: int
    partners: int
    groups: int


@dataclass(frozen=True)
class StoredRun:
    """A consistent snapshot of one committed qualification run, unaffected by later commits."""

    spark: SparkSession
    folder: str

    @cached_property
    def leads(self) -> DataFrame:
        """All leads, including excluded ones."""
        return read_parquet(self.spark, f"{self.folder}/leads", schemas.LEADS)

    @cached_property
    def dated_leads(self) -> DataFrame:
        """The leads with their extraction month, if known, in the ``competencia`` column."""
        return read_parquet(self.spark, f"{self.folder}/leads", schemas.MONTHLY_LEADS)

    @cached_property
    def partners(self) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/partners", schemas.PARTNERS, optional=True
        )

    @cached_property
    def rules(self) -> Rules:
        return Rules.from_json(files.read_text(self.spark, f"{self.folder}/rules.json"))


def load_current_run(spark: SparkSession, workspace: Workspace) -> StoredRun:
    """Load the workspace's current run.

    Raises:
        MissingInputError: If the workspace has no completed qualification run.
    """
    versions = VersionedFolder(spark, workspace.qualification)
    return StoredRun(spark, versions.require("leads", "Run the qualification first."))


def qualify(
    extract: DataFrame,
    partners: DataFrame,
    workspace: Workspace,
    scoring: Scoring,
    month: str | None = None,
) -> QualificationReport:
    """Build the leads and commit them, with their partners and rules, as the workspace's current run.

    Each input is evaluated only once. If ``month`` is given, it is stored as the first column, ``competencia``.
    """
    spark = extract.sparkSession
    with VersionedFolder(spark, workspace.qualification).new_version() as folder:
        write_partners = partial(
            write_counting, write_parquet, partners, f"{folder}/partners"
        )
        extract, partner_count = run_concurrently(
            spark, [partial(materialize, extract), write_partners]
        )
        leads, observation = observe_metrics(
            build_leads(extract, StoredRun(spark, folder).partners, scoring),
            leads=F.count("*"),
            qualified=F.count_if(F.expr(is_qualified(scoring.rules))),
            groups=F.coalesce(
                F.max(parse_group_number(F.col("nome_grupo_economico"))), F.lit(0)
            ),
        )
        output_df = (
            leads
            if month is None
            else leads.select(F.lit(month).alias("competencia"), "*")
        )
        write_parquet(output_df, f"{folder}/leads")
        files.write_text(spark, f"{folder}/rules.json", scoring.rules.to_json())
    report = QualificationReport(partners=partner_count, **observation.get)
    logger.info("Qualified %s", report)
    return report


def qualify_extract(
    spark: SparkSession,
    workspace: Workspace,
    scoring: Scoring,
    month: str | None = None,
) -> QualificationReport:
    """Run ``qualify`` on the workspace's current extract and partner files.

    Raises:
        MissingInputError: If the workspace has no completed extraction.
    """
    return qualify(*load_extraction(spark, workspace), workspace, scoring, month)
