"""Qualify several sectors in one run, each with its own scoring weights and rules."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import Scoring, Sector
from garimpo.functions.registry import in_sector
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import QualificationReport, qualify
from garimpo.operators.extract import (
    extract_partners,
    extract_sector,
    semi_join_companies,
)
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Campaign:
    """A sector and its scoring configuration. ``name`` is also the name of the output folder."""

    name: str
    sector: Sector
    scoring: Scoring

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"A campaign is named with letters, digits, _ and -, unlike {self.name!r}."
            )


def run_campaigns(
    establishments: DataFrame,
    companies: DataFrame,
    raw_partners: DataFrame,
    campaigns: Sequence[Campaign],
    workspace: Workspace,
) -> dict[str, QualificationReport]:
    """Commit each campaign's leads and partners to ``workspace.campaign(name)`` and return the reports by name.

    The registry is scanned once for all campaigns. Percentiles and groups are computed per campaign, and campaigns
    that are not listed are left unchanged. A campaign's workspace can be passed to any other job.
    """
    names = [campaign.name for campaign in campaigns]
    if len(set(names)) < len(names):
        raise ValueError("Each campaign needs a name of its own.")
    spark = establishments.sparkSession
    in_any_sector = reduce(
        or_, (in_sector(campaign.sector) for campaign in campaigns), F.lit(False)
    )
    sector_establishments = materialize(establishments.filter(in_any_sector))
    sector_companies, sector_partners = run_concurrently(
        spark,
        [
            partial(materialize, semi_join_companies(df, sector_establishments))
            for df in (companies, raw_partners)
        ],
    )

    def run_campaign(campaign: Campaign) -> QualificationReport:
        extract = extract_sector(
            sector_establishments, sector_companies, campaign.sector
        )
        campaign_partners = extract_partners(
            sector_establishments, sector_partners, campaign.sector
        )
        return qualify(
            extract,
            campaign_partners,
            workspace.campaign(campaign.name),
            campaign.scoring,
        )

    reports = dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(run_campaign, campaign) for campaign in campaigns]
            ),
        )
    )
    logger.info("Ran these campaigns: %s", reports)
    return reports
