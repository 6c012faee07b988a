"""Queries that summarise the leads."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.jobs.delivery import write_index
from garimpo.operators import reports
from garimpo.operators.features import (
    with_age_and_bands,
    fill_missing_capital,
    with_geography,
)
from garimpo.operators.segments import VIEWS
from garimpo.queries.inputs import AS_OF, QueryInputs


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the capital of their leads, with counts and mean scores."""
    return reports.rank_states(QueryInputs(spark, data_dir).scored_leads)


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead count, mean score, and total and mean capital of each view."""
    return reports.summarize_views(
        QueryInputs(spark, data_dir).leads_showing(), VIEWS.values()
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and partners by each browsing facet."""
    inputs = QueryInputs(spark, data_dir)
    return reports.count_facets(
        with_geography(with_age_and_bands(inputs.extract, AS_OF)), inputs.partners
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the size of each delivery segment, with total counts of leads, qualified leads and groups."""
    inputs = QueryInputs(spark, data_dir)
    return write_index(inputs.leads_showing(), inputs.workspace.delivery).drop(
        "description", "generated_at"
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate capital percentiles per state, for tuning band boundaries and exclusion thresholds."""
    return reports.estimate_capital_quantiles(
        fill_missing_capital(QueryInputs(spark, data_dir).extract)
    )
