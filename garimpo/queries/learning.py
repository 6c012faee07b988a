"""Queries that train a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.learning.conversion import fit_score_weights, fit_propensity
from garimpo.learning.personas import cluster_personas
from garimpo.learning.resemblance import estimate_closure_risk, learn_sector_likeness
from garimpo.queries.inputs import QueryInputs


def score_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the eight score weights and the intercept to sales outcomes."""
    inputs = QueryInputs(spark, data_dir)
    return fit_score_weights(
        inputs.scored_leads, inputs.table("lead_outcomes"), inputs.workspace.models
    )


def conversion_propensity(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict each lead's probability of converting when contacted, alongside its rule-based score."""
    inputs = QueryInputs(spark, data_dir)
    propensity = fit_propensity(
        inputs.scored_leads,
        inputs.table("lead_outcomes"),
        inputs.workspace.models,
        seed,
    )
    return propensity.predictions


def closure_risk(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Score each establishment in the sector by its similarity to closed establishments."""
    inputs = QueryInputs(spark, data_dir)
    risk = estimate_closure_risk(
        inputs.table("estabelecimentos"),
        inputs.table("empresas"),
        inputs.scoring,
        seed=seed,
    )
    return risk.predictions


def sector_lookalikes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Score each active company's similarity to the sector by name and profile, regardless of its activity code."""
    inputs = QueryInputs(spark, data_dir)
    return learn_sector_likeness(
        inputs.table("estabelecimentos"), inputs.table("empresas"), seed=seed
    ).predictions


def lead_personas(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster leads by their score components and return each lead's components and persona."""
    inputs = QueryInputs(spark, data_dir)
    return cluster_personas(inputs.scored_leads, inputs.workspace.models, seed=seed)
