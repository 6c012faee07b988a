"""Capital percentiles and score ranks for leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import ScoreWeights
from garimpo.functions.numbers import round_half_even
from garimpo.functions.scoring import lead_score
from garimpo.plans.joins import skew_join
from garimpo.plans.ordering import compute_value_ranks
from garimpo.plans.scratch import materialize


def compute_capital_percentiles(leads: DataFrame) -> DataFrame:
    """Compute ``percentil_capital_uf`` per state and capital: rank divided by the state's lead count, to two decimals.

    Ties get their average rank, so the result matches neither ``percent_rank`` nor ``cume_dist``.
    """
    mean_rank = F.col("below") + (F.col("tied") + 1) / 2
    percentile = round_half_even(mean_rank / F.col("total"), 2).alias(
        "percentil_capital_uf"
    )
    return materialize(
        compute_value_ranks(leads, "uf", "capital_social").select(
            "uf", "capital_social", percentile
        )
    )


def with_capital_percentile(leads: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Left join leads to the output of ``compute_capital_percentiles``. Leads without a state get null."""
    return skew_join(leads, percentiles, ["uf", "capital_social"], "left")


def compare_weights(scored_leads: DataFrame, weights: ScoreWeights) -> DataFrame:
    """Return each lead's current score and rank alongside its score and rank under the given weights.

    Tied scores share a rank. Scores have one decimal, so the rank table is tiny regardless of the number of
    leads; materializing it lets Spark see its size and broadcast it instead of shuffling the leads.
    """
    rank_columns = {"lead_score": "default_rank", "custom_score": "custom_rank"}
    comparison = materialize(
        scored_leads.select(
            "cnpj", "lead_score", lead_score(weights).alias("custom_score")
        )
    )
    scores = comparison.unpivot([], list(rank_columns), "kind", "score")
    rank = F.col("total") - F.col("below") - F.col("tied") + 1
    ranks = materialize(
        compute_value_ranks(scores, "kind", "score").select(
            "kind", "score", rank.alias("rank")
        )
    )

    for score_column, rank_column in rank_columns.items():
        lookup = (
            ranks.filter(F.col("kind") == score_column)
            .select("score", "rank")
            .toDF(score_column, rank_column)
        )
        comparison = skew_join(comparison, lookup, score_column)
    return comparison.select("cnpj", *rank_columns, *rank_columns.values())
