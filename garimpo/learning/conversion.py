"""Lead conversion models trained on sales outcomes."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import ScoreWeights
from garimpo.learning.attributes import (
    lead_attributes,
    score_term_array,
    with_feature_vector,
)
from garimpo.learning.held_out import (
    TrainingSet,
    compute_roc_auc,
    fit_logistic,
    with_probability,
)
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import skew_join
from garimpo.plans.scratch import materialize, materialize_with_metrics
from garimpo.schemas import DOUBLE, LONG, build_schema
from garimpo.sources.formats import read_parquet, create_small_df, write_parquet
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

NUM_FOLDS = 5

_PROPENSITY_MODEL_DIR = "propensity"
_PROPENSITY_PENALTY = 5.0
_FITTED_WEIGHTS_SCHEMA = build_schema(
    "term coefficient examples", coefficient=DOUBLE, examples=LONG
)


def label_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the ``cnpj`` and 0/1 ``label`` of each contact with a known outcome, deduplicating repeated deliveries."""
    contacts = outcomes.select("outcome_id", "cnpj", "converted").dropna().distinct()
    return contacts.select("cnpj", F.col("converted").cast("double").alias("label"))


def fit_score_weights(leads: DataFrame, outcomes: DataFrame, folder: str) -> DataFrame:
    """Regress conversion on the eight score terms, write the coefficients to ``score_weights`` and return them.

    Each pair of a labeled contact and a lead with the same ``cnpj`` is a training example. Contacts are pre-aggregated
    into one weighted row per ``cnpj`` and label before the join. The result is empty unless both classes are present.
    """
    spark = leads.sparkSession
    path = f"{folder}/score_weights"
    label_counts = (
        label_outcomes(outcomes)
        .groupBy("cnpj", "label")
        .agg(F.count("*").alias("weight"))
    )
    examples, metrics = materialize_with_metrics(
        skew_join(leads, label_counts, "cnpj").select(
            array_to_vector(score_term_array()).alias("features"), "label", "weight"
        ),
        examples=F.sum("weight"),
        has_both_labels=F.min("label") < F.max("label"),
    )
    weights = []
    if metrics["has_both_labels"]:
        model = fit_logistic(
            examples,
            metrics["examples"],
            penalty=1.0,
            weightCol="weight",
            maxIter=200,
            tol=1e-9,
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(ScoreWeights._fields, model.coefficients)),
        }
        weights = [
            (term, float(coefficient), metrics["examples"])
            for term, coefficient in coefficients.items()
        ]
    with VersionedFolder(spark, path).new_version() as version_path:
        write_parquet(
            create_small_df(spark, weights, _FITTED_WEIGHTS_SCHEMA), version_path
        )
    return read_parquet(spark, version_path, _FITTED_WEIGHTS_SCHEMA)


def to_score_weights(coefficients_df: DataFrame) -> ScoreWeights:
    """Convert fitted coefficients to weights for ``Scoring``, scaled so that the positive ones sum to 100."""
    coefficients = dict(
        coefficients_df.filter("term != 'intercept'")
        .select("term", "coefficient")
        .collect()
    )
    positive_sum = sum(
        coefficient for coefficient in coefficients.values() if coefficient > 0
    )
    if not positive_sum:
        raise ValueError("No score term was found to help conversion.")
    return ScoreWeights(
        **{
            term: 100 * coefficient / positive_sum
            for term, coefficient in coefficients.items()
        }
    )


@dataclass(frozen=True)
class PropensityResult:
    """Out-of-fold predictions, and the ROC AUC of ``probability`` and of ``lead_score``."""

    predictions: DataFrame
    quality: dict[str, float]


def _best_lead_per_establishment(scored_leads: DataFrame) -> DataFrame:
    """Return one row per ``cnpj``, with the score and features of its highest-scoring lead."""
    best_lead = F.max(
        F.struct("lead_score", lead_attributes().alias("attributes"))
    ).alias("best")
    establishments = (
        scored_leads.filter("cnpj IS NOT NULL").groupBy("cnpj").agg(best_lead)
    )
    return with_feature_vector(establishments.select("cnpj", "best.*"))


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select("cnpj", "lead_score", F.col("chance").alias("probability"))


def fit_propensity(
    scored_leads: DataFrame, outcomes: DataFrame, folder: str, seed: int = 0
) -> PropensityResult:
    """Estimate each establishment's conversion probability out of fold, so its own outcomes are never used.

    If there are any outcomes, a final model is trained on all of them and saved in the folder for ``predict_propensity``.
    """
    establishments = materialize(_best_lead_per_establishment(scored_leads))
    examples = skew_join(label_outcomes(outcomes), establishments, "cnpj")
    training_set = TrainingSet(examples, "cnpj", NUM_FOLDS, _PROPENSITY_PENALTY, seed)

    def save_final_model() -> None:
        if model := training_set.fit():
            with VersionedFolder(
                scored_leads.sparkSession, f"{folder}/{_PROPENSITY_MODEL_DIR}"
            ).new_version() as version_path:
                model.save(version_path)

    def predict_out_of_fold() -> PropensityResult:
        predictions = materialize(
            _select_predictions(training_set.with_held_out_chance(establishments))
        )
        labeled_predictions = skew_join(
            training_set.rows.select("cnpj", "label"), predictions, "cnpj"
        )
        return PropensityResult(
            predictions,
            compute_roc_auc(labeled_predictions, ["probability", "lead_score"]),
        )

    propensity, _ = run_concurrently(
        scored_leads.sparkSession, [predict_out_of_fold, save_final_model]
    )
    logger.info("Held-out area under the ROC curve: %s", propensity.quality)
    return propensity


def predict_propensity(scored_leads: DataFrame, folder: str) -> DataFrame:
    """Score another month's leads with the propensity model saved in a folder."""
    versions = VersionedFolder(
        scored_leads.sparkSession, f"{folder}/{_PROPENSITY_MODEL_DIR}"
    )
    model = LogisticRegressionModel.load(
        versions.require("propensity model", "Learn it from sales outcomes first.")
    )
    return _select_predictions(
        with_probability(_best_lead_per_establishment(scored_leads), model)
    )
