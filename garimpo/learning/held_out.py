"""Cross-fitted logistic regression: every row is scored by a model that was not trained on it."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.scratch import observe_metrics, new_scratch_path
from garimpo.sources.formats import read_parquet

# Probability assigned to a row when there is no training data.
DEFAULT_PROBABILITY = 0.5

# Task completion order is nondeterministic and perturbs a model's low-order bits; rounding keeps results reproducible.
_ROUNDING_DECIMALS = 6


def fit_logistic(
    examples: DataFrame, example_count: int, penalty: float, **params: Any
) -> LogisticRegressionModel:
    """Fit ``label`` on ``features``, minimizing the summed log loss plus ``penalty`` times half the squared L2 norm."""
    return LogisticRegression(
        regParam=penalty / example_count, standardization=False, **params
    ).fit(examples)


def with_probability(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add a ``chance`` column with the predicted probability that ``label`` is 1."""
    if model is None:
        return df.withColumn("chance", F.lit(DEFAULT_PROBABILITY))
    probability = F.round(vector_to_array(F.col("probability"))[1], _ROUNDING_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias("chance"))


class TrainingSet:
    """Materialized training examples (``features``, ``label``), split into folds by a seeded hash of a key.

    Rows with the same key are always in the same fold, regardless of row order or partitioning.
    """

    def __init__(
        self, examples: DataFrame, key: str, num_folds: int, penalty: float, seed: int
    ):
        spark = examples.sparkSession
        path = new_scratch_path(examples.sparkSession, "examples")
        self._fold = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_folds))
        self._penalty = penalty

        observed_df, observation = observe_metrics(
            examples,
            sizes=F.array(
                *(F.count_if(self._fold == fold) for fold in range(num_folds))
            ),
        )
        observed_df.write.parquet(path)
        self._sizes = dict(enumerate(observation.get["sizes"]))
        self.rows = read_parquet(spark, path, examples.schema)
        # A fitted model is shipped to the executors along with its training session, and a
        # session that has observed metrics is not serializable, so train in a separate session.
        self._rows_to_fit = read_parquet(spark.newSession(), path, examples.schema)

    def fit(self, held_out: int | None = None) -> LogisticRegressionModel | None:
        """Fit a model on all examples outside the held-out fold, or return ``None`` if there are none."""
        example_count = sum(
            fold_size for fold, fold_size in self._sizes.items() if fold != held_out
        )
        train_df = self._rows_to_fit.filter(~self._fold.eqNullSafe(held_out))
        return (
            fit_logistic(train_df, example_count, self._penalty, maxIter=30, tol=1e-4)
            if example_count
            else None
        )

    def with_held_out_chance(self, df: DataFrame) -> DataFrame:
        """Add the out-of-fold probability as ``chance``, scoring each row with the model trained without its fold."""

        def score_fold(fold: int) -> DataFrame:
            return with_probability(
                df.filter(self._fold == fold), self.fit(held_out=fold)
            )

        scored_folds = run_concurrently(
            df.sparkSession, [partial(score_fold, fold) for fold in self._sizes]
        )
        return reduce(DataFrame.unionByName, scored_folds)


def compute_roc_auc(
    examples: DataFrame, score_columns: Sequence[str]
) -> dict[str, float]:
    """Return the ROC AUC of each score column against ``label``: 1 is a perfect ranking and 0.5 is random."""
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol=column)
        for column in score_columns
    ]
    auc_values = run_concurrently(
        examples.sparkSession,
        [partial(evaluator.evaluate, examples) for evaluator in evaluators],
    )
    return dict(zip(score_columns, auc_values))
