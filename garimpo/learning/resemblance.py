"""Closure-risk and sector-lookalike models, trained on labels derived from the registry."""

import logging
from dataclasses import dataclass, replace

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.config import (
    STATUS_ACTIVE,
    STATUS_CLOSED,
    DEVELOPERS_SECTOR,
    Scoring,
    Sector,
)
from garimpo.functions.bands import band_label, capital_bands
from garimpo.functions.registry import in_sector
from garimpo.functions.text import tokenize_name
from garimpo.learning.attributes import lead_attributes, with_feature_vector
from garimpo.learning.held_out import TrainingSet, compute_roc_auc
from garimpo.operators.extract import extract_sector, with_numeric_capital
from garimpo.operators.features import with_features
from garimpo.plans.scratch import materialize

logger = logging.getLogger(__name__)

# Every row is labelled, so half of the data is enough to train each model.
NUM_FOLDS = 2

_CLOSURE_PENALTY = 3.0
_LOOKALIKE_PENALTY = 3.0
_NUM_TOKEN_BUCKETS = 2**18
_NUM_TOKEN_FEATURES = 2**15


@dataclass(frozen=True)
class LookalikeResult:
    """Out-of-fold predictions and their ROC AUC."""

    predictions: DataFrame
    quality: float


def _predict_out_of_fold(
    df: DataFrame,
    key_col: str,
    label_col: str,
    prediction_col: str,
    penalty: float,
    seed: int,
) -> LookalikeResult:
    """Predict a boolean label out of fold from ``features``. The input must have one row per key."""
    training_set = TrainingSet(
        df.withColumn("label", F.col(label_col).cast("double")),
        key_col,
        NUM_FOLDS,
        penalty,
        seed,
    )
    predictions = training_set.with_held_out_chance(training_set.rows)
    predictions = materialize(
        predictions.select(
            key_col, label_col, F.col("chance").alias(prediction_col), "label"
        )
    )
    auc = compute_roc_auc(predictions, [prediction_col])[prediction_col]
    logger.info("Held-out area under the ROC curve of %s: %.3f", prediction_col, auc)
    return LookalikeResult(predictions.drop("label"), auc)


def estimate_closure_risk(
    establishments: DataFrame,
    companies: DataFrame,
    scoring: Scoring,
    sector: Sector = DEVELOPERS_SECTOR,
    seed: int = 0,
) -> LookalikeResult:
    """Predict the closure ``risk`` of each active or ``closed`` establishment in the sector.

    An active establishment with a high risk resembles the closed ones and is likely a dead lead.
    """
    sector_df = extract_sector(
        establishments,
        companies,
        replace(sector, statuses=(STATUS_ACTIVE, STATUS_CLOSED)),
    )
    leads = with_features(sector_df.filter("cnpj IS NOT NULL"), scoring)
    labelled_df = leads.groupBy("cnpj").agg(
        F.bool_or(F.col("situacao_cadastral") == STATUS_CLOSED).alias("closed"),
        F.max(lead_attributes()).alias("attributes"),
    )
    return _predict_out_of_fold(
        with_feature_vector(labelled_df),
        "cnpj",
        "closed",
        "risk",
        _CLOSURE_PENALTY,
        seed,
    )


def _hash_tokens(namespace: str, tokens: Column) -> Column:
    """Hash tokens into a fixed number of buckets, which bounds the set collected for even the largest chain."""
    return F.transform(
        tokens,
        lambda token: F.pmod(
            F.hash(F.lit(namespace), token), F.lit(_NUM_TOKEN_BUCKETS)
        ),
    )


def _company_token_hashes(companies: DataFrame) -> DataFrame:
    """Return one row per hashed company token: each legal name word, the legal form, size class and capital band."""
    token_hashes = F.concat(
        _hash_tokens("legal name", tokenize_name(F.col("razao_social"))),
        _hash_tokens("legal form", F.array("natureza_juridica")),
        _hash_tokens("size class", F.array("porte")),
        _hash_tokens(
            "capital band",
            F.array(band_label(F.col("capital_social"), capital_bands())),
        ),
    )
    exploded_df = with_numeric_capital(companies).select(
        "cnpj_basico", F.explode(token_hashes).alias("code")
    )
    return exploded_df.withColumn("registered", F.lit(True))


def _establishment_token_hashes(establishments: DataFrame, sector: Sector) -> DataFrame:
    """Return one row per hashed trade name word, and at least one, for each establishment with an accepted status."""
    return establishments.filter(
        F.col("situacao_cadastral").isin(*sector.statuses)
    ).select(
        "cnpj_basico",
        F.explode_outer(
            _hash_tokens("trade name", tokenize_name(F.col("nome_fantasia")))
        ).alias("code"),
        in_sector(sector).eqNullSafe(True).alias("in_sector"),
    )


def learn_sector_likeness(
    establishments: DataFrame,
    companies: DataFrame,
    sector: Sector = DEVELOPERS_SECTOR,
    seed: int = 0,
) -> LookalikeResult:
    """Score each active company's ``likeness`` to the companies labelled ``in_sector``.

    The features are the legal and trade name tokens, the legal form and the size. Activity codes are excluded.
    A company outside the sector with a high likeness is a prospect that the extract misses.
    """
    labelled_df = (
        _company_token_hashes(companies)
        .unionByName(
            _establishment_token_hashes(establishments, sector),
            allowMissingColumns=True,
        )
        .groupBy("cnpj_basico")
        .agg(
            F.collect_set("code").alias("codes"),
            F.bool_or("registered").alias("registered"),
            F.bool_or("in_sector").alias("in_sector"),
        )
        .filter("cnpj_basico IS NOT NULL AND registered AND in_sector IS NOT NULL")
    )
    hashing_tf = HashingTF(
        inputCol="codes",
        outputCol="features",
        numFeatures=_NUM_TOKEN_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(labelled_df).select(
        "cnpj_basico", "in_sector", "features"
    )
    return _predict_out_of_fold(
        features_df, "cnpj_basico", "in_sector", "likeness", _LOOKALIKE_PENALTY, seed
    )
