"""Tests for the machine learning jobs: held-out quality, reproducibility and label leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from garimpo import ScoreWeights
from garimpo.learning.conversion import (
    to_score_weights,
    fit_score_weights,
    fit_propensity,
    predict_propensity,
)
from garimpo.learning.personas import cluster_personas
from garimpo.learning.resemblance import estimate_closure_risk, learn_sector_likeness
from garimpo.queries import learning
from garimpo.queries.inputs import QueryInputs
from tests.support import assert_same_rows, current, run_reference_sql, collect_rows

DECIDED_OUTCOMES_SQL = (
    "(SELECT DISTINCT * FROM lead_outcomes WHERE converted IS NOT NULL)"
)


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def fit_newton(features, labels) -> np.ndarray:
    design_matrix = np.c_[np.ones(len(features)), features]
    penalty = np.diag([0.0] + [1.0] * 8)
    weights = np.zeros(9)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fitted_weights_match_l2_regularized_logistic_regression(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    features, labels = zip(
        *run_reference_sql(
            data_dir,
            f"SELECT terms, converted FROM scored JOIN {DECIDED_OUTCOMES_SQL} USING (cnpj)",
        )
    )
    coefficients_df = learning.score_weight_fit(spark, data_dir)
    names, coefficients, example_counts = zip(*collect_rows(coefficients_df))

    assert names == ("intercept", *ScoreWeights._fields) and set(example_counts) == {
        len(labels)
    }
    assert coefficients == pytest.approx(
        fit_newton(features, np.array(labels)), abs=0.01
    )
    assert sum(
        weight for weight in to_score_weights(coefficients_df) if weight > 0
    ) == pytest.approx(100)


def test_single_class_labels_return_no_weights(awkward, tmp_path):
    conversions = awkward.table("lead_outcomes").filter("converted")
    assert fit_score_weights(awkward.scored_leads, conversions, str(tmp_path)).isEmpty()


def test_propensity_beats_lead_score_on_held_out_data_and_saved_model_is_reusable(
    spark, sample_dir, tmp_path
):
    inputs = QueryInputs(spark, sample_dir)
    propensity = fit_propensity(
        inputs.scored_leads, inputs.table("lead_outcomes"), str(tmp_path)
    )
    max_scores = run_reference_sql(
        sample_dir,
        "SELECT cnpj, max(lead_score) FROM scored WHERE cnpj NOT NULL GROUP BY cnpj",
    )
    assert_same_rows(propensity.predictions.drop("probability"), max_scores)

    predictions_by_cnpj = {
        cnpj: values for cnpj, *values in collect_rows(propensity.predictions)
    }
    outcomes = run_reference_sql(
        sample_dir, f"SELECT cnpj, converted FROM {DECIDED_OUTCOMES_SQL}"
    )
    labels, scores, probabilities = zip(
        *(
            (converted, *predictions_by_cnpj[cnpj])
            for cnpj, converted in outcomes
            if cnpj in predictions_by_cnpj
        )
    )
    auc = {
        "probability": area_under_roc(labels, probabilities),
        "lead_score": area_under_roc(labels, scores),
    }
    assert auc["probability"] > max(0.66, auc["lead_score"])
    assert propensity.quality == pytest.approx(auc, abs=0.005)
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    saved_model_predictions = collect_rows(
        predict_propensity(inputs.scored_leads, str(tmp_path)), "cnpj", "probability"
    )
    assert (
        np.corrcoef(
            [
                (probability, predictions_by_cnpj[cnpj][1])
                for cnpj, probability in saved_model_predictions
            ],
            rowvar=False,
        )[0, 1]
        > 0.9
    )


def test_lead_label_does_not_leak_into_its_own_propensity(awkward, tmp_path):
    leads = awkward.scored_leads
    outcomes = awkward.table("lead_outcomes")
    target_cnpj = outcomes.dropna().join(leads, "cnpj").agg(F.min("cnpj")).first()[0]
    flipped_outcomes = outcomes.withColumn(
        "converted", F.col("converted") != F.col("cnpj").eqNullSafe(target_cnpj)
    )
    before, after = (
        dict(
            collect_rows(
                fit_propensity(leads, training_outcomes, str(tmp_path)).predictions,
                "cnpj",
                "probability",
            )
        )
        for training_outcomes in (outcomes, flipped_outcomes)
    )
    assert before[target_cnpj] == after[target_cnpj] and before != after


def test_closure_risk_ranks_closed_establishments_first(spark, sample_dir):
    labels_sql = """
        SELECT cnpj, bool_or(situacao_cadastral = '08')
        FROM typed_establishments SEMI JOIN empresas USING (cnpj_basico)
        WHERE situacao_cadastral IN ('02', '08') AND cnpj NOT NULL
          AND (cnae_principal = '4110700' OR contains(cnae_secundario, '4110700'))
        GROUP BY cnpj
    """
    rows = collect_rows(learning.closure_risk(spark, sample_dir))
    _, closed, risks = zip(*rows)
    assert_same_rows(
        [row[:2] for row in rows], run_reference_sql(sample_dir, labels_sql)
    )
    assert area_under_roc(closed, risks) > 0.67
    assert np.mean(risks) == pytest.approx(np.mean(closed), abs=0.03)


def test_lookalike_score_ranks_sector_companies_first(spark, sample_dir):
    labels_sql = """
        SELECT cnpj_basico, bool_or(in_sector IS TRUE)
        FROM typed_establishments SEMI JOIN empresas USING (cnpj_basico)
        WHERE situacao_cadastral = '02'
        GROUP BY cnpj_basico
    """
    rows = collect_rows(learning.sector_lookalikes(spark, sample_dir))
    _, in_sector, lookalike_scores = zip(*rows)
    assert_same_rows(
        [row[:2] for row in rows], run_reference_sql(sample_dir, labels_sql)
    )
    assert area_under_roc(in_sector, lookalike_scores) > 0.82


def test_edge_case_predictions_are_valid_and_independent_of_row_order(awkward):
    tables = [awkward.table("estabelecimentos"), awkward.table("empresas")]
    reordered = [df.orderBy(F.rand(3)).repartition(5) for df in tables]
    for fit in (
        learn_sector_likeness,
        lambda *inputs: estimate_closure_risk(*inputs, awkward.scoring),
    ):
        predictions = collect_rows(fit(*tables).predictions)
        assert all(0 <= probability <= 1 for *_, probability in predictions)
        assert_same_rows(fit(*reordered).predictions, predictions)


def test_personas_explain_most_variance_and_are_reproducible(
    spark, sample_dir, tmp_path
):
    rows = collect_rows(learning.lead_personas(spark, sample_dir))
    features = np.array([row[1] for row in rows])
    personas = np.array([row[2] for row in rows])
    expected = run_reference_sql(sample_dir, "SELECT cnpj, terms FROM scored")
    assert_same_rows(
        [(cnpj, *values) for cnpj, values, _ in rows],
        [(cnpj, *values) for cnpj, values in expected],
    )

    clusters = [features[personas == persona] for persona in range(8)]
    assert all(map(len, clusters))
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse < len(features) * features.var(axis=0).sum() / 2

    reordered = QueryInputs(spark, sample_dir).scored_leads.repartition(5)
    assert_same_rows(cluster_personas(reordered, str(tmp_path)), rows)
    centroids = [
        (persona, len(cluster), *map(float, cluster.mean(axis=0)))
        for persona, cluster in enumerate(clusters)
    ]
    assert_same_rows(
        spark.read.parquet(str(current(spark, tmp_path / "personas"))), centroids
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.score_weight_fit,
        learning.conversion_propensity,
        learning.closure_risk,
        learning.sector_lookalikes,
        learning.lead_personas,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
