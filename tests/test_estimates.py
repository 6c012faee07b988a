"""Tests that approximate aggregates and samples stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from garimpo.operators.exclusion import sample_excluded_leads
from garimpo.operators.reports import CAPITAL_PERCENTILES, estimate_capital_quantiles
from garimpo.queries import registry, reports, views
from tests.support import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_capital_quantiles_are_within_rank_error(spark, data_dir):
    capitals = dict(
        run_reference_sql(
            data_dir, "SELECT uf, list(capital_social) FROM extracted GROUP BY uf"
        )
    )
    estimates = collect_rows(reports.approx_capital_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(uf, p, len(capitals[uf])) for uf in capitals for p in CAPITAL_PERCENTILES],
    )
    for uf, percent, lead_count, estimate in estimates:
        assert (
            sum(capital < estimate for capital in capitals[uf])
            <= (percent / 100 + 0.005) * lead_count + 1
        )
        assert (
            sum(capital <= estimate for capital in capitals[uf])
            >= (percent / 100 - 0.005) * lead_count - 1
        )


def test_capital_quantiles_stay_accurate_across_many_partitions(spark):
    row_count = 1_000_003
    permuted_capital_expr = f"double(id * 7919 % {row_count}) AS capital_social"
    leads = spark.range(0, row_count, numPartitions=64).selectExpr(
        "'SP' AS uf", permuted_capital_expr
    )
    for percent, estimate in collect_rows(
        estimate_capital_quantiles(leads), "percent", "capital_estimate"
    ):
        assert estimate / row_count == pytest.approx(percent / 100, abs=0.005)


def test_market_reach_is_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT (cnae_principal, if(grouping(uf) = 1, 'national', 'state'), uf, count(*)),
               (count(DISTINCT cnpj_basico), count(DISTINCT nullif(telefone, '')))
        FROM typed_establishments
        WHERE situacao_cadastral = '02' AND cnae_principal IS NOT NULL
        GROUP BY cnae_principal, ROLLUP (uf)
    """
    expected = dict(run_reference_sql(data_dir, exact_counts_sql))
    estimates = collect_rows(registry.approx_market_reach(spark, data_dir))
    assert_same_rows([row[:4] for row in estimates], expected)
    for row in estimates:
        assert row[4:] == pytest.approx(expected[row[:4]], rel=0.05, abs=2)


def test_review_sample_draws_up_to_fifty_rows_uniformly_per_stratum(spark, data_dir):
    strata_sql = "SELECT motivo_exclusao, list(DISTINCT cnpj) FROM scored WHERE motivo_exclusao || cnpj NOT NULL GROUP BY 1"
    strata = {
        reason: sorted(ids) for reason, ids in run_reference_sql(data_dir, strata_sql)
    }
    sampled_indices = defaultdict(list)
    for reason, cnpj, stratum_size in collect_rows(
        views.exclusion_review_sample(spark, data_dir)
    ):
        assert stratum_size == len(strata[reason])
        sampled_indices[reason].append(strata[reason].index(cnpj))
    for reason, ids in strata.items():
        assert (
            len(sampled_indices[reason])
            == len(set(sampled_indices[reason]))
            == min(50, len(ids))
        )
        assert (
            len(ids) < 200
            or 10
            <= sum(index < len(ids) / 2 for index in sampled_indices[reason])
            <= 40
        )


def test_review_sample_depends_on_seed_but_not_row_order_or_duplicates(awkward_leads):
    shuffled = awkward_leads.union(awkward_leads).orderBy(F.rand(1))
    sample = collect_rows(sample_excluded_leads(awkward_leads, per_reason=5, seed=7))
    assert_same_rows(sample_excluded_leads(shuffled, per_reason=5, seed=7), sample)
    assert set(
        collect_rows(sample_excluded_leads(awkward_leads, per_reason=5, seed=8))
    ) != set(sample)
