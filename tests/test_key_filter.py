"""Tests that the join-key Bloom filter has no false negatives and avoids a full registry shuffle for small sectors."""

import pytest
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.operators.extract import extract_partners, extract_sector
from garimpo.plans import joins
from garimpo.plans.key_filter import build_bloom_filter
from garimpo.plans.scratch import materialize
from garimpo.queries import registry
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    establishment,
    collect_plan_metrics,
)


@pytest.fixture
def nothing_is_small(monkeypatch, as_if_large):
    monkeypatch.setattr(joins, "_ONE_TASK_BYTES", 0)


@pytest.mark.parametrize("keys", [0, 1, 50_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    df = spark.range(200_000).withColumn("key", F.col("id").cast("string"))
    filtered_df = df.filter(
        build_bloom_filter(df.filter(F.col("id") < keys), "key")(F.col("key"))
    )
    assert filtered_df.filter(F.col("id") < keys).count() == keys
    assert filtered_df.count() - keys < 0.02 * 200_000


def test_bloom_filter_passes_all_rows_when_keys_exceed_capacity(spark):
    df = spark.range(10_000)
    assert (
        df.filter(
            build_bloom_filter(df.filter("id < 5000"), "id", most_words=4)(F.col("id"))
        ).count()
        == 10_000
    )


def test_small_sector_shuffles_few_unmatched_companies_and_partners(
    spark, nothing_is_small
):
    def make_registry_df(schema, **columns):
        columns["cnpj_basico"] = F.col("id")
        fields = (
            F.lit(columns.get(name)).cast("string").alias(name) for name in schema.names
        )
        return materialize(spark.range(100_000).select(*fields))

    sparse_sector_cnae = F.when(F.col("id") % 100 == 0, "4110700")
    establishments = make_registry_df(
        schemas.ESTABLISHMENTS, **establishment("", cnae_principal=sparse_sector_cnae)
    )
    extract = extract_sector(establishments, make_registry_df(schemas.COMPANIES))
    partners = extract_partners(establishments, make_registry_df(schemas.RAW_PARTNERS))

    for df, marker_column in [(extract, "razao_social"), (partners, "nome_socio")]:
        assert_same_rows(
            df.select("cnpj_basico"), [(str(root),) for root in range(0, 100_000, 100)]
        )
        assert (
            1000
            <= max(
                collect_plan_metrics(
                    df, "ShuffleExchangeExec", "shuffleRecordsWritten", marker_column
                )
            )
            < 2500
        )


@pytest.mark.parametrize("query", [registry.sector_extract, registry.sector_partners])
def test_bloom_filter_preserves_results_on_edge_case_data(
    spark, awkward_dir, nothing_is_small, query
):
    assert_same_rows(
        query(spark, awkward_dir), get_expected_rows(awkward_dir, query.__name__)
    )
