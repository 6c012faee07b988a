"""Tests for the join, ordering and execution helpers: exact results and data skew handling."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from garimpo.errors import GarimpoError
from garimpo.plans import joins, ordering, scratch
from garimpo.plans.concurrency import run_concurrently
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    settings,
    table,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which a third of the rows have the key ``hot``."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    payload = F.sha1(F.col("id").cast("string"))
    return spark.range(0, NUM_ROWS, numPartitions=8).select(
        key.alias("key"), payload.alias("load")
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_enables_aqe_skew_handling_when_joining_an_aggregate(
    spark, skewed, as_if_large
):
    low_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key_counts_df = skewed.groupBy("key").count()
    with settings(spark, low_thresholds):
        assert "skew=true" not in get_executed_plan(skewed.join(key_counts_df, "key"))
        assert "skew=true" in get_executed_plan(
            joins.skew_join(skewed, key_counts_df, "key")
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(
    spark, skewed, as_if_large, how
):
    right_df = (
        skewed.select("key")
        .distinct()
        .filter("key != '1'")
        .withColumn("copy", F.explode(F.lit([1, 2])))
    )
    salted_df = joins.salted_join(
        skewed, right_df, ["key"], ["hot", "absent"], "load", how
    )
    unsalted_df = skewed.join(right_df, "key", how)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )
    assert largest_task_share(salted_df) < 0.2 < 0.33 < largest_task_share(unsalted_df)


def test_hot_keys_are_estimated_only_for_large_tables(spark, skewed):
    assert joins.find_hot_keys(skewed, "key", F.lit(1)) == ["hot"]
    assert joins.estimate_hot_keys(skewed, "key") == []
    large_df = spark.range(3_000_000).selectExpr("string(if(id % 3 > 0, id, 0)) AS key")
    assert joins.estimate_hot_keys(large_df, "key") == ["0"]


def test_self_join_spreads_large_group_across_partitions(spark):
    members = [("large", n) for n in range(120)] + [
        ("small", 1),
        ("small", 2),
        ("lone", 3),
    ]
    pairs_df = joins.self_join_pairs(
        table(spark, "key string, member int", members), ["key"], "member", tile_rows=10
    )
    assert_same_rows(
        pairs_df,
        [
            (key, a, b)
            for key, a in members
            for other_key, b in members
            if key == other_key and a < b
        ],
    )
    assert largest_task_share(pairs_df) < 0.3


def test_row_numbers_are_consecutive_and_duplicates_are_spread_across_partitions(
    spark, skewed, as_if_large
):
    numbered_df, row_count = ordering.add_row_numbers(
        skewed.select("key"), ordering.descending("key")
    )
    keys = sorted((key for (key,) in collect_rows(skewed, "key")), reverse=True)
    assert row_count == NUM_ROWS
    assert collect_rows(numbered_df) == list(enumerate(keys, start=1))
    assert largest_task_share(numbered_df) < 0.25


def test_ordering_puts_nulls_last_and_compares_code_points(spark):
    names_df = table(
        spark, "name string", [(None,), ("é",), ("Z",), ("a",), ("�",), ("🙂",)]
    )
    expected = list(enumerate(["Z", "a", "é", "�", "🙂", None], start=1))
    assert (
        collect_rows(
            ordering.add_row_numbers(names_df, ordering.ascending_order("name")).rows
        )
        == expected
    )
    assert collect_rows(
        ordering.top_k_with_position(names_df, ordering.descending("name"), 2)
    ) == [(1, "🙂"), (2, "�")]


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = get_executed_plan(
        ordering.top_k_per_group(skewed, ["key"], ordering.ascending_order("load"), 10)
    )
    assert "row_number(), 10, Partial" in plan


def test_value_ranks_match_brute_force_counts(spark, as_if_large):
    rng = random.Random(0)
    choices = [0.0, -3.5, 1e300, -1e300, *(1000 + n / 7 for n in range(60))]
    rows = [(rng.choice("ab"), rng.choice(choices)) for _ in range(500)]
    expected = []
    for group, value in set(rows):
        group_values = [other for other_group, other in rows if other_group == group]
        expected.append(
            (
                group,
                value,
                sum(other < value for other in group_values),
                group_values.count(value),
                len(group_values),
            )
        )
    assert_same_rows(
        ordering.compute_value_ranks(
            table(spark, "g string, v double", rows), "g", "v"
        ),
        expected,
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GarimpoError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(4)]) == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
