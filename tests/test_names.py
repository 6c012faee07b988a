"""Tests for the name-similarity join against a brute-force pairwise comparison, using synthetic names."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from garimpo.operators.names import find_similar_names
from tests.support import assert_same_rows, table


def generate_similar_names(seed: int) -> dict[str, set[str]]:
    """Generate clusters of similar names by dropping and adding a few tokens to base names of 1 to 30 tokens."""
    rng = random.Random(seed)
    vocabulary = [f"W{index}" for index in range(60)]
    names = []
    for size in range(1, 31):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(10):
            retained_tokens = rng.sample(
                base_tokens, max(1, size - rng.randrange(2 + size // 5))
            )
            names.append(
                {
                    *retained_tokens,
                    *rng.sample(vocabulary, rng.randrange(2 + size // 10)),
                }
            )
    return {f"{index:04}": tokens for index, tokens in enumerate(names)}


@pytest.mark.parametrize("threshold", [Fraction(2, 3), Fraction(4, 5), Fraction(9, 10)])
def test_matches_brute_force_jaccard_similarity(spark, threshold):
    names = generate_similar_names(seed=0)
    similarities = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(names.items(), 2)
    )
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= threshold
    ]
    companies_df = table(
        spark,
        "cnpj_basico string, razao_social string",
        [(k, " ".join(v)) for k, v in names.items()],
    )
    assert_same_rows(find_similar_names(companies_df, threshold), expected)


def test_common_tokens_generate_no_candidate_pairs(spark):
    """All names share four of their five tokens, so a pairwise comparison would produce five billion pairs."""
    name_expr = (
        "concat('N', id, ' EMPREENDIMENTOS IMOBILIARIOS SPE LTDA') AS razao_social"
    )
    assert find_similar_names(
        spark.range(100_000).selectExpr("string(id) AS cnpj_basico", name_expr)
    ).isEmpty()


def test_rejects_threshold_reachable_with_one_shared_token(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_names(
            table(spark, "cnpj_basico string, razao_social string", []), Fraction(1, 2)
        )


def test_pairs_of_frequent_similar_names_are_spread_across_partitions(spark):
    companies_df = spark.range(4000).selectExpr(
        "string(id) AS cnpj_basico", "if(id < 2000, 'A B C D', 'A B C D E')"
    )
    fuzzy_matches_df = find_similar_names(
        companies_df.toDF("cnpj_basico", "razao_social")
    ).filter("similarity < 1")
    partition_sizes = [
        size
        for _, size in fuzzy_matches_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 2000
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
