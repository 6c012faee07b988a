"""Fuzzy matching on legal names, which often finds sister companies that have no partner in common."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.joins import self_join_pairs, skew_join, tiled_join
from garimpo.plans.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)


def _build_word_sets(companies: DataFrame) -> DataFrame:
    """Build ``name`` per company: the distinct uppercase words of its minimum legal name, sorted and joined."""
    words = F.array_remove(
        F.array_distinct(F.split(F.upper(F.min("razao_social")), " ")), ""
    )
    word_sets = companies.groupBy("cnpj_basico").agg(
        F.array_join(F.sort_array(words), " ").alias("name")
    )
    return word_sets.filter("name != ''")


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` in exact arithmetic."""
    return F.floor(
        (size * share.numerator + share.denominator - 1) / share.denominator
    ).cast("int")


def _prefix_filter_keys(words: Column, min_overlap: Column) -> Column:
    """Build blocking keys such that two names with ``min_overlap`` words in common share at least one key.

    Under a global word order, the first two shared words fall within a prefix of length ``size - min_overlap + 2``.
    """
    prefix = F.slice(words, 1, F.size(words) - min_overlap + 2)
    return F.flatten(
        F.transform(
            prefix,
            lambda second, index: F.transform(
                F.slice(words, 1, index), lambda first: F.xxhash64(first, second)
            ),
        )
    )


def _find_similar_word_sets(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct word sets that meet the threshold, as ``name``, ``other`` and ``similarity``.

    Uses an exact prefix filter on pairs of each name's rarest words (Wang, Li and Feng, "Can we beat the
    prefix filtering?", SIGMOD 2012), so common words such as LTDA never generate candidate pairs on their own.
    """
    min_word_count = int(threshold / (1 - threshold))
    eligible_names = (
        names.select("name")
        .filter(F.size(F.split("name", " ")) >= min_word_count)
        .distinct()
    )
    occurrences = eligible_names.withColumn("word", F.explode(F.split("name", " ")))
    frequencies = occurrences.groupBy("word").count()
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    tokenized = materialize(
        skew_join(occurrences, frequencies, "word")
        .groupBy("name")
        .agg(rarest_first.alias("words"))
    )

    words, size = F.col("words"), F.size("words")
    longer_keys = _prefix_filter_keys(words, _ceil_fraction(size, threshold))
    shorter_keys = _prefix_filter_keys(
        words, _ceil_fraction(size, 2 * threshold / (1 + threshold))
    )
    longer = tokenized.select(
        "name", size.alias("size"), F.explode(longer_keys).alias("key")
    )
    shorter = tokenized.select(
        F.col("name").alias("other"),
        size.alias("other_size"),
        F.explode(shorter_keys).alias("key"),
    )
    candidates = tiled_join(longer, shorter, ["key"]).filter(
        "other_size < size OR (other_size = size AND other < name)"
    )

    intersection_size = F.size(
        F.array_intersect(F.split("name", " "), F.split("other", " "))
    )
    union_size = F.col("size") + F.col("other_size") - intersection_size
    matches = candidates.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "name", "other", (intersection_size / union_size).alias("similarity")
    ).distinct()


def find_similar_names(
    companies: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all pairs of companies whose names have a word-level Jaccard similarity of at least ``threshold``.

    Identical word sets are deduplicated before comparison and expanded back to companies only in the result.
    """
    if not Fraction(1, 2) < threshold < 1:
        raise ValueError("The threshold must lie between one half and one.")
    names = materialize(_build_word_sets(companies))
    exact_matches = self_join_pairs(names, ["name"], "cnpj_basico").select(
        "low", "high", F.lit(1.0)
    )

    with_first_company = materialize(
        tiled_join(
            materialize(_find_similar_word_sets(names, threshold)), names, ["name"]
        )
    )
    company_pairs = tiled_join(
        with_first_company, names.toDF("other_company", "other"), ["other"]
    )
    id_columns = ("cnpj_basico", "other_company")
    fuzzy_matches = company_pairs.select(
        F.least(*id_columns), F.greatest(*id_columns), "similarity"
    )
    return exact_matches.union(fuzzy_matches).toDF(
        "company_a", "company_b", "similarity"
    )
