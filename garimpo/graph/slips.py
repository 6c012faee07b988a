"""Detect typo variants among names that share an id, without transitively merging distinct names.

A name that outranks all its neighbours by support is *canonical*. Each neighbour maps to at most one canonical name,
and matches are never chained. If one word of a canonical name has several different typos, only the best supported is
accepted: LIMA and LANA may each be a typo of LINA, but not of each other. Transpositions are always accepted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.joins import skew_join
from garimpo.plans.key_filter import build_bloom_filter, estimate_filter_words
from garimpo.plans.ordering import ascending_order, descending, first_per_group
from garimpo.plans.scratch import materialize, materialize_with_count

# Shorter words must match exactly, since adding or removing one letter makes a different word.
MIN_TYPO_WORD_LENGTH = 4

_NAME_PRIORITY_ORDER = descending("support", "links") + ascending_order("name")


def _deletion_hashes(word: Column, word_index: Column) -> Column:
    """Return the hashes of a word and of its single-character deletions.

    Two words share a hash if they differ by one substitution, deletion, insertion or transposition. The last letter of
    the first name is never deleted, since it distinguishes MARIO from MARIA.
    """
    positions = F.sequence(F.lit(1), F.length(word) - (word_index == 0).cast("int"))
    deletions = F.transform(
        positions, lambda position: F.xxhash64(F.overlay(word, F.lit(""), position, 1))
    )
    exact = F.array(F.xxhash64(word))
    return F.when(
        F.length(word) >= MIN_TYPO_WORD_LENGTH, F.array_union(exact, deletions)
    ).otherwise(exact)


def _filter_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep all rows with a duplicate key, plus some Bloom filter false positives. Only key hashes are shuffled."""
    key_hash = F.xxhash64(*key_cols)
    duplicate_keys, count = materialize_with_count(
        df.groupBy(key_hash.alias("key")).count().filter("count > 1").select("key")
    )
    return df.filter(
        build_bloom_filter(duplicate_keys, "key", estimate_filter_words(count))(
            key_hash
        )
    )


def build_typo_keys(names: DataFrame, only_with_rivals: bool = False) -> DataFrame:
    """Build blocking keys, one narrow row per letter of each name. Names one typo apart share a ``form`` key.

    Args:
        only_with_rivals: Skip most words that cannot share a key because no other name matches the remaining words.
    """
    words = F.split("text", " ")
    word_hashes = F.transform(words, lambda word, index: F.xxhash64(index, word))
    all_words_hash = F.aggregate(
        word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    anagram_hash = F.xxhash64(F.sort_array(F.split("text", "")))
    # Materialize the hashes first, or Spark would recompute them for every exploded word.
    hashed_names = materialize(
        names.withColumns(
            {
                "name": F.xxhash64("text"),
                "letters": anagram_hash,
                "all_words": all_words_hash,
            }
        )
    )
    exploded_words = hashed_names.select(
        "*", F.posexplode(words).alias("place", "word")
    )
    other_words_hash = F.col("all_words").bitwiseXOR(F.xxhash64("place", "word"))
    candidates = exploded_words.withColumn("others", other_words_hash)
    if only_with_rivals:
        candidates = _filter_duplicate_candidates(
            candidates, ["mask", "place", "others"]
        )
    candidates = candidates.withColumn(
        "slip", F.explode(_deletion_hashes(F.col("word"), F.col("place")))
    )
    blocking_key = F.xxhash64("others", "place", "slip").alias("form")
    return candidates.select(
        "mask", "name", "letters", "support", "place", blocking_key
    )


def find_typo_corrections(names: DataFrame) -> DataFrame:
    """Map each misspelled ``name`` within a ``mask`` to the ``intended`` name. Both are hashes of the name text.

    Args:
        names: Distinct rows of ``mask`` and ``text``, with their ``support``: how often the name occurs under the id.
    """
    block_key = ["mask", "form"]
    name_key = ["mask", "name"]
    typo_keys = materialize(
        _filter_duplicate_candidates(
            build_typo_keys(names, only_with_rivals=True), block_key
        )
    )
    shared_keys = materialize(
        skew_join(
            typo_keys,
            typo_keys.groupBy(*block_key).count().filter("count > 1"),
            block_key,
            "left_semi",
        )
    )
    with_link_counts = shared_keys.join(
        shared_keys.groupBy(*name_key).agg(F.count("*").alias("links")), name_key
    )

    top_per_block = materialize(
        first_per_group(with_link_counts, block_key, _NAME_PRIORITY_ORDER)
    )
    canonical_names = (
        top_per_block.groupBy(*name_key, "links").count().filter("count = links")
    )
    canonical_keys = top_per_block.join(canonical_names, name_key, "left_semi").drop(
        "place"
    )
    variants = shared_keys.selectExpr(
        *block_key,
        "place",
        "name AS follower",
        "letters AS own_letters",
        "support AS votes"
    )
    candidate_pairs = skew_join(variants, canonical_keys, block_key).filter(
        "follower != name"
    )
    best_matches = materialize(
        first_per_group(
            candidate_pairs,
            ["mask", "follower"],
            _NAME_PRIORITY_ORDER + ascending_order("form"),
        )
    )

    transpositions = best_matches.filter("letters = own_letters")
    other_edits = best_matches.filter("letters != own_letters")
    edit_support = other_edits.groupBy(*name_key, "place", "form").agg(
        F.sum("votes").alias("support")
    )
    accepted_keys = first_per_group(
        edit_support,
        [*name_key, "place"],
        descending("support") + ascending_order("form"),
    ).select(*block_key)
    corrections = transpositions.unionByName(
        skew_join(other_edits, accepted_keys, block_key, "left_semi")
    )
    return corrections.selectExpr("mask", "follower AS name", "name AS intended")
