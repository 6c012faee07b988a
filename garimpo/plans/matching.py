"""Match many substring searches against a large table without a cross join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from garimpo.plans.joins import skew_join

MAX_INLINE_SEARCHES = 200
_NGRAM_LENGTHS = (8, 4, 2, 1)


def _prefix_ngram(needle: Column) -> Column:
    """Return the needle's longest prefix with a supported n-gram length, or an empty string for an empty needle."""
    prefixes = (
        F.when(F.length(needle) >= length, needle.substr(1, length))
        for length in _NGRAM_LENGTHS
    )
    return F.coalesce(*prefixes, F.lit(""))


def _distinct_ngrams(haystack: Column) -> Column:
    """Return every distinct n-gram of the text that ``_prefix_ngram`` could produce."""
    ngrams = (
        F.regexp_extract_all(haystack, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in _NGRAM_LENGTHS
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), *ngrams))


def match_searches(
    df: DataFrame,
    searches: DataFrame,
    predicate: Callable[[Column], Column],
    needle: Column,
    haystack: Column,
    max_inline: int = MAX_INLINE_SEARCHES,
) -> DataFrame:
    """Return one row per matching (row, search) pair, with the columns of both.

    Up to ``max_inline`` searches are inlined as a literal, so the table is scanned once without a shuffle.
    A larger batch is joined on an n-gram that every match must contain, then filtered with the full predicate.

    Args:
        df: The table to search.
        searches: One row per search. Its column names must not overlap with those of ``df``.
        predicate: Takes a search as a struct and returns whether the current row satisfies it.
        needle: Non-null search text that occurs literally in the ``haystack`` of every matching row.
        haystack: Non-null text of a row.
        max_inline: The maximum number of searches to inline in the query plan.
    """
    first_searches = searches.select(F.to_json(F.struct("*"))).head(max_inline + 1)
    if len(first_searches) <= max_inline:
        searches_json = "[" + ",".join(search[0] for search in first_searches) + "]"
        inline_searches = F.from_json(F.lit(searches_json), ArrayType(searches.schema))
        matched = df.withColumn(
            "_search", F.explode(F.filter(inline_searches, predicate))
        )
    else:
        search_ngrams = searches.select(
            F.struct("*").alias("_search"), _prefix_ngram(needle).alias("_gram")
        )
        row_ngrams = df.withColumn("_gram", F.explode(_distinct_ngrams(haystack)))
        matched = skew_join(row_ngrams, search_ngrams, "_gram").filter(
            predicate(F.col("_search"))
        )
    return matched.select("_search.*", *df.columns)
