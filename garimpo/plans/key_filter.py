"""A Bloom filter on join keys that drops most non-matching rows of a large table before the shuffle.

Spark only injects a runtime Bloom filter when it estimates the other side to be very small. This one is built from
the actual keys. Each key sets four bits in one 64-bit word, so a lookup is a single array access in generated code.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.joins import fits_in_one_task

# The filter is sent to every executor, so it is capped at this many words (32 MiB) regardless of the key count.
MAX_FILTER_WORDS = 2**22
# The filter is halved while its fill ratio stays within this target, giving a false positive rate of about 1%.
_TARGET_FILL_RATIO = 0.3
# Above this fill ratio (about 100 million keys), there are too many false positives to justify sending the filter.
_MAX_FILL_RATIO = 0.8
_BITS_PER_KEY = 4

KeyPredicate = Callable[[Column], Column]


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the low bits of its hash) and bit mask (from the high bits)."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    return key_hash.bitwiseAND(num_words - 1).cast("int"), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _fill_ratio(words: np.ndarray) -> float:
    return np.bitwise_count(words.view(np.uint64)).mean() / 64


def build_bloom_filter(
    keys_df: DataFrame, key_col: str, most_words: int = MAX_FILTER_WORDS
) -> KeyPredicate:
    """Build a Bloom filter in one pass over the keys and return its membership predicate.

    The predicate is true for every value of ``key_col``, plus a few false positives. The words are aggregated in Spark
    at the maximum size, a power of two, and only then folded down to the size the keys need. If the keys saturate
    even the maximum size, the predicate is always true.
    """
    word_index, mask = _word_index_and_mask(F.col(key_col), most_words)
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(min(most_words, 2 ** len(nonzero_words).bit_length()), np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % len(words),
        nonzero_words["bits"].to_numpy(),
    )
    if _fill_ratio(words) > _MAX_FILL_RATIO:
        return lambda key: F.lit(True)
    while (
        len(words) > 1
        and _fill_ratio(halved := np.bitwise_or(*np.split(words, 2)))
        <= _TARGET_FILL_RATIO
    ):
        words = halved

    # Use a scalar subquery rather than a literal to keep the words out of the query plan string.
    words_df = keys_df.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    )

    def might_contain(key: Column) -> Column:
        word_index, mask = _word_index_and_mask(key, len(words))
        return F.bitwise_not(F.get(words_df.scalar(), word_index)).bitwiseAND(mask) == 0

    return might_contain


def estimate_filter_words(num_keys: int) -> int:
    """Estimate ``most_words`` for a key count. A smaller value means ``build_bloom_filter`` collects less data."""
    return min(
        MAX_FILTER_WORDS,
        2 ** int(num_keys * _BITS_PER_KEY / (64 * _TARGET_FILL_RATIO)).bit_length(),
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose key appears in ``keys_df``, plus a few false positives; an exact join must follow.

    A table that fits in one task is returned unchanged, since it does not justify a pass over the keys.
    """
    return (
        df
        if fits_in_one_task(df)
        else df.filter(build_bloom_filter(keys_df, key_col)(F.col(key_col)))
    )
