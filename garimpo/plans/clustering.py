"""Z-order clustering: sort a table to co-locate rows with similar values across several columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.constants import collection_literal
from garimpo.plans.ordering import ascending_order, sorted_evenly

# Each column is split into 2^RANK_BITS equal-frequency buckets, with boundaries estimated from about SAMPLE_ROWS rows.
RANK_BITS = 10
SAMPLE_ROWS = 20_000


def _bucketize(value: Column, boundaries: Column) -> Column:
    """Count the ascending boundaries that are at or below ``value``, using binary search. Null maps to bucket 0."""

    def search_step(bucket: Column, step: Column) -> Column:
        return F.when(
            value >= F.get(boundaries, bucket + step - 1), bucket + step
        ).otherwise(bucket)

    steps = collection_literal(
        [2**bit for bit in reversed(range(RANK_BITS))], "array<int>"
    )
    return F.aggregate(steps, F.lit(0), search_step)


def z_order_value(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Compute each row's position on a Z-order curve over up to six string or numeric columns.

    Interleaves the bits of ranks rather than raw values, so heavy tails and hot values do not dominate the curve.
    """
    num_buckets = 2**RANK_BITS
    selected = rows.select(*columns)
    sample = selected.sample(
        min(1.0, SAMPLE_ROWS / max(1, selected.count())), seed=0
    ).toArrow()
    interleave_lookup = [
        sum((rank >> bit & 1) << bit * len(columns) for bit in range(RANK_BITS))
        for rank in range(num_buckets)
    ]

    def encode_column(index: int, name: str, dtype: str) -> Column:
        values = sorted(sample[name].drop_null().to_pylist())
        boundaries = (
            [
                values[len(values) * bucket // num_buckets]
                for bucket in range(1, num_buckets)
            ]
            if values
            else []
        )
        rank = _bucketize(
            F.col(name), collection_literal(boundaries, f"array<{dtype}>")
        )
        return F.shiftleft(
            collection_literal(interleave_lookup, "array<bigint>")[rank], index
        )

    return reduce(
        lambda acc, bits: acc + bits,
        (encode_column(index, *column) for index, column in enumerate(selected.dtypes)),
    )


def z_ordered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort a table by ``z_order_value``. The input is scanned several times, so materialize it first if expensive.

    With *d* columns and *n* row groups, a narrow range filter on any one column reads about *n*^(1 - 1/*d*) row groups.
    """
    return sorted_evenly(
        rows.withColumn("_z", z_order_value(rows, columns)), ascending_order("_z")
    ).drop("_z")
