"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.plans.scratch import materialize

# A key is hot if it has at least MIN_HOT_KEY_ROWS rows and at least 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100
NUM_SALTS = 512

TILE_ROWS = 500

# A table up to this size fits in a single task, so skew is not a concern.
_ONE_TASK_BYTES = 16 * 2**20
_SAMPLING_FACTOR = 100
_ROUTE_COLUMN = "_route"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that always lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining rows to their own aggregate, or grouping by the join key
    afterwards, silently disables this optimization. Adding a temporary hash column to the join keys gives this
    join its own partitioning. Spark still broadcasts a side that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    return (
        left.withColumn(_ROUTE_COLUMN, key_hash)
        .join(right.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *keys], how)
        .drop(_ROUTE_COLUMN)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that salts the known ``hot`` values of the last join key, or ``skew_join`` if none.

    Hot left rows are salted by ``spread_by`` and input partition ID, which also spreads exact duplicates and is
    stable across task retries. Hot right rows are replicated for every salt. AQE detects skew only by size in
    bytes, so prefer this to ``skew_join`` when expensive work follows the join.
    """
    if not hot:
        return skew_join(left, right, on, how)
    salt_count = F.when(F.col(on[-1]).isin(*hot), NUM_SALTS).otherwise(1)
    salted_left = left.withColumn(
        _ROUTE_COLUMN, F.pmod(F.hash(spread_by, F.spark_partition_id()), salt_count)
    )
    replicated_right = right.withColumn(
        _ROUTE_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_left.join(replicated_right, [*on, _ROUTE_COLUMN], how).drop(
        _ROUTE_COLUMN
    )


def find_hot_keys(rows: DataFrame, key: str, weight: Column) -> list[str]:
    """Return the hot values of the ``key`` column, counting each row as ``weight`` rows."""
    weights_with_total = (
        rows.rollup(key)
        .agg(F.sum(weight).alias("weight"))
        .filter(F.col("weight") >= MIN_HOT_KEY_ROWS)
    )
    top_keys = weights_with_total.orderBy(F.desc("weight")).head(MAX_HOT_KEYS + 1)
    return [
        value
        for value, key_weight in top_keys
        if value is not None and key_weight * MAX_HOT_KEYS >= top_keys[0].weight
    ]


def estimate_hot_keys(rows: DataFrame, key: str) -> list[str]:
    """Run ``find_hot_keys`` on a sample. Hot keys only control salting, so missing one cannot affect correctness."""
    if fits_in_one_task(rows):
        return []
    return find_hot_keys(
        rows.sample(1 / _SAMPLING_FACTOR, seed=0), key, F.lit(_SAMPLING_FACTOR)
    )


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate fits in one task. Does not trigger a Spark job."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _ONE_TASK_BYTES
    )


def _join_tiles(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join two DataFrames tile by tile. Both must hold each key's tile grid dimensions in ``_rows`` and ``_columns``."""

    def assign_tiles(
        side: DataFrame, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        # The output is far larger than the input, so tiles must not be broadcast or coalesced based on input size.
        num_partitions = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted = side.withColumn(
            salt_axis, F.pmod(F.xxhash64(*side.columns), salt_axis)
        )
        replicated = salted.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
        )
        return replicated.repartition(num_partitions, *key, "_rows", "_columns")

    left_tiles = assign_tiles(left, "_rows", "_columns")
    right_tiles = assign_tiles(right, "_columns", "_rows")
    return left_tiles.join(right_tiles.hint("merge"), [*key, "_rows", "_columns"]).drop(
        "_rows", "_columns"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run an inner join on many-to-many keys, whose output size AQE cannot predict.

    Each key is salted into tiles of about ``tile_rows`` by ``tile_rows``, which spreads its pairs across tasks.
    Both sides are scanned more than once, so materialize expensive inputs first.
    """
    rows, columns = (
        side.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).alias(name))
        for side, name in ((left, "_rows"), (right, "_columns"))
    )
    tile_counts = materialize(rows.join(columns, list(key)))
    return _join_tiles(
        skew_join(left, tile_counts, key), skew_join(right, tile_counts, key), key
    )


def self_join_pairs(
    rows: DataFrame, key: Sequence[str], member_column: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return every pair of distinct members per key as ``low`` and ``high``, tiled as in ``tiled_join``.

    Use this only when every such pair belongs in the result, never for candidate generation.
    """
    num_tiles = F.ceil(F.col("count") / tile_rows)
    tile_counts = (
        rows.groupBy(*key)
        .count()
        .filter("count > 1")
        .select(*key, num_tiles.alias("_rows"), num_tiles.alias("_columns"))
    )
    members = skew_join(rows.select(*key, member_column), tile_counts, key)
    left, right = (
        members.withColumnRenamed(member_column, alias) for alias in ("low", "high")
    )
    return (
        _join_tiles(left, right, key).filter("low < high").select(*key, "low", "high")
    )
