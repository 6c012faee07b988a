"""Sorting, ranking and row numbering without moving a whole table, or a skewed group, into a single task."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garimpo.functions.constants import collection_literal
from garimpo.plans.scratch import checkpoint, materialize

# monotonically_increasing_id stores the partition ID in its upper bits and the row offset in the lower 33.
_ROW_BITS = 33
_BUCKETS_PER_LOG_UNIT = 256


class SortKey(NamedTuple):
    """A sort column and its direction. Nulls always sort last."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return (
            F.desc_nulls_last(self.name)
            if self.descending
            else F.asc_nulls_last(self.name)
        )

    def sql(self) -> str:
        return f"{self.name} {'DESC' if self.descending else 'ASC'} NULLS LAST"


SortOrder = tuple[SortKey, ...]


class Numbered(NamedTuple):
    """Sorted rows with a leading ``position`` column, and their row count."""

    rows: DataFrame
    row_count: int

    def select(self, *columns: str) -> "Numbered":
        """Select ``position`` and the given columns."""
        return Numbered(self.rows.select("position", *columns), self.row_count)


def ascending_order(*names: str) -> SortOrder:
    return tuple(SortKey(name) for name in names)


def descending(*names: str) -> SortOrder:
    return tuple(SortKey(name, descending=True) for name in names)


def with_tiebreakers(order: SortOrder, names: Iterable[str]) -> SortOrder:
    """Append the given columns to a sort order, unless already present, so that only identical rows tie."""
    existing_names = {key.name for key in order}
    return order + ascending_order(
        *(name for name in dict.fromkeys(names) if name not in existing_names)
    )


def sort_rows(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows. When followed by ``limit``, Spark runs this as a top-k without a full sort."""
    return rows.orderBy(*(key.column() for key in order))


def sorted_evenly(
    rows: DataFrame, order: SortOrder, folders: Sequence[str] = ()
) -> DataFrame:
    """Sort a table globally, salting the sort key so that a long run of ties can span several tasks.

    The input partition ID is the last sort key. Unlike a random salt, it is stable across task retries.
    ``folders`` lists the partition columns of a subsequent write. They lead the sort in Spark's default
    direction, so the writer preserves the order instead of sorting again.
    """
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*folders, *(key.column() for key in order), "_origin").drop(
        "_origin"
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position`` in the group.

    Spark also applies a limit of up to 1,000 before the shuffle, so each task sends few rows for a skewed group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*(key.column() for key in order))
    ranked = rows.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= limit
    )
    return ranked.withColumn("position", F.col("position").cast("long"))


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, group_cols, order, 1).drop("position")


def top_k_with_position(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. The unpartitioned window runs on those rows only."""
    position = F.row_number().over(Window.orderBy(*(key.column() for key in order)))
    return (
        sort_rows(rows, order)
        .limit(limit)
        .select(position.cast("long").alias("position"), "*")
    )


def add_row_numbers(rows: DataFrame, order: SortOrder) -> Numbered:
    """Assign consecutive row numbers, starting at 1, to a whole table.

    The table is range-sorted and checkpointed, which pins each row to a partition. A row's position is then
    its offset in that partition plus the sizes of the preceding partitions; only those sizes are collected.
    """
    indexed = checkpoint(
        sorted_evenly(rows, order).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    row_offset = F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)

    sizes = dict(indexed.groupBy(partition_id).count().collect())
    starts = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    partition_start = collection_literal(starts, "array<bigint>")[partition_id]
    return Numbered(
        indexed.select((partition_start + row_offset).alias("position"), *rows.columns),
        sum(sizes.values()),
    )


def add_row_numbers_per_group(
    rows: DataFrame, group_col: str
) -> tuple[DataFrame, dict[str, int]]:
    """Assign a 1-based ``position`` in input order within each group of a low-cardinality string column.

    As in ``add_row_numbers``, only a summary per group and partition is collected. Also returns each group's size.
    """
    row_id = F.monotonically_increasing_id()
    sorted_by_group = rows.withColumn("_slot", row_id).sortWithinPartitions(
        group_col, "_slot"
    )
    indexed = materialize(sorted_by_group.withColumn("_slot", row_id))
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")

    partition_stats = sorted(
        indexed.groupBy(partition_id, group_col)
        .agg(F.min("_slot"), F.count("*"))
        .collect()
    )
    group_sizes = Counter()
    num_partitions = partition_stats[-1][0] + 1 if partition_stats else 0
    offsets = {
        name: [0] * num_partitions
        for name in {name for _, name, _, _ in partition_stats}
    }
    for index, name, first_row_id, size in partition_stats:
        offsets[name][index] = group_sizes[name] + 1 - first_row_id
        group_sizes[name] += size
    position = (
        F.col("_slot")
        + collection_literal(offsets, "map<string, array<bigint>>")[F.col(group_col)][
            partition_id
        ]
    )
    return indexed.select(position.alias("position"), *rows.columns), dict(group_sizes)


def compute_value_ranks(rows: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """For each distinct value in a group, count the rows ``below`` it, those ``tied`` with it and the group ``total``.

    Rows are aggregated by value first, so ties add no cost. The cumulative count is then computed in two stages,
    within narrow value buckets and across them, so no task has to sort all the values of a large group.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    counts = (
        rows.groupBy(group_col, value_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("_range", bucket)
    )

    group_window = Window.partitionBy(group_col)
    bucket_counts = (
        counts.groupBy(group_col, "_range")
        .agg(F.sum("tied").alias("_rows"))
        .select(
            group_col,
            "_range",
            (
                F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_rows")
            ).alias("_below_range"),
            F.sum("_rows").over(group_window).alias("total"),
        )
    )
    below_in_bucket = F.sum("tied").over(
        Window.partitionBy(group_col, "_range").orderBy(value_col)
    ) - F.col("tied")
    below = (F.col("_below_range") + below_in_bucket).alias("below")
    return counts.join(bucket_counts, [group_col, "_range"]).select(
        group_col, value_col, below, "tied", "total"
    )
