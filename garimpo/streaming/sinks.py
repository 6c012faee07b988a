"""Idempotent sinks: replaying a micro-batch leaves the output unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from garimpo.plans.ordering import descending, first_per_group
from garimpo.sources.batches import BatchedTable

BATCHES_PER_COMPACTION = 16


def write_once(table: BatchedTable, rows: DataFrame, batch: int) -> None:
    """Commit a batch idempotently. An already committed batch is still evaluated so that the streaming state advances."""
    if table.is_committed(batch):
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.write(rows, batch)


class UpsertTable:
    """A merge-on-read table with one row per key, where an upsert's cost is proportional to the rows it changes.

    Changed rows are appended and supersede older rows at read time. They are periodically compacted into a new
    base snapshot to keep reads fast. If ``combine`` is given, it reduces each key's rows to one instead of
    keeping the latest. It must be associative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._bases = BatchedTable(spark, f"{folder}/base", schema)
        self._changes = BatchedTable(spark, f"{folder}/changes", schema)
        self._combine = combine or (
            lambda rows: first_per_group(rows, key, descending("batch"))
        )
        self._batches_per_compaction = batches_per_compaction

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Insert or update ``rows``, which must be unique by key."""
        write_once(self._changes, rows, batch)
        if len(self._changes_since_base()) >= self._batches_per_compaction:
            self._bases.write(self.read(), batch)

    def read(self) -> DataFrame:
        base_df = self._bases.read(self._bases.committed()[-1:])
        row_versions = base_df.unionByName(
            self._changes.read(self._changes_since_base())
        )
        return self._combine(row_versions).drop("batch")

    def _changes_since_base(self) -> list[int]:
        base_batch = max(self._bases.committed(), default=-1)
        return [batch for batch in self._changes.committed() if batch > base_batch]
