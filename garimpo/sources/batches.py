"""Parquet tables appended to in numbered, atomically committed batches, so jobs can recover from any interruption."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from garimpo.schemas import LONG
from garimpo.sources import files
from garimpo.sources.formats import create_empty_df, write_parquet


@dataclass(frozen=True)
class BatchedTable:
    """A table partitioned as ``attempt=<k>/batch=<n>``. A batch is visible only once it has a commit marker.

    A job that stops before committing leaves no visible data, and its retry writes the same batch as a new attempt.
    Only the latest attempt is read. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def mark(self, marker_type: str, batch_id: int) -> None:
        """Write a marker file of the given type for a batch."""
        files.touch(self.spark, f"{self.folder}/_{marker_type}/{batch_id}")

    def marked(self, marker_type: str) -> list[int]:
        """Return the IDs of batches with a marker of the given type, in ascending order."""
        markers = files.children(self.spark, f"{self.folder}/_{marker_type}")
        return sorted(int(marker) for marker in markers if marker.isdecimal())

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self.marked("committed")

    def is_committed(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/_committed/{batch_id}")

    def next_batch(self) -> int:
        """Return the batch ID after the last committed one. A retry gets the same ID."""
        return max(self.committed(), default=0) + 1

    def reserve_batch(self) -> int:
        """Reserve a batch ID that is unique across attempts, for a commit that spans multiple tables."""
        batch_id = max(self.marked("reserved"), default=0) + 1
        self.mark("reserved", batch_id)
        return batch_id

    def _path(self, batch_id: int, attempt: int) -> str:
        return f"{self.folder}/attempt={attempt}/batch={batch_id}"

    def _numbers(self, folder: str, partition_column: str) -> list[int]:
        partitions = (
            name.partition("=") for name in files.children(self.spark, folder)
        )
        return sorted(
            int(value) for column, _, value in partitions if column == partition_column
        )

    def _last_attempts(self) -> dict[int, int]:
        """Map each staged batch ID to its latest attempt number."""
        return {
            batch_id: attempt
            for attempt in self._numbers(self.folder, "attempt")
            for batch_id in self._numbers(f"{self.folder}/attempt={attempt}", "batch")
        }

    def stage(
        self,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write a batch without committing it."""
        path = self._path(batch_id, self._last_attempts().get(batch_id, -1) + 1)
        write_parquet(rows.select(*self.schema.names), path, partition_by, **options)

    def commit(self, batch_id: int) -> None:
        self.mark("committed", batch_id)

    def write(self, rows: DataFrame, batch_id: int, **options: str) -> None:
        """Stage and commit a batch."""
        self.stage(rows, batch_id, **options)
        self.commit(batch_id)

    def folders(self, batch_ids: Iterable[int] | None = None) -> list[str]:
        """Return the paths of the given batches, defaulting to all committed batches."""
        selected_ids = self.committed() if batch_ids is None else batch_ids
        latest_attempts = self._last_attempts()
        return [
            self._path(batch_id, latest_attempts[batch_id])
            for batch_id in selected_ids
            if batch_id in latest_attempts
        ]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches, and include the ``batch`` column."""
        paths = self.folders(batch_ids)
        schema = StructType([*self.schema, StructField("batch", LONG)])
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .drop("attempt")
        )

    def latest(self) -> DataFrame:
        """Read the latest committed batch, for tables in which each batch is a full snapshot."""
        return self.read(self.committed()[-1:]).drop("batch")
