"""Streaming ingestion of archives from the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from garimpo.jobs.ingestion import RawStore
from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.ordering import ascending_order, first_per_group
from garimpo.plans.scratch import observe_metrics
from garimpo.schemas import LONG, build_schema
from garimpo.sources.batches import BatchedTable
from garimpo.sources.landing import STATUS_COMPLETE, select_family_archives
from garimpo.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, start_stream
from garimpo.streaming.sinks import write_once

logger = logging.getLogger(__name__)

_INCOMPLETE_ARCHIVES_SCHEMA = build_schema(
    "file_path status landed_bytes advertised_bytes",
    landed_bytes=LONG,
    advertised_bytes=LONG,
)


class ArchiveIngestion:
    """Loads each micro-batch of landed files into a ``RawStore``, whose log makes ingestion idempotent on redelivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._incomplete = BatchedTable(
            spark, f"{folder}/incomplete", _INCOMPLETE_ARCHIVES_SCHEMA
        )
        self.store = RawStore(spark, folder)

    def start(
        self, landed_files: DataFrame, options: StreamOptions = DEFAULT_STREAM_OPTIONS
    ) -> StreamingQuery:
        return start_stream(
            select_family_archives(landed_files), self._folder, self._ingest, options
        )

    def awaited(self) -> DataFrame:
        """Return the archives that arrived incomplete and have not been loaded since."""
        return (
            self._incomplete.read()
            .drop("batch")
            .join(self.store.log(), "file_path", "left_anti")
        )

    def _ingest(self, archives: DataFrame, batch_id: int) -> None:
        spark = archives.sparkSession
        is_complete = F.col("status") == STATUS_COMPLETE
        complete_df = first_per_group(
            archives.filter(is_complete),
            ["family", "file_path"],
            ascending_order("landed_at"),
        )
        incomplete_df, observation = observe_metrics(
            archives.filter(~is_complete), archives=F.count("*")
        )
        store = RawStore(spark, self._folder)
        run_concurrently(
            spark,
            [
                lambda: store.load(complete_df),
                lambda: write_once(self._incomplete, incomplete_df, batch_id),
            ],
        )
        if skipped_count := observation.get["archives"]:
            logger.warning(
                "Passed over %d incomplete archive(s) in batch %d",
                skipped_count,
                batch_id,
            )
