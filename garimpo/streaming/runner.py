"""Helpers for reading Parquet shards as a stream and starting checkpointed streaming queries."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from garimpo.plans.scratch import new_scratch_path
from garimpo.session import clone_session
from garimpo.sources.formats import read_parquet

REPLAY_BATCHES = 3
MIN_SHARD_ROWS = 10_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger options for a streaming job.

    Attributes:
        every: Processing-time trigger interval, such as ``"1 minute"``. By default the job processes all available
            data and then stops.
    """

    every: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def stream_shards(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream.

    ``partitions`` is the number of shuffle partitions and defaults to the session's setting. A job's first run fixes
    this number for its state store. It is set on a cloned session, so other queries are unaffected.
    """
    session = (
        clone_session(spark, {_SHUFFLE_PARTITIONS_SETTING: str(partitions)})
        if partitions
        else spark
    )
    return (
        session.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches, to run a streaming job over historical data.

    A table with enough files is streamed in place. Otherwise its rows are first copied, unchanged, into shards.
    If ``columns`` is given, the copy includes only those columns and the others are read as null.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < num_batches:
        num_rows = max(1, df.count())
        num_shards = num_batches * min(
            spark.sparkContext.defaultParallelism,
            max(1, num_rows // (num_batches * MIN_SHARD_ROWS)),
        )
        path = new_scratch_path(spark, "shards")
        df.select(*columns or schema.names).write.option(
            "maxRecordsPerFile", math.ceil(num_rows / num_shards)
        ).parquet(path)
        df = read_parquet(spark, path, schema)

    # Spark never coalesces state store partitions, so use only one per core for a small table.
    num_shards = len(df.inputFiles())
    partitions = min(
        max(spark.sparkContext.defaultParallelism, num_shards),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )
    return stream_shards(
        spark, path, schema, max(1, math.ceil(num_shards / num_batches)), partitions
    )


def start_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under the job's directory.

    ``write_batch`` writes each micro-batch. After a restart it may be called again with the last batch ID.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_batch).start()
