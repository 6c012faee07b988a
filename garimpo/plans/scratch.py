"""Scratch storage for intermediate results that must survive executor loss.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``. Spark gives each application
its own subdirectory there. Results are read lazily, so that subdirectory must exist until the application ends.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from garimpo.errors import GarimpoError
from garimpo.sources import files
from garimpo.sources.own_folders import new_owned_folder, remove_owned_folders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "garimpo.scratch.folder"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        files.qualified(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise GarimpoError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="garimpo-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    base_dir = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or get_checkpoint_dir(spark)
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, notes: str) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated subdirectory. The block's results must not depend on them.

    A start marker with the subdirectory's path is written under ``notes``, and a finish marker if the block succeeds.
    """
    sc = spark.sparkContext
    scope_dir = new_owned_folder(spark, get_checkpoint_dir(spark), "run")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_name = scope_dir.rpartition("/")[2]
    files.write_text(spark, f"{notes}/started/{scope_name}", scope_dir)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
    files.touch(spark, f"{notes}/finished/{scope_name}")


def list_scratch_scopes(spark: SparkSession, notes: str) -> dict[str, bool]:
    """Map the directory of each ``scratch_scope`` recorded under ``notes`` to whether it has finished."""
    started, finished = (
        set(files.children(spark, f"{notes}/{status}"))
        for status in ("started", "finished")
    )
    scope_dirs = {
        name: files.read_text(spark, f"{notes}/started/{name}") for name in started
    }
    return {
        scope_dir: name in finished
        for name, scope_dir in scope_dirs.items()
        if scope_dir.endswith(f"/{name}")
    }


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch directory. It is deleted on exit, so the block's results must not depend on it."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    temp_dir = new_owned_folder(
        spark, scope_dir or get_checkpoint_dir(spark), "passing"
    )
    try:
        yield temp_dir
    finally:
        remove_owned_folders(spark, [files.qualified(spark, temp_dir)])


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each action's shuffle files when the action ends, rather than at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows to Parquet, by default at a new scratch path, and read them back.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next write, which avoids an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and return them with the named aggregate metrics."""
    observed, observation = observe_metrics(rows, **aggregates)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with the row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized, metrics["rows_written"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Take a reliable checkpoint. Unlike ``materialize``, this preserves the partitions and their row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
