"""SparkSession helpers and recommended settings. The library's results do not depend on the session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split partitions skewed by hot keys (companies, states and partner IDs) at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because the streaming state holds every ID seen and outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # These jobs repeat many short stages, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. The master and ``spark.checkpoint.dir`` normally come from ``spark-submit``."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("garimpo").config(map=settings).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the same SparkContext with an isolated copy of the configuration, plus any overrides."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    for key, value in (overrides or {}).items():
        new_session.conf.set(key, value)
    return new_session
