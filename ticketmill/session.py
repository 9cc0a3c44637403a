"""SparkSession creation and default configuration for the jobs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only where the session has no explicit value, so cluster settings always take precedence.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is expensive per byte, so even small shuffles are worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Projections over all ticket fields would otherwise generate methods too large for the JIT compiler.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use JVM case mappings, since building the ICU tables takes several seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming queries keep every id in state indefinitely, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults for local mode, where planning, compilation and file handling cost more than processing the data.
LOCAL_DEFAULTS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}

_defaults_lock = threading.Lock()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master.partition("[")[0] == "local"


def _unset_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default runtime settings that have no explicit value in the session."""
    sc = spark.sparkContext
    defaults = dict(SQL_DEFAULTS)
    if is_local(sc.master):
        # Stateful streams never coalesce partitions, and each of Spark's default 200 would keep a state store.
        defaults["spark.sql.shuffle.partitions"] = str(2 * sc.defaultParallelism)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def borrowed_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset settings, restoring the session's configuration on exit."""
    with _defaults_lock:
        defaults = _unset_defaults(spark)
        try:
            for key, value in defaults.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in defaults:
                spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("ticketmill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(LOCAL_DEFAULTS if master and is_local(master) else {}),
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in _unset_defaults(spark).items():
        spark.conf.set(key, value)
    return spark
