"""SparkSession configuration tuned for this workload.

Any Spark 4.1 session gives the same results; these settings only affect speed and memory.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Lines are roughly time-ordered, so a task writes few month partitions and can skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Micro-batches reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders cause remote class lookups during query compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    ``conf`` overrides :data:`DEFAULT_SPARK_CONF`, and both override spark-submit settings.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
