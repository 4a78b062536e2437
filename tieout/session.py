"""SparkSession builder with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, never results.
RECOMMENDED_SETTINGS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Eliminating a join with an empty lookup side would leave the other side's skewed partition in a single task.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
    # Compressed keys expand considerably when broadcast, so favour runtime statistics over size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "4m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Parsing is expensive enough that even a sub-megabyte partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # Outputs have only a few routes, so a task can keep one writer open per route and avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Cleaning wide rows generates methods too large for the JVM to JIT-compile; make Spark split the code up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streaming queries never drop late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages generate largely the same code, so cache the compiled classes and share them between planning and tasks.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Scheduled runs are unattended, so skip the Spark UI and the verbose plan descriptions generated for it.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and launcher config take precedence over the recommended settings."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_settings = spark.conf.getAll
    recommended = dict(RECOMMENDED_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Streaming keeps one state store per shuffle partition, and the default of 200 is too many for one machine.
        recommended["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in recommended.items():
        if name not in current_settings:
            spark.conf.set(name, value)
    return spark
