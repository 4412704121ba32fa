"""SparkSession factory with the recommended configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state for open hourly windows can exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default codegen cache holds, so each cycle would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few weeks of daily partitions on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression dominates the runtime of small loads.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("queuetally").config(
        map=_SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
