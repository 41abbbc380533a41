"""Spark session builders with the recommended configuration for Rollbook jobs."""

from pyspark.sql import SparkSession

from rollbook import settings

# Keys never expire, so streaming state must be stored on disk rather than on the heap.
STREAMING_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per stream-stream join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A micro-batch compiles more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for a single local JVM, where first-touch memory allocation costs more than processing small inputs.
LOCAL_MODE_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1500m"
        " -XX:MetaspaceSize=512m"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit.

    Results do not depend on these settings, so jobs can also run with any other session.
    """
    local_config = LOCAL_MODE_CONFIG if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("rollbook").config(
        map=RECOMMENDED_CONFIG | local_config | (config or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Copy a session so one stream can change its config in isolation. The state store defaults to RocksDB."""
    session = spark.newSession()
    config = spark.conf.getAll
    if "spark.sql.streaming.stateStore.providerClass" not in config:
        config = STREAMING_STATE_CONFIG | config
    # Spark never coalesces small state partitions, and each one writes files in every batch.
    state_partitions = settings.STATE_PARTITIONS.get(spark) or config.get(
        "spark.sql.shuffle.partitions"
    )
    config["spark.sql.shuffle.partitions"] = str(
        state_partitions or spark.sparkContext.defaultParallelism
    )
    for name, value in config.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
