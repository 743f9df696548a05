"""Spark session settings that the jobs depend on."""

from pyspark.sql import SparkSession

# Results depend on these, so they are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Rendering a webhook template can produce duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so existing cluster settings take precedence.
TUNING_DEFAULTS = {
    # Split join partitions skewed by a large tenant, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses well, so even a small shuffle block can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Apply top-N-per-group limits before the shuffle for any N, not just up to the default of 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Arrow batches use off-heap memory in both the JVM and Python, so cap their size for long text values.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    # Streaming state is never evicted, so store it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For sessions that the library starts itself.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description on every AQE update, using a verbose format by default.
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start(
    app_name: str = "callweave", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session; ``settings`` are ordinary Spark options such as ``spark.master``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())
