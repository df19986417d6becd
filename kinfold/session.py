"""Builds a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    # Lets AQE detect skew from hub vertices above 2,000 shuffle partitions, which avoids salting them.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # Iterative jobs run many short tasks, each of which would otherwise zero memory pages of up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # Iterative jobs repeat the same few plans, so cache their generated code and disable call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up the small checkpoints of finished loops, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Defaults that apply only if the cluster or `spark-submit` has not set a value.
QUERY_DEFAULTS = {
    # Rows are only a few integers wide, so a skewed partition is slow well below Spark's 256 MB threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # For the same reason, even a megabyte of rows is worth parallelizing across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
    # Use a shuffled hash join when the vertex-side partitions are small, to avoid sorting the edges.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}


def build_session(
    app_name: str = "kinfold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings above, overridden by `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
