"""SparkSession builder with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits join partitions skewed by frequently rated players and high-volume scouts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # If every verdict partition is small at runtime, a shuffled hash join avoids sorting ratings.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Ratings compress to about five bytes per row, so byte sizes understate CPU and memory cost.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Wide rows can generate methods too large to JIT-compile; skip whole-stage codegen for those.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per message or rating, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``extra_conf`` extends or overrides the defaults."""
    conf = {**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName("touchline").config(map=conf).getOrCreate()
