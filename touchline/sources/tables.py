"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.schema import TABLE_SCHEMAS
from touchline.sources.delimited import read_deliveries
from touchline.sources.filesystem import exists

# Limits the input size of each micro-batch when a stream is processing a backlog.
MAX_BYTES_PER_TRIGGER = 32 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the historical ratings and verdicts, the inputs to most jobs."""
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "verdicts"
    )


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the full change feeds for ratings and verdicts."""
    return read_table(spark, data_dir, "rating_feed"), read_table(
        spark, data_dir, "verdict_feed"
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    return _stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(path_glob)


def read_files(
    spark: SparkSession, data_dir: str, name: str, stream: bool = False
) -> DataFrame:
    """Read delivered files from their Parquet table, falling back to the ``<name>`` directory."""
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return (
            read_stream(spark, data_dir, name)
            if stream
            else read_table(spark, data_dir, name)
        )
    return read_deliveries(
        _stream_reader(spark) if stream else spark.read, f"{data_dir}/{name}"
    )


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
