"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from touchline.functions.columns import total
from touchline.functions.frames import union_by_name
from touchline.schema import RATINGS_SCHEMA
from touchline.sources.delimited import bad_lines, good_rows, parse_files
from touchline.sources.store import StoredTable
from touchline.sources.tables import read_files
from touchline.streaming.runner import for_each_batch
from touchline.workspace import cached, new_temp_path


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming file to ``ratings`` exactly once and return per-file ingestion metrics.

    Malformed lines go to ``ratings_quarantine``, and ``ingested_files`` lists every file, including
    empty ones. On restart, a replayed micro-batch is written only to tables that have not
    committed it.
    """
    output_dir = output_dir or new_temp_path(spark)
    table_names = ("ratings", "ratings_quarantine", "ingested_files")
    ratings, quarantine, files = (
        StoredTable(spark, f"{output_dir}/{name}") for name in table_names
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_files(batch_df, RATINGS_SCHEMA)) as parsed:
            ratings.append(good_rows(parsed, RATINGS_SCHEMA).drop("line_no"), batch_id)
            quarantine.append(bad_lines(parsed), batch_id)
            files.append(
                parsed.filter(col("status") == "header").select("file_id"), batch_id
            )

    for_each_batch(
        read_files(spark, data_dir, "rating_files", stream=True),
        ratings.path,
        write_batch,
    )
    ingested = union_by_name(
        [files.read(), ratings.read().withColumn("good", lit(1)), quarantine.read()]
    )
    return ingested.groupBy("file_id").agg(
        count("good").alias("stored_rows"),
        count("reason").alias("bad_lines"),
        total("attribute_value").alias("value_sum"),
    )
