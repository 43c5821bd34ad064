"""Run a streaming query until all available input has been processed.

A job's checkpoint is stored in its output directory. Rerunning the job with that directory resumes
after the last committed micro-batch, whether the previous run completed or was interrupted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.operators.joins import distinct_keys
from touchline.sources.store import KeyedTable
from touchline.workspace import materialize


def for_each_batch(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with the new or updated rows and the ID of each micro-batch.

    The callback maintains ``output_path``. It must be idempotent, because a batch is replayed if
    the job stops while processing it.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_summary(
    aggregated_df: DataFrame,
    detail_table: KeyedTable,
    summary_table: KeyedTable,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a streaming aggregate into ``detail_table``, then update and return its summary.

    Spark cannot chain two streaming aggregations in update mode, so each micro-batch recomputes
    the affected keys of ``summary_table``, reading only their buckets of ``detail_table``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        detail_table.upsert(batch_df)
        affected_keys_df = distinct_keys(batch_df, summary_table.keys)
        summary_table.upsert(
            summarise(detail_table.read(among=affected_keys_df)),
            cleared=affected_keys_df,
        )

    for_each_batch(aggregated_df, summary_table.path, process_batch)
    return summary_table.read()
