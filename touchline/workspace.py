"""Shared scratch storage and helpers that make multi-pass jobs resilient to executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import is_subpath

Result = TypeVar("Result")

# Sorting or aggregating this many narrow rows takes roughly 100 MB of memory.
ROWS_PER_TASK = 1_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/touchline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in a stored or materialized DataFrame."""
    return rows.rdd.getNumPartitions()


def estimate_task_count(stored_df: DataFrame) -> int:
    """Return a task count that bounds the rows per task, with at least one task per core.

    Spark sizes tasks by compressed bytes, and ratings compress so well that a task would otherwise
    get millions of rows.
    """
    num_cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(stored_df.count() / ROWS_PER_TASK), num_cores)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure a partition per core for stored or materialized rows that are expensive to process."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if partition_count(rows) < num_cores else rows


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
