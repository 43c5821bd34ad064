"""Versioned Parquet output tables with atomic commits.

A table is a directory of numbered Parquet versions, and only committed versions are visible. Files
are never modified or deleted, so an interrupted job leaves either the old or the new table, and
concurrent readers are unaffected. Each table supports only one writer at a time.
"""

import json
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split_part, xxhash64
from pyspark.sql.types import StructType

from touchline.functions.frames import union_by_name
from touchline.operators.joins import null_safe_join, anti_join_null_safe
from touchline.sources.filesystem import (
    list_directory,
    exists,
    write_text_atomic,
    read_text,
)

# Default number of buckets for a new keyed table.
BUCKETS = 16

# A bucket is compacted once this many change sets accumulate on top of its base snapshot.
MAX_CHANGE_SETS = 16

_VERSION_NAME = re.compile(r"\d{8}-\w+")
_LAYOUT = "_layout.json"
_BUCKET = "key_bucket"
_DELETED = "_deleted"
_VERSION = "_version"


class _VersionedDirectory(ABC):
    """A directory of numbered versions, each committed once it contains ``_finished_marker``."""

    _finished_marker: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._finished_versions())

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need, for an external retention job."""
        current = self._current_versions() if self.exists() else []
        older = (v for v in self._versions() if v < max(current, default=""))
        return [f"{self.path}/{version}" for version in older if version not in current]

    @abstractmethod
    def _current_versions(self) -> list[str]:
        """Return the versions that make up the current snapshot."""

    def _versions(self) -> list[str]:
        return list(
            filter(_VERSION_NAME.fullmatch, list_directory(self.spark, self.path))
        )

    def _finished_versions(self) -> Iterator[str]:
        """Yield the committed versions, newest first."""
        for version in reversed(self._versions()):
            if exists(self.spark, f"{self.path}/{version}/{self._finished_marker}"):
                yield version

    def _write(
        self, rows: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> str:
        version_number = 1 + max(
            (int(v.partition("-")[0]) for v in self._versions()), default=0
        )
        version = f"{version_number:08d}-{kind}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{version}", partitionBy=list(partition_by))
        return version


class StoredTable(_VersionedDirectory):
    """A table that supports full overwrites and streaming micro-batch appends."""

    _finished_marker = "_SUCCESS"

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(
            *(f"{self.path}/{v}" for v in self._current_versions())
        )

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the current snapshot, creating it with ``build`` if no version is committed yet."""
        return self.read() if self.exists() else self.replace(build())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        version = self._write(rows, "full")
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{version}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, skipping the write if ``batch_id`` is already the latest commit."""
        if not next(self._finished_versions(), "").endswith(f"-batch{batch_id}"):
            self._write(rows, f"batch{batch_id}")

    def _current_versions(self) -> list[str]:
        current = []
        for version in self._finished_versions():
            current.append(version)
            if version.endswith("-full"):
                break
        if not current:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return current


class KeyedTable(_VersionedDirectory):
    """A merge-on-read table that supports upserts, hash-partitioned on the ``bucket_by`` keys.

    Each bucket is a base snapshot plus change sets, so an upsert writes only the changed rows and
    a lookup reads only the matching buckets. A version is committed by writing a layout file that
    lists every bucket's parts. An existing table retains its original bucket count.
    """

    _finished_marker = _LAYOUT

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = ("player_id",),
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._new_layout = {
            "keys": self.keys,
            "bucket_by": list(bucket_by),
            "buckets": buckets,
        }

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``among``.

        ``among`` must contain the ``bucket_by`` columns, may contain other key columns, and should
        be materialized.
        """
        layout = self._layout()
        if among is None:
            return self._read(layout, range(layout["buckets"]))
        matching_buckets = among.select(_bucket_id(layout)).distinct().collect()
        return self._read(layout, (bucket for (bucket,) in matching_buckets), among)

    def replace(self, rows: DataFrame, tasks: int | None = None) -> None:
        """Overwrite the table with ``rows``.

        Setting ``tasks`` range-partitions the write into that many tasks and reads ``rows`` twice.
        """
        layout = self._new_layout | {"schema": rows.schema.jsonValue()}
        if not set(layout["bucket_by"]) <= set(self.keys):
            raise ValueError(f"{self.path} can be bucketed only by its keys")
        layout["parts"] = [[] for _ in range(layout["buckets"])]
        self._add_part(layout, rows, "buckets", tasks)

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys.

        Stored rows for the keys in ``cleared`` are deleted even if ``rows`` has no replacement.
        The operation is idempotent, so a stream can safely replay a micro-batch.
        """
        if not self.exists():
            self.replace(rows)
            return
        layout = self._layout()
        changes = rows.withColumn(_DELETED, lit(False))
        if cleared is not None:
            tombstones = cleared.select(*layout["keys"], lit(True).alias(_DELETED))
            changes = union_by_name([changes, tombstones])
        self._add_part(layout, changes, "changes")

        buckets_to_compact = [
            n for n, parts in enumerate(layout["parts"]) if len(parts) > MAX_CHANGE_SETS
        ]
        if buckets_to_compact:
            compacted = self._read(layout, buckets_to_compact)
            layout["parts"] = [
                [] if n in buckets_to_compact else p
                for n, p in enumerate(layout["parts"])
            ]
            self._add_part(layout, compacted, "buckets")

    def _layout(self) -> dict:
        for latest_version in self._finished_versions():
            return json.loads(
                read_text(self.spark, f"{self.path}/{latest_version}/{_LAYOUT}")
            )
        raise FileNotFoundError(f"no finished table at {self.path}")

    def _current_versions(self) -> list[str]:
        return sorted({next(self._finished_versions())}.union(*self._layout()["parts"]))

    def _add_part(
        self, layout: dict, rows: DataFrame, kind: str, tasks: int | None = None
    ) -> None:
        # Both strategies write few files per bucket and still split skewed buckets across tasks.
        bucketed = rows.withColumn(_BUCKET, _bucket_id(layout))
        if tasks is None:
            bucketed = bucketed.hint("rebalance", _BUCKET)
        else:
            bucketed = bucketed.repartitionByRange(tasks, _BUCKET, *layout["keys"])
        version = self._write(bucketed, kind, [_BUCKET])
        written_entries = set(list_directory(self.spark, f"{self.path}/{version}"))
        for bucket, parts in enumerate(layout["parts"]):
            if f"{_BUCKET}={bucket}" in written_entries:
                parts.append(version)
        write_text_atomic(
            self.spark, f"{self.path}/{version}/{_LAYOUT}", json.dumps(layout)
        )

    def _read(
        self, layout: dict, buckets: Iterable[int], among: DataFrame | None = None
    ) -> DataFrame:
        """Read each key's rows from its latest change set, falling back to the base snapshot."""
        paths_by_kind = defaultdict(list)
        for bucket in buckets:
            for version in layout["parts"][bucket]:
                kind = version.partition("-")[2]
                paths_by_kind[kind].append(f"{self.path}/{version}/{_BUCKET}={bucket}")

        def scan(kind: str, *extra_cols: Column) -> DataFrame:
            schema = StructType.fromJson(layout["schema"]).add(_DELETED, "boolean")
            rows = (
                self.spark.read.schema(schema)
                .parquet(*paths_by_kind[kind])
                .select("*", *extra_cols)
            )
            return (
                rows
                if among is None
                else null_safe_join(rows, among, among.columns, "semi")
            )

        base_rows = scan("buckets").drop(_DELETED)
        keys = layout["keys"]
        if not paths_by_kind["changes"]:
            return base_rows
        version_number = split_part("_metadata.file_path", lit("/"), lit(-3)).substr(
            1, 8
        )
        changes = scan("changes", version_number.cast("int").alias(_VERSION))
        latest_versions = changes.groupBy(*keys).agg(F.max(_VERSION).alias(_VERSION))
        upserted = null_safe_join(
            changes.filter(~col(_DELETED)),
            latest_versions,
            latest_versions.columns,
            "semi",
        )
        if among is None:
            unchanged = anti_join_null_safe(
                base_rows, changes.select(*keys), keys, layout["bucket_by"]
            )
        else:
            unchanged = null_safe_join(base_rows, latest_versions, keys, "anti")
        return unchanged.unionByName(upserted.drop(_DELETED, _VERSION))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame over the written files."""
    return StoredTable(rows.sparkSession, path).replace(rows)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``StoredTable`` or ``KeyedTable`` at ``path``."""
    is_keyed = any(name.endswith("-buckets") for name in list_directory(spark, path))
    return (KeyedTable if is_keyed else StoredTable)(spark, path).read()


def _bucket_id(layout: dict) -> Column:
    # Equal values of different types hash differently, so cast to the table's column types first.
    schema = StructType.fromJson(layout["schema"])
    bucket_cols = (
        col(name).cast(schema[name].dataType) for name in layout["bucket_by"]
    )
    return pmod(xxhash64(*bucket_cols), layout["buckets"]).cast("int")
