"""Tests for stored tables, scratch storage, and jobs that rerun or merge into existing output."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_same_rows, run_sql
from touchline.sources import store
from touchline.sources.store import KeyedTable, StoredTable, read_stored_table
from touchline.workspace import get_shared_dir


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], ["key"], buckets=3)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key int, value string")


def test_upsert_replaces_and_deletes_all_rows_for_a_key(table, rows):
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e"), (5, "e")))
    table.upsert(rows((1, "f"), (3, "g")), cleared=rows((1, ""), (2, "")))
    table.upsert(rows((None, "h"), (2, "i"), (2, "j")), cleared=rows((3, "")))
    expected = rows((1, "f"), (None, "h"), (2, "i"), (2, "j"), (5, "e"), (5, "e"))
    assert_same_rows(read_stored_table(table.spark, table.path), expected)
    keys_df = rows((None, ""), (3, ""), (5, "")).select("key")
    assert_same_rows(table.read(among=keys_df), rows((None, "h"), (5, "e"), (5, "e")))


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows((1, "b")).withColumn(
        "value", raise_error("stopped").cast("string")
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "a")))
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
        assert_same_rows(table.read(), rows((1, "a")))
    table.upsert(rows((2, "c")))
    assert_same_rows(table.read(), rows((1, "a"), (2, "c")))


def test_bucket_is_compacted_when_change_sets_exceed_limit(table, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 2)
    table.replace(rows(*((key, "old") for key in range(20))))
    for value in "abc":
        table.upsert(rows((0, value)))
    assert_same_rows(
        table.read(), rows((0, "c"), *((key, "old") for key in range(1, 20)))
    )
    assert len(list(Path(table.path).glob("00000004-buckets/key_bucket=*"))) == 1
    superseded = [Path(path).name for path in table.superseded()]
    assert superseded == ["00000002-changes", "00000003-changes"]


def test_append_is_idempotent_on_batch_replay(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append(rows((batch_id, "a")), batch_id)
    assert_same_rows(table.read(), rows((0, "a"), (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows((1, "b")).withColumn("value", raise_error("stopped").cast("string"))
        )
    assert table.read().count() == 2 and not table.superseded()
    table.replace(rows((2, "b")))
    assert table.read().count() == 1 and len(table.superseded()) == 3


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings("spark.checkpoint.dir", str(tmp_path))
    assert get_shared_dir(spark) == get_shared_dir(spark)
    assert Path(urlparse(get_shared_dir(spark)).path).parent == tmp_path


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
