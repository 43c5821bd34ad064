"""Check that streaming results are independent of batching, input order and restarts.

All files and messages in these tests are synthetic.
"""

import random

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.tables import generate_edge_case_tables, write_tables
from touchline.sources.store import KeyedTable
from touchline.streaming import arrivals, monitors, pairing, players, results_sql


def split_into_batches(rows, num_batches):
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_on_shuffled_batches(spark, job, table, base_dir):
    rows = generate_edge_case_tables()[table]
    for i, batch in enumerate(
        split_into_batches(random.Random(1).sample(rows, len(rows)), 3)
    ):
        if i == 2:
            delete_last_commit(base_dir / "out")
        result = job(
            spark, write_tables(base_dir / "in", {table: batch}), str(base_dir / "out")
        )
    return result


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (arrivals.stream_file_ingest, "rating_files"),
        (players.stream_player_means, "rating_feed"),
        (monitors.stream_daily_class_distribution, "verdict_feed"),
        (monitors.stream_feed_quality, "rating_feed"),
    ],
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tmp_path, job, table
):
    result = run_on_shuffled_batches(spark, job, table, tmp_path)
    sql = getattr(results_sql, job.__name__.upper())
    assert_same_rows(result, run_sql(str(tmp_path / "in"), sql))


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    (tmp_path / "rating_files").mkdir()
    for i in (1, 2):
        (tmp_path / "rating_files" / f"{i}.csv").write_text(f"head\n;;;;;;;{i}\nspoilt")
        result = arrivals.stream_file_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted(result.drop("file_id").collect()) == [(1, 1, 1.0), (1, 1, 2.0)]


def test_single_player_batch_reads_and_writes_one_bucket(spark, tmp_path, monkeypatch):
    messages = generate_edge_case_tables()["rating_feed"]
    output_dir = tmp_path / "out"
    scanned_files = []
    player_id = next(message[6] for message in messages if message[6] is not None)
    player_batch = [message for message in messages if message[6] == player_id][::2]
    initial_batch = [message for message in messages if message not in player_batch]
    data_dir = write_tables(tmp_path / "in", {"rating_feed": initial_batch})
    players.stream_player_means(spark, data_dir, str(output_dir))
    existing_dirs = set(output_dir.glob("*/*/key_bucket=*"))
    original_read = KeyedTable.read

    def spy_read(table, among=None):
        df = original_read(table, among)
        scanned_files.extend(
            df.inputFiles() if table.path.endswith("latest_ratings") else []
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    write_tables(tmp_path / "in", {"rating_feed": player_batch})
    means_df = players.stream_player_means(spark, data_dir, str(output_dir))
    assert_same_rows(means_df, run_sql(data_dir, results_sql.STREAM_PLAYER_MEANS))
    (bucket,) = {
        path.name for path in set(output_dir.glob("*/*/key_bucket=*")) - existing_dirs
    }
    assert {path.split("/")[-2] for path in scanned_files} == {bucket}
    assert len({path.name for path in existing_dirs}) > 8


@pytest.mark.parametrize(
    "calls", [["rv", "rv", "rv"], ["rrr", "v", "vv"], ["vvv", "r", "rr"]]
)
def test_label_join_is_independent_of_feed_arrival_order(spark, tmp_path, calls):
    shuffled = {
        n: random.Random(3).sample(rows, len(rows))
        for n, rows in generate_edge_case_tables().items()
    }
    feeds = {
        name: split_into_batches(shuffled[name], 3)
        for name in ("rating_feed", "verdict_feed")
    }
    for i, call in enumerate(calls):
        tables = {
            name: [row for _ in range(call.count(name[0])) for row in batches.pop(0)]
            for name, batches in feeds.items()
        }
        if i == 2:
            delete_last_commit(tmp_path / "out")
        data_dir = write_tables(tmp_path / "in", tables)
        joined_df = pairing.stream_attach_labels(
            spark, data_dir, str(tmp_path / "out"), buckets=4
        )
    assert_same_rows(joined_df, run_sql(data_dir, results_sql.STREAM_ATTACH_LABELS))
