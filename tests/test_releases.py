"""Check retraining and the weekly backtest against a single-machine reference implementation."""

from datetime import datetime, time, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import get_index_level
from tests.comparing import assert_same_rows, run_sql
from tests.tables import generate_edge_case_tables, write_tables
from touchline.plans import feeds_sql, releases
from touchline.sources.store import read_stored_table

FEEDS = ("rating_feed", "verdict_feed")


@pytest.fixture(scope="module")
def tables():
    """Return the edge-case tables, with a third of the players present only in the feeds."""
    base = generate_edge_case_tables()
    return base | {
        n: [r for r in base[n] if (r[3] or 1) % 3] for n in ("ratings", "verdicts")
    }


def merged_examples(tables, base_dir, cutoff=datetime.max.replace(tzinfo=timezone.utc)):
    feeds = {name: [row for row in tables[name] if row[2] < cutoff] for name in FEEDS}
    data_dir = write_tables(base_dir / "in", tables | feeds)
    queries = {
        "ratings": feeds_sql.MERGE_RATING_FEED,
        "verdicts": feeds_sql.MERGE_VERDICT_FEED,
    }
    for name, sql in queries.items():
        pq.write_table(run_sql(data_dir, sql), base_dir / f"{name}.parquet")
    return brute_force.examples(str(base_dir))


def scores(train_df, test_df):
    return brute_force.logistic_scores(
        *brute_force.preprocess_features(train_df, test_df)
    )


def compute_log_losses(probs):
    return -np.log(
        np.clip(
            np.where(get_index_level(probs, "label"), probs, 1 - probs),
            1e-15,
            1 - 1e-15,
        )
    )


def filter_new_players(current, previous):
    return current[
        ~np.isin(
            get_index_level(current, "player_id"),
            get_index_level(previous, "player_id"),
        )
    ]


def test_retrain_promotes_better_model_and_is_idempotent(
    spark, tables, tmp_path, monkeypatch
):
    merged = merged_examples(tables, tmp_path)
    data_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    original = brute_force.examples(data_dir)
    candidates = brute_force.load_candidates(data_dir)
    test_df = filter_new_players(merged, original)
    player_ids = np.unique(get_index_level(test_df, "player_id"))
    masks = [
        np.isin(get_index_level(merged, "player_id"), player_ids[fold::5])
        for fold in range(5)
    ]
    old_loss = compute_log_losses(scores(original, test_df)).mean()
    new_loss = np.concatenate(
        [compute_log_losses(scores(merged[~m], merged[m])) for m in masks]
    ).mean()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(releases, "apply_feeds", None)
        releases.retrain_and_promote(spark, data_dir, output_dir)
    assert releases.load_live_model(spark, output_dir)[0] == 1

    results = releases.retrain_and_promote(spark, data_dir, output_dir)
    live_version = 1 if new_loss > 1.01 * old_loss else 2
    for row, train_df, loss in zip(
        sorted(results.collect()), (original, merged), (old_loss, new_loss)
    ):
        mean_score = scores(train_df, candidates).mean()
        assert row[1:5] == pytest.approx(
            (len(train_df), len(test_df), loss, mean_score), rel=1e-6
        )
        assert row.is_live == (row.version == live_version)
    predictions = read_stored_table(spark, f"{output_dir}/predictions").toPandas()
    assert list(predictions.version) == [live_version] * len(candidates)

    saved_paths = set((tmp_path / "out" / "versions").rglob("*"))
    assert_same_rows(releases.retrain_and_promote(spark, data_dir, output_dir), results)
    assert set((tmp_path / "out" / "versions").rglob("*")) == saved_paths


def test_weekly_backtest_is_point_in_time_correct(spark, tables, tmp_path):
    data_dir = write_tables(tmp_path / "all", tables)
    weeks = sorted(
        releases.weekly_backtest(spark, data_dir, f"{tmp_path}/out").collect()
    )
    days = {row[2].date() for name in FEEDS for row in tables[name]}
    assert [w.week_start for w in weeks] == sorted(
        {d - timedelta(d.weekday()) for d in days}
    )
    for week in weeks:
        monday = datetime.combine(week.week_start, time(), timezone.utc)
        train_df, end_of_week_df = (
            merged_examples(
                tables, tmp_path / f"{week.week_start}+{n}", monday + timedelta(n)
            )
            for n in (0, 7)
        )
        probs = scores(train_df, filter_new_players(end_of_week_df, train_df))
        labels = get_index_level(probs, "label")
        assert week[1:4] == (len(train_df), len(probs), labels.sum())
        loss = compute_log_losses(probs).mean() if len(probs) else np.nan
        expected = [loss, brute_force.roc_auc(labels, probs)]
        np.testing.assert_allclose(np.array(week[4:], float), expected, rtol=1e-6)
    stored_df = read_stored_table(spark, f"{tmp_path}/out/backtest_scores")
    assert stored_df.count() == sum(week.test_examples for week in weeks) > 0
