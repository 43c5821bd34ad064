"""Test that source mixing meets the target size for each source."""

from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.helpers import generate_text, run_sql, table
from touchline.llm import queries, queries_sql
from touchline.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def assert_targets_met(plan):
    sizes = {row.source: row.source_size for row in plan}
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sources)}
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(r.copies * r.size for r in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            abs(row.copies - target / max(row.source_size, 1)) < 1
            for row in source_rows
        )


def test_sample_mix_meets_targets(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    expected_sizes = run_sql(medium_dir, "documents", queries_sql.SOURCE_SIZES)
    assert_same_rows(mix_df.select(*expected_sizes.column_names), expected_sizes)
    assert_targets_met(mix_df.collect())
    assert mix_df.filter("taken <> copies * size OR copies > 3").isEmpty()


def test_plan_redistributes_excess_and_is_independent_of_partitioning(spark, settings):
    counts = {
        "hot": 300,
        "B": 2,
        "a": 20,
        "é": 1,
        "\U0001f600": 28,
        "\uff21": 40,
        None: 9,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, generate_text(n, n % 7), source) for n, source in enumerate(sources)]
    rows += [(-1, None, "wordless"), (-2, generate_text(0, 3000), "hot")]
    plan = plan_mix(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()
    assert_targets_met(plan)
    settings("spark.sql.shuffle.partitions", "5")
    repartitioned_plan = plan_mix(
        table(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA), cyclic_weights([1, 2, 3])
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_apply_mix_emits_planned_number_of_copies(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c d e f", None), (2, None, "x")]
    documents_df = table(
        spark, [*rows, (3, "g", "unweighted")], SOURCE_DOCUMENTS_SCHEMA
    )
    mixed_df = apply_mix(
        documents_df, plan_mix(documents_df, named_weights({"x": 1, None: 1}), budget=9)
    )
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows * 3)
