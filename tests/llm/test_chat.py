"""Test that chat windows respect token limits and preserve every turn. All data is synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import desc, length

from tests.llm.helpers import read_rows, table
from touchline.llm import queries
from touchline.llm.chat import (
    CONTROL_STRINGS,
    WindowLimits,
    escape,
    format_windows,
    digest_windows,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        entry = (turn is None, turn or 0, role or "", text or "")
        conversations.setdefault(conv_id, []).append(entry)
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, targets)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(targets), hashes[1])
    return digests


def generate_edge_case_texts(count):
    parts = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "|",
        ">",
        "\n",
        "/s",
        "é😀",
        "<|assistant|>\n",
        "ok ",
    ]
    choices = random.Random(0).choices
    return ["".join(choices(parts, k=n % 9)) for n in range(count)]


def test_sample_conversations_round_trip(spark, medium_dir):
    actual = queries.compute_chat_digests(
        queries.read_corpus_table(spark, medium_dir, "conversations")
    ).collect()
    rows = read_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    assert {row.conv_id: row[1:5] for row in actual} == reference_digests(rows)
    assert max(row.n_windows for row in actual) > 1


def test_escape_removes_control_strings_and_is_reversible(spark):
    texts = generate_edge_case_texts(2000)
    for text, escaped in (
        table(spark, list(enumerate(texts))).select("text", escape("text")).collect()
    ):
        assert not any(control in escaped for control in CONTROL_STRINGS)
        assert unescape(escaped) == text


@pytest.mark.parametrize(
    "budget",
    [WindowLimits(90), WindowLimits(90, 2, 5), WindowLimits(60, 0, 3)],
    ids=str,
)
def test_edge_case_and_long_conversations_round_trip(spark, budget):
    roles = random.Random(1).choices(
        ["user", "assistant", "system", None, "a|>\nb"], k=300
    )
    texts = generate_edge_case_texts(300)
    rows = [
        (n % 20 if n % 3 else None, n // 40, roles[n], texts[n]) for n in range(300)
    ]
    rows += [(None, -1, "system", "be brief"), (1, None, "assistant", None), *rows[:30]]
    rows += [
        (50, 0, "assistant", "long " * 100_000),
        *[(51, 0, "assistant", "same")] * 12,
    ]
    actual = digest_windows(
        format_windows(table(spark, rows, TURNS_SCHEMA), length, budget)
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == reference_digests(rows)


def test_stored_windows_round_trip_in_any_order(spark, tmp_path):
    turn_counts = {1: 1, 2: 7, 3: 600}
    rows = [
        (c, n, "assistant", f"turn {n}")
        for c, count in turn_counts.items()
        for n in range(count)
    ]
    path = str(tmp_path / "windows")
    format_windows(
        table(spark, rows, TURNS_SCHEMA), length, WindowLimits(25, 1)
    ).write.parquet(path)
    windows_df = spark.read.parquet(path)
    reversed_df = windows_df.coalesce(1).sortWithinPartitions(
        "conv_id", desc("first_turn")
    )
    for df in (windows_df, reversed_df, windows_df.repartition(5)):
        actual = sorted(row[:5] for row in digest_windows(df).collect())
        assert actual == [
            (conv_id, *digests) for conv_id, digests in reference_digests(rows).items()
        ]


@pytest.mark.parametrize("section_turns", [1024, 4])
def test_windows_repeat_system_turn_and_history_with_loss_masked(spark, section_turns):
    messages = [
        "system s",
        "user u1",
        "assistant a1",
        "user u2",
        "assistant a2",
        "user " + "x" * 99,
    ]
    rows = [(1, turn, *message.split()) for turn, message in enumerate(messages)]
    windows_df = format_windows(
        table(spark, rows, TURNS_SCHEMA), length, WindowLimits(24, 2, section_turns)
    )
    first, second, third = windows_df.sort("first_turn").collect()
    layouts = [
        (w.first_turn, w.context_turns, w.n_tokens) for w in (first, second, third)
    ]
    assert layouts == [(0, 0, 23), (4, 3, 23), (5, 1, 108)]
    assert second.text == (
        "<|system|>\ns</s>\n<|assistant|>\na1</s>\n<|user|>\nu2</s>\n<|assistant|>\na2</s>\n"
    )
    assert [second.text[start:end] for start, end in second.loss_spans] == ["a2"]


def test_empty_input(spark):
    assert (
        digest_windows(format_windows(table(spark, [], TURNS_SCHEMA), length)).collect()
        == []
    )
