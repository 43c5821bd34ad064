"""Format conversations as token-limited training windows.

A conversations table has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. A turn is
rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Roles and texts are escaped
by doubling backslashes and inserting a backslash after the first character of each control string.
This prevents text from being parsed as a template marker and is always reversible.
"""

import hashlib
import itertools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.batches import slice_batches
from touchline.llm.documents import text_or_empty
from touchline.llm.skew import find_hot_keys
from touchline.operators.ordering import with_running_totals

# Markers from this template and from other common templates that a tokenizer may recognise.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

# Token overhead per turn: two markers and two newlines.
MARKER_TOKENS = 4

_CONTROL_START = rf"(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).|\\"
_ESCAPED = re.compile(r"\\(.)")
_TURN = re.compile(r"(?s)<\|(.*?)\|>\n(.*?)</s>\n")
_WINDOW_FIELDS = (
    "first_turn long, context_turns int, n_tokens long, text string,"
    " loss_spans array<struct<start: int, end: int>>, total_turns long"
)
_DIGEST_FIELDS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_windows long"
)
_ROWS_PER_BATCH = 256

# Maximum number of windows a task buffers while checking whether they form a complete conversation.
_MAX_BUFFERED_WINDOWS = 256


@dataclass(frozen=True)
class WindowLimits:
    """Per-window limits: at most ``tokens`` tokens and ``history_turns`` repeated earlier turns.

    A new window also starts every ``section_turns`` turns. Sections are formatted independently,
    so no task has to hold an arbitrarily long conversation in memory.
    """

    tokens: int = 2048
    history_turns: int = 2
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns"
            )


def escape(text: Column | str) -> Column:
    """Escape control strings and backslashes, treating null as an empty string."""
    return regexp_replace(text_or_empty(text), _CONTROL_START, r"$0\\")


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _ESCAPED.sub(r"\1", text)


def format_windows(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowLimits = WindowLimits(),
) -> DataFrame:
    """Split conversations into windows at turn boundaries, using prefix sums of token counts.

    A window's ``text`` starts with ``context_turns`` turns repeated from earlier windows: the
    system turn, if the conversation starts with one, and as much history as fits. New turns start
    at ``first_turn``, a zero-based index into the conversation's ``total_turns`` turns.
    ``loss_spans`` holds the offsets of new assistant texts only, so each is a training target once.

    Turns are never truncated or dropped: a turn that does not fit with the system turn gets its own
    window, whose ``n_tokens`` exceeds the budget. Turns are ordered by ``turn`` (nulls last), then
    by role and text. Duplicate rows become repeated turns, a null role or text is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Empty input produces empty output, and
    extra columns are ignored.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    # Sort on the unescaped text, because escaping could change the order.
    turn = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    tokens = (count_tokens(escape("text")) + MARKER_TOKENS).alias("tokens")
    with_tokens = turns.select(
        struct("conv_id").alias("conversation"), turn.alias("turn"), tokens
    )

    def escape_turn(entry: Column) -> Column:
        fields = (escape(entry["turn"][name]).alias(name) for name in ("role", "text"))
        return struct(*fields, entry["tokens"].alias("tokens"))

    def generate_windows(sections: Iterable[dict]) -> Iterator[dict]:
        for section in sections:
            yield from _split_section_into_windows(**section, budget=budget)

    sections = (
        _split_into_sections(with_tokens, budget)
        .withColumn("turns", transform("turns", escape_turn))
        .select("conversation.conv_id", "total_turns", "first_turn", "shown", "turns")
    )
    return _map_partitions(sections, generate_windows, _WINDOW_FIELDS)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute per-conversation digests of the training data.

    ``n_turns`` and ``turns_sha256`` cover each turn once, hashed as role, newline, text, newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.
    ``formatted_chars`` and ``n_windows`` measure the size of the formatted output.

    Windows may arrive in any order. A conversation whose windows are contiguous within a partition,
    as they are after formatting, is digested map-side. Only the remaining windows are shuffled, and
    they are hashed as a stream rather than collected in memory.
    """

    def digest_map_side(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, group in itertools.groupby(rows, itemgetter("conv_id")):
            buffer = sorted(
                itertools.islice(group, _MAX_BUFFERED_WINDOWS),
                key=itemgetter("first_turn"),
            )
            digests = _digest_conversation(conv_id, buffer)
            yield from (
                [digests] if digests["n_turns"] == buffer[0]["total_turns"] else buffer
            )
            yield from group

    def digest_remaining(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, digested_turns), group in itertools.groupby(
            rows, itemgetter("conv_id", "n_turns")
        ):
            yield from (
                group if digested_turns else [_digest_conversation(conv_id, group)]
            )

    partial_df = _map_partitions(
        windows, digest_map_side, f"{_WINDOW_FIELDS}, {_DIGEST_FIELDS}"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(sorted_df, digest_remaining, _DIGEST_FIELDS)


def _digest_conversation(conv_id: object, windows: Iterable[dict]) -> dict:
    """Compute the ``digest_windows`` row for one conversation. The windows must be in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in _TURN.findall(window["text"])[window["context_turns"] :]:
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}


def _split_into_sections(turns: DataFrame, budget: WindowLimits) -> DataFrame:
    """Return each section's ordered ``turns``; the first ``shown`` come from earlier sections."""
    section_size = budget.section_turns
    entry = struct("turn", "tokens")
    sorted_turns = sort_array(collect_list(entry)).alias("turns")
    hot_keys = find_hot_keys(turns, "conversation", section_size)
    short_convs = (
        turns.join(hot_keys, "conversation", "anti")
        .groupBy("conversation")
        .agg(sorted_turns)
    )
    sections = short_convs.selectExpr(
        "*", "0L AS first_turn", "0 AS shown", "size(turns) AS total_turns"
    )
    if hot_keys.isEmpty():
        return sections

    # Collapse duplicate rows into counts first, so sort keys are unique and duplicates add no skew.
    turn_counts = (
        turns.join(hot_keys, "conversation", "semi").groupBy(*turns.columns).count()
    )
    running_totals = with_running_totals(
        turn_counts, ["conversation"], ["turn"], ["count"]
    )
    positions = sequence(col("count_through") - col("count"), col("count_through") - 1)
    position = col("place")
    is_system_prompt = (position == 0) & (col("turn.role") == "system")
    context_end = least(
        when(~is_system_prompt, position + budget.history_turns), col("count_total") - 1
    )
    section_starts = sequence(
        position - position % section_size, context_end, lit(section_size)
    )
    long_conv_sections = (
        running_totals.withColumn("place", explode(positions))
        .withColumn("first_turn", explode(section_starts))
        .groupBy("conversation", "first_turn", col("count_total").alias("total_turns"))
        .agg(sorted_turns, count_if(position < col("first_turn")).alias("shown"))
    )
    return sections.unionByName(long_conv_sections)


def _split_section_into_windows(
    conv_id: object,
    total_turns: int,
    first_turn: int,
    shown: int,
    turns: list,
    budget: WindowLimits,
) -> Iterator[dict]:
    """Yield a section's windows, packing each with as many new turns as fit after its context."""
    prefix_sums = [0, *itertools.accumulate(turn["tokens"] for turn in turns)]
    has_system_prompt = turns[0]["role"] == "system" and (
        first_turn == 0 or shown > budget.history_turns
    )
    start = shown
    while start < len(turns):
        n_system_turns = int(has_system_prompt and start > 0)
        available_tokens = budget.tokens - prefix_sums[n_system_turns]
        min_history_start = max(start - budget.history_turns, n_system_turns)
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start + 1] - available_tokens,
            min_history_start,
            start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        context = turns[:n_system_turns] + turns[history_start:start]

        parts, spans, offset = [], [], 0
        for i, turn in enumerate(context + turns[start:end]):
            header = f"<|{turn['role']}|>\n"
            if i >= len(context) and turn["role"] == "assistant":
                spans.append(
                    (offset + len(header), offset + len(header) + len(turn["text"]))
                )
            parts.append(f"{header}{turn['text']}</s>\n")
            offset += len(parts[-1])
        yield {
            "conv_id": conv_id,
            "first_turn": first_turn + start - shown,
            "context_turns": len(context),
            "n_tokens": prefix_sums[n_system_turns]
            + prefix_sums[end]
            - prefix_sums[history_start],
            "text": "".join(parts),
            "loss_spans": spans,
            "total_turns": total_turns,
        }
        start = end


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], fields: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows with ``conv_id`` and ``fields``."""
    schema = StructType.fromDDL(f"conv_id {dict(df.dtypes)['conv_id']}, {fields}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in slice_batches(batches) for row in batch.to_pylist()
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)
