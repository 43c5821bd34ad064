"""Test winnowing-based line deduplication against brute force. All texts are synthetic."""

import random

import pytest

from tests.llm.helpers import generate_text, read_rows, table
from touchline.llm import queries
from touchline.llm.line_dedup import (
    RunThreshold,
    compute_deduplicated_text,
    remove_repeated_runs,
)


def reference_dedup(rows, threshold=RunThreshold()):
    seen, texts = set(), {}
    for doc_id, text in sorted(rows):
        lines = [
            (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
        ]
        removed = set()
        for start in range(len(lines)):
            for end in range(
                start + 1, min(start + threshold.min_lines, len(lines)) + 1
            ):
                line_numbers, run = zip(*lines[start:end])
                if (
                    len(run) == threshold.min_lines
                    or len(" ".join(run).split()) >= threshold.min_words
                ):
                    removed.update(
                        range(line_numbers[0], line_numbers[-1] + 1)
                        if run in seen
                        else ()
                    )
                    seen.add(run)
        retained_lines = (
            line for n, line in enumerate(text.split("\n")) if n not in removed
        )
        texts[doc_id] = "\n".join(retained_lines)
    return texts


def test_sample_dedup_matches_reference(spark, medium_dir):
    actual = queries.repeated_lines(spark, medium_dir).collect()
    expected = reference_dedup(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert {row.doc_id: row.text for row in actual} == expected
    assert 0 < sum(row.removed_lines > 0 for row in actual) < len(actual) / 4


@pytest.mark.parametrize(
    "length", [RunThreshold(1, 50), RunThreshold(3, 8), RunThreshold(5, 12)], ids=str
)
def test_low_cardinality_lines_match_reference(spark, length):
    lines = [
        "",
        " ",
        "a",
        "a\r",
        "b c",
        "d",
        generate_text(0, 5),
        generate_text(1, 7),
        generate_text(2, 12),
    ]
    choices = random.Random(0).choices
    rows = [(n, "\n".join(choices(lines, k=n % 25))) for n in range(80)]
    deduped_df = compute_deduplicated_text(table(spark, rows), length).select(
        "row.doc_id", "text"
    )
    assert dict(deduped_df.collect()) == reference_dedup(rows, length)


def test_detects_duplicate_run_whose_lines_first_appear_elsewhere(spark):
    rows = [(1, "a\nx\nb\ny\nc"), (2, "a\nb\nc\nd"), (3, "new\na\n\nb\nc\nd\nend")]
    last_doc = (
        compute_deduplicated_text(table(spark, rows)).filter("row.doc_id = 3").first()
    )
    assert last_doc[1:] == ("new\nend", 5, [(1, 5)], [2])


def test_preserves_columns_for_edge_case_rows(spark):
    passage = generate_text(0, 50)
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, passage, 0),
        (1, passage, 0),
        (None, f"é\n{passage}", 0),
        (2, None, None),
    ]
    rows += [(3, "", 0), (4, long_text, 0), (5, f"{long_text}\nmore", 0)]
    documents_df = table(spark, rows, "doc_id long, text string, n_chars long")
    deduped_df = remove_repeated_runs(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    rows[2], rows[-1] = (None, "é", 1), (5, "more", 4)
    assert sorted((row[:3] for row in deduped_df.collect()), key=str) == sorted(
        rows, key=str
    )
