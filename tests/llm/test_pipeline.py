"""Test that the final pipeline output reflects every stage. All texts are synthetic."""

import hashlib
import re

import pytest

import corpus_pipeline
from tests.llm.helpers import get_query_plan, generate_text, table

SOURCE_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def run_pipeline(spark, data_dir, texts, toxic_ids):
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    table(spark, rows, SOURCE_DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 30) for n in range(120)} | {
        200: generate_text(200, 60),
        None: generate_text(201, 9),
    }
    toxic = {n: f"grobnik {generate_text(n, 30)} vexwort" for n in range(300, 330)}
    duplicates = [
        (400, f"{generate_text(400, 20)}\n{clean[200]}"),
        (401, clean[5].upper()),
        (5, clean[5]),
        (402, None),
        (403, ""),
    ]
    actual = run_pipeline(
        spark, tmp_path, [*clean.items(), *toxic.items(), *duplicates], toxic
    )
    expected = clean | {400: generate_text(400, 20), 402: ""}
    assert len(actual) == len(expected)
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in expected.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in actual} == digests
    assert all(len(row.token_ids) == row.n_tokens for row in actual)


def test_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_lines, corpus_pipeline.mix_sources]
)
def test_line_dedup_and_mixing_avoid_python_udfs(spark, stage, monkeypatch, capsys):
    documents_df = table(
        spark,
        [(n, "a\nb\nc", "en", "web", 5) for n in range(3)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    checkpoint = type(documents_df).checkpoint
    monkeypatch.setattr(
        type(documents_df), "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    plans = get_query_plan(stage(spark, documents_df, ""), capsys)
    assert plans.count("Physical Plan") > 3
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
