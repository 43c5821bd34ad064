"""Tests for exact CRF marginals and detection of injected toxic words. All insults are synthetic."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.helpers import generate_text, read_rows, table
from touchline.llm import queries
from touchline.llm.crf import fit_tagger, forward_backward
from touchline.llm.toxicity import drop_toxic, fit_toxicity
from touchline.llm.word_features import split_words

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "vexwort", "snarfle"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        insults = [INSULTS[n % 3], INSULTS[n % 2]] if n % 5 == 0 else ["", ""]
        return f"{generate_text(n, 20)} {insults[0]} {generate_text(n + 500, n % 30)}, {insults[1]}."

    rows = [(n, make_text(n)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(420)] + [(None, 1), (1, None), (0, 0)]
    documents = table(spark, [*rows, *rows[:9], (None, "x"), (401, None)])
    return fit_toxicity(
        documents, table(spark, labels, LABELS_SCHEMA), max_toxic=60, max_clean=250
    )


@given(
    st.lists(st.tuples(st.floats(-30, 30), st.floats(-8, 8)), min_size=1, max_size=9)
)
def test_forward_backward_matches_brute_force_enumeration(scores):
    unary_scores, pairwise_scores = np.array(scores).T
    pairwise_scores[-1] = 0
    tags = np.array(list(itertools.product([0, 1], repeat=len(unary_scores))))
    pairs = tags * np.roll(tags, -1, axis=1)
    weights = np.exp(tags @ unary_scores + pairs @ pairwise_scores)
    probabilities = weights / weights.sum()
    marginals, pairwise_marginals, log_partition = forward_backward(
        unary_scores, pairwise_scores
    )
    np.testing.assert_allclose(marginals, probabilities @ tags, atol=1e-9)
    np.testing.assert_allclose(
        pairwise_marginals[:-1], probabilities @ pairs[:, :-1], atol=1e-9
    )
    assert log_partition == pytest.approx(np.log(weights.sum()), abs=1e-9)


def test_split_words_returns_offsets_and_case_and_position_invariant_features():
    texts = ["😀 Élan, x", "", "élan élans"]
    words = split_words(texts)
    tokens = [texts[n][start:end] for n, start, end in zip(*words[:3])]
    assert tokens == ["Élan", "x", "élan", "élans"]
    assert (words.features[0] == words.features[2]).all()
    assert (words.features[2] == words.features[3]).tolist() == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_marginals_depend_on_adjacent_tags(spark):
    rows = [(f"grobnik face {generate_text(n, 9)}", [(0, 12)]) for n in range(30)]
    rows += [
        (f"{generate_text(n, 5)} face {generate_text(n, 4)}", None) for n in range(90)
    ]
    tagger = fit_tagger(
        table(spark, rows, "text string, spans array<struct<start:int,end:int>>")
    )
    marginals = tagger.marginals(
        split_words(["grobnik face", "kalomi face", "grobnik", "face"])
    )
    assert (marginals > 0.5).tolist() == [True, True, False, False, True, False]


def test_scores_full_text_and_returns_span_offsets(spark, model):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} Vexwort, snarfle grobnik",
        "é GROBNIK kalomi vexwort.",
    ]
    documents = table(spark, [(None, text) for text in texts])
    results = [row[0] for row in documents.select(model.assess("text")).collect()]
    assert [row.score for row in results[:3]] == [0, 0, 0]
    assert [row.score >= 0.5 for row in results[3:]] == [False, True, True]
    toxic_spans = [
        [text[start:end] for start, end in row.spans]
        for text, row in zip(texts, results)
    ]
    assert toxic_spans == [
        [],
        [],
        [],
        [],
        ["Vexwort, snarfle grobnik"],
        ["GROBNIK", "vexwort"],
    ]
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert [row.text for row in filtered_df.collect()] == texts[:4]


def test_model_trained_on_single_class_drops_no_documents(spark):
    documents = table(spark, [(n, f"grobnik {generate_text(n, 9)}") for n in range(9)])
    single_class_model = fit_toxicity(
        documents, table(spark, [(n, 1) for n in range(9)], LABELS_SCHEMA)
    )
    assert drop_toxic(documents, single_class_model).count() == 9


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert len(scores) == len(read_rows(large_dir, "documents", "doc_id"))
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores.assign(label=scores.doc_id.map(labels)).query("held_out").dropna()
    true_positives = (held_out.label * held_out.predicted).sum()
    assert true_positives / held_out.label.sum() > 0.88
    assert true_positives / held_out.predicted.sum() > 0.95
