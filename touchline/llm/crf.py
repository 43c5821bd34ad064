"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

The score of a tag sequence sums a bias and the feature weights for each inside word, plus a
transition weight for each adjacent pair of inside words. With only two tags, this single weight is
as expressive as a full transition matrix. Spark aggregates the likelihood gradient at each training
step, so only weight-sized vectors leave the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, desc, length, size

from touchline.functions.batches import column_to_numpy, flatten_list_column
from touchline.functions.columns import total
from touchline.llm.batches import slice_batches
from touchline.llm.documents import text_or_empty
from touchline.llm.lbfgs import minimize
from touchline.llm.word_features import FeatureSet, WordFeatures, split_words
from touchline.workspace import cached

MAX_FEATURES = 100_000
L2_PENALTY = 0.2
MAX_PASSES = 30

_CHARS_PER_TASK = 5_000_000
_MAX_LOG_ODDS = 40.0
_CHAINS_SCHEMA = "joined binary, inside binary, word array<int>, feature array<int>"


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. ``weights`` holds the feature weights, then the bias and transition weight."""

    features: FeatureSet
    weights: np.ndarray

    def marginals(self, words: WordFeatures) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its full text."""
        has_next = np.diff(words.text, append=-1) == 0
        return forward_backward(
            *_compute_potentials(self.weights, has_next, *self.features.find(words))
        )[0]


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the inside marginals of words and of adjacent pairs, and the log partition function.

    ``unary`` is the log potential of a word being inside, and ``pairwise`` that of both it and the
    next word being inside. ``pairwise`` is 0 at the end of each text, so multiple texts can be
    processed as a single chain.
    """
    odds, transition = np.exp(unary), np.exp(pairwise)
    forward = odds * _compute_messages(odds, transition)
    backward = _compute_messages(odds[::-1], np.roll(transition, 1)[::-1])[::-1]
    next_odds = np.roll(odds * backward, -1)
    pair_odds = transition * forward * next_odds
    inside_odds = forward * backward
    return (
        inside_odds / (1 + inside_odds),
        pair_odds / (1 + forward + next_odds + pair_odds),
        np.log1p(forward).sum(),
    )


def fit_tagger(
    examples: DataFrame, max_features: int = MAX_FEATURES, penalty: float = L2_PENALTY
) -> SpanTagger:
    """Fit a tagger on ``text`` and its ``spans`` offsets by L2-regularised maximum likelihood.

    A word is labelled inside if it overlaps a span. The model uses up to ``max_features`` of the
    features that occur most often inside spans. If there are none, it tags nothing. ``examples`` is
    scanned three times, so it should be persisted or materialized.
    """
    spans = coalesce("spans", array()).alias("spans")
    examples = examples.select(text_or_empty("text").alias("text"), spans)

    def extract_span_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, inside in map(_label_words, slice_batches(batches)):
            yield pa.record_batch({"feature": words.features[inside].ravel()})

    n_chars = examples.agg(total(length("text"))).first()[0]
    examples = examples.coalesce(max(math.ceil(n_chars / _CHARS_PER_TASK), 1))
    span_features = examples.filter(size("spans") > 0).mapInArrow(
        extract_span_features, "feature long"
    )
    ranked_features = (
        span_features.groupBy("feature").count().orderBy(desc("count"), "feature")
    )
    counts = ranked_features.limit(max_features).toArrow().sort_by("feature")
    features = FeatureSet(column_to_numpy(counts, "feature"))
    if not len(features):
        return SpanTagger(features, np.array([-_MAX_LOG_ODDS, 0.0]))

    def encode_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, inside in map(_label_words, slice_batches(batches)):
            masks = [
                [mask.tobytes()]
                for mask in (np.diff(words.text, append=-1) == 0, inside)
            ]
            matches = [[indices.astype(np.int32)] for indices in features.find(words)]
            yield pa.record_batch(
                [*masks, *matches], ["joined", "inside", "word", "feature"]
            )

    frequencies = column_to_numpy(counts, "count")
    scale = np.append(frequencies, [frequencies.sum(), frequencies.max()]) ** -0.5
    initial_weights = np.append(
        np.zeros(len(features)), [math.log(frequencies.sum() / n_chars), 0.0]
    )
    with cached(examples.mapInArrow(encode_chains, _CHAINS_SCHEMA)) as chains:
        weights = minimize(
            lambda w: _compute_loss_and_gradient(chains, w, penalty),
            initial_weights,
            scale,
            MAX_PASSES,
            1e-3,
        )
    return SpanTagger(features, weights)


def _label_words(examples: pa.RecordBatch) -> tuple[WordFeatures, np.ndarray]:
    words = split_words(examples["text"].to_pylist())
    inside = np.zeros(len(words.text), bool)
    boundaries = np.searchsorted(words.text, np.arange(len(examples) + 1))
    for start, end, spans in zip(
        boundaries, boundaries[1:], examples["spans"].to_pylist()
    ):
        for span in spans:
            left = np.searchsorted(words.end[start:end], span["start"], side="right")
            right = np.searchsorted(words.start[start:end], span["end"])
            inside[start + left : start + right] = True
    return words, inside


def _compute_potentials(
    weights: np.ndarray,
    has_next: np.ndarray,
    word_idx: np.ndarray,
    feature_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    scores = (
        weights[-2] + np.bincount(word_idx, weights[feature_idx], len(has_next)),
        weights[-1] * has_next,
    )
    return tuple(np.clip(values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) for values in scores)


def _compute_messages(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Compute each word's incoming message, the factor by which preceding words scale its odds.

    Given an incoming message m, a word sends ``(1 + transition * odds * m) / (1 + odds * m)``.
    These linear fractional maps are closed under composition, so a parallel prefix scan composes
    adjacent pairs and processes the chain in O(log n) array operations.
    """

    def prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Return the input to each chained map ``(a * m + b) / (c * m + 1)``, starting from 1."""
        messages = np.ones(len(a))
        if len(a) > 1:
            (a0, a1), (b0, b1), (c0, c1) = (
                np.resize(x, (-(-len(x) // 2), 2)).T for x in (a, b, c)
            )
            composed = (a1 * a0 + b1 * c0, a1 * b0 + b1, c1 * a0 + c0)
            norm = c1 * b0 + 1
            even = prefix_scan(*(x / norm for x in composed))
            messages[0::2], messages[1::2] = (
                even,
                ((a0 * even + b0) / (c0 * even + 1))[: len(a) // 2],
            )
        return messages

    return prefix_scan(transition * odds, np.ones(len(odds)), odds)


def _compute_loss_and_gradient(
    chains: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood over all chains, and its gradient."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 1)
        for row in (row for batch in batches for row in zip(*batch.columns)):
            has_next, inside = (
                np.frombuffer(mask.as_buffer(), bool) for mask in row[:2]
            )
            word_idx, feature_idx = (indices.values.to_numpy() for indices in row[2:])
            unary, pairwise = _compute_potentials(
                weights, has_next, word_idx, feature_idx
            )
            marginals, pair_marginals, log_z = forward_backward(unary, pairwise)
            inside_pairs = inside & np.roll(inside, -1)
            residuals = marginals - inside
            sums[:-3] += np.bincount(feature_idx, residuals[word_idx], len(weights) - 2)
            loss = log_z - unary[inside].sum() - pairwise[inside_pairs].sum()
            sums[-3:] += (
                residuals.sum(),
                (pair_marginals - inside_pairs)[has_next].sum(),
                loss,
            )
        yield pa.record_batch({"sums": [sums]})

    partial_sums = flatten_list_column(
        chains.mapInArrow(aggregate_partition, "sums array<double>").toArrow(), "sums"
    )
    sums = partial_sums.reshape(-1, len(weights) + 1).sum(axis=0)
    l2_gradient = penalty * weights
    l2_gradient[-2] = 0
    return sums[-1] + l2_gradient @ weights / 2, sums[:-1] + l2_gradient
