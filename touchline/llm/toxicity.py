"""Toxic span and document detection using a conditional random field (CRF).

The CRF is trained on word-level labels. Use ``fit_to_spans`` when span annotations are available.
With only document-level labels, use ``fit_toxicity``, which first infers the words that explain
each label.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from touchline.functions.batches import columns_to_matrix, column_to_numpy
from touchline.functions.columns import total
from touchline.functions.frames import union_by_name
from touchline.llm.batches import to_list_array, map_slices
from touchline.llm.crf import MAX_FEATURES, SpanTagger, fit_tagger
from touchline.llm.documents import text_or_empty
from touchline.llm.lbfgs import minimize
from touchline.llm.word_features import SPANS_TYPE, FeatureSet, split_words
from touchline.operators.joins import broadcast_if_small, distinct_keys
from touchline.workspace import materialize

# Maximum number of labelled documents per class used for training.
MAX_TOXIC_DOCUMENTS = 2_000
MAX_CLEAN_DOCUMENTS = 6_000

TOXICITY_THRESHOLD = 0.5

# A toxic feature (cue) must be at least this many times as frequent in toxic as in clean documents.
MIN_CUE_RATIO = 10
# Evidence is a log-likelihood ratio against chance. At MIN_EVIDENCE, a feature may be selected if
# it explains documents that no stronger feature does. At STRONG_EVIDENCE, that check is skipped.
MIN_EVIDENCE = 4.0
STRONG_EVIDENCE = 8.0

_PROFILE_TYPE = pa.struct({"signature": pa.int64(), "features": pa.list_(pa.int64())})
_TAG_RESULT_TYPE = pa.struct(
    {"strength": pa.float64(), "length": pa.float64(), "spans": SPANS_TYPE}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the weights that map its marginals to document-level toxicity log odds."""

    tagger: SpanTagger
    strength_weight: float
    length_weight: float
    bias: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``score`` and toxic ``spans`` as code point offsets.

        Forward-backward gives each word's probability of being toxic, and spans are runs of words
        with probability at least 0.5. The score combines these probabilities and adjusts for text
        length: one high-confidence word or several likely ones make a document toxic, but a single
        low-confidence word does not. The score is halved if there are no spans, so rejected text
        always has offsets to report. Null text or text with no words scores 0.
        """
        tagged = map_slices(
            text_or_empty(text), partial(_tag_texts, self.tagger), _TAG_RESULT_TYPE
        )
        strength = tagged["strength"]
        length = tagged["length"]
        log_odds = (
            self.strength_weight * strength + self.length_weight * length + self.bias
        )
        max_score = (
            when(F.size(tagged["spans"]) > 0, 1.0).when(length > 0, 0.5).otherwise(0.0)
        )
        score = max_score / (1 + exp(-log_odds))
        return struct(score.alias("score"), tagged["spans"].alias("spans"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns.

    Rows are scored independently and without truncation, so null ids and duplicates need no special
    handling. Null and empty texts are kept, and rows scoring exactly the threshold are dropped.
    Empty input gives empty output.
    """
    return documents.filter(model.assess("text")["score"] < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_DOCUMENTS,
    max_clean: int = MAX_CLEAN_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on the ``documents`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Samples up to ``max_toxic`` toxic and ``max_clean`` clean documents by id hash, without
    truncating them. Null ids and labels are ignored, conflicting labels resolve to toxic, and
    duplicate ids use the smallest text. If either class is missing, the model flags nothing.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(col("toxic").isin(0, 1))
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = union_by_name(
        doc_labels.filter(col("toxic") == toxic)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for toxic, limit in ((True, max_toxic), (False, max_clean))
    )
    sample_df = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_toxic + max_clean), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return fit_to_spans(label_spans(sample_df))


def fit_to_spans(examples: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample with ``text``, toxic ``spans`` and a ``toxic`` label."""
    examples = materialize(
        examples.select(text_or_empty("text").alias("text"), "spans", "toxic")
    )
    tagger = fit_tagger(examples)
    if not len(tagger.features):
        return ToxicityModel(tagger, 0.0, 0.0, -np.inf)
    tagged = examples.select(
        "toxic",
        map_slices("text", partial(_tag_texts, tagger), _TAG_RESULT_TYPE).alias("t"),
    )
    train_table = tagged.select(
        "toxic", "t.strength", "t.length", lit(1).alias("one")
    ).toArrow()
    inputs = columns_to_matrix(train_table, ["strength", "length", "one"])
    signs = np.where(column_to_numpy(train_table, "toxic"), 1, -1)

    def logistic_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -signs * (inputs @ weights))
        l2_gradient = weights * [1, 1, 1e-3]
        gradient = (signs * np.expm1(-losses)) @ inputs + l2_gradient
        return losses.sum() + l2_gradient @ weights / 2, gradient

    weights = minimize(
        logistic_loss, np.zeros(3), 1 / np.linalg.norm(inputs, axis=0), 500, 1e-14
    )
    return ToxicityModel(tagger, *weights.round(4).tolist())


def label_spans(labelled_df: DataFrame) -> DataFrame:
    """Infer the ``spans`` that explain each text's ``toxic`` label; clean texts get no spans.

    Spans cover words with a feature that is far more frequent in toxic documents. Near duplicates
    would make their rare words look toxic, so texts are first deduplicated by label and word
    trigram MinHash, keeping the smallest ``doc_id``.
    """
    text = text_or_empty("text")
    profile = map_slices(text, _profile_texts, _PROFILE_TYPE).alias("profile")
    profiles_df = materialize(
        labelled_df.select("doc_id", text.alias("text"), "toxic", profile)
    )
    min_ids = profiles_df.groupBy("toxic", "profile.signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_df = profiles_df.join(
        distinct_keys(min_ids, ["doc_id"]), "doc_id", "semi"
    )
    features_df = deduplicated_df.select("doc_id", "text", "toxic", "profile.features")
    toxic_features = _find_toxic_features(features_df)

    def find_spans(texts: pa.Array) -> pa.Array:
        words = split_words(texts.to_pylist())
        return words.spans(
            np.bincount(toxic_features.find(words)[0], minlength=len(words.text)),
            len(texts),
        )

    toxic_text = when(col("toxic"), col("text")).otherwise("")
    return features_df.select(
        "text", "toxic", map_slices(toxic_text, find_spans, SPANS_TYPE).alias("spans")
    )


def _tag_texts(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    """Compute each text's strength (aggregated word marginals), log length and spans.

    A word with probability p contributes ``-p log(1 - p)``. This is large for high-confidence words
    and negligible for unlikely ones, so long clean texts do not accumulate a high strength.
    """
    words = split_words(texts.to_pylist())
    probabilities = tagger.marginals(words)
    weights = -probabilities * np.log1p(-np.minimum(probabilities, 1 - 1e-9))
    strengths = np.sqrt(np.bincount(words.text, weights, len(texts)))
    lengths = np.log1p(np.bincount(words.text, minlength=len(texts)))
    spans = words.spans(probabilities >= 0.5, len(texts))
    return pa.StructArray.from_arrays(
        [strengths, lengths, spans], fields=list(_TAG_RESULT_TYPE)
    )


def _profile_texts(texts: pa.Array) -> pa.Array:
    """Compute each text's word trigram MinHash signature and distinct features."""
    words = split_words(texts.to_pylist())
    per_text = np.split(
        words.features, np.searchsorted(words.text, np.arange(1, len(texts)))
    )
    coeffs = np.array([1, 1_000_003, 998_244_353])
    signatures = [
        np.convolve(f[:, 0], coeffs, "valid").min() if len(f) else 0 for f in per_text
    ]
    distinct_features = list(map(np.unique, per_text))
    features = to_list_array(
        np.concatenate(distinct_features), map(len, distinct_features)
    )
    columns = [pa.array(signatures, pa.int64()), features]
    return pa.StructArray.from_arrays(columns, fields=list(_PROFILE_TYPE))


def _find_toxic_features(df: DataFrame) -> FeatureSet:
    """Select features that indicate toxicity, given each document's ``toxic`` and ``features``."""
    is_toxic = col("toxic")
    size = F.size("features")
    toxic_total, clean_total = df.agg(
        *(total(when(c, size)) for c in (is_toxic, ~is_toxic))
    ).first()
    if not (toxic_total and clean_total):
        return FeatureSet(np.empty(0, np.int64))

    def llr_term(count_col: str, class_total: int) -> Column:
        expected = (col("hits") + col("misses")) * (
            class_total / (toxic_total + clean_total)
        )
        return coalesce(col(count_col) * log(col(count_col) / expected), lit(0.0))

    doc_features = df.select("toxic", "doc_id", explode("features").alias("feature"))
    candidates = materialize(
        doc_features.groupBy("feature")
        .agg(count_if(is_toxic).alias("hits"), count_if(~is_toxic).alias("misses"))
        .filter(
            col("hits") / toxic_total >= MIN_CUE_RATIO * col("misses") / clean_total
        )
        .withColumn(
            "evidence", llr_term("hits", toxic_total) + llr_term("misses", clean_total)
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_FEATURES)
    )
    # Attribute each toxic document to its highest-evidence candidate feature.
    attributed_features = (
        doc_features.filter(is_toxic)
        .join(broadcast(candidates), "feature")
        .groupBy("doc_id")
        .agg(F.max(struct("evidence", "feature", "hits")).alias("best"))
        .groupBy("best.feature", "best.hits")
        .count()
        .filter("count >= 2 AND 2 * count >= hits")
    )
    strong_features = candidates.filter(col("evidence") >= STRONG_EVIDENCE)
    toxic_features = strong_features.select("feature").union(
        attributed_features.select("feature")
    )
    return FeatureSet(column_to_numpy(toxic_features.toArrow(), "feature"))
