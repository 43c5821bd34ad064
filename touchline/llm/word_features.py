"""Vectorized word tokenization and feature hashing for span tagging."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.batches import to_list_array

# Features are the whole word plus its prefixes and suffixes, which cover inflected forms.
PREFIX_LENGTHS = (3, 4, 5)
SUFFIX_LENGTHS = (4,)
FEATURES_PER_WORD = 1 + len(PREFIX_LENGTHS) + len(SUFFIX_LENGTHS)

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Odd multipliers for the polynomial hash modulo 2^64 and its final mixing step.
_HASH_BASE = 0x100000001B3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20


class WordFeatures(NamedTuple):
    """Parallel arrays of each word's text index, code point offsets and hashed features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    def spans(self, mask: np.ndarray, num_texts: int) -> pa.ListArray:
        """Return, per text, the offsets of each run of consecutive words selected by ``mask``."""
        indices = np.flatnonzero(mask)
        run_ids = indices - np.arange(len(indices)) + self.text[indices]
        first = indices[np.diff(run_ids, prepend=-1) != 0]
        last = indices[np.diff(run_ids, append=-1) != 0]
        offsets = [
            pa.array(values, pa.int32())
            for values in (self.start[first], self.end[last])
        ]
        runs = pa.StructArray.from_arrays(offsets, fields=list(SPANS_TYPE.value_type))
        return to_list_array(runs, np.bincount(self.text[first], minlength=num_texts))


class FeatureSet:
    """A sorted feature set with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, features: np.ndarray):
        self.features = np.unique(features)

    def __len__(self) -> int:
        return len(self.features)

    def find(self, words: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and set index of each feature of ``words`` found in this set."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        hashes = words.features.ravel()
        prefilter[self.features >> 64 - _PREFILTER_BITS] = True
        candidates = np.flatnonzero(prefilter[hashes >> 64 - _PREFILTER_BITS])
        indices = np.searchsorted(self.features, hashes[candidates], side="right") - 1
        is_match = self.features[indices] == hashes[candidates]
        return candidates[is_match] // FEATURES_PER_WORD, indices[is_match]


def split_words(texts: Sequence[str]) -> WordFeatures:
    """Tokenize full texts into runs of Unicode letters, digits and marks. Features ignore case."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    lowercase_map = np.bincount(codes).astype(np.uint64)
    for code in np.flatnonzero(lowercase_map).tolist():
        is_word_char = unicodedata.category(chr(code))[0] in "LMN"
        lowercase_map[code] = ord(chr(code).lower()[0]) if is_word_char else 0
    chars = lowercase_map[codes]
    boundaries = np.flatnonzero(np.diff(chars != 0))
    start, end = boundaries[0::2], boundaries[1::2]

    # Prefix sums of char * base^position give the hash of any substring in two lookups.
    powers, inverses = (
        np.full(len(codes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    sums = np.cumsum(chars * powers)
    substring_ranges = [
        (start, end),
        *((start, np.minimum(start + length, end)) for length in PREFIX_LENGTHS),
        *((np.maximum(end - length, start), end) for length in SUFFIX_LENGTHS),
    ]
    features = np.empty((len(start), FEATURES_PER_WORD), np.uint64)
    for kind, (left, right) in enumerate(substring_ranges):
        features[:, kind] = (
            (sums[right] - sums[left]) * inverses[left] + np.uint64(kind)
        ) * _HASH_MULTIPLIER

    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
    )
    return WordFeatures(
        text_idx,
        start - offsets[text_idx],
        end - offsets[text_idx],
        features.view(np.int64),
    )
