"""Rule-based licence detection at sentence level (based on German, Manabe and Inoue, 2010).

A text's legal sentences are normalised and mapped to the identifiers of known licence sentences.
The sequence of identifiers is then matched against ordered rules. An unrecognised legal sentence
stays in the sequence as ``unknown``, so a modified licence is not mistaken for the original.
"""

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    when,
)

from touchline.llm.batches import map_slices
from touchline.llm.documents import text_or_empty
from touchline.llm.license_catalog import (
    CATEGORIES,
    LEGAL_TERMS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence starts at a word character and ends at terminal punctuation, before a line with no
# word characters, or at the end of the text.
_SENTENCE_PATTERN = re.compile(
    r"(?s)\w.*?(?:[.!?](?<!\bv\.)(?=\s|\Z)|(?=\n[^\w\n]*\n)|\Z)"
)
_NORMALIZATION_RULES = [
    (re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+"), " "),
    (re.compile(r"licenc"), "licens"),
    (re.compile(r"(?: version | v ?|(?<=gpl)v?)(?=\d)"), " "),
    (re.compile(r"(?<=\d)\.0\b"), ""),
]
_MATCH_FIELDS = {
    "license": pa.string(),
    "category": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_SCAN_RESULT_TYPE = pa.struct(
    {"sentences": pa.list_(pa.string()), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)


class _Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


def normalize_sentence(sentence: str) -> str:
    """Normalise case and spelling, and strip punctuation, comment markers and line breaks."""
    sentence = sentence.casefold()
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return sentence.strip()


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_terms_pattern: str = LEGAL_TERMS_PATTERN,
) -> DataFrame:
    """Detect the licences in each row's full text, in a single pass without a shuffle.

    Returns ``doc_id``; the sorted ``licenses``; the document's ``category``, which is ``unknown``
    if it has legal text but no rule matches and ``none`` if it has no legal text; the ``matches``
    with their offsets in code points; and the identifiers of its legal ``sentences``.

    Null and empty texts have no matches. If several rules match a sentence, the earlier rule takes
    precedence. Null ids and duplicate rows are preserved, empty input produces empty output, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    identifiers = list(sentence_patterns)
    clause_regex = regex.compile(
        "|".join(rf"\b({pattern})\b" for pattern in sentence_patterns.values())
    )
    if clause_regex.groups != len(identifiers):
        raise ValueError("sentence patterns may not have capturing groups")
    legal_terms_regex = re.compile(legal_terms_pattern, re.IGNORECASE)

    def classify_sentences(text: str) -> Iterator[_Sentence]:
        for sentence in _SENTENCE_PATTERN.finditer(text):
            if legal_terms_regex.search(sentence[0]):
                clauses = clause_regex.finditer(normalize_sentence(sentence[0]))
                matched_ids = [
                    identifiers[clause.lastindex - 1] for clause in clauses
                ] or [UNKNOWN]
                yield from (
                    _Sentence(identifier, *sentence.span())
                    for identifier in matched_ids
                )

    def scan_batch(texts: pa.Array) -> pa.Array:
        has_legal_terms = pc.match_substring_regex(
            texts, legal_terms_pattern, ignore_case=True
        )
        sequences = [
            list(classify_sentences(text))
            for text in pc.if_else(has_legal_terms, texts, "").to_pylist()
        ]
        results = [
            ([s.identifier for s in sentences], _match(sentences, rules))
            for sentences in sequences
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    scan_result = map_slices(
        text_or_empty("text"), scan_batch, _SCAN_RESULT_TYPE
    ).alias("found")
    matched_categories = col("matches.category")
    ranked_categories = concat(
        array_intersect(lit(CATEGORIES), matched_categories), matched_categories
    )
    fallback_category = when(size("sentences") > 0, UNKNOWN).otherwise("none")
    return (
        documents.select("doc_id", scan_result)
        .select("doc_id", "found.*")
        .select(
            "doc_id",
            sort_array(array_distinct("matches.license")).alias("licenses"),
            coalesce(get(ranked_categories, 0), fallback_category).alias("category"),
            "matches",
            "sentences",
        )
    )


def _match(sentences: Sequence[_Sentence], rules: Sequence[LicenseRule]) -> list[tuple]:
    """Return the licence, category and offsets of each rule match, in text order."""
    unmatched_ids: list[str | None] = [sentence.identifier for sentence in sentences]
    matches = {}
    for rule, start in itertools.product(rules, range(len(unmatched_ids))):
        position = start
        for expected_id in rule.sentences.split():
            if unmatched_ids[position : position + 1] == [
                expected_id.removesuffix("?")
            ]:
                position += 1
            elif not expected_id.endswith("?"):
                break
        else:
            span = sentences[start].start, sentences[position - 1].end
            matches[start] = (rule.license, rule.category, *span)
            unmatched_ids[start:position] = [None] * (position - start)
    return [matches[start] for start in sorted(matches)]
