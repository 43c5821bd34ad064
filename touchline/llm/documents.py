"""Shared helpers for document operators: word counts, document keys and input row preservation.

A documents table has ``doc_id``, ``text`` and any extra columns. A document is identified by both
its id and its text, so duplicate rows are the same document, while rows with a null or reused id
remain distinct if their texts differ.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build the composite ``document`` key, which sorts by id with nulls last."""
    fields = (
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("document")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest the input columns in ``row`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
