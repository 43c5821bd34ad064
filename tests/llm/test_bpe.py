"""Test BPE encoding against tiktoken and verify round-trip decoding. All texts are synthetic."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.helpers import generate_text, read_rows, table
from touchline.llm import bpe, queries
from touchline.llm.bpe import SPLIT_PATTERN, Tokenizer, read_ranks
from touchline.llm.prefix_table import PrefixTable, Vocabulary

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

piece_strategy = st.one_of(st.text("aeinst é-", max_size=150), st.text(max_size=20))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_ranks())


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_encoder(vocabulary.ranks, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return make_encoder(vocabulary.ranks, "(?s).+")


def make_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_digests_match_tiktoken(spark, small_dir, library):
    expected = [
        (
            doc_id,
            len(ids := library(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert sorted(queries.token_digests(spark, small_dir).collect()) == sorted(expected)


def test_edge_case_texts_round_trip(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    texts = [
        None,
        "",
        " ",
        "it's  <|endoftext|>\r\n\n x\x1c\x85\xa0\x00",
        "日本語 👩‍👩‍👧 ٣",
    ] * 2
    choices = random.Random(0).choices
    texts += ["".join(choices("    \n\t\xa0\x7f'sé1.", k=n % 12)) for n in range(3000)]
    texts += ["a" * 20_000, " " * 999, generate_text(0, 200_000), generate_text(1, 5)]
    tokenizer = Tokenizer(vocabulary)
    encoded_df = table(spark, list(enumerate(texts))).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = encoded_df.select("doc_id", "ids", tokenizer.decode("ids")).collect()
    expected = [
        (n, library(text or ""), (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert sorted(actual) == expected


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = table(
        spark, [([-1],), ([10**6],), ([1, None],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(Tokenizer(vocabulary).decode("ids")).collect()
    assert [row[0] for row in decoded] == [None, None, None, b""]


def test_append_and_edit_match_full_reencoding(spark, vocabulary, library):
    rows = [
        ("the quick brown fox", 6, 13, "iet tow"),
        ("wait  ", 0, 0, "ing"),
        (None, 0, 5, "é"),
    ]
    rows += [("we'l go", 4, 4, "l"), ("aaa aaa aaa", 3, 4, None)]
    tokenizer = Tokenizer(vocabulary)
    ids = tokenizer.encode("text")
    span = (col("start"), col("end"))
    edits_df = table(spark, rows, "text string, start int, end int, new string")
    actual = edits_df.select(
        tokenizer.edit(ids, *span, "new"), tokenizer.append(ids, "new")
    ).collect()
    for (text, start, end, new), results in zip(rows, actual):
        text, new = text or "", new or ""
        assert results == (
            library(text[:start] + new + text[end:]),
            library(text + new),
        )


@given(piece_strategy, piece_strategy, piece_strategy, piece_strategy)
def test_prefix_table_matches_tiktoken_after_updates(
    vocabulary, unsplit, head, old, new, tail
):
    prefix_table = PrefixTable(vocabulary)
    for part in (head, old, tail):
        prefix_table.append(part.encode())
    assert prefix_table.ids() == unsplit(head + old + tail)
    prefix_table.replace(len(head.encode()), len((head + old).encode()), new.encode())
    assert prefix_table.ids() == unsplit(head + new + tail)


def test_edit_recomputes_only_nearby_entries(vocabulary, unsplit, monkeypatch):
    text = generate_text(0, 2000)
    calls = []
    original_fn = vocabulary.stay_apart
    prefix_table = PrefixTable(vocabulary)
    prefix_table.append(text.encode())
    monkeypatch.setattr(
        vocabulary, "stay_apart", lambda *args: calls.append(args) or original_fn(*args)
    )
    prefix_table.replace(100, 103, b"edited")
    assert len(calls) < 400
    assert prefix_table.ids() == unsplit(f"{text[:100]}edited{text[103:]}")


def test_token_unreachable_by_merges_matches_only_whole_piece(spark):
    ranks = BYTE_RANKS | {b"aa": 256, b"xyz": 257}
    encoded_df = table(spark, [(1, "xyz-xyzaaa")]).select(
        Tokenizer(Vocabulary(ranks)).encode("text")
    )
    assert encoded_df.first()[0] == make_encoder(ranks, SPLIT_PATTERN)("xyz-xyzaaa")


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}])
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)
