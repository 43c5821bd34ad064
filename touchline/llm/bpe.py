"""Byte-level BPE encoding, decoding and editing of text columns."""

import base64
import itertools
import os
from array import array
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, size

from touchline.llm.batches import to_list_array, list_lengths, map_slices
from touchline.llm.documents import text_or_empty
from touchline.llm.prefix_table import PrefixTable, Vocabulary

# Pre-tokenize into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Approximate memory limit for each task's cache of encoded pieces.
REMEMBERED_BYTES = 96 << 20

_ENTRY_BYTES = 150
_IDS = pa.list_(pa.int32())
_ROUND_TRIP = pa.struct({"ids": _IDS, "decoded": pa.binary()})


def read_ranks(
    name: str = MULTILINGUAL_RANKS, directory: str | None = None
) -> dict[bytes, int]:
    """Read one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    entries = map(bytes.split, filter(None, lines))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """BPE column functions for one vocabulary. Special tokens are encoded as ordinary text.

    Each row is processed independently and without truncation, so duplicate rows produce duplicate
    results. Null texts and null id lists are treated as empty. Other columns are ignored, and
    empty input produces empty output.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self._vocabulary = vocabulary
        self._splitter = regex.compile(pattern)
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self._table = PrefixTable(vocabulary)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, directory: str | None = None
    ) -> "Tokenizer":
        """Load a tokenizer from a ranks file; see ``read_ranks``."""
        return cls(Vocabulary(read_ranks(name, directory)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a list of token ids."""
        return map_slices(text_or_empty(text), self._encode, _IDS)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""
        return size(self.encode(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if any id is null or out of vocabulary."""
        return map_slices(ids, self._decode, pa.binary())

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], fields=list(_ROUND_TRIP)
            )

        return map_slices(text_or_empty(text), encode_and_decode, _ROUND_TRIP)

    def edit(
        self, ids: Column | str, start: Column, end: Column, new: Column | str
    ) -> Column:
        """Return the token ids after replacing code points ``start`` to ``end`` with ``new``.

        A null offset means the end of the text. Only pieces changed by the edit are re-encoded.
        """

        def edit_rows(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array(itertools.starmap(self._edit, rows), _IDS)

        return arrow_udf(edit_rows, "array<int>")(ids, start, end, text_or_empty(new))

    def append(self, ids: Column | str, suffix: Column | str) -> Column:
        """Return the token ids after appending ``suffix``, as if both were encoded together."""
        return self.edit(ids, lit(None).cast("int"), lit(None).cast("int"), suffix)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        row_pieces = [
            self._splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        self._learn(itertools.chain.from_iterable(row_pieces))
        packed = [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in row_pieces
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(ids, (len(row) // ids.itemsize for row in packed))

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        return pc.binary_join(to_list_array(tokens, list_lengths(ids)), b"")

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode and cache new pieces. Sorting them lets each reuse much of the prefix table."""
        if self._known_bytes > REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        for piece in sorted(
            set(itertools.filterfalse(self._known.__contains__, pieces))
        ):
            self._known[piece] = packed = array(
                "i", self._piece_ids(piece.encode())
            ).tobytes()
            self._known_bytes += _ENTRY_BYTES + len(piece) + len(packed)

    def _piece_ids(self, piece: bytes) -> list[int]:
        # A piece in the vocabulary maps to a single token, even if no merge sequence produces it.
        if (token_id := self._vocabulary.ranks.get(piece)) is not None:
            return [token_id]
        prefix_len = _common_prefix_length(self._table.content, piece)
        self._table.replace(prefix_len, len(self._table.content), piece[prefix_len:])
        return self._table.ids()

    def _edit(
        self, ids: list | None, start: int | None, end: int | None, new: str
    ) -> list[int]:
        ids = ids or []
        tokens = [self._vocabulary.tokens[token_id] for token_id in ids]
        text = b"".join(tokens).decode()
        edited = text[:start] + new + ("" if end is None else text[end:])
        before, after = (
            [*map(str.encode, self._splitter.findall(t))] for t in (text, edited)
        )
        prefix_len = _common_prefix_length(before, after)
        suffix_len = _common_prefix_length(
            before[prefix_len:][::-1], after[prefix_len:][::-1]
        )

        offsets = [0, *itertools.accumulate(map(len, tokens))]
        first, last = (
            offsets.index(sum(map(len, before[:n])))
            for n in (prefix_len, len(before) - suffix_len)
        )
        reencoded = map(self._piece_ids, after[prefix_len : len(after) - suffix_len])
        return [*ids[:first], *itertools.chain.from_iterable(reencoded), *ids[last:]]


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length
