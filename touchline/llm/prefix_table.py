"""Byte-pair encoding (BPE) by dynamic programming over the prefixes of a byte string.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
its concatenated bytes encode to the same two tokens. Each prefix therefore has exactly one valid
last token: the one compatible with the last token of the preceding prefix. A table of those tokens
represents the encodings of all prefixes at once.
"""

import math
from collections.abc import Mapping


class Vocabulary:
    """Ranked BPE tokens and the merge that produces each one. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for token, rank in ranks.items():
            self.tokens[rank], self.parts[rank] = token, self._last_merge(token)
        self.merges = {parts: rank for rank, parts in enumerate(self.parts) if parts}
        self.unreachable = {
            rank
            for token, rank in ranks.items()
            if len(token) > 1 and not self.parts[rank]
        }
        self.longest = max(map(len, ranks))

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Their merges are undone in reverse order. At no stage may the pair at the boundary have a
        merge that ranks before the one just undone; equal ranks merge from left to right.
        """
        merges = self.merges
        parts = self.parts
        rank_limit = math.inf
        while merges.get((left, right), rank_limit) >= rank_limit:
            if parts[left] and (left > right or not parts[right]):
                rank_limit, left = left, parts[left][1]
            elif parts[right]:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair that merges into ``token``, or None if it is one byte or unreachable."""
        ranks = self.ranks
        pieces = [token[index : index + 1] for index in range(len(token))]
        while len(pieces) > 1:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in zip(pieces, pieces[1:])
            ]
            if len(pieces) == 2:
                if any(
                    len(piece) > 1 and ranks[piece] > ranks[token] for piece in pieces
                ):
                    raise ValueError(
                        f"the token {token!r} ranks before one of its parts"
                    )
                return ranks[pieces[0]], ranks[pieces[1]]
            if (min_rank := min(pair_ranks)) == math.inf:
                break
            index = pair_ranks.index(min_rank)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return None


class PrefixTable:
    """Incremental encoding of a byte string; ``last[n]`` is the last token of its n-byte prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.content = b""
        self.last: list[int | None] = [None]

    def append(self, data: bytes) -> None:
        """Append bytes. Existing entries stay valid, so only the new entries are computed."""
        self.content += data
        self._fill(len(self.content))

    def replace(self, start: int, end: int, replacement: bytes) -> None:
        """Replace the bytes from ``start`` to ``end`` with ``replacement``.

        Entries are recomputed from ``start`` until a run as long as the longest token matches the
        old table. No token can reach back past such a run, so the remaining entries are reused.
        """
        old_tail = self.last[end + 1 :]
        edit_end = start + len(replacement)
        max_token_len = self.vocabulary.longest
        self.content = self.content[:start] + replacement + self.content[end:]
        del self.last[start + 1 :]
        for offset in range(max_token_len, len(old_tail), max_token_len):
            self._fill(edit_end + offset)
            if self.last[-max_token_len:] == old_tail[offset - max_token_len : offset]:
                self.last += old_tail[offset:]
                return
        self._fill(len(self.content))

    def ids(self) -> list[int]:
        """Return the token ids of the whole string by backtracking through the table."""
        tokens = self.vocabulary.tokens
        token_ids = []
        end = len(self.content)
        while end:
            token_ids.append(token := self.last[end])
            end -= len(tokens[token])
        return token_ids[::-1]

    def _fill(self, length: int) -> None:
        """Compute the missing entries for the prefixes of up to ``length`` bytes."""
        content = self.content
        last = self.last
        vocabulary = self.vocabulary
        get_rank = vocabulary.ranks.get
        is_compatible = vocabulary.stay_apart
        for end in range(len(last), length + 1):
            for start in range(end - 1, -1, -1):
                token = get_rank(content[start:end])
                if token is None or token in vocabulary.unreachable:
                    continue
                if not start or is_compatible(last[start], token):
                    last.append(token)
                    break
