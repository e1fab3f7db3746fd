"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, 2023). So among the tokens that end a prefix, only one is compatible
with the last token of the preceding prefix. A *table* stores that token for every prefix, and the
encoding is recovered by backtracking. An entry depends only on earlier bytes of its piece, so
appending leaves a piece's existing entries unchanged and an edit affects only nearby entries.
"""

import math
from array import array
from collections.abc import Callable, Hashable, Iterable
from functools import partial, reduce
from itertools import pairwise, takewhile
from operator import eq, getitem
from typing import Any

import numpy as np

from rallyhouse.llm.pieces import make_splitter

# Per-encoder limit, applied separately to cached pieces and to other memoized results.
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHED_PIECE_LENGTH = 64


class _MemoCache(dict):
    """A dict that memoizes a function, computing each value on first lookup."""

    __slots__ = ("_function", "endings")

    def __init__(self, function: Callable[[Any], Any]):
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self._function(key)
        return value


class _PieceCache(_MemoCache):
    """A cache that evicts its newest quarter when full, as frequent pieces tend to appear first."""

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        packed = self._function(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class PrefixEncoder:
    """Encodes each match of `pattern` independently. A token's id is its merge rank.

    An Aho-Corasick automaton with lazily built states finds the tokens that end at each byte.
    Bytes are represented internally as Latin-1 strings.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._split = make_splitter(pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._lengths = [
            len(self._tokens.get(rank, "")) for rank in range(max(self._tokens) + 1)
        ]
        self._beginnings = {
            token[:end] for token in self._ranks for end in range(len(token) + 1)
        }
        self._merges = _MemoCache(self._merge_steps)
        self._piece_ids = _PieceCache(self._encode_piece)
        self._forget()

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids."""
        packed = b"".join(map(self._piece_ids.__getitem__, self._split(text)))
        return np.frombuffer(packed, np.int32)

    def revise(
        self, text: str, old_text: str, table: list[int]
    ) -> tuple[list[int], list[int]]:
        """Return the token ids and table for `text`, reusing the `table` built for `old_text`.

        Entries are computed only from the first changed byte to the end of the last changed piece.
        """
        old, new = (
            [_to_byte_string(piece) for piece in self._split(s)]
            for s in (old_text, text)
        )
        if len(table) != sum(map(len, old)):
            raise ValueError("the table does not belong to the former text")
        head = _common_prefix_length(old, new)
        tail = _common_prefix_length(reversed(old[head:]), reversed(new[head:]))
        start = sum(map(len, old[:head]))
        new_table = table[:start]
        for i, piece in enumerate(new[head : len(new) - tail], head):
            n_reused = (
                _common_prefix_length(piece, old[head]) if i == head < len(old) else 0
            )
            new_table += self._extended(table[start : start + n_reused], piece)
        new_table += table[sum(map(len, old[: len(old) - tail])) :]
        ids, start = [], 0
        for piece in new:
            ids += self._read_back(piece, new_table[start : start + len(piece)])
            start += len(piece)
        return ids, new_table

    def _forget(self) -> None:
        self._states, self._learned = _MemoCache(self._new_state), 0
        self._follows = _MemoCache(
            lambda token: _MemoCache(partial(self._can_follow, token))
        )

    def _new_state(self, prefix: str) -> _MemoCache:
        """Build a state's transition map. `endings` holds its matching tokens, longest first."""
        state = _MemoCache(partial(self._next_state, prefix))
        tokens = (self._ranks.get(prefix[start:]) for start in range(len(prefix)))
        state.endings = [
            (token, -len(self._tokens[token]), self._follows[token])
            for token in tokens
            if token is not None
        ]
        return state

    def _next_state(self, prefix: str, byte: str) -> _MemoCache:
        self._learned += 1
        candidate = prefix + byte
        while candidate not in self._beginnings:
            candidate = candidate[1:]
        return self._states[candidate]

    def _encode_piece(self, piece: str) -> bytes:
        piece = _to_byte_string(piece)
        return array("i", self._read_back(piece, self._extended([], piece))).tobytes()

    def _extended(self, reused: list[int], piece: str) -> list[int]:
        """Build a piece's table, continuing from the leading entries in `reused`."""
        if self._learned > _MAX_CACHE_ENTRIES:
            self._forget()
        state = reduce(getitem, piece[: len(reused)], self._states[""])
        table = [None, *reused]
        for byte in piece[len(reused) :]:
            state = state[byte]
            for token, offset, can_follow in state.endings:
                if can_follow[table[offset]]:
                    table.append(token)
                    break
        return table[1:]

    def _read_back(self, piece: str, table: list[int]) -> list[int]:
        # A piece in the vocabulary is emitted as one token, even if no merge sequence produces it.
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids = []
        pos = len(table) - 1
        lengths = self._lengths
        while pos >= 0:
            ids.append(token := table[pos])
            pos -= lengths[token]
        return ids[::-1]

    def _merge_steps(self, token: int) -> list[tuple[float, str, str]] | None:
        """Return the merge steps that build a token from its bytes, or None if it is unreachable.

        Each step has the rank of the next merge, and the first and last part before that merge.
        """
        parts, steps = list(self._tokens[token]), []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (rank := min(ranks)) == math.inf:
                return None
            steps.append((rank, parts[0], parts[-1]))
            index = ranks.index(rank)
            parts[index : index + 2] = [self._tokens[rank]]
        return [*steps, (math.inf, parts[0], parts[0])]

    def _can_follow(self, token: int, previous: int | None) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary has priority."""
        self._learned += 1
        right_steps = self._merges[token]
        if right_steps is None or previous is None:
            return right_steps is not None
        left_steps, i, j = self._merges[previous], 0, 0
        while True:
            (left_rank, _, left_part), (right_rank, right_part, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_part + right_part, math.inf)
            # Ties in rank go to the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


def _to_byte_string(piece: str) -> str:
    return piece if piece.isascii() else piece.encode().decode("latin-1")


def _common_prefix_length(first: Iterable[Hashable], second: Iterable[Hashable]) -> int:
    return sum(takewhile(bool, map(eq, first, second)))
