"""Byte-level BPE vocabulary with pre-tokenization, encoding and decoding."""

import base64
import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from maintlens.llm.workers import WordCache

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens up to this size are merged in a vectorized batch, whose iteration count is set by the longest one.
_SHORT_BYTES = 24
_NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and a pre-tokenization pattern. Each token's id is also its merge rank.

    The pattern must match at every position, use no lookbehind, and look ahead only a few characters past a match.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def boundaries(self, text: str) -> np.ndarray:
        """Return the start offset of each pre-token in the text."""
        lengths = np.fromiter(map(len, self._splitter.findall(text)), np.int32)
        return np.cumsum(lengths, dtype=np.int32) - lengths

    def pre_tokens(
        self, text: str, start: int = 0, end: int | None = None
    ) -> list[str]:
        """Return the pre-tokens between two boundaries. Text after ``end`` still affects how they are split."""
        pieces = self._splitter.findall(text, start)
        if end is not None:
            del pieces[
                np.cumsum(np.fromiter(map(len, pieces), np.int64)).searchsorted(
                    end - start, "right"
                ) :
            ]
        return pieces

    def encode(self, pre_token_lists: list[list[str]]) -> pa.Array:
        """Encode each list of pre-tokens to token ids, applying merges to each pre-token independently."""
        encoded = self._cache.joined(
            pa.array(pre_token_lists, pa.list_(pa.string()))
        ).to_pylist()
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, returning null if the list is null or contains an unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._merged)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The merge table: sorted id pairs, each packed into one integer, and the ranks of their merged tokens."""
        merges = sorted(
            (self.ranks[token[:split_pos]] << 32 | self.ranks[token[split_pos:]], rank)
            for token, rank in self.ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in self.ranks and token[split_pos:] in self.ranks
        )
        pair_keys, ranks = np.array([*merges, (_NO_RANK << 32, _NO_RANK)]).T
        return pair_keys.copy(), ranks.copy()

    def _joined_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        (pair_keys, ranks), lookup_keys = self._pairs, left_ids << 32 | right_ids
        positions = pair_keys.searchsorted(lookup_keys)
        return np.where(pair_keys[positions] == lookup_keys, ranks[positions], _NO_RANK)

    def _merged(self, pieces: list[str]) -> Iterator[bytes]:
        """Yield each pre-token's ids by repeatedly merging its lowest-ranked adjacent pair, leftmost first on ties."""
        pieces = [piece.encode() for piece in pieces]
        short_ids = self._merge_side_by_side(
            [p for p in pieces if len(p) <= _SHORT_BYTES and p not in self.ranks]
        )
        for piece in pieces:
            if piece in self.ranks:
                yield array("i", [self.ranks[piece]]).tobytes()
            else:
                yield (
                    next(short_ids)
                    if len(piece) <= _SHORT_BYTES
                    else self._merge_by_heap(piece)
                )

    def _merge_side_by_side(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Apply vectorized merges, at most one per piece per iteration. ``ranks`` holds each adjacent pair's rank."""
        byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        ids = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        offsets = np.cumsum([0, *map(len, pieces)])
        ranks = self._joined_ranks(ids, np.roll(ids, -1))
        while True:
            ranks[offsets[1:] - 1] = _NO_RANK
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != _NO_RANK
            if not can_merge.any():
                break
            positions = best_merges[can_merge] & 0xFFFFFFFF
            ids[positions] = ranks[positions]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets[1:] -= np.cumsum(can_merge)
            positions -= np.arange(len(positions))
            for left in (positions - 1, positions):
                ranks[left] = self._joined_ranks(
                    ids[left], ids.take(left + 1, mode="wrap")
                )
        id_buffer = ids.astype(np.int32).tobytes()
        yield from (
            id_buffer[start:end] for start, end in pairwise((offsets * 4).tolist())
        )

    def _merge_by_heap(self, data: bytes) -> bytes:
        """Apply merges to a single pre-token of any length in O(n log n) time using a min-heap."""
        get_rank = self.ranks.get
        size = len(data)
        # Tokens are indexed by start offset. An end offset of 0 marks a token merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return array(
            "i", [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        ).tobytes()
