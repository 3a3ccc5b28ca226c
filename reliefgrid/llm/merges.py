"""Exact BPE merging: always merge the lowest-ranked pair next, breaking ties by leftmost position."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from reliefgrid.llm.arrays import (
    to_list_array,
    find,
    merge_by_position,
    lengths_to_offsets,
    utf8_bytes,
)

_LONG_WORD_BYTES = 64
_NO_RANK = (1 << 31) - 1
_BOUNDARY = (1 << 31) - 1


class MergeTable:
    """The token id of each byte and the ranked merge rules (left id, right id, merged id)."""

    def __init__(self, byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int]]):
        self.byte_ids = np.array(byte_ids, np.int64)
        self.results = np.array([merged for _, _, merged in rules], np.int64)
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self.pairs = np.array(sorted(self.rank_of), np.int64)
        self.ranks = np.array([*map(self.rank_of.get, self.pairs.tolist()), _NO_RANK])

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Apply the merge rules and return the token ids of each word."""
        is_long = np.diff(utf8_bytes(words)[1]) > _LONG_WORD_BYTES
        long_rows = np.flatnonzero(is_long)
        short_rows = np.flatnonzero(~is_long)
        merged = [
            self._merge_by_heap(word.encode())
            for word in words.take(long_rows).to_pylist()
        ]
        parts = [(long_rows, pa.array(merged, pa.list_(pa.int32())))]
        return merge_by_position(
            parts + self._merge_in_step(short_rows, words.take(short_rows))
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[find(self.pairs, left << 32 | right)]

    def _merge_in_step(
        self, rows: np.ndarray, words: pa.Array
    ) -> list[tuple[np.ndarray, pa.Array]]:
        """Apply one merge per word in each vectorised pass, removing words as they finish."""
        data, offsets = utf8_bytes(words)
        symbols = np.insert(self.byte_ids[data], offsets[1:], _BOUNDARY)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        lengths = np.diff(offsets) + 1
        finished = []
        while len(rows):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            tokens = symbols[~keep_mask].astype(np.int32)
            tokens = to_list_array(
                tokens[tokens != _BOUNDARY], lengths_to_offsets(lengths[~can_merge] - 1)
            )
            finished.append((rows[~can_merge], tokens))
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions] = self.results[ranks[positions]]
            ranks[positions - 1] = self._rank(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._rank(symbols[positions], symbols[positions + 2])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            rows = rows[can_merge]
            lengths = lengths[can_merge] - 1
        return finished

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Merge a word of any length in O(n log n), using a heap and a linked list with sentinels."""
        symbols = [_BOUNDARY, *self.byte_ids[list(word)].tolist(), _BOUNDARY]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap: list[tuple[int, int]] = []

        def rank_at(pos: int) -> int | None:
            return self.rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := rank_at(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self.results[rank]), _BOUNDARY
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol != _BOUNDARY]
