"""A minimal perfect hash of 64-bit keys, as a cascade of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reliefgrid.llm.arrays import combine_hashes, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto ``0 .. n - 1``, using about five bits per key.

    Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one
    key. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    bits: np.ndarray
    set_before: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from a non-empty array of keys."""
        levels, keys = [], np.unique(keys)
        while len(keys):
            size = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        cumulative_counts = lengths_to_offsets(np.bitwise_count(bits))[:-1].astype(
            np.uint32
        )
        return cls(
            bits,
            cumulative_counts,
            lengths_to_offsets([len(level) for level in levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            word_idx, bit_idx = np.divmod(
                start + _hash_to_slots(keys[pending], level, end - start), 64
            )
            bits = self.bits[word_idx]
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = (bits & mask) > 0
            ranks = self.set_before[word_idx] + np.bitwise_count(bits & (mask - 1))
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (combine_hashes(keys, level + 1) % size).astype(np.int64)
