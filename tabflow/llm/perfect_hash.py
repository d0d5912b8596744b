"""A minimal perfect hash function for integer keys, based on BBHash (Limasset et al., 2017).

Each level is a bitmap with two bits per remaining key. Keys without a collision set their bit, and
colliding keys move to the next level. A key's slot is its rank: the number of set bits before its own.
"""

from typing import NamedTuple

import numpy as np

from tabflow.llm.arrays import sizes_to_offsets, mix64


class PerfectHash(NamedTuple):
    """Maps n distinct keys to slots 0 to n - 1, using 1.7 probes on average and 3.3 bits per key."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, ignoring duplicates."""
        remaining = np.unique(keys)
        levels = [np.empty(0, "<u8")]
        while len(remaining):
            n_bits = 64 * (len(remaining) // 32 + 1)
            positions = _bit_positions(remaining, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            remaining = remaining[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels[1:]], "<u8"),
            np.concatenate(levels),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bitmaps as 64-bit words."""
        n_levels = np.array([len(self.level_words)], "<u8")
        return np.concatenate([n_levels, self.level_words, self.words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.words))
        level_offsets = sizes_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[unresolved], level + 1, 64 * n_words)
            word_index = level_offsets[level] + positions // 64
            prefix_bits = self.words[word_index] << (63 - positions % 64).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                word_ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys, level) % n_bits).astype(np.int64)
