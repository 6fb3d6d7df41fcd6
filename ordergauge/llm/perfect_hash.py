"""A minimal perfect hash function over 64-bit keys.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, that is, the
number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ordergauge.llm.arrays import lengths_to_offsets, splitmix64

_WORD_DTYPE = np.dtype("<u8")
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels as 64-bit ``words``, with the word count of each level."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps n distinct keys to [0, n), using just over three bits per key."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD_DTYPE))
            keys = keys[~is_unique[positions]]
        level_sizes = np.array([len(level) for level in levels], _WORD_DTYPE)
        return cls(level_sizes, np.concatenate([level_sizes[:0], *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, _WORD_DTYPE)
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        header = np.array([len(self.level_words)], _WORD_DTYPE)
        return np.concatenate([header, self.level_words, self.words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[pending], level, num_words)
            word = offset + positions // 64
            bit = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = self.words[word] & bit != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self.words[word] & bit - 1
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            offset = offset + num_words
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (splitmix64(keys, level) % (64 * num_words)).astype(np.int64)
