"""Vectorized lookup of 64-bit keys in a broadcast key set."""

import numpy as np

from rankshelf.llm.spans import generate_random_uint64

SLOTS_PER_KEY = 2


class KeyIndex:
    """A multi-level hash index of distinct keys. Each slot holds one key, and collisions overflow to the next level.

    A table with millions of keys far exceeds the CPU cache. Looking up a whole array at once lets the cache
    misses overlap, whereas probing one key at a time stalls on each miss.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys.view(np.uint64), []
        pending = np.arange(len(keys), dtype=np.int32)
        while len(pending):
            bits = (SLOTS_PER_KEY * len(pending)).bit_length()
            multiplier = generate_random_uint64(1, len(self.tables))[0] | np.uint64(1)
            slots = _hash_to_slots(self.keys.take(pending), multiplier, bits)
            table = np.zeros(1 << bits, np.int32)
            table[slots] = pending
            self.tables.append((table, multiplier, bits))
            pending = pending[table.take(slots) != pending]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position among the indexed keys, or -1 if it is not found."""
        return self._search(keys.view(np.uint64), 0)

    def _search(self, keys: np.ndarray, level: int) -> np.ndarray:
        if level == len(self.tables):
            return np.full(len(keys), -1)
        table, multiplier, bits = self.tables[level]
        positions = table.take(_hash_to_slots(keys, multiplier, bits)).astype(np.intp)
        misses = np.flatnonzero(self.keys.take(positions) != keys)
        positions[misses] = self._search(keys.take(misses), level + 1)
        return positions


def _hash_to_slots(keys: np.ndarray, multiplier: np.uint64, bits: int) -> np.ndarray:
    slots = keys * multiplier
    slots >>= np.uint64(64 - bits)
    return slots.view(np.int64)
