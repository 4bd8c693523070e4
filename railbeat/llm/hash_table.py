"""A hash table with vectorised lookups, backed by two flat arrays so it is cheap to broadcast."""

from __future__ import annotations

import numpy as np

ABSENT = -1


class HashTable:
    """Maps up to `capacity` well-mixed 64-bit keys to non-negative integers using linear probing."""

    def __init__(self, capacity: int) -> None:
        n_slots = 1 << (2 * capacity - 1).bit_length()
        self.room = capacity
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.full(n_slots, ABSENT, np.int32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if it is missing."""
        mask = len(self._keys) - 1
        slots = keys.view(np.int64) & mask
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            pending = pending[self._values[slots[pending]] != ABSENT]
            slots[pending] = (slots[pending] + 1) & mask
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `ABSENT` if it is missing."""
        return self._values[self._places(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if len(keys) > self.room:
            raise OverflowError("the hash table is full")
        self.room -= len(keys)
        while len(keys):
            slots = self._places(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
