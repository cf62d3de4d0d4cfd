"""A static binary fuse filter for 64-bit keys (Graf and Lemire, 2022).

It uses just over nine bits per key, with no false negatives and a false positive rate of 1/256.
Each key maps to a slot in each of three consecutive segments, whose bytes XOR to its fingerprint.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from kerbflow.llm.arrays import mix_hashes


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        # Sizing parameters from the paper for a 3-wise filter.
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(int(log_size / math.log(3.33) + 2.25), 16)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        for seed in itertools.count():
            num_segments = max(3, math.ceil(capacity / segment_length)) + seed // 4
            fuse_filter = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three slots and the fingerprint of each key."""
        first_hash = mix_hashes(mix_hashes(keys.astype(np.int64)) + self.seed)
        second_hash = mix_hashes(first_hash + 1)
        segment = first_hash % (len(self.fingerprints) // self.segment_length - 2)
        slot_offsets = (
            second_hash[:, None] >> np.array([8, 24, 40])
        ) % self.segment_length
        slots = (segment[:, None] + np.arange(3)) * self.segment_length + slot_offsets
        return slots, second_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order."""
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        # When a slot has one key left, its sum of key indices is that key's index.
        index_sums = np.zeros_like(key_counts)
        np.add.at(index_sums, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
        layers = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                index_sums[singleton_slots], return_index=True
            )
            layers.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(index_sums, affected_slots, np.repeat(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(layers):
            slot_xor = np.bitwise_xor.reduce(self.fingerprints[slots[peeled]], axis=1)
            self.fingerprints[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return not key_counts.any()
