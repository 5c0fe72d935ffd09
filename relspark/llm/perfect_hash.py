"""Minimal perfect hashes: the numbers 0 to n - 1 for n known keys, with the keys stored to turn others away."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Places for each key that a level has still to place; more make fewer levels.
ROOM = 2


def hashes(keys: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k, seed) for k in keys), np.uint64, len(keys))


def places(hashed: np.ndarray, level: int, room: int) -> np.ndarray:
    """Where each hash falls on a level; the levels are independent of each other."""
    turned = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return (turned ^ turned >> np.uint64(32)) % np.uint64(room)


@dataclass
class PerfectHash:
    """``levels`` hold a key's number at its place, or -1; ``keys`` are in order of their numbers."""

    seed: int
    levels: list[np.ndarray]
    keys: pa.Array

    @classmethod
    def of(cls, keys: list[bytes]) -> PerfectHash:
        """Place the distinct keys level by level: one that has a place to itself stays, the others go on to the next."""
        seed = 0
        while len(np.unique(left := hashes(keys, seed))) < len(keys):
            seed += 1
        rest, order, levels, known = np.arange(len(keys)), [], [], 0
        while len(rest):
            room = ROOM * len(rest)
            at = places(left, len(levels), room)
            alone = np.bincount(at.astype(np.int64), minlength=room)[at] == 1
            numbers = np.full(room, -1, np.int32)
            numbers[at[alone]] = known + np.arange(alone.sum())
            known += int(alone.sum())
            order.append(rest[alone])
            levels.append(numbers)
            rest, left = rest[~alone], left[~alone]
        places_taken = np.concatenate(order) if order else np.empty(0, np.int64)
        return cls(seed, levels, pa.array(keys, pa.binary()).take(pa.array(places_taken, pa.int64())))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, or -1 for one that isn't stored."""
        hashed, found, left = hashes(keys, self.seed), np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[left] = numbers[places(hashed[left], level, len(numbers))]
            left = left[found[left] < 0]
        hit = np.flatnonzero(found >= 0)
        same = pc.equal(pa.array(keys, pa.binary()).take(pa.array(hit)), self.keys.take(pa.array(found[hit])))
        found[hit[~same.to_numpy(zero_copy_only=False).astype(bool)]] = -1
        return found
