"""Static binary-fuse filters: sets of 64-bit keys in about nine bits a key.

A filter is built once from all its keys and never changed. It holds every key; of other
keys it takes one in 256 for its own.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """``prints`` has ``segments + 2`` segments of ``length`` (a power of two) one-byte slots."""

    seed: int
    length: int
    segments: int
    prints: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mixed = _mixed(keys, self.seed)
        a, b, c = self.prints[_slots(mixed, self.length, self.segments)]
        return (a ^ b ^ c) == _print(mixed)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Each key as 64 evenly spread bits that depend on the seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _print(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def _slots(mixed: np.ndarray, length: int, segments: int) -> np.ndarray:
    """Three slots of each key, in three segments in a row."""
    inside = np.uint64(length - 1)
    first = ((mixed >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    second = (first + np.uint64(length)) ^ ((mixed >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * length)) ^ (mixed & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _peeled(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots), each slot held by no key of its own or a later round but its
    own; None if some keys never get a slot to themselves."""
    n = slots.shape[1]
    keys = np.tile(np.arange(n), 3)
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.bincount(slots.ravel(), weights=keys, minlength=size).astype(np.int64)
    single, rounds, left = np.flatnonzero(count == 1), [], n
    while len(single):
        own, at = np.unique(total[single], return_index=True)
        rounds.append((own, single[at]))
        left -= len(own)
        touched = slots[:, own]
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.broadcast_to(own, touched.shape))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of some 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    length = min(1 << 18, max(4, 1 << int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    segments = max(1, math.ceil(room / length) - 2)
    seed, rounds = 0, None
    while rounds is None:
        seed += 1
        mixed = _mixed(keys, seed)
        slots = _slots(mixed, length, segments)
        rounds = _peeled(slots, (segments + 2) * length)
    prints, own = np.zeros((segments + 2) * length, np.uint8), _print(mixed)
    for key, slot in reversed(rounds):
        a, b, c = prints[slots[:, key]]
        prints[slot] = own[key] ^ a ^ b ^ c
    return FuseFilter(seed, length, segments, prints)
