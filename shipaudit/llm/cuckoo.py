"""Cuckoo filters over 64-bit keys: small tables that know which keys they hold, and can forget them again.

A key leaves a 16-bit fingerprint in one of two buckets of four slots.  A
filter never misses a key it holds; it takes about one foreign key in 10,000
for its own.  All functions work on whole arrays of keys.
"""

from __future__ import annotations

import numpy as np

from shipaudit.llm.words import mix

BUCKETS = 1 << 17
SLOTS = 4
#: Keys that a filter is meant for.  Half of its slots stay free then, so that newcomers soon find a place.
KEYS = BUCKETS * SLOTS // 2


def empty() -> np.ndarray:
    return np.zeros((BUCKETS, SLOTS), dtype=np.uint16)


def _prints(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of each key, never 0, and its first bucket."""
    prints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
    return prints, (keys & np.uint64(BUCKETS - 1)).astype(np.int64)


def _other(prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The other bucket of a fingerprint that may stand in ``buckets``."""
    return buckets ^ (mix(prints.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    prints, buckets = _prints(keys)
    wanted = prints[:, None]
    return (table[buckets] == wanted).any(axis=1) | (table[_other(prints, buckets)] == wanted).any(axis=1)


def insert(table: np.ndarray, keys: np.ndarray) -> None:
    """Add different keys to ``table``, which must keep free slots."""
    if np.count_nonzero(table) + len(keys) > 0.9 * table.size:
        raise ValueError("the filter is full; spread the keys over more filters")
    draw = np.random.default_rng(0)
    prints, buckets = _prints(keys)
    for _ in range(10_000):  # a few dozen do, unless more than eight keys share fingerprint and buckets
        if not len(prints):
            return
        # In each round a bucket takes one newcomer, which drives out another where no slot is free.
        at, one = np.unique(buckets, return_index=True)
        free = table[at] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), draw.integers(SLOTS, size=len(at)))
        out = table[at, slot]
        table[at, slot] = prints[one]
        homeless = out > 0
        prints = np.concatenate((np.delete(prints, one), out[homeless]))
        buckets = np.concatenate((np.delete(buckets, one), _other(out[homeless], at[homeless])))
    raise ValueError("too many keys share a pair of buckets")


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take different keys out of ``table``, which must hold them."""
    prints, buckets = _prints(keys)
    while len(prints):
        # Keys that share fingerprint and buckets have a slot each: one of them goes in each round.
        pair = np.minimum(buckets, _other(prints, buckets)) << 16 | prints
        _, one = np.unique(pair, return_index=True)
        gone, first = prints[one], buckets[one]
        at = np.where((table[first] == gone[:, None]).any(axis=1), first, _other(gone, first))
        # Other fingerprints of the same bucket stand in other slots, so all are cleared together.
        table[at, (table[at] == gone[:, None]).argmax(axis=1)] = 0
        prints, buckets = np.delete(prints, one), np.delete(buckets, one)
