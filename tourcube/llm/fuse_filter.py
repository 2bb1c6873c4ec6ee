"""Static filters over sets of 64-bit keys: nine bits a key, no key of the set is ever denied."""

from __future__ import annotations

import numpy as np

U = np.uint64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = (keys ^ U(seed)) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each hash, in three segments that follow each other."""
    first = ((hashes >> U(32)) * U(segments * segment)) >> U(32)
    mask = U(segment - 1)
    second = (first + U(segment)) ^ ((hashes >> U(18)) & mask)
    third = (first + U(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _prints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> U(32))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """The filter of the keys: seed, segment length, number of segments, one byte a slot.

    Keys that are alone in a slot are taken off, round by round, until none is left; in the opposite
    order each slot then gets the byte that makes its key's three slots add up to the key's print.
    """
    keys = np.unique(keys.astype(np.uint64))
    segment = 1 << max(2, int(np.log(max(len(keys), 2)) / np.log(3.33) + 2.25))
    slots = int(len(keys) * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 2)))) + 1
    segments = max(1, -(-slots // segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        hashes = _mix(keys, seed)
        where = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(where.ravel(), minlength=size)
        owners = np.zeros(size, np.int64)
        for row in where:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        rounds, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            taken, at = np.unique(owners[alone], return_index=True)
            rounds.append((taken, alone[at]))
            for row in where[:, taken]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owners, row, taken)
            touched = np.unique(where[:, taken])
            alone = touched[count[touched] == 1]
        if sum(len(t) for t, _ in rounds) == len(keys):
            table, prints = np.zeros(size, np.uint8), _prints(hashes)
            for taken, slot in reversed(rounds):
                table[slot] = prints[taken] ^ np.bitwise_xor.reduce(table[where[:, taken]], axis=0)
            return seed, segment, segments, table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def contains(built: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set: always true for its keys, for one other key in 256."""
    seed, segment, segments, table = built
    hashes = _mix(keys.astype(np.uint64), seed)
    found = np.frombuffer(table, np.uint8)[_slots(hashes, segment, segments)]
    return np.bitwise_xor.reduce(found, axis=0) == _prints(hashes)
