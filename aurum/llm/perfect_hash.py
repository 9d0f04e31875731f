"""A minimal perfect hash over 64-bit keys, with arrays for what is known of each key.

Keys are placed in levels.  On a level every remaining key picks one bit of a
bit array; keys that are alone on their bit are placed, the others go on to the
next level.  A key's place is the number of set bits before its own, so n keys
fill exactly n places with about four bits per key.  A foreign key may end on a
place too; the fingerprint stored there tells it apart.
"""

from __future__ import annotations

import io

import numpy as np

from aurum.llm.text_arrays import mix

BITS_PER_KEY = 2


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xD1B54A32D192ED03 % 2**64)) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The index of distinct ``keys`` and their ``counts`` (all above 0) as bytes."""
    bits, sizes, left = [], [], keys
    while len(left):
        size = BITS_PER_KEY * len(left) + 1
        at = _bit(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        sizes.append(size)
        left = left[~alone[at]]
    flat = np.concatenate([*bits, np.zeros(0, dtype=bool)])
    place = _places(keys, flat, np.array(sizes, np.int64))
    fingerprints, by_place = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
    fingerprints[place] = keys
    by_place[place] = np.minimum(counts, 2**32 - 1)
    out = io.BytesIO()
    for part in (np.packbits(flat), np.array(sizes, np.int64), fingerprints, by_place):
        np.save(out, part)
    return out.getvalue()


def _places(keys: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    rank = np.concatenate([[0], np.cumsum(flat)])
    place, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes.tolist()):
        at = start + _bit(keys[open_], level, size)
        hit = flat[at]
        place[open_[hit]] = rank[at[hit]]
        open_, start = open_[~hit], start + size
    return place


def probe_index(index: bytes, keys: np.ndarray) -> np.ndarray:
    """The count stored for each key, 0 for keys that are not in the index."""
    data = io.BytesIO(index)
    packed, sizes, fingerprints, counts = (np.load(data) for _ in range(4))
    flat = np.unpackbits(packed, count=int(sizes.sum())).astype(bool)
    place = _places(keys, flat, sizes)
    found = place >= 0
    found[found] = fingerprints[place[found]] == keys[found]
    out = np.zeros(len(keys), np.int64)
    out[found] = counts[place[found]]
    return out
