"""Keyed permutations of the numbers 0..n-1, for any n below 2**62.

A Feistel network permutes the next larger power of four; a
number that leaves the range is put through again until it falls inside
(cycle-walking), which keeps the map one to one.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from facetflow.llm.bytetext import mix

ROUNDS = 6


def round_keys(key: int | str) -> np.ndarray:
    """Keys of the rounds from a number or a secret text."""
    raw = str(key).encode()
    seed = np.uint64(int.from_bytes(blake2b(raw, digest_size=8).digest(), "big"))
    return mix(seed + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def permute(numbers: np.ndarray, n: int, keys: np.ndarray, back: bool = False) -> np.ndarray:
    """The image of each number (0 <= number < n); with `back`, the number of each image."""
    half = np.uint64(max(1, (int(n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers, np.uint64).copy()
    left = np.arange(len(out))
    while len(left):
        a, b = out[left] >> half, out[left] & mask
        for k in keys[::-1] if back else keys:
            if back:
                a, b = b ^ (mix(a + k) & mask), a
            else:
                a, b = b, a ^ (mix(b + k) & mask)
        out[left] = a << half | b
        left = left[out[left] >= np.uint64(n)]
    return out
