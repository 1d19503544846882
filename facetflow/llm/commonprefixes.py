"""Which strings of a text start more than once, from its Burrows-Wheeler transform.

The rotations of the text are sorted as far as the strings are long. Where
neighbours in that order share fewer bytes, a new group begins. These places
are found by increasing number of shared bytes: if rotations part after l bytes,
then the same rotations, each with the byte before it put in front, part after
l + 1. The transform lists these bytes, so each step only looks at the groups
that the last one made. It ends at the length asked for; rotations that haven't
parted by then start with the same string.
"""

from __future__ import annotations

import numpy as np

#: Bytes compared at once when sorting starts.
FIRST = 8


def sorted_rotations(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rotations in order of their first `depth` bytes (or more), and the bytes shared with the one before, up to FIRST."""
    n = len(data)
    around = np.concatenate([data, np.resize(data, FIRST)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(FIRST):
        keys = keys << np.uint64(8) | around[k : k + n]
    order = np.argsort(keys)
    ranked = keys[order]
    parted = ranked[1:] ^ ranked[:-1]
    shared = np.full(n, FIRST, np.int16)
    shared[0] = 0
    for k in range(FIRST, 0, -1):
        shared[1:][parted >> np.uint64(64 - 8 * k) > 0] = k - 1
    done = FIRST
    while True:
        new = np.concatenate([[0], parted != 0]).astype(np.uint64)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        if done >= depth or int(rank[order[-1]]) == n - 1:
            return order, shared
        keys = rank << np.uint64(32) | np.roll(rank, -done)
        order = np.argsort(keys)
        ranked = keys[order]
        parted = ranked[1:] ^ ranked[:-1]
        done *= 2


def starts_again(data: np.ndarray, counted: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the `length` bytes from it also start at another position.

    Only positions marked in `counted` take part; theirs must not run past the end.
    """
    n = len(data)
    if n < 2:
        return np.zeros(n, bool)
    order, shared = sorted_rotations(data, length)
    before = data[order - 1]  # the Burrows-Wheeler transform
    back = np.argsort(before, kind="stable")  # row j of the order is row back[j] with the byte before it in front
    front = np.empty(n, np.int64)
    front[back] = np.arange(n)
    previous = np.full(n, -1)  # the row before with the same byte before it
    same = before[back[1:]] == before[back[:-1]]
    previous[back[1:][same]] = back[:-1][same]
    parts = shared < FIRST
    new = np.flatnonzero(shared == FIRST - 1)
    for _ in range(FIRST, length):
        if not len(new):
            break
        # Rows of each group that begins at a new place, up to the next place.
        every = np.append(np.flatnonzero(parts), n)
        sizes = every[np.searchsorted(every, new) + 1] - new
        first = np.repeat(new, sizes)
        row = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        row = row[(previous[row] < first) & (previous[row] >= 0)]
        place = front[row]
        new = np.unique(place[~parts[place]])
        parts[new] = True
    group = np.cumsum(parts)
    members = np.bincount(group[counted[order]], minlength=int(group[-1]) + 1)
    out = np.zeros(n, bool)
    out[order] = members[group] > 1
    return out & counted
