"""Signatures under which every two sets of enough similarity meet.

The universe of hashed elements is cut into segments, more of them for larger sets. Sets r and
s with a Jaccard similarity of at least 3/4 differ in at most (|r| + |s|) / 7 elements, so if a
set fills more segments than that, one of them holds the same elements in both. The hash of a
segment's elements is then a signature that both sets have.

Sets are spread over size bands with their own cut, and a pair meets in the band of its smaller
set: a set near the lower end of its band also gives signatures for the band below. Signatures
are allotted by cost. A set gives those of its first segments only, as many as it can differ in
and a few more. Both sets leave out segments from the same end, so a similar pair still shares
those few. Only a set that fills too few segments adds one-deletion neighbourhoods, where a
segment also matches with one element more or less and so counts twice; if that is still too
little, every element becomes a signature. A pair that one level may miss is one that both sets
carry on to the next.
"""

from __future__ import annotations

import numpy as np

from pricelens.llm.hashing import mixed

BAND_RATIO = 3
MOST_PER_SEGMENT = 2.2
_LEVELS = mixed(np.arange(1, 513, dtype=np.uint64)).reshape(-1, 4)


def _of_band(elements: np.ndarray, band: int, differences: int, spare: int) -> tuple[list[np.ndarray], bool]:
    """Signatures of one band, and whether every similar set shares ``spare`` of them."""
    segments = int(BAND_RATIO ** (band + 1) / MOST_PER_SEGMENT) + 1
    place = (elements >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    value = mixed(elements)
    total = np.add.reduceat(value, first) + place[first]
    salt = _LEVELS[band]
    if len(total) >= differences + spare:
        return [mixed(total[:differences + spare] + salt[0])], True
    held = np.diff(np.append(first, len(elements)))
    several = np.repeat(held > 1, held)
    shorter = np.repeat(total, held)[several] - value[several]
    found = [mixed(total + salt[0]), mixed(total + salt[1]), mixed(shorter + salt[1])]
    if np.minimum(held, 2).sum() <= differences:
        found.append(mixed(elements + salt[2]))
    return found, False


def fewest_shared(n: int) -> int:
    """Signatures that a set of ``n`` elements shares at least with any similar set.

    A similar set has 3/4 as many elements or more, and spares one signature for every 30.
    """
    return n // 40 + 1


def signatures(elements: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a sorted set of hashes, and how many of them any similar set shares at least.

    ``elements`` are distinct and uniform over 64 bits. An empty set has no signatures.
    """
    n = len(elements)
    if not n:
        return elements, 0
    band = 0
    while BAND_RATIO ** (band + 1) <= n:
        band += 1
    spare = n // 30 + 1
    found, plain = _of_band(elements, band, n // 3, spare)
    if band and 3 * n <= 4 * BAND_RATIO ** band:
        below, plain_below = _of_band(elements, band - 1, 2 * n // 7, spare)
        found, plain = found + below, plain and plain_below
    return np.unique(np.concatenate(found)), fewest_shared(n) if plain else 1
