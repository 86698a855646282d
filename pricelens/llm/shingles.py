"""Sets of hashed word shingles, computed with numpy over whole batches of texts.

Words stand between ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from pricelens.llm.hashing import LOWER_CASE, SPACE, hashes, mixed, words

WORDS = 5
BLOCK_BYTES = 1 << 18


def _block_words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word of a block that cuts no word."""
    starts, found = words(LOWER_CASE[block])
    return starts, hashes(found)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in a byte array, block by block."""
    starts, found, at = [], [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and not SPACE[data[end]]:
            gap = np.flatnonzero(SPACE[data[end:end + BLOCK_BYTES]])
            end += int(gap[0]) if len(gap) else BLOCK_BYTES
        s, h = _block_words(data[at:end])
        starts.append(s + at)
        found.append(h)
        at = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(found)


def _set_of(text: np.ndarray, size: int) -> np.ndarray:
    if not len(text):
        return text
    width = min(size, len(text))
    total = np.full(len(text) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + text[k:len(text) - width + 1 + k]
    found = np.sort(mixed(total))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def shingle_sets(texts: Iterable[str | None], size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; null, empty and blank
    texts have none.
    """
    def flush(parts: list[bytes]) -> Iterator[np.ndarray]:
        lengths = np.array([len(p) + 1 for p in parts])
        starts, found = word_hashes(np.frombuffer(b"\n".join(parts), np.uint8))
        cuts = np.searchsorted(starts, np.cumsum(lengths))
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield _set_of(found[a:b], size)

    waiting, held = [], 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass"))
        held += len(waiting[-1])
        if held >= BLOCK_BYTES:
            yield from flush(waiting)
            waiting, held = [], 0
    if waiting:
        yield from flush(waiting)
