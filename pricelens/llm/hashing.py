"""Words and other spans of byte arrays: told apart exactly, then hashed once for each distinct one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, and where each text starts in them and the last one ends.

    A null text has no bytes.
    """
    column = texts.cast(pa.binary()).fill_null(b"").cast(pa.large_binary())
    _, places, data = column.buffers()
    if places is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0]:ends[-1]], ends - ends[0]


def spans(data: np.ndarray, starts: np.ndarray) -> pa.DictionaryArray:
    """The spans that begin at ``starts`` and end where the next one begins, as numbered distinct values."""
    places = np.append(starts, len(data)).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data)])
    return whole.dictionary_encode()


def words(data: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each word starts, and the words as numbered distinct values; words stand between white space."""
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    return starts, spans(np.ascontiguousarray(data[~space]), np.cumsum(lengths) - lengths)


def hashes(values: pa.DictionaryArray) -> np.ndarray:
    """A keyed 64-bit hash of every value, computed once for each distinct one."""
    if not len(values):
        return np.zeros(0, np.uint64)
    distinct = pd.util.hash_array(values.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[values.indices.to_numpy()]
