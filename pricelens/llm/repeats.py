"""Stretches of text that repeat themselves: maximal runs of words with a period, and texts without them.

A run with a period from ``g`` up to ``2g`` holds a whole block of ``g`` words (at least 8) that
comes again at the distance of the period. For each such scale the words of many texts are cut
into blocks, and every block is laid over all places of the words after it at once: the sum of
squared differences of word numbers is zero only where the block occurs. These sums are
convolutions and come from a number-theoretic transform, so they are exact modulo a prime. The
distances found are checked word by word and extended to both sides until the period breaks.

Work grows with the number of words times the square of its logarithm.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.byte_bpe import chunks_of
from pricelens.llm.hashing import text_bytes, words

SHORTEST_RUN = 24
FEWEST_PERIODS = 3
SMALLEST_BLOCK = 8
PRIME, ROOT = 998244353, 3  # 2**23 divides PRIME - 1, so transforms of up to 2**23 numbers exist
SLICE = 1 << 17
_P = np.uint64(PRIME)


@functools.lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, as a column."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers[:, None]


def _reduced(x: np.ndarray) -> np.ndarray:
    """Bring numbers below twice the prime below the prime."""
    return np.minimum(x, x - _P)


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column; the results are in bit-reversed order."""
    size, count = columns.shape
    half = size // 2
    while half:
        pairs = columns.reshape(-1, 2, half, count)
        columns = np.stack([_reduced(pairs[:, 0] + pairs[:, 1]),
                            (pairs[:, 0] + (_P - pairs[:, 1])) * _roots(half, False) % _P], axis=1)
        half //= 2
    return columns.reshape(size, count)


def restored(columns: np.ndarray) -> np.ndarray:
    """The columns whose transform is given."""
    size, count = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, count)
        turned = pairs[:, 1] * _roots(half, True) % _P
        columns = np.stack([_reduced(pairs[:, 0] + turned), _reduced(pairs[:, 0] + (_P - turned))], axis=1)
        half *= 2
    return columns.reshape(size, count) * np.uint64(pow(size, -1, PRIME)) % _P


@functools.lru_cache(maxsize=32)
def _mirrored(size: int) -> np.ndarray:
    """Where the transform of a column read backwards lies, in bit-reversed order."""
    place = np.zeros(1, np.int64)
    while len(place) < size:
        place = np.concatenate([2 * place, 2 * place + 1])
    at = np.empty(size, np.int64)
    at[place] = np.arange(size)
    return at[-place % size]


def next_uses(text: np.ndarray) -> np.ndarray:
    """How many words further on each word is used again; the length of the text if never."""
    order = np.argsort(text, kind="stable")
    again = np.flatnonzero(text[order[1:]] == text[order[:-1]])
    ahead = np.full(len(text), len(text))
    ahead[order[again]] = order[again + 1] - order[again]
    return ahead


def block_repeats(text: np.ndarray, ahead: np.ndarray, block: int, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks that occur again, and the distances, up to chance hits modulo the prime.

    Distances are below ``block`` if ``near``, else from ``block`` to ``2 * block - 1``. Blocks with
    a word that does not come again (``ahead``) within that distance are passed over. The last two
    blocks are not looked at.
    """
    whole = len(text) // block
    blocks = text[:whole * block].reshape(-1, block)
    able = np.flatnonzero(ahead[:whole * block].reshape(-1, block).max(1)[:-2] < (block if near else 2 * block))
    if not len(able):
        return able, able
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * text % _P)])
    step, starts, distances = max(1, SLICE // block), [], []
    for first in range(0, len(able), step):
        here = able[first:first + step]
        used = np.unique(np.concatenate([here, here + 1, here + 2]))
        columns = np.zeros((2 * block, len(used)), np.uint64)
        columns[:block] = blocks[used].T
        each = transform(columns)
        own, one, two = (each[:, np.searchsorted(used, here + k)] for k in ((0, 0, 1) if near else (0, 1, 2)))
        both = np.concatenate([_reduced(one[:block] + two[:block]), _reduced(one[block:] + (_P - two[block:]))])
        products = restored(own[_mirrored(2 * block)] * both % _P)[:block].T
        at = here[:, None] * block
        shifted = at + np.arange(block) + (0 if near else block)
        sums = squares[at + block] - squares[at] + squares[shifted + block] - squares[shifted]
        found = np.nonzero(sums % _P == _reduced(2 * products))
        starts.append(at[found[0], 0])
        distances.append(found[1] + (0 if near else block))
    return np.concatenate(starts), np.concatenate(distances)


def _equal_words(text: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in steps of 1 or -1, equal those at the distance."""
    count, going, width = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(going):
        places = (at[going] + step * count[going])[:, None] + step * np.arange(width)
        last = len(text) - 1
        same = text[np.clip(places, 0, last)] == text[np.clip(places + distance[going, None], 0, last)]
        broken = ~same.all(1)
        count[going] += np.where(broken, same.argmin(1), width)
        going, width = going[~broken], min(2 * width, max(4, SLICE // max(1, len(going))))
    return count


def _inside(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies within one of the runs (rows of start, length, period)."""
    if not len(runs):
        return np.zeros(len(starts), bool)
    order = np.argsort(runs[:, 0])
    reach = np.maximum.accumulate(runs[order, 0] + runs[order, 1])
    place = np.searchsorted(runs[order, 0], starts, "right")
    return (place > 0) & (reach[place - 1] >= ends)


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All maximal runs in a row of word numbers, as rows of start, length and smallest period.

    A run has at least ``SHORTEST_RUN`` words and ``FEWEST_PERIODS`` periods. ``longest`` bounds
    its length. Numbers are below the prime. Periods of more than ``2**23`` words are not looked for.
    """
    runs = np.zeros((0, 3), np.int64)
    filler = np.arange(PRIME - 1, PRIME - 1 - 4 * max(SMALLEST_BLOCK, longest // FEWEST_PERIODS + 1), -1)
    padded = np.concatenate([filler[-1:] - 1, text, filler]).astype(np.uint64)
    ahead, scale, found = next_uses(padded), 1, {}
    while FEWEST_PERIODS * scale <= longest and scale < 2**23:
        block = max(SMALLEST_BLOCK, scale)
        near = scale < block
        if (block, near) not in found:
            used = len(text) + 1 + 4 * block
            found = {(block, near): block_repeats(padded[:used], ahead[:used], block, near)}
        starts, distances = found[block, near]
        chosen = (distances >= scale) & (distances < 2 * scale)
        starts, distances = starts[chosen], distances[chosen]
        new = ~_inside(runs, starts - 1, starts - 1 + block + distances)  # else a shorter period is known
        starts, distances = starts[new], distances[new]
        order = np.lexsort((starts, distances))
        starts, distances = starts[order], distances[order]
        # Blocks in a row at one distance belong to one run, which the first of them leads to.
        leads = np.append(True, (np.diff(starts) != block) | (np.diff(distances) != 0))[:len(starts)]
        starts, distances = starts[leads], distances[leads]
        after = _equal_words(padded, starts, distances, 1)
        before = _equal_words(padded, starts - 1, distances, -1)
        length = before + after + distances
        good = (after > 0) & (length >= np.maximum(SHORTEST_RUN, FEWEST_PERIODS * distances))
        fresh = np.stack([starts - before - 1, length, distances], axis=1)[good]
        runs = np.concatenate([runs, np.unique(fresh, axis=0)])
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_lists(runs: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The runs of each text as a list of structs, with starts counted within the text."""
    text = np.searchsorted(cuts, runs[:, 0], "right") - 1
    starts = runs[:, 0] - cuts[text]
    fields = [pa.array(column) for column in (starts, runs[:, 1], runs[:, 2])]
    held = np.searchsorted(text, np.arange(len(cuts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(held), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chunks_of(batches):
        data, places = text_bytes(rows["text"])
        # A line break after each text keeps words of different texts apart.
        data = np.insert(data, places[1:], ord("\n"))
        starts, found = words(data)
        cuts = np.searchsorted(starts, places + np.arange(len(places)))
        numbers = found.indices.to_numpy().astype(np.int64)
        # After each text stands a number of its own, so that no run reaches into the next one.
        apart = np.insert(numbers, cuts[1:], len(found.dictionary) + np.arange(rows.num_rows))
        runs = find_runs(apart, int(np.diff(cuts).max()))
        change = np.zeros(len(apart) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.delete(np.cumsum(change[:-1]) == 0, cuts[1:] + np.arange(rows.num_rows))
        left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[cuts].astype(np.int32)),
                                        found.dictionary.take(pa.array(found.indices.to_numpy()[kept])).cast(pa.binary()))
        yield pa.record_batch([rows["id"], pa.array(np.diff(cuts)), _run_lists(runs, cuts + np.arange(len(cuts))),
                               pc.binary_join(left, b" ")], ["id", "n_words", "runs", "collapsed"])


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, runs, collapsed``.

    ``runs`` holds every run as ``start, length, period`` in words, by start and period.
    ``collapsed`` is the text with only the first period of each run, its words joined by one
    space. Null, empty and blank texts have no words and an empty ``collapsed``; repeated rows stay.
    """
    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    found = rows.mapInArrow(_without_repeats, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
                            "runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
