"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks come from k-means in whole numbers, so that every cluster finds the same ones. After the
first round it works as ball k-means, in blocks of vectors within Spark tasks:

* The parts of a block that an entry holds lie in a ball around it. Only entries no further away
  than twice its radius can take a part over; these are its neighbours.
* A part nearer to its entry than half the way to the closest neighbour is in the stable core and
  keeps its entry without further work.
* The other parts lie in rings around the entry, and those of a ring are compared only with the
  neighbours that it can reach.

All these tests compare squared distances of whole numbers, so they are exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.tables import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_STATE = "id {id}, label {label}, vector array<double>, code binary, error long"


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale and round down; leave out vectors that are null or empty or hold a null, NaN or infinity."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = batch["vector"].flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lengths)), lengths)
        kept = (np.bincount(row, ~np.isfinite(values), len(lengths)) == 0) & (lengths > 0)
        cuts = np.append(0, np.cumsum(lengths[kept])).astype(np.int32)
        vectors = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.floor(values[kept[row]] * SCALE)))
        rows = batch.filter(pa.array(kept))
        yield pa.record_batch([rows["id"], rows["label"], vectors, pa.nulls(len(vectors), pa.binary()),
                               pa.nulls(len(vectors), pa.int64())], ["id", "label", "vector", "code", "error"])


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def nearest_entries(points: np.ndarray, entries: np.ndarray, held: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and the squared distance to it.

    ``held`` is an entry of each point to start from, best the one nearest before the entries moved.
    """
    if held is None:
        away = _squared_distances(points, entries)
        found = away.argmin(1)
        return found, away[np.arange(len(points)), found]
    found, off = held.copy(), points - entries[held]
    own = (off * off).sum(1)
    apart = _squared_distances(entries, entries)
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, 1)
    closest = apart[:, 1] if len(entries) > 1 else np.full(1, np.inf)
    moving = np.flatnonzero(4 * own >= closest[held])  # outside the stable cores
    moving = moving[np.lexsort((own[moving], held[moving]))]
    nearest = own.copy()
    for ball in np.split(moving, np.flatnonzero(np.diff(held[moving])) + 1) if len(moving) else []:
        entry = held[ball[0]]
        reach = np.searchsorted(apart[entry], 4 * own[ball], "right")  # grows with the distance to the entry
        start = 0
        while start < len(ball):
            width = min(2 * reach[start], reach[-1])
            stop = np.searchsorted(reach, width, "right")
            ring, near = ball[start:stop], np.sort(order[entry, :width])
            away = _squared_distances(points[ring], entries[near])
            best = away.argmin(1)
            found[ring], nearest[ring] = near[best], away[np.arange(len(ring)), best]
            start = stop
    return found, nearest


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows, in Python's whole numbers if doubles could not hold squared distances."""
    values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
    exact = 4 * values.shape[1] * max(1.0, np.abs(values).max(initial=0)) ** 2 < 2**53
    return values if exact else np.vectorize(int, otypes=[object])(values)


def assign(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Set ``code``, one byte for each part, and ``error``, the squared distances added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch)
            held = None if batch["code"].null_count else np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8)
            codes, error = np.zeros((batch.num_rows, PARTS), np.uint8), 0
            for k, points in enumerate(np.array_split(values, PARTS, axis=1)):
                before = None if held is None else held[k::PARTS].astype(np.int64)
                codes[:, k], off = nearest_entries(points, codebooks[k].astype(values.dtype), before)
                error = error + off
            yield pa.record_batch([batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()),
                                   pa.array(error.astype(np.int64))], ["id", "label", "vector", "code", "error"])

    return vectors.mapInArrow(run, vectors.schema)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of the parts that each entry holds in one task, component by component."""
    sums, counts = 0, np.zeros((PARTS, ENTRIES), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
        found = []
        for k, points in enumerate(np.array_split(values, PARTS, axis=1)):
            order = np.argsort(codes[:, k], kind="stable")
            used, first = np.unique(codes[order, k], return_index=True)
            total = np.zeros((ENTRIES, points.shape[1]), np.int64)
            total[used] = np.add.reduceat(points[order], first)
            counts[k] += np.bincount(codes[:, k], minlength=ENTRIES)
            found.append(total)
        sums = sums + np.concatenate(found, axis=1)
    if counts.any():
        part = np.concatenate([np.full(len(p), k) for k, p in enumerate(np.array_split(np.arange(sums.shape[1]), PARTS))])
        entry, place = np.nonzero(counts[part].T)
        yield pa.record_batch([pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[entry, place]),
                               pa.array(counts[part[place], entry])], ["entry", "place", "total", "n"])


def moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry at the mean of its parts, rounded down; unused entries stay.

    The driver gets one number for each component of the codebooks, whatever the number of vectors.
    """
    book = np.full((ENTRIES, sum(b.shape[1] for b in codebooks)), np.nan)
    book[:len(codebooks[0])] = np.concatenate(codebooks, axis=1)
    totals = vectors.mapInArrow(_totals, "entry int, place int, total long, n long").groupBy("entry", "place")
    for r in totals.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        book[r["entry"], r["place"]] = r["total"] // r["n"]
    return np.array_split(book[:len(codebooks[0])], PARTS, axis=1)


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label: Column | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """Rows ``id, label, vector, code, error`` of all usable vectors, and the codebooks of the parts.

    ``vector`` holds the components times 1024, rounded down. Vectors that are null or empty or hold
    a null, NaN or infinity are left out, as are those of another length than the one with the
    smallest id. Repeated rows stay and weigh as often. The codebooks start from the vectors with
    the smallest ids; with fewer vectors than entries they are shorter, and empty for an empty
    table. A sum or error beyond 64 bits raises an error.
    """
    rows = table.select(col_ref(id_col).alias("id"), (F.lit(None).cast("int") if label is None else label).alias("label"),
                        col_ref(vector_col).alias("vector"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    vectors = written(rows.mapInArrow(_whole_vectors, _STATE.format(**kinds)), "vectors")
    first = [r["vector"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()]
    if not first:
        return vectors, [np.zeros((0, 0))] * PARTS
    vectors = vectors.filter(F.size("vector") == len(first[0]))
    codebooks = np.array_split(np.array([v for v in first if len(v) == len(first[0])]), PARTS, axis=1)
    for _ in range(ROUNDS):
        vectors = written(assign(vectors, codebooks), "vector-codes")
        codebooks = moved(vectors, codebooks)
    return written(assign(vectors, codebooks), "vector-codes"), codebooks
