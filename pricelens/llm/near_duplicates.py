"""Documents linked by an exact Jaccard join over word shingles.

Two documents link when at least 3/4 of their shingles are shared. Every set is indexed under
the signatures of `segments`, which no linked pair can miss. Instead of listing all pairs of a
signature, the join first tests each set against one centre, the set that shares most; that
settles groups of near copies with one test a member. Only sets that share a signature and are
still unconnected are then paired, behind a bound on their difference that a bitmap gives.
Every link is verified on the full sets.

Connected components need no more than that: a pair inside a component adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.components import connected
from pricelens.llm.exact_dedup import drop_copies
from pricelens.llm.hashing import mixed
from pricelens.llm.segments import signatures
from pricelens.llm.shingles import shingle_sets
from pricelens.llm.tables import as_row, broadcast_if_small, field_of, whole_text, written

SKETCH_WORDS = 8
FINE_WORDS = 32
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def _set_hash(elements: np.ndarray) -> int:
    """Identity of a set: equal sets have equal hashes."""
    return int(mixed(elements).sum(dtype=np.uint64).view(np.int64))


def _parity(elements: np.ndarray, words: int) -> np.ndarray:
    """A bitmap where each element flips one bit: two bitmaps differ in no more bits than the sets in elements."""
    odd = np.bincount((elements & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (t.as_py() for t in batch["text"])


def _set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(_set_hash(s), len(s)) for s in shingle_sets(_texts(batch))]
        yield pa.record_batch([batch["id"], batch["text_key"], pa.array([h for h, _ in sets], pa.int64()),
                               pa.array([n for _, n in sets], pa.int64())], ["id", "text_key", "node", "n"])


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: list) -> pa.RecordBatch:
        sigs, nodes, shared = ([f[k] for f in found] for k in range(3))
        held = [len(s) for s in sigs]
        return pa.record_batch([np.concatenate(sigs).view(np.int64), np.repeat(np.array(nodes, np.int64), held),
                                np.repeat(np.array(shared, np.int32), held)], ["sig", "node", "shared"])

    for batch in batches:
        found, waiting = [], 0
        for elements in shingle_sets(_texts(batch)):
            if len(elements):
                sigs, shared = signatures(elements)
                found.append((sigs, _set_hash(elements), shared))
                waiting += len(sigs)
            if waiting > 100_000:
                yield rows(found)
                found, waiting = [], 0
        if found:
            yield rows(found)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and node, keep those whose signature another node has too.

    The last row of a batch waits, as the next batch may show that it has met another node.
    """
    held, met = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        sig, node = rows["sig"].to_numpy(), rows["node"].to_numpy()
        new = np.concatenate([[True], (sig[1:] != sig[:-1]) | (node[1:] != node[:-1])])
        rows, sig = rows.filter(pa.array(new)), sig[new]
        same = sig[1:] == sig[:-1]
        meets = np.concatenate([[met], same]) | np.concatenate([same, [False]])
        yield rows.filter(pa.array(np.concatenate([meets[:-1], [False]])))
        held, met = rows.slice(len(sig) - 1), bool(meets[-1])
    if met:
        yield held


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in _groups_of(shingle_sets(_texts(batch)), 1_000_000):
            sketches = np.array([_parity(s, SKETCH_WORDS) for s in sets]).T
            yield pa.record_batch(
                [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 *[np.ascontiguousarray(s) for s in sketches], pa.array([_parity(s, FINE_WORDS) for s in sets]),
                 pa.array([s.view(np.int64) for s in sets])], ["node", "n", *_SKETCH, "fine", "elements"])


def _groups_of(sets: Iterator[np.ndarray], size: int) -> Iterator[list[np.ndarray]]:
    """Lists of sets that together hold about ``size`` elements."""
    waiting, held = [], 0
    for s in sets:
        waiting.append(s)
        held += len(s)
        if held >= size:
            yield waiting
            waiting, held = [], 0
    if waiting:
        yield waiting


def _within_bound(a: str, b: str) -> Column:
    """True for every pair that may be similar, by size and by the bits in which the bitmaps differ."""
    differ = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * differ <= n + m)


def _with_sets(pairs: DataFrame, elements: DataFrame, column: str) -> DataFrame:
    """Add size and one column of both sets as ``set_a`` and ``set_b``."""
    for side in "ab":
        pairs = pairs.join(elements.select(F.col("node").alias(side), F.struct("n", column).alias(f"set_{side}")), side)
    return pairs


def _verified(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    Larger bitmaps rule out most of the others first, so few full sets have to travel.
    """
    n, m = F.col("set_a.n"), F.col("set_b.n")
    differ = F.aggregate(F.zip_with("set_a.fine", "set_b.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    close = _with_sets(pairs, elements, "fine").filter(
        (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (7 * differ <= n + m)).select(*pairs.columns)
    common = F.size(F.array_intersect("set_a.elements", "set_b.elements"))
    return _with_sets(written(close, "near-pairs"), elements, "elements").filter(
        100 * common >= 75 * (n + m - common)).select(*pairs.columns)


def _to_best_centre(live: DataFrame) -> DataFrame:
    """One pair for each set: with the centre that it shares most signatures with."""
    centres = live.groupBy("sig").agg(F.max(F.struct("met_at", "node"))["node"].alias("centre"))
    tried = live.join(centres, "sig").filter("node != centre").groupBy("node", "centre").count()
    return tried.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("count", "centre"))["centre"].alias("b"))


def _between_components(live: DataFrame, elements: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs that share a signature and may be similar, but lie in different components."""
    rows = (live.select("sig", "node").join(broadcast_if_small(placed), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    open_sigs = (rows.groupBy("sig").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                 .filter("least < most").select("sig"))
    bounds = broadcast_if_small(elements.select("node", "n", *_SKETCH))
    rows = written(rows.join(open_sigs, "sig", "left_semi"), "near-unsettled").join(bounds, "node")
    x, y = rows.alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.sig") == F.col("y.sig")) & (F.col("x.component") < F.col("y.component"))
                   & _within_bound("x", "y"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                    F.col("x.component").alias("from"), F.col("y.component").alias("to")).distinct())


def _linked_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Columns ``node, component`` for all sets that link with another."""
    found = drop_copies(texts.select("id", "text"), "id", "text").select("text").mapInArrow(
        _signature_rows, "sig long, node long, shared int")
    met = written(found.repartition("sig").sortWithinPartitions("sig", "node")
                  .mapInArrow(_met, "sig long, node long, shared int"), "near-signatures")
    alive = written(met.groupBy("node").agg(F.count("*").alias("met_at"), F.min("shared").alias("shared"))
                    .filter("met_at >= shared").drop("shared"), "near-candidates")
    alive = broadcast_if_small(alive)
    one_text = sets.join(alive, "node").groupBy("node").agg(F.min(F.struct("text_key", "id")).alias("one"))
    wanted = broadcast_if_small(written(one_text.select("one.*"), "near-texts"))
    keep = (texts["text_key"] == wanted["text_key"]) & texts["id"].eqNullSafe(wanted["id"])
    elements = written(texts.join(wanted, keep, "left_semi").select("text").mapInArrow(
        _elements, "node long, n long, " + ", ".join(f"{s} long" for s in _SKETCH) + ", fine array<long>, elements array<long>")
        .dropDuplicates(["node"]), "near-elements")
    live = written(met.select("sig", "node").join(alive, "node"), "near-shared")
    first = connected(written(_verified(_to_best_centre(live), elements), "near-links"))
    bridges = written(_verified(_between_components(live, elements, first), elements), "near-bridges")
    merged = connected(bridges.select(F.col("from").alias("a"), F.col("to").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    nodes = first.union(merged.select("component", "component")).distinct()
    return nodes.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _grouped(texts: DataFrame) -> DataFrame:
    """Columns ``id, text_key, n, component`` for every row; the component is null without words."""
    sets = written(texts.select("id", "text_key", "text").mapInArrow(
        _set_sizes, f"id {texts.schema['id'].dataType.simpleString()}, text_key long, node long, n long"), "near-sets")
    linked = broadcast_if_small(written(_linked_sets(texts, sets), "near-components"))
    return written(sets.join(linked, "node", "left").select(
        "id", "text_key", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component")), "near-groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_shingles, component_id``.

    A document's set holds its distinct shingles of five words; with fewer words, the whole
    sequence is its one shingle. ``component_id`` is the smallest id reachable over links,
    its own included. A null, empty or blank text has no shingles and links with nothing.
    A null id counts only if its whole component has no other. Repeated rows stay.
    """
    texts = docs.select(col_ref(id_col).alias("id"), whole_text(text_col).alias("text"))
    groups = _grouped(texts.withColumn("text_key", F.xxhash64("text")))
    smallest = broadcast_if_small(written(
        groups.filter("component is not null").groupBy("component")
        .agg(F.min("id").alias("smallest"), F.count("*").alias("rows")).filter("rows > 1"), "near-smallest"))
    return groups.join(smallest, "component", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the documents, all columns, with one of each group of linked ones: that with the smallest id.

    Documents without words link with nothing and all stay.
    """
    rows = as_row(docs).select("row", F.xxhash64(F.coalesce(field_of(text_col), F.lit(""))).alias("text_key"),
                               field_of(id_col).alias("id"))
    groups = _grouped(rows.select("id", "text_key", F.coalesce(field_of(text_col), F.lit("")).alias("text")))
    order = F.struct(F.col("id").isNull(), "id", "text_key")
    chosen = (groups.filter("component is not null").groupBy("component")
              .agg(F.min(order).alias("first"), F.count("*").alias("rows")).filter("rows > 1"))
    members = broadcast_if_small(written(
        groups.join(chosen, "component").select(
            "id", "text_key", F.col("component").alias("group"), (order == F.col("first")).alias("stays")).distinct(),
        "near-members"))
    marked = rows.join(members, (rows["text_key"] == members["text_key"]) & rows["id"].eqNullSafe(members["id"]), "left")
    return (marked.filter("group is null").select("row.*")
            .unionByName(marked.filter("stays").dropDuplicates(["group"]).select("row.*")))
