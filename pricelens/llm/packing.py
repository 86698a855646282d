"""Packing of token pieces into sequences of a fixed length, by first-fit decreasing.

Pieces are dealt at random into groups of a few thousand. Each group is packed by itself, so the
work spreads over all tasks and no group grows with the corpus. Within a group, a tournament
tree over the room left in the sequences finds the first that a piece fits into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.byte_bpe import PieceEncoder, chunks_of
from pricelens.llm.tables import written

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4096


def first_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """Bin and offset of every item; longer items are placed first, ties by position."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)  # room[1] is the root, each node holds the most room below it
    used, places = [0] * leaves, [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        node = 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= lengths[item] else 2 * node + 1
        bin_number = node - leaves
        places[item] = bin_number, used[bin_number]
        used[bin_number] += lengths[item]
        room[node] = size - used[bin_number]
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", short_first: bool = False) -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut it into pieces of ``size`` tokens and a shorter one.

    The shorter piece is the last, or with ``short_first`` the first. Columns ``id, piece, start,
    length, ids, doc_tokens``; ``piece`` counts from 0 and ``ids`` are little-endian 32-bit numbers.
    A null or empty text has one piece with the end token alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        for rows in chunks_of(batches):
            tokens, cuts = encoder.encode_column(rows["text"])
            tokens = np.insert(tokens, cuts[1:], end_id).astype("<u4")
            first, total = cuts[:-1] + np.arange(rows.num_rows), np.diff(cuts) + 1
            pieces = (total + size - 1) // size
            row = np.repeat(np.arange(rows.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = (total - (pieces - 1) * size)[row] + piece * size if short_first else np.minimum((piece + 1) * size, total[row])
            start = np.maximum(ends - size, 0) if short_first else piece * size
            length = ends - start
            ids = [tokens[a:a + n].tobytes() for a, n in zip((first[row] + start).tolist(), length.tolist())]
            yield pa.record_batch([rows["id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                                   pa.array(ids, pa.binary()), pa.array(total[row])],
                                  ["id", "piece", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    return rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary, doc_tokens long")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    Offsets in a sequence have no gaps. Every row is placed once, repeated rows too; an empty
    table stays empty.
    """
    pieces = written(pieces, "packing-pieces")
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = zip(*first_fit_decreasing(rows["length"].tolist(), size))
        return rows.assign(sequence_id=rows["sequence_id"] * 2**32 + np.array(bins), offset=np.array(offsets))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.groupBy("sequence_id").applyInPandas(place, f"{kinds}, offset long")
