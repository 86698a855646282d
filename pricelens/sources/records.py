"""Records of CSV files, read in parallel by byte range even where quoted cells hold line breaks.

A line break ends a record only outside quotes, so a task that starts in the middle of a file
must know whether it starts inside a quoted cell. Files are cut into ranges; one pass counts the
quotes and line breaks of every range, and running sums over a file's ranges tell each one its
state and line number. A range then yields the records that begin in it and reads past its end
to finish the last one. Files that fit into one range need no counting.

Files are opened through ``pyarrow.fs``, as Spark's file index skips names that begin with ``_``
or ``.``. The tasks only move bytes and find record ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20
CHUNK_BYTES = 4 << 20
_HEADER_BYTES = 1 << 16
_QUOTE, _BREAK = ord('"'), ord("\n")


def filesystem(path: str):
    """A pyarrow file system and the path inside it, for local paths and URIs alike."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def record_ends(data: np.ndarray, quoted: bool) -> np.ndarray:
    """The places just after each line break that ends a record; ``quoted`` is the state at the start."""
    outside = (np.cumsum(data == _QUOTE) + quoted) % 2 == 0
    return np.flatnonzero((data == _BREAK) & outside) + 1


def first_record(path: str) -> str | None:
    """The first record of a file that is not blank, without its line end."""
    fs, inner = filesystem(path)
    held = b""
    with fs.open_input_stream(inner) as stream:
        while True:
            chunk = stream.read(max(_HEADER_BYTES, len(held)))
            held += chunk
            ends = record_ends(np.frombuffer(held, np.uint8), False)
            for start, end in zip([0, *ends], [*ends, *([] if chunk else [len(held)])]):
                if held[start:end].strip(b"\r\n"):
                    return held[start:end].rstrip(b"\r\n").decode("utf-8", errors="replace")
            if not chunk:
                return None


def range_records(path: str, start: int, stop: int, quoted: bool, line: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Records that begin in a byte range, with the numbers of their first lines.

    ``quoted`` tells whether the range begins inside a quoted cell and ``line`` how many line
    breaks stand before it. Line ends are kept.
    """
    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as file:
        skip = False
        if start:  # the record at the start belongs to an earlier range unless it begins right here
            file.seek(start - 1)
            skip = file.read(1) != b"\n" or quoted
        held, at = b"", start
        while at < stop:
            chunk = file.read(max(CHUNK_BYTES, len(held)))
            held += chunk
            data = np.frombuffer(held, np.uint8)
            ends = record_ends(data, quoted)
            if not chunk and len(held) and (not len(ends) or ends[-1] < len(held)):
                ends = np.append(ends, len(held))
            if len(ends):
                places = np.append(0, ends)[int(skip):]
                places = places[:np.searchsorted(places[:-1], stop - at) + 1]
                breaks = np.append(0, np.cumsum(data == _BREAK))
                if len(places) > 1:
                    yield line + breaks[places[:-1]] + 1, pa.Array.from_buffers(
                        pa.string(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(held)])
                held, at, line = held[ends[-1]:], at + int(ends[-1]), line + int(breaks[ends[-1]])
                skip = quoted = False
            if not chunk:
                return


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        quotes, breaks = [], []
        for r in batch.to_pylist():
            fs, inner = filesystem(r["path"])
            found = np.zeros(2, np.int64)
            with fs.open_input_file(inner) as file:
                file.seek(r["start"])
                for at in range(r["start"], r["stop"], CHUNK_BYTES):
                    chunk = file.read(min(CHUNK_BYTES, r["stop"] - at))
                    found += chunk.count(b'"'), chunk.count(b"\n")
            quotes.append(found[0])
            breaks.append(found[1])
        yield pa.record_batch([batch["path"], batch["start"], batch["stop"], pa.array(quotes, pa.int64()), pa.array(breaks, pa.int64())],
                              ["path", "start", "stop", "quotes", "breaks"])


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [fs.get_file_info(inner).size for fs, inner in map(filesystem, batch["path"].to_pylist())]
        yield pa.record_batch([batch["path"], pa.array(sizes, pa.int64())], ["path", "length"])


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over tasks by key (a fixed partition count, so that AQE does not merge them)."""
    return rows.repartition(max(1, rows.sparkSession.sparkContext.defaultParallelism * 2), *keys)


def byte_ranges(files: DataFrame, size: int = RANGE_BYTES) -> DataFrame:
    """Cut files (``path`` and, if known, ``length``) into ranges ``path, start, stop, quoted, line``."""
    if "length" not in files.columns:
        files = files.select("path").mapInArrow(_lengths, "path string, length long")
    cut = files.filter("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("start")) \
        .withColumn("stop", F.least(F.col("start") + size, "length"))
    whole = cut.filter(F.col("length") <= size).select("path", "start", "stop", F.lit(False).alias("quoted"), F.lit(0).cast("long").alias("line"))
    counted = spread(cut.filter(F.col("length") > size).select("path", "start", "stop"), "path", "start").mapInArrow(
        _counted, "path string, start long, stop long, quotes long, breaks long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    return whole.union(counted.select("path", "start", "stop", total("quotes") % 2 == 1, total("breaks")))


def read_records(files: DataFrame, layout_of: dict[str, int], size: int = RANGE_BYTES) -> DataFrame:
    """All records but the header of each file: ``path, line_no, layout, line``.

    ``layout_of`` numbers the header records; ``line_no`` is the line on which a record begins,
    from 1. Blank lines are skipped and records come without their line end.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                layout, header = layout_of.get(first_record(r["path"]), -1), r["start"] == 0
                for numbers, records in range_records(r["path"], r["start"], r["stop"], r["quoted"], r["line"]):
                    if header:
                        first = next((k for k, text in enumerate(records) if text.as_buffer().to_pybytes().strip(b"\r\n")), None)
                        if first is None:
                            continue
                        numbers, records, header = numbers[first + 1:], records[first + 1:], False
                    yield pa.record_batch([pa.array([r["path"]] * len(records), pa.string()), pa.array(numbers.astype(np.int32)),
                                           pa.array(np.full(len(records), layout, np.int32)), records], ["path", "line_no", "layout", "line"])

    found = spread(byte_ranges(files, size), "path", "start").mapInArrow(read, "path string, line_no int, layout int, line string")
    return found.withColumn("line", F.rtrim("line", F.lit("\r\n"))).filter("line != ''")


def _ship() -> None:
    import sys

    from pricelens.session import ship_by_value

    ship_by_value(sys.modules[__name__])


_ship()
