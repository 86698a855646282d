"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

The writer makes every record a gzip member of its own; the reader also takes plain records and
members that hold many. It checks each record (compression, version line, lengths, digest). Where
a check fails, it looks for the next member or version line that starts a valid record, goes on
from there and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.tables import broadcast_if_small, written
from pricelens.session import new_work_dir

FILE_BYTES = 1 << 28
READ_BYTES = 1 << 16
MEMBER_BYTES = 1 << 14
BATCH_BYTES = 1 << 23
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_FIELDS = ["offset", "length", "record_id", "record_type", "target_uri", "refers_to", "payload_digest",
           "payload_length", "payload", "problem"]
RECORDS = ("path string, offset long, length long, record_id string, record_type string, target_uri string, "
           "refers_to string, payload_digest string, payload_length long, payload binary, problem string")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to`` to rows ``id, payload``: the largest id with an equal payload, if it is another."""
    keyed = pages.withColumn("digest", F.sha1("payload"))
    copies = broadcast_if_small(written(
        keyed.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        "archive-copies"))
    other = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return keyed.join(copies, "digest", "left").withColumn("refers_to", other).drop("digest", "first")


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP header, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'\s', '%20', uri)}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record for each row to the shared work folder; returns the table of files, ``path, records``.

    Of rows with equal payloads, the one with the largest id is a response and the others
    revisit it; rows that share that id are all responses. Text payloads are stored in UTF-8, a
    null one is empty. Only files in the returned table count: a lost task leaves files that it
    does not name.
    """
    folder = new_work_dir(pages.sparkSession, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
        store.create_dir(root)
        path = out = None
        size = count = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                refers_to = None if row["refers_to"] is None else str(row["refers_to"])
                record_id = "" if row["id"] is None else str(row["id"])
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                member = packer.compress(record_bytes(record_id, row["uri"] or "", row["payload"], refers_to, date)) + packer.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= file_bytes:
                    out.close()
                    yield pa.record_batch([[path], [count]], ["path", "records"])
                    out = None
        if out is not None:
            out.close()
            yield pa.record_batch([[path], [count]], ["path", "records"])

    rows = pages.select(col_ref(id_col).alias("id"), col_ref(uri_col).alias("uri"),
                        F.coalesce(col_ref(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    files = with_revisits(rows).mapInArrow(run, "path string, records long")
    scheme = folder.split(":/")[0] + "://" if ":/" in folder else "file://"
    return written(files.withColumn("path", F.concat(F.lit(scheme), "path")), "archive-files")


class _Window:
    """Random access to a file through one buffer."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.size, self.start, self.held = source, source.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if at >= self.size:
            return b""
        if not self.start <= at <= at + n <= self.start + len(self.held):
            self.source.seek(at)
            self.start, self.held = at, self.source.read(max(n, 16 * READ_BYTES))
        return self.held[at - self.start:at - self.start + n]

    def forget(self, at: int) -> None:
        """Nothing to do: what lies before a position can be read again."""


class _Member:
    """Access to the content of the gzip member at a position, from where `forget` was last called."""

    def __init__(self, window: _Window, at: int) -> None:
        self.window, self.at, self.reader = window, at, zlib.decompressobj(31)
        self.start, self.held, self.damaged = 0, bytearray(), False

    def read(self, at: int, n: int) -> bytes:
        while len(self.held) < at + n - self.start and not self.reader.eof and not self.damaged:
            # Most members are short, and what is read past a member's end is copied for nothing.
            data = self.window.read(self.at, MEMBER_BYTES)
            try:
                self.held += self.reader.decompress(data)
            except zlib.error:
                self.damaged = True
            self.damaged |= not data
            self.at += len(data)
        return bytes(memoryview(self.held)[at - self.start:at - self.start + n])

    def forget(self, at: int) -> None:
        del self.held[:at - self.start]
        self.start = at

    def end(self) -> int:
        """Where the member ends in the file, once all of it was read."""
        return self.at - len(self.reader.unused_data)


def _matches(digest: str, data: bytes) -> bool:
    """Whether a stated digest fits, in hex or base32 of any case; one of an unknown kind is taken as it is."""
    kind, _, stated = digest.rpartition(":")
    name = kind.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    made = hashlib.new(name, data).digest()
    return stated.lower() == made.hex() or stated.upper().rstrip("=") == base64.b32encode(made).decode().rstrip("=")


def _record(window: _Window | _Member, at: int) -> dict | None:
    """The valid record whose version line stands at a position, or None."""
    head = window.read(at, READ_BYTES).partition(b"\r\n\r\n")[0]
    length = re.search(rb"(?im)^content-length: *([0-9]{1,15})\r?$", head)
    if not length or not re.match(rb"WARC/[0-9.]+\r\n", head):
        return None
    first, end = at + len(head) + 4, at + len(head) + 4 + int(length[1])
    if window.read(end, 4) != b"\r\n\r\n":
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block, kind = window.read(first, end - first), fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    digest, size = fields.get("warc-payload-digest", ""), len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length: *([0-9]{1,15})\r?$", http)
        size, payload = int(stated[1]) if stated else None, None
    elif digest and not _matches(digest, payload):
        return None
    name = lambda key: re.sub(r"^<(?:urn:page:)?|>$", "", fields[key]) if key in fields else None
    return {"offset": at, "length": end + 4 - at, "record_id": name("warc-record-id"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"),
            "payload_digest": digest.removeprefix("sha1:") or None, "payload_length": size, "payload": payload, "problem": None}


def _gap(start: int, end: int) -> dict:
    return dict.fromkeys(_FIELDS) | {"offset": start, "length": end - start, "problem": "no valid record in these bytes"}


def _from_member(member: _Member, at: int) -> Iterator[dict]:
    """The records of a member, and gaps between them, if it holds a valid one at all."""
    waiting, valid = [], False
    for row in _records(member, packed=False):
        waiting.append(row | {"offset": at, "length": 0})
        valid |= row["problem"] is None
        if valid:
            yield from waiting
            waiting = []


def _records(window: _Window | _Member, packed: bool) -> Iterator[dict]:
    at, gap = 0, None
    while first := window.read(at, 2):
        window.forget(at)
        end = None
        if first == b"WA" and (record := _record(window, at)):
            found, end = iter([record]), at + record["length"]
        elif packed and first == b"\x1f\x8b":
            member = _Member(window, at)
            found = _from_member(member, at)
        else:
            found = iter(())
        row = next(found, None)
        if row is not None and gap is not None:
            yield _gap(gap, at)
            gap = None
        while row is not None:
            following = next(found, None)
            if following is None and end is None and not member.damaged:
                end = member.end()
                row["length"] = end - at
            yield row
            row = following
        if end is None:
            gap = at if gap is None else gap
            end = _next_start(window, at + 1)
        at = end
    if gap is not None:
        yield _gap(gap, at)


def salvage(source: pa.NativeFile) -> Iterator[dict]:
    """All valid records of a file in order, and a row with a ``problem`` for each gap between them.

    Records that share a gzip member all have its offset; its length counts for the last of them.
    If such a member is damaged, its whole records are returned and its bytes are reported as a gap.
    """
    return _records(_Window(source), packed=True)


def _next_start(window: _Window | _Member, at: int) -> int:
    """The next position that looks like a member or a version line, or the end."""
    while data := window.read(at, READ_BYTES):
        found = _START.search(data)
        if found:
            return at + found.start()
        at += max(len(data) - 6, 1) if len(data) > 6 else len(data)
        window.forget(at)
    return at


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files named by ``path``: one row for each record, and one with a ``problem`` for each gap.

    ``payload_length`` is that of the full payload for revisits too, which have no payload
    here. An empty file has no rows, no files give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        kinds = {"payload": pa.binary(), "offset": pa.int64(), "length": pa.int64(), "payload_length": pa.int64()}
        shape = pa.schema([("path", pa.string()), *((f, kinds.get(f, pa.string())) for f in _FIELDS)])
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                waiting, held = [], 0
                with store.open_input_file(name) as source:
                    for record in salvage(source):
                        waiting.append({"path": path} | record)
                        held += len(record["payload"] or b"") + 200
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(waiting, shape)
                            waiting, held = [], 0
                if waiting:
                    yield pa.RecordBatch.from_pylist(waiting, shape)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, RECORDS)
