from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import byte_bpe, packing, sharding, toxicity, warc
from texts import ODD, prose, table


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"])
def test_pieces_encode_as_whole_texts_do(name):
    from tokenizers import Tokenizer

    definition = byte_bpe.load_tokenizer(tokenizer_path(name))
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    rng = random.Random(2)
    signs = "aab'sC é ßΩ中😀​  　 \u0085 \n\t\r ١²ⅷ\x1c.,"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 25))) for _ in range(3000)] + ["<|endoftext|> a", prose(1, 500)]
    found = [ids.tolist() for ids in byte_bpe.PieceEncoder(definition).encode([t.encode() for t in texts])]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_round_trip(spark):
    definition = byte_bpe.load_tokenizer(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    expected = sorted((str(i), t or "") for i, t in ODD)
    for decoded in (byte_bpe.decode(byte_bpe.encode(table(spark, ODD), definition), definition),
                    byte_bpe.encode(table(spark, ODD), definition, offsets=True, round_trip=True)):
        assert sorted((str(r["id"]), bytes(r["data"]).decode()) for r in decoded.collect()) == expected


def test_offsets_cover_the_characters_of_each_token(spark):
    definition = byte_bpe.load_tokenizer(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    rows = [(1, "ab\U0001f9a9 c"), (2, None), (3, "\U0001f9a9x é")]  # a character that takes several tokens
    table = byte_bpe.TokenBytes(definition).table.to_pylist()
    for r in byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), definition, offsets=True).collect():
        text, at = (dict(rows)[r["id"]] or "").encode(), 0
        for token, start, end in zip(r["ids"], r["starts"], r["ends"], strict=True):
            whole = [k for k in range(len(text)) if text[k] & 0xC0 != 0x80]  # where characters begin
            inside = [n for n, k in enumerate(whole) if k < at + len(table[token]) and at < ([*whole, len(text)][n + 1])]
            assert (start, end) == (inside[0], inside[-1] + 1)
            at += len(table[token])
        assert at == len(text)


def test_ids_equal_those_of_tiktoken():
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    swapped = ["a", "b"]  # long words that differ only in the order of their halves, level by level
    for _ in range(10):
        swapped = [swapped[0] + swapped[1], swapped[1] + swapped[0]]
    texts = [*swapped, "", "It's 12 o'clock;  don't\n\n wait…", " " * 70_000 + "x", "é中" * 400_000, prose(3, 150_000), ""]
    encoder = byte_bpe.PieceEncoder(byte_bpe.load_tokenizer(tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    assert [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])] == [whole.encode_ordinary(t) for t in texts]


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(4)
    for size in (1, 2, 3, 50, 200):
        lengths = [rng.randint(1, 100) for _ in range(size)]
        used, expected = [0] * size, {}
        for k in sorted(range(size), key=lambda i: -lengths[i]):
            b = next(b for b in range(size) if used[b] + lengths[k] <= 100)
            expected[k] = (b, used[b])
            used[b] += lengths[k]
        assert packing.first_fit_decreasing(lengths, 100) == [expected[k] for k in range(size)]


def test_packed_sequences_hold_every_token_once(spark):
    definition = byte_bpe.load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    packed = packing.pack(packing.token_pieces(table(spark, ODD), definition, 1, size=64), size=64, group_pieces=20).collect()
    sequences = defaultdict(list)
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert sum(r["doc_tokens"] for r in packed if r["start"] == 0) == sum(r["length"] for r in packed)


def test_archives_read_back(spark):
    rows = [(1, "u 1", "<p>é</p>"), (2, "u2", "<p>é</p>"), (3, None, None), (4, "u4", ""), (None, "u5", "x" * 99999)]
    files = warc.write_archives(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html")
    found = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_length"], r["problem"]) for r in warc.read_archives(files).collect()}
    assert found == {"1": ("revisit", "2", 9 - 0, None), "2": ("response", None, 9, None), "3": ("revisit", "4", 0, None),
                     "4": ("response", None, 0, None), "": ("response", None, 99999, None)}


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_lose_only_the_damaged_records(packed):
    records = [warc.record_bytes(str(k), "u", prose(k, 300).encode(), None, "2020-01-01T00:00:00Z") for k in range(5)]
    if packed:
        records = [(c := zlib.compressobj(5, zlib.DEFLATED, 31)).compress(r) + c.flush() for r in records]
    # Deliberate damage: one record is overwritten in the middle, junk stands before another, the last is cut off.
    half = len(records[1]) // 2
    data = records[0] + records[1][:half] + b"#" * 40 + records[1][half + 40:] + records[2] + b"WARC/1.0 junk" + records[3] + records[4][:-30]
    found = list(warc.salvage(pa.BufferReader(data)))
    assert [r["record_id"] for r in found if not r["problem"]] == ["0", "2", "3"]
    assert sum(r["length"] for r in found) == len(data) and sum(bool(r["problem"]) for r in found) == 3


def test_archives_of_other_writers():
    import hashlib

    def record(k, digest):
        payload = prose(k, 40_000).encode()
        own = warc.record_bytes(str(k), "u", payload, None, "2020-01-01T00:00:00Z")
        return own.replace(b"sha1:" + base64.b32encode(hashlib.sha1(payload).digest()), digest(payload).encode())

    forms = [lambda p: "sha256:" + hashlib.sha256(p).hexdigest(), lambda p: "sha1:" + base64.b32encode(hashlib.sha1(p).digest()).decode().lower(),
             lambda p: "md5:" + hashlib.md5(p).hexdigest().upper(), lambda p: "blake3:00", lambda p: "sha1:" + "A" * 32]
    records = [record(k, form) for k, form in enumerate(forms)] + [record(9, forms[0])]
    whole = zlib.compress(b"".join(records), 5, 31)  # one member for the archive; the digest of record 4 is wrong
    found = list(warc.salvage(pa.BufferReader(whole)))
    assert [r["record_id"] for r in found] == ["0", "1", "2", "3", None, "9"] and sum(r["length"] for r in found) == len(whole)
    cut = list(warc.salvage(pa.BufferReader(whole[:len(whole) * 3 // 5] + zlib.compress(records[0], 5, 31))))
    assert [r["record_id"] for r in cut if not r["problem"]] == ["0", "1", "2", "0"]


def test_shards_are_balanced_and_keep_groups_together(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 700).alias("key"), (F.col("id") % 97 + 1).alias("size"))
    placed = sharding.number_within(sharding.assign_shards(rows, F.col("key"), F.col("size"), 8), "shard", ["id"]).collect()
    keys, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in placed:
        keys[r["key"]].add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 3000 and all(len(s) == 1 for s in keys.values())
    assert max(loads.values()) - min(loads.values()) < 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxic_texts_score_higher(spark):
    rng = random.Random(6)
    common = [prose(9, 1) + prose(k, 1) for k in range(300)]
    bad = ["grumblefut", "snarlpock", "zorkwit"]  # invented insults
    text = lambda toxic: " ".join(rng.choice(bad) if toxic and rng.random() < 0.1 else rng.choice(common) for _ in range(120))
    rows = [(k, text(k % 3 == 0), int(k % 3 == 0)) for k in range(600)]
    documents = spark.createDataFrame([(k, t, "clash") for k, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([*((k, y) for k, _, y in rows), (5000, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    assert toxicity.labelled_texts(documents, labels, most=100).count() in range(97, 101)
    model = toxicity.train(toxicity.labelled_texts(documents, labels))
    fresh = [(k, text(k % 2)) for k in range(100)] + [(1000, None), (1001, "")]
    found = {r["id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert sum((found[k] >= 0.5) == bool(k % 2) for k in range(100)) >= 95 and found[1000] == found[1001] == 0
