"""Byte-level BPE: texts to token ids and back, with the `tokenizers` library in Arrow batches.

A byte-level vocabulary spells every byte as one printable character. Encoding maps bytes to
these characters, decoding maps them back, so tokens may cut a character in two and the bytes
still join up to the text.

No token reaches from a character into white space after it, nor from an ASCII letter into a
sign after it. Texts are therefore cut there, and each distinct piece is encoded once; a bounded
store keeps the ids of pieces that come back. Long texts pass through block by block.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.hashing import SPACE, spans, text_bytes

CHUNK_BYTES = 1 << 22
BLOCK_BYTES = 1 << 19
STORED_BYTES = 1 << 23
# A word of Latin letters is one match of the split pattern, so the model can take it as it is.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def tokenizer_from_ranks(ranks: bytes) -> str:
    """A `tokenizers` definition from a rank file (lines of base64 token and rank).

    Every way to join two tokens into a longer one becomes a merge with the rank of the result.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    spelled = byte_characters()
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    spell = {token: "".join(spelled[b] for b in token) for token in tokens}
    merges = [(spell[token[:i]], spell[token[i:]])
              for token, rank in sorted(tokens.items(), key=lambda x: x[1]) for i in range(1, len(token))
              if max(tokens.get(token[:i], rank), tokens.get(token[i:], rank)) < rank]
    made = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in tokens.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made.to_str()


def load_tokenizer(path: str) -> str:
    """Read a `tokenizers` file or, by its ending, a ``.tiktoken`` rank file on the driver."""
    with open(path, "rb") as f:
        data = f.read()
    return tokenizer_from_ranks(data) if path.endswith(".tiktoken") else data.decode("utf-8")


def _piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the block or a text starts, white space follows another character, or a sign follows a letter."""
    space = SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut[3:]) + 3
    # Longer white space characters of UTF-8, by their last two bytes.
    last, before = data[at - 1], data[at - 2]
    wide = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))
            | np.isin(before, (0x80, 0x81, 0x9A)) & np.isin(data[at - 3], (0xE1, 0xE2, 0xE3)))
    cut[at[wide]] = False
    cut[:3] = False
    cut[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    cut[texts[texts < len(data)]] = True
    cut[0] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces, up to ``STORED_BYTES`` of them."""

    def __init__(self, definition: str) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores with tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.spelling = self.tokenizer.model, dict(enumerate(byte_characters()))
        self.forget()

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def shared(definition: str) -> "PieceEncoder":
        """One encoder for all tasks that a Python worker runs, so that its store stays filled."""
        return PieceEncoder(definition)

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ends, self.ids, self.held = np.zeros(1, np.int64), np.zeros(0, np.uint32), 0

    def _learn(self, pieces: list[bytes]) -> None:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        plain = [_PLAIN_WORD.fullmatch(t) is not None for t in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, is_word in zip(texts, plain) if not is_word],
                                                       add_special_tokens=False))
        found = [[t.id for t in self.model.tokenize(p.decode("latin-1").translate(self.spelling))]
                 if is_word else next(others).ids for p, is_word in zip(pieces, plain)]
        self.slots.update(zip(pieces, range(len(self.slots), len(self.slots) + len(pieces))))
        self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(list(map(len, found)), dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.held += sum(map(len, pieces))

    def _encode_block(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces of a block, and how many ids stand before each piece and after the last."""
        if self.held > STORED_BYTES:
            self.forget()
        pieces = spans(data, starts)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        slot = np.fromiter(map(self.slots.get, distinct, itertools.repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slot < 0)
        slot[new] = len(self.slots) + np.arange(len(new))
        self._learn([distinct[k] for k in new.tolist()])
        slot = slot[pieces.indices.to_numpy()]
        count = self.ends[slot + 1] - self.ends[slot]
        before = np.append(0, np.cumsum(count))
        return self.ids[np.repeat(self.ends[slot] - before[:-1], count) + np.arange(before[-1])], before

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a column of texts, and where each text starts in them and the last one ends.

        Works through blocks of ``BLOCK_BYTES``, each of which ends where a piece ends.
        """
        data, places = text_bytes(texts)
        ids, cuts, at, done = [np.zeros(0, np.uint32)], np.zeros(len(places), np.int64), 0, 0
        size = BLOCK_BYTES
        while at < len(data):
            block = data[at:at + size]
            here = slice(*np.searchsorted(places, [at, at + len(block)]))
            starts = _piece_starts(block, places[here] - at)
            if at + len(block) < len(data):
                if len(starts) == 1:  # no piece ends in this block
                    size *= 2
                    continue
                block, starts = block[:starts[-1]], starts[:-1]
                here = slice(*np.searchsorted(places, [at, at + len(block)]))
            found, before = self._encode_block(block, starts)
            cuts[here] = done + before[np.searchsorted(starts, places[here] - at)]
            ids.append(found)
            at, done, size = at + len(block), done + len(found), BLOCK_BYTES
        cuts[places == len(data)] = done
        return np.concatenate(ids), cuts

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text."""
        ids, cuts = self.encode_column(pa.array(texts, pa.binary()))
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def chunks_of(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        ends = text_bytes(batch[text])[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.astype(np.int32)))


class TokenBytes:
    """The bytes that every token id spells, and how they lie in characters."""

    def __init__(self, definition: str) -> None:
        import json

        value = {c: b for b, c in enumerate(byte_characters())}
        vocab = json.loads(definition)["model"]["vocab"]
        table = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            table[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        self.table = pa.array(table, pa.large_binary())
        self.begun = np.array([sum(b & 0xC0 != 0x80 for b in t) for t in table])  # characters that begin in the token
        self.inside = np.array([t[:1] != b"" and t[0] & 0xC0 == 0x80 for t in table], bool)  # begins in mid-character

    def offsets(self, ids: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token in its text, in characters.

        A token that holds only part of a character covers that whole character.
        """
        seen = np.append(0, np.cumsum(self.begun[ids]))
        ends = seen[1:] - np.repeat(seen[cuts[:-1]], np.diff(cuts))
        return ends - self.begun[ids] - self.inside[ids], ends

    def joined(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids, joined before anything reads them as text."""
        spelled = self.table.take(ids.flatten())
        data, places = text_bytes(spelled)
        cuts = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(places[cuts]), pa.py_buffer(data)]).cast(pa.binary())


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False,
           round_trip: bool = False) -> DataFrame:
    """One row per document: ``id, ids`` with the token ids of its whole text, without special tokens.

    With ``offsets``, ``starts`` and ``ends`` are the places of the tokens in the text, in characters.
    With ``round_trip``, ``data`` holds the bytes that the ids spell, decoded in the same task.
    ``tokenizer`` is a definition from `load_tokenizer`. A null or empty text has no tokens; repeated
    rows stay.
    """
    table = TokenBytes(tokenizer) if offsets or round_trip else None
    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    kinds = {"id": rows.schema["id"].dataType.simpleString(), "ids": "array<int>"}
    kinds |= {"starts": "array<int>", "ends": "array<int>"} if offsets else {}
    kinds |= {"data": "binary"} if round_trip else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        for chunk in chunks_of(batches):
            ids, cuts = encoder.encode_column(chunk["text"])
            columns = [chunk["id"], _lists(ids, cuts)]
            if offsets:
                columns += [_lists(places, cuts) for places in table.offsets(ids, cuts)]
            if round_trip:
                columns.append(table.joined(columns[1]))
            yield pa.record_batch(columns, list(kinds))

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``data``, the bytes that the token ids in ``ids`` spell; null ids give empty bytes.

    Bytes are joined before anything reads them as text, so split characters come out whole.
    """
    table = TokenBytes(tokenizer)

    @F.arrow_udf("binary")
    def spelled(ids: pa.Array) -> pa.Array:
        return table.joined(ids)

    return encoded.withColumn("data", spelled("ids"))
