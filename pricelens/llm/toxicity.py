"""Toxic texts by compression distance.

Two zstandard dictionaries are made from labelled texts: one of words typical for toxic texts,
one of ordinary words. Each word of a text is a window that both compress. A text is judged by
how many bytes the toxic dictionary saves over the ordinary one for each word, against a
threshold that is calibrated on labelled texts which the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.tables import written

WORD = re.compile(r"[^\W\d_]+")
LEVEL = 12
NOISE_BYTES = 3
STORED_WORDS = 1_000_000
TRAINING_ROWS = 50_000
# zstandard does not look for matches in the last bytes of its input.
PADDING = b"\0" * 16


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the saving per word that marks a text as toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        import zstandard

        self.compressors, self.saved = [], {}
        for words in (model.ordinary, model.toxic):
            held = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False))

    def _saving(self, word: str) -> int:
        window = f" {word} ".encode("utf-8", "surrogatepass") + PADDING
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return max(0, ordinary - toxic - NOISE_BYTES)

    def savings(self, text: str | None) -> float:
        """Mean bytes saved for each word; 0 for a text without words."""
        total = count = 0
        for word in WORD.findall((text or "").lower()):
            saved = self.saved.get(word)
            if saved is None:
                if len(self.saved) >= STORED_WORDS:
                    self.saved.clear()
                saved = self.saved[word] = self._saving(word)
            total += saved
            count += 1
        return total / count if count else 0.0


def _savings(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``savings``."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            found = pa.array([scorer.savings(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.record_batch([*(batch[c] for c in others), found], [*others, "savings"])

    rest = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(run, f"{rest}, savings double")


def _dictionary(words: list[str]) -> bytes:
    """The words in one string; the last ones are cheapest to refer to."""
    return f" {' '.join(words)} ".encode() + b"#" * 16


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows ``text, toxic`` of at most ``most`` labelled documents, chosen by a hash of their id.

    The few ids go to the texts, so no text is shuffled; the chosen texts are written once.
    """
    chosen = labels.filter("toxic in (0, 1)").select(col_ref(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    return written(rows.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-texts")


def train(labelled: DataFrame, toxic_words: int = 2000, ordinary_words: int = 30_000) -> ToxicityModel:
    """Fit the model on rows ``text`` and ``toxic`` (0 or 1); other labels and null texts are left out.

    Words are counted over all rows but those kept for calibration (a fifth, chosen by text).
    The driver gets at most ``toxic_words`` and ``ordinary_words`` words, and a number for each
    calibration row, so bound the rows as `labelled_texts` does. With one class only, no text is toxic.
    """
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    kept = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    totals = rows.filter(~kept).agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")).first()
    words = (rows.filter(~kept)
             .select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
             .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")))
    words = written(words.filter("t + o >= 5").withColumn(
        "ratio", (F.col("t") + 0.5) / (totals["t"] + 1) / ((F.col("o") + 0.5) / (totals["o"] + 1))), "toxicity-words")

    def top(condition: str, count: str, limit: int) -> list[str]:
        found = words.filter(condition).orderBy(F.desc(count), "word").limit(limit).collect()
        return [r["word"] for r in reversed(found)]

    model = ToxicityModel(_dictionary(top("ratio > 4", "t", toxic_words)), _dictionary(top("ratio < 1.5", "o", ordinary_words)))
    seen = _savings(rows.filter(kept), model).collect()
    return ToxicityModel(model.toxic, model.ordinary, best_threshold([(r["savings"], r["toxic"]) for r in seen]))


def best_threshold(seen: list[tuple[float, int]]) -> float:
    """The value between two savings that gives the best mean of both classes' hit rates."""
    toxic, ordinary = (sum(1 for _, y in seen if y == k) for k in (1, 0))
    if not toxic or not ordinary:
        return float("inf")
    found, best, above, below = float("inf"), 0.5, 0, ordinary
    ordered = sorted(seen, reverse=True)
    for k, (value, y) in enumerate(ordered):
        above, below = above + y, below - (1 - y)
        following = ordered[k + 1][0] if k + 1 < len(ordered) else 0.0
        rate = (above / toxic + below / ordinary) / 2
        if value > following and rate > best:
            found, best = (value + following) / 2, rate
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, score``, from 0 to 1; 0.5 and more means toxic.

    A null or empty text and one without letters scores 0. Repeated rows score alike.
    """
    rows = docs.select(col_ref(id_col).alias("id"), col_ref(text_col).alias("text"))
    return _savings(rows, model).select("id", _score(F.col("savings"), model.threshold).alias("score"))


def _score(savings: Column, threshold: float) -> Column:
    return F.lit(0.0) if threshold == float("inf") else savings / (savings + F.lit(threshold))
