"""Exact deduplication by progressive refinement.

Texts are first told apart by their length and the hash of a short prefix, which one small
aggregate does for all rows. Only texts of groups that are still larger than one are read
in full and hashed; equal full hashes are copies. Shuffles carry keys, never texts, except
for the one row per group of copies that `drop_copies` returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.tables import BROADCAST_ROWS, as_row, broadcast_if_small, field_of, whole_text, written

PREFIX_CHARS = 128


def _coarse_keys(text: Column) -> list[Column]:
    return [F.octet_length(text).alias("n_bytes"),
            F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix_hash")]


def _with_full_hash(rows: DataFrame, hash_rows: int) -> DataFrame:
    """Add ``full_hash`` to rows with a ``text``; it is null where length and prefix are unique.

    If more than ``hash_rows`` groups survive, their keys are too many to send around, and
    every text is hashed where it is read; that costs less than moving the texts to the keys.
    """
    keyed = rows.select("*", *_coarse_keys(F.col("text")))
    survivors = written(
        keyed.groupBy("n_bytes", "prefix_hash").count().filter("count > 1").drop("count"), "dedup-survivors")
    full_hash = F.sha2(F.col("text"), 256)
    if survivors.count() > hash_rows:
        return keyed.withColumn("full_hash", full_hash)
    marked = keyed.join(F.broadcast(survivors.withColumn("survives", F.lit(True))),
                        ["n_bytes", "prefix_hash"], "left")
    return marked.withColumn("full_hash", F.when(F.col("survives"), full_hash)).drop("survives")


def _groups(hashed: DataFrame) -> DataFrame:
    """One row per text that occurs more than once: its hash, the largest id and the number of rows."""
    return (hashed.filter(F.col("full_hash").isNotNull())
            .groupBy("full_hash").agg(F.max("id").alias("largest_id"), F.count(F.lit(1)).alias("copies"))
            .filter("copies > 1"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                extra: dict[str, Column] | None = None, hash_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Decide for every row whether it stays: ``id, keep_id, group_size, kept, full_hash``.

    Texts are equal when identical; null counts as empty. Of equal texts the row with the
    largest id stays. Rows that repeat both id and text get the same decision. A null id
    stays only if all ids of its group are null. ``full_hash`` is null where the text was
    told apart without it. ``extra`` adds columns over ``text`` and ``full_hash``, computed
    while the text is at hand. An empty table gives no rows.
    """
    rows = docs.select(col_ref(id_col).alias("id"), whole_text(text_col).alias("text"))
    hashed = written(
        _with_full_hash(rows, hash_rows).select(
            "id", "full_hash", *[c.alias(name) for name, c in (extra or {}).items()]), "dedup-hashes")
    groups = broadcast_if_small(written(_groups(hashed), "dedup-groups"))
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("largest_id"))
    return hashed.join(groups, "full_hash", "left").select(
        "id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "full_hash", *(extra or {}))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Return the documents, all columns, with exactly one row for each distinct text.

    The row with the largest id stays; if several rows share it, one of them does.
    """
    packed = as_row(docs)
    rows = packed.select("row", field_of(id_col).alias("id"),
                         F.coalesce(field_of(text_col), F.lit("")).alias("text"))
    hashed = _with_full_hash(rows, hash_rows)
    groups = broadcast_if_small(written(_groups(hashed), "dedup-groups"))
    marked = hashed.join(groups, "full_hash", "left")
    single = marked.filter(F.col("copies").isNull()).select("row.*")
    chosen = (marked.filter(F.col("copies").isNotNull() & F.col("id").eqNullSafe(F.col("largest_id")))
              .dropDuplicates(["full_hash"]).select("row.*"))
    return single.unionByName(chosen)
