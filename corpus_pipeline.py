"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and gets what the stage before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import byte_bpe, exact_dedup, near_duplicates, packing, personal_data, quality, queries
from pricelens.llm.tables import written
from pricelens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that links of similar texts connect."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences."""
    tokenizer = byte_bpe.load_tokenizer(queries.tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, tokenizer, queries.END_OF_DOCUMENT)
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
