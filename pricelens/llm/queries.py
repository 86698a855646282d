"""Ready-made jobs of the corpus operators over the tables of a folder.

Each takes ``(spark, folder)`` and reports one row per document, page or piece, mostly as
counts and digests that can be compared without moving texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (best_fit, byte_bpe, exact_dedup, licenses, near_duplicates, packing, personal_data, quality, sharding,
                           toxicity, vector_codes, warc)
from pricelens.llm.tables import written
from pricelens.sources.tables import read_table

SHARDS = 8
END_OF_DOCUMENT = 1
END_OF_SHORT_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.find_copies(_documents(spark, folder), extra={"text_sha256": F.sha2("text", 256)})
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of nearly equal bytes; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    rows = written(_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key")), "shard-sizes")
    placed = sharding.assign_shards(rows, F.col("text_key"), F.col("size"), SHARDS)
    numbered = sharding.number_within(placed, "shard", ["doc_id", "text_key"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back from them; bytes that cannot be read stop the job."""
    files = warc.write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html")
    lost = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", "path", "offset", "problem")).cast("string"))
    return warc.read_archives(files).select(
        F.coalesce(lost, F.col("record_id")).cast("long").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids and back as bytes."""
    tokenizer = byte_bpe.load_tokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.encode(_documents(spark, folder), tokenizer, round_trip=True)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def _labels(*matches: str) -> Column:
    names = F.concat(*[F.transform(m, lambda x: x["label"]) for m in matches])
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and detections in each document."""
    return licenses.find_licenses(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"), "first_word", "last_word",
        _labels("phrases").alias("base_labels"), _labels("phrases", "licenses").alias("labels"), F.col("share").alias("score"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, by kind and place."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda n: F.size(F.filter("known", lambda s: s["kind"] == n)).cast("long")
    return personal_data.find_personal_data(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), *[count(n).alias(f"n_{k}") for n, k in enumerate(personal_data.FORMATS)],
        F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labelled ones is held out from training."""
    docs = _documents(spark, folder)
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    labelled = toxicity.labelled_texts(docs, read_table(spark, folder, "labels").filter(~held_out))
    scores = toxicity.score_toxicity(docs, toxicity.train(labelled)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    # The sample is taken before anything is counted.
    sample = written(docs.limit(quality.SAMPLE_ROWS), "quality-documents")
    rules = quality.cheapest_first(quality.with_text_counts(sample), quality.counted_rules(F.col("text")))
    counted = quality.with_text_counts(docs)
    n = F.col("n_words")
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          ((n < 50) | (100 * F.col("n_repeat_words") > 50 * n)).alias("base_failed"),
                          quality.first_rejection(rules).isNull().alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces in training sequences."""
    tokenizer = byte_bpe.load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer, END_OF_DOCUMENT)
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the smallest id that links of similar texts lead to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def tightly_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces in as few training sequences as possible; a document that fits into one is not cut."""
    tokenizer = byte_bpe.load_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer, END_OF_SHORT_DOCUMENT, best_fit.SEQUENCE_TOKENS,
                                  short_first=True)
    packed = best_fit.pack_tightly(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as four-byte codes, with what each code loses and what all vectors of its label lose."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), label=F.col("label"))
    numbers = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
