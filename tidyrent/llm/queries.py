"""Jobs that apply the corpus operators to the tables of a folder.

Each takes (spark, folder), where the folder holds `documents.parquet` and, as
needed, `labels.parquet` and `benchmark.parquet`, and covers the whole tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent.llm import (
    byte_pairs,
    decontamination,
    mixing,
    pseudo_likelihood,
    quality_network,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    surrogates,
)
from tidyrent.llm.tables import byte_count, store
from tidyrent.sources.sheets import read_table

SHARDS = 40
LEAST_SCORE = 0.3
# The secret key of surrogates; with the same key, runs give the same ones.
KEY_SETTING = "spark.tidyrent.surrogate.key"


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", *columns, "text")


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by a checksum: kept from training to measure it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-copies."""
    return simhash.near_duplicates(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, and the verdict."""
    docs, labels = _documents(spark, folder), read_table(spark, folder, "labels")
    score = quality_network.fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    planned = mixing.plan_mix(_documents(spark, folder, "source"))
    return planned.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("copies") * F.col("size")).alias("taken"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, estimated quality and verdict of the quality rules per document."""
    return quality_rules.apply_rules(_documents(spark, folder), read_table(spark, folder, "labels")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items."""
    found = decontamination.find_contamination(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "near_items")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, shard sizes being near equal."""
    # The checksum is taken first, so that no text is shuffled.
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = sharding.shard_corpus(_documents(spark, folder).withColumn("text_crc32", checksum), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages that occur elsewhere."""
    cut = repeated_passages.remove_repeated_passages(_documents(spark, folder))
    return cut.select(
        "doc_id", byte_count(F.col("text")).alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its personal data replaced by surrogates. Without a
    key in the settings, a new random one serves for this run alone."""
    key = (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)).encode()
    replaced = surrogates.replace_distinctly(_documents(spark, folder), key)
    return replaced.select("doc_id", "text", "n_entities", F.transform("entities", lambda e: e.kind).alias("kinds"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words can be guessed from their neighbours."""
    return pseudo_likelihood.score_pseudo_likelihood(_documents(spark, folder)).drop("text")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to.
    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names,
    unless another file is given."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Stored, so that no task runs an encoder and a decoder side by side.
    encoded = store(byte_pairs.encode_texts(_documents(spark, folder), path).drop("text"), "token-ids")
    return byte_pairs.decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
