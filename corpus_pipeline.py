"""Prepare a document table for training, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent.llm import decontamination, mixing, quality_network, sharding, simhash
from tidyrent.llm.queries import LEAST_SCORE, SHARDS
from tidyrent.llm.tables import store
from tidyrent.sources.sheets import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, taught by the folder's labels,
    finds unlikely to be good."""
    return docs.filter(quality_network.fit_quality(docs, read_table(spark, folder, "labels")) >= LEAST_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the folder's benchmark."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    found = decontamination.find_contamination(packed, read_table(spark, folder, "benchmark"))
    return found.filter(~F.col("contaminated")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until each source has its share of words."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and slot under which each document is to be stored."""
    return sharding.shard_corpus(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is
    written to the shared folder and read by the next one."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
