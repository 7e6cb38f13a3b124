"""Helpers shared by the corpus operators: reading tables, storing results
between steps, and adding result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.session import work_dir

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Values of the hash that samples rows.
HASHES = 1 << 62


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back.

    Cuts the lineage, so a lost executor repeats one step only, and tells the
    planner the true size, so that only small tables are broadcast.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def add_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Append result columns; input columns with the same names are replaced."""
    taken = {name.lower() for name in results}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_count(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sampled_hashes(limit: int, rows: int) -> int:
    """How many of HASHES hash values choose about `limit` of so many rows."""
    return HASHES * min(limit, rows) // max(1, rows)


def sample_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, label) rows to learn from, one for each id: all of them, or
    about `limit` chosen by a hash of their id where there are more. Of several
    labels the commonest counts, the lowest on a tie. Rows without an id or
    label are left out."""
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).groupBy("doc_id").agg(F.mode("label", True).alias("label"))
    return usable.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(HASHES)) < sampled_hashes(limit, usable.count()))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of the sampled labels, one row for each id however
    often it is repeated: the one with the smallest text."""
    chosen = F.broadcast(sample_labels(labels, label, limit))
    return docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label"))
