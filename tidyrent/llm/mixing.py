"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, store, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn and split
    `share` times all words by weight. No target exceeds `most` times its
    source's size; what a capped source cannot take is split again by weight.

    That split is water-filling: every target is min(cap, level * weight).
    With sources in ascending cap/weight, the level if exactly the first j are
    capped is (all - their caps) / (all weights - their weights), and the true
    level is the largest of these. One row per source is all it ranks.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = totals.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight"),
        (F.col("source_size") * most).alias("cap"),
    )
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    all_words = F.sum("source_size").over(everything) * share
    level = (all_words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = ranked.withColumn("level", level)
    return levelled.select(
        "source", "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most: float = MOST, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Adds size (words; 0 for a null text), source_size, target (both of the
    document's source) and copies: the source's repetition rate rounded down,
    plus one more copy when a draw seeded by the document's id, source and
    text falls below the rate's fraction. Reruns draw alike, and so do
    repeated rows. Input columns with these names are replaced; other columns
    and all rows stay. A source without words has the rate 0.
    """
    sized = add_results(docs, {"size": word_count(F.col("text"))})
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(totals, weights, share, most), "mix-targets").select(
        F.col("source").alias("_of"), F.col("source_size").alias("_all"), F.col("target").alias("_aim"))
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_of")), "left")
    rate = F.when(F.col("_all") > 0, F.col("_aim") / F.col("_all")).otherwise(F.lit(0.0))
    bits = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))
    draw = F.shiftrightunsigned(bits, 11) / float(1 << 53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return add_results(joined, {
        "source_size": F.col("_all"), "target": F.col("_aim"), "copies": copies,
    }).drop("_of", "_all", "_aim")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of docs, one row per copy taken."""
    planned = plan_mix(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_doc"),
                                   "doc_id", "source", "text"), weights, share, most, seed)
    copies = planned.filter(F.col("copies") > 0).select(
        "_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select("_doc.*")
