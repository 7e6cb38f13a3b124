"""Approximate answers with stated error bounds, in one bounded pass.

Sketches are built per copy or per store and merged, so the shuffle carries
sketches and partial summaries, never the raw rental rows of a hot store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.functions.time import hours_between
from tidyrent.session import checkpoint_root

# HyperLogLog precision: 2^14 registers give about 0.8% relative standard
# error, so a 5% bound is more than six standard errors away.
HLL_LG_K = 14
# Quantile summaries: 1 / accuracy is the relative rank error (0.01%).
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct renting customers per store of the copy, from HLL sketches.

    One sketch per copy is built with partial aggregation, the sketches of a
    store's copies are unioned, and only the union is estimated.
    """
    per_copy = rental.groupBy("inventory_id").agg(
        F.hll_sketch_agg(F.col("customer_id"), HLL_LG_K).alias("sketch")
    )
    return (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("store_id", F.hll_sketch_estimate("sketch").cast("double").alias("customers_estimate"))
    )


def approx_hold_time_quantiles(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Exact rental counts and approximate median / 90th percentile hold hours
    per store of the copy (mergeable quantile summaries)."""
    held = rental.select(
        "inventory_id", hours_between(F.col("rental_date"), F.col("return_date")).alias("h")
    ).filter(F.col("h") >= 0)
    q = F.percentile_approx("h", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        held.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rentals"), q.alias("q"))
        .select("store_id", "rentals", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))
    )


def approx_frequent_customers(rental: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers with at least `min_share` of all rentals, with their share.

    One pass over the rentals: counts per customer come from one aggregation
    with partial aggregation (so the walk-in counter is one partial row per
    task) and are checkpointed to the shared folder; the total is then summed
    from that small table. Shares are exact, which is within any stated error.
    """
    checkpoint_root(rental.sparkSession)
    per_customer = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per_customer.agg(F.sum("n").alias("total")).first()["total"] or 0
    if total == 0:
        return per_customer.select("customer_id", F.lit(0.0).alias("share_estimate")).limit(0)
    return per_customer.filter(F.col("n") >= F.lit(min_share * total)).select(
        "customer_id", (F.col("n") / F.lit(float(total))).alias("share_estimate")
    )
