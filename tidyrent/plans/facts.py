"""One wide table of returned rentals with their copy, film and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.functions.time import hours_between, utc_month
from tidyrent.sinks import parquet

FACT_COLUMNS = (
    "rental_id", "rental_date", "return_date", "customer_id", "inventory_id", "month", "hold_hours",
    "store_id", "film_id", "title", "special_features", "rental_rate", "home_store_id", "segment",
)


def latest_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per key. Of several, the one updated last stays; among equally
    recent ones the smallest by the columns, in their order."""
    age = -F.unix_micros("last_update")
    kept = df.groupBy(key).agg(F.min(F.struct(age.alias("age"), *columns)).alias("kept"))
    return kept.select(key, *[F.col(f"kept.{c}").alias(c) for c in columns])


def describe_rentals(rental: DataFrame, copies: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals with the details of their copy and customer, one month's rows together.

    Titles and features are joined last, and a column that follows from others
    is added when it is needed, so that short rows are shuffled. Where copies
    are too many to broadcast, their join also leaves equal texts side by side,
    which compresses the shuffle by month.
    """
    rented = rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
    described = rented.join(customers, "customer_id", "left").join(copies, "inventory_id", "left")
    # A month's rows may be in several files where they are many.
    by_month = described.withColumn("month", utc_month(F.col("rental_date"))).hint("rebalance", "month")
    return by_month.withColumn("hold_hours", hours_between(F.col("rental_date"), F.col("return_date"))).select(*FACT_COLUMNS)


def write_rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame, customer: DataFrame,
                       out_root: str) -> DataFrame:
    """Join every returned rental to its copy, film and customer, and replace
    the Parquet table `rentals` below out_root, divided by month.

    Every rental gives one row, with nulls where nothing matches. The two
    lookup tables are written first: read back, their true size decides on a
    broadcast, and adaptive execution can split rentals of hot copies and
    customers in the joins.
    """
    spark = rental.sparkSession
    copies = latest_per_key(inventory, "inventory_id", "store_id", "film_id").join(
        latest_per_key(film, "film_id", "title", "special_features", "rental_rate"), "film_id", "left")
    customers = latest_per_key(customer, "customer_id", "store_id", "segment").withColumnRenamed("store_id", "home_store_id")
    for name, lookup in (("copies", copies), ("customers", customers)):
        parquet.overwrite(lookup, f"{out_root}/{name}", name)
    facts = describe_rentals(rental, *[spark.read.parquet(f"{out_root}/{name}") for name in ("copies", "customers")])
    path = f"{out_root}/rentals"
    facts.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(*FACT_COLUMNS)


def income_report(facts: DataFrame) -> DataFrame:
    """Rentals and income at four levels: store_month, store, month and total.

    facts: one row per rental with store_id, month and rental_rate. Rentals
    whose rate is missing or not finite are counted as unpriced and earn
    nothing. Columns that a level does not group by are null.
    """
    rate = F.col("rental_rate")
    priced = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) < float("inf"))
    # One pass over the rentals; the other levels add up its few groups.
    groups = facts.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(~F.coalesce(priced, F.lit(False))).alias("unpriced"),
        F.sum(F.when(priced, rate).otherwise(0.0)).alias("income"))
    levels = F.grouping_id()
    names = F.when(levels == 0, "store_month").when(levels == 1, "store").when(levels == 2, "month").otherwise("total")
    summed = groups.cube("store_id", "month").agg(
        names.alias("level"), F.sum("rentals").alias("rentals"), F.sum("unpriced").alias("unpriced"), F.sum("income").alias("income"))
    return summed.select("level", "store_id", "month", "rentals", "unpriced", "income")
