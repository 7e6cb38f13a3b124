"""Films that many of the same customers rent, for bundles and shelf placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.session import work_dir

# A customer's films are paired in pieces of this many, so that one who rented
# nearly everything is spread over tasks.
PIECE = 256


def films_rented_together(rental: DataFrame, inventory: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of films that at least two customers, and one in `one_in` of all
    renting customers, have both rented: (film_id, other_film_id, customers,
    lift). lift is the number of customers over the number expected by chance.

    A pair is never more common than its films, so only films that reach the
    bound themselves are paired. That leaves at most `one_in` times as many films
    as a customer rents on average, however large the catalogue is.
    """
    spark = rental.sparkSession
    path = work_dir(spark, "rented-films")
    rental.select("customer_id", "inventory_id").join(inventory.select("inventory_id", "film_id"), "inventory_id").select(
        "customer_id", "film_id").distinct().write.parquet(path)
    rented = spark.read.parquet(path)
    total = rented.select("customer_id").distinct().count()
    enough = (F.col("customers") >= 2) & (F.col("customers") * one_in >= total)
    films = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("customers")).filter(enough)
    baskets = rented.join(films.select("film_id"), "film_id").groupBy("customer_id").agg(
        F.sort_array(F.collect_list("film_id")).alias("films")).filter(F.size("films") > 1)
    starts = F.sequence(F.lit(1), F.size("films"), F.lit(PIECE))
    pieces = baskets.select("films", F.explode(starts).alias("start")).repartition(F.xxhash64("films", "start"))
    # Films are in order, so the later ones of a list are the larger ids.
    paired = pieces.select("films", "start", F.posexplode(F.slice("films", F.col("start"), PIECE)).alias("at", "film_id"))
    later = F.slice("films", F.col("start") + F.col("at") + 1, F.size("films"))
    pairs = paired.select("film_id", F.explode(later).alias("other_film_id")).groupBy("film_id", "other_film_id").agg(
        F.count(F.lit(1)).alias("customers")).filter(enough)
    first = films.withColumnRenamed("customers", "_first")
    other = films.select(F.col("film_id").alias("other_film_id"), F.col("customers").alias("_other"))
    lift = F.col("customers").cast("double") * total / (F.col("_first").cast("double") * F.col("_other"))
    return pairs.join(first, "film_id").join(other, "other_film_id").select(
        "film_id", "other_film_id", "customers", lift.alias("lift"))
