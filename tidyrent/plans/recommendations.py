"""Films to suggest to customers, learned from what all customers rented."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.plans.loading import written_once
from tidyrent.session import ship_package

# Size of the learned descriptions of customers and films.
FACTORS, ROUNDS, CONFIDENCE = 16, 8, 10.0
# Customers and films compared at once; films sent to the tasks at once (about 30 MB).
CUSTOMERS_AT_ONCE, FILMS_AT_ONCE, FILMS_SENT = 1024, 512, 400_000
# Rentals learned from in one block.
BLOCK_ROWS = 2_000_000


def recommend_films(rental: DataFrame, inventory: DataFrame, size: int = 5) -> DataFrame:
    """The `size` best films that each renting customer has not rented yet, all
    if there are fewer: (customer_id, rank, film_id, score).

    Customers and films are described by factors, found by alternating least
    squares from how often each customer rented each film. A score is the
    product of two descriptions, so it is at most the product of their lengths.
    Films are tried from the longest description on, until no later one can
    reach a customer's best films.
    """
    rented = written_once(rental.select("customer_id", "inventory_id").join(
        inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("customer_id", "film_id").agg(
        F.count(F.lit(1)).cast("float").alias("times")), "rented-films")
    pairs = rented.count()
    if not pairs:
        return rented.sparkSession.createDataFrame([], "customer_id int, rank int, film_id int, score double")
    blocks = max(10, pairs // BLOCK_ROWS)
    model = ALS(rank=FACTORS, maxIter=ROUNDS, implicitPrefs=True, alpha=CONFIDENCE, seed=1, numUserBlocks=blocks,
                numItemBlocks=blocks, userCol="customer_id", itemCol="film_id", ratingCol="times").fit(rented)
    films = best_films(rented, model.userFactors, model.itemFactors, size)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id")
    return films.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).select(
        "customer_id", "rank", "film_id", "score")


def best_films(rented: DataFrame, customers: DataFrame, films: DataFrame, size: int) -> DataFrame:
    """At least the `size` best films not rented yet per customer, with scores.
    customers and films: id and features, as the model describes them."""
    spark = rented.sparkSession
    ship_package(spark)
    tasks = customers.count() // (8 * CUSTOMERS_AT_ONCE) + 1
    asked = rented.groupBy("customer_id").agg(F.collect_list("film_id").alias("seen")).join(
        customers.withColumnRenamed("id", "customer_id"), "customer_id").repartition(tasks, "customer_id")
    sets = films.count() // FILMS_SENT + 1
    found = []
    for i in range(sets):
        table = films.filter(F.pmod(F.xxhash64("id"), F.lit(sets)) == i).toArrow()
        ids, factors = table["id"].to_numpy(), _matrix(table["features"].combine_chunks())
        longest_first = np.lexsort((ids, -np.linalg.norm(factors, axis=1)))
        sent = spark.sparkContext.broadcast((ids[longest_first], factors[longest_first]))
        found.append(asked.mapInArrow(partial(_best_of, sent, size), "customer_id int, film_id int, score double"))
    return reduce(DataFrame.unionByName, found)


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _best_of(sent: Broadcast, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, factors = sent.value
    by_id = np.argsort(ids)
    for whole in batches:
        for start in range(0, whole.num_rows if len(ids) else 0, CUSTOMERS_AT_ONCE):
            batch = whole.slice(start, CUSTOMERS_AT_ONCE)
            customers, seen = _matrix(batch["features"]), batch["seen"]
            rows = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy())
            rented = seen.flatten().to_numpy()
            places = by_id[np.minimum(np.searchsorted(ids, rented, sorter=by_id), len(ids) - 1)]
            here = ids[places] == rented
            chosen = _best_places(customers, factors, rows[here], places[here], size)
            row, rank = np.nonzero(chosen >= 0)
            place = chosen[row, rank]
            scores = np.einsum("ij,ij->i", customers[row].astype(float), factors[place].astype(float))
            yield pa.RecordBatch.from_arrays(
                [batch["customer_id"].take(pa.array(row)), pa.array(ids[place], pa.int32()), pa.array(scores)],
                ["customer_id", "film_id", "score"])


def _best_places(customers: np.ndarray, films: np.ndarray, rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Per customer the places of the `size` best films, -1 where there are
    fewer. films: longest first; rows, places: the pairs that are left out."""
    order = np.argsort(places)
    rows, places = rows[order], places[order]
    # A little more than the true length, to be safe from rounding.
    lengths, reach = np.linalg.norm(customers, axis=1) * 1.0001, np.linalg.norm(films[::FILMS_AT_ONCE], axis=1)
    best = np.full((len(customers), size), -np.inf, "float32")
    chosen = np.full((len(customers), size), -1)
    for i, first in enumerate(range(0, len(films), FILMS_AT_ONCE)):
        asking = np.flatnonzero(lengths * reach[i] > best.min(axis=1))
        if not len(asking):
            break
        scores = customers[asking] @ films[first:first + FILMS_AT_ONCE].T
        left_out = slice(*np.searchsorted(places, [first, first + FILMS_AT_ONCE]))
        at = np.full(len(customers), -1)
        at[asking] = np.arange(len(asking))
        row = at[rows[left_out]]
        scores[row[row >= 0], places[left_out][row >= 0] - first] = -np.inf
        better = np.flatnonzero(scores.max(axis=1) > best[asking].min(axis=1))
        who = asking[better]
        both = np.hstack([best[who], scores[better]])
        top = np.argpartition(-both, size - 1, axis=1)[:, :size]
        new = np.broadcast_to(np.arange(first, first + scores.shape[1]), (len(who), scores.shape[1]))
        chosen[who] = np.take_along_axis(np.hstack([chosen[who], new]), top, axis=1)
        best[who] = np.take_along_axis(both, top, axis=1)
        chosen[best == -np.inf] = -1
    return chosen
