"""Rental rows as a stream: clean, deduplicate and keep counts current.

Rows arrive as Parquet files in a folder (or any path glob). Each streaming
query keeps its progress and state in a checkpoint folder, so a stopped job
resumes where it stopped and a replayed micro-batch changes nothing:

* cleaned rows go to a Parquet file sink, exactly once (the sink's log and
  the checkpoint agree on which batches are committed);
* exact repeats are dropped by a stateful `dropDuplicates` over all columns,
  however far apart the two copies arrive (no watermark: lateness never drops
  a row);
* running counts are stateful aggregations in update mode; each micro-batch
  writes the groups it changed into its own `batch_id=<n>` folder, replaced on
  replay, and the current value of a group is its value in the latest batch;
  periodic snapshots bound what a reader has to scan.

The static tables (inventory, customers, stores) join the stream as
stream-static joins.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyrent import specs
from tidyrent.functions.time import utc_date
from tidyrent.operators.cleaning import apply_rules
from tidyrent.operators.topk import top_k

log = logging.getLogger(__name__)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source takes folders
    or globs, not a single file."""
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/[{tail[0]}]{tail[1:]}"


def parquet_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files appearing under `source`, with the columns of those
    already there. A batch takes all new files unless a number is given."""
    stream = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def rental_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw rental rows as text, under the headers that the files have."""
    raw = parquet_stream(spark, source, files_per_batch)
    return raw.select([F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns])


def clean_stream(raw: DataFrame) -> DataFrame:
    """The rental recipe on a stream; repeats are dropped with state."""
    return apply_rules(raw, specs.RENTAL).dropDuplicates()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_clean_sink(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned, deduplicated rows to a Parquet folder until the source
    holds nothing new."""
    query = (
        clean_stream(raw).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(query)


SNAPSHOT_EVERY = 16


def run_changelog(counts: DataFrame, out: str, checkpoint: str, keys: list[str], after_batch=None,
                  snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Run a streaming aggregation in update mode, writing each micro-batch's
    changed groups to `out/changes/batch_id=<n>` (replaced on replay).

    Every `snapshot_every` batches the current value of every group is also
    written to `out/snapshots/batch_id=<n>`, so reading the current values
    never needs more than one snapshot and the changes after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        if batch_id % snapshot_every == snapshot_every - 1:
            current = current_values(batch.sparkSession, out, keys, batch.schema.simpleString())
            current.write.mode("overwrite").parquet(f"{out}/snapshots/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _latest_snapshot(spark: SparkSession, out: str) -> int | None:
    """Batch id of the newest complete snapshot, if any."""
    path = f"{out}/snapshots"
    if not _exists(spark, path):
        return None
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) if ids else None


def current_values(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The latest value of every group written by `run_changelog`: the newest
    snapshot and the changes written after it, newest batch winning."""
    if not _exists(spark, f"{out}/changes"):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(f"{out}/changes")
    snapshot_id = _latest_snapshot(spark, out)
    if snapshot_id is not None:
        snapshot = spark.read.parquet(f"{out}/snapshots/batch_id={snapshot_id}")
        changes = snapshot.withColumn("batch_id", F.lit(snapshot_id)).unionByName(
            changes.filter(F.col("batch_id") > snapshot_id)
        )
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ---------------------------------------------------------------------------
# The three running counts


def copies_with_store_weight(inventory: DataFrame, store: DataFrame) -> DataFrame:
    """(inventory_id, store_id, m): each inventory row once, weighted by how
    many store rows it matches."""
    stores = store.groupBy("store_id").agg(F.count(F.lit(1)).alias("m"))
    return inventory.select("inventory_id", "store_id").join(stores, "store_id")


def store_counts(clean: DataFrame, inventory: DataFrame, store: DataFrame) -> DataFrame:
    return (
        clean.select("inventory_id")
        .join(copies_with_store_weight(inventory, store), "inventory_id")
        .groupBy("store_id")
        .agg(F.sum("m").alias("total"))
    )


def daily_counts(clean: DataFrame, inventory: DataFrame) -> DataFrame:
    return (
        clean.select("inventory_id", utc_date(F.col("rental_date")).alias("day"))
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "day")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def customer_counts(clean: DataFrame, inventory: DataFrame) -> DataFrame:
    copies = inventory.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("m"))
    return (
        clean.select("inventory_id", "customer_id")
        .join(copies, "inventory_id")
        .groupBy("customer_id")
        .agg(F.sum("m").alias("n"))
    )


def rank_customers(per_customer: DataFrame, customer: DataFrame, k: int = 5) -> DataFrame:
    """Top-k customers from running per-customer totals (as top_customers)."""
    totals = (
        customer.select("customer_id", "first_name", "last_name")
        .join(per_customer, "customer_id")
        .groupBy("customer_id", "first_name", "last_name")
        .agg(F.sum("n").alias("total"))
    )
    order = [F.desc("total"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("first_name"),
             F.asc_nulls_first("last_name")]
    return top_k(totals, order, k).select("rank", "customer_id", "first_name", "last_name", "total")


def run_store_counts(raw: DataFrame, inventory: DataFrame, store: DataFrame, out: str, checkpoint: str) -> DataFrame:
    run_changelog(store_counts(clean_stream(raw), inventory, store), out, checkpoint, ["store_id"])
    return current_values(raw.sparkSession, out, ["store_id"], "store_id int, total bigint")


def run_daily_counts(raw: DataFrame, inventory: DataFrame, out: str, checkpoint: str) -> DataFrame:
    run_changelog(daily_counts(clean_stream(raw), inventory), out, checkpoint, ["store_id", "day"])
    return current_values(raw.sparkSession, out, ["store_id", "day"], "store_id int, day date, rentals bigint")


def run_top_customers(raw: DataFrame, inventory: DataFrame, customer: DataFrame, out: str,
                      checkpoint: str, k: int = 5) -> DataFrame:
    """Keep per-customer totals as state; after each micro-batch rewrite the
    current top-k table at `out/top`."""

    def refresh(spark: SparkSession, batch_id: int) -> None:
        per_customer = current_values(spark, out, ["customer_id"], "customer_id int, n bigint")
        rank_customers(per_customer, customer, k).write.mode("overwrite").parquet(f"{out}/top")
        log.info("top customers refreshed after batch %d", batch_id)

    run_changelog(customer_counts(clean_stream(raw), inventory), out, checkpoint, ["customer_id"],
                  after_batch=refresh)
    spark = raw.sparkSession
    if not _exists(spark, f"{out}/top"):
        return spark.createDataFrame([], "rank int, customer_id int, first_name string, last_name string, total bigint")
    return spark.read.parquet(f"{out}/top")
