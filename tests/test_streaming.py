"""Streams over the rental sheet split into several files, with a restart."""

import os

from conftest import assert_same_rows, data_dir
from tidyrent import jobs
from tidyrent.plans import insights
from tidyrent.sources.sheets import read_clean
from tidyrent.streaming import rentals


def _split(spark, folder, out, parts=4):
    raw = spark.read.parquet(f"{folder}/rental_sheet.parquet")
    chunks = raw.randomSplit([1.0] * parts, seed=7)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(f"{out}/part{i}")
    return [f"{out}/part{i}" for i in range(parts)]


def test_clean_stream_survives_restart(spark, scratch_dir):
    folder = data_dir("sf0.01")
    parts = _split(spark, folder, f"{scratch_dir}/parts")
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    for i, part in enumerate(parts):
        # files land one by one; the job is stopped after each and restarted
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{incoming}/{i}-{name}")
        rentals.run_clean_sink(rentals.rental_stream(spark, incoming), sink, ckpt)
    expected = read_clean(spark, folder, "rental").collect()
    assert_same_rows(spark.read.parquet(sink).collect(), expected)


def test_stream_counts_equal_batch_answers(spark, scratch_dir):
    folder = data_dir("sf0.01")
    parts = _split(spark, folder, f"{scratch_dir}/parts")
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{incoming}/{i}-{name}")
    inv, store, cust = (read_clean(spark, folder, t) for t in ("inventory", "store", "customer"))
    rental = read_clean(spark, folder, "rental")
    got = rentals.run_store_counts(rentals.rental_stream(spark, incoming), inv, store,
                                   f"{scratch_dir}/stores", f"{scratch_dir}/c1")
    assert_same_rows(got.collect(), insights.rentals_by_store(rental, inv, store).collect())
    top = rentals.run_top_customers(rentals.rental_stream(spark, incoming), inv, cust,
                                    f"{scratch_dir}/top", f"{scratch_dir}/c2")
    assert_same_rows(top.collect(), insights.top_customers(rental, inv, cust).collect())


def test_daily_counts_job(spark):
    folder = data_dir("sf0.001")
    got = jobs.rental_stream_daily_counts(spark, folder)
    assert got.groupBy().sum("rentals").first()[0] == jobs.monthly_rentals_by_store(spark, folder).groupBy().sum(
        "rentals").first()[0]


def test_snapshots_give_the_same_current_values(spark, scratch_dir):
    folder = data_dir("sf0.01")
    parts = _split(spark, folder, f"{scratch_dir}/parts", parts=6)
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{incoming}/{i}-{name}")
    inv = read_clean(spark, folder, "inventory")
    raw = rentals.rental_stream(spark, incoming, files_per_batch=1)
    counts = rentals.daily_counts(rentals.clean_stream(raw), inv)
    out = f"{scratch_dir}/daily"
    rentals.run_changelog(counts, out, f"{scratch_dir}/ckpt", ["store_id", "day"], snapshot_every=2)
    assert os.path.isdir(f"{out}/snapshots")
    got = rentals.current_values(spark, out, ["store_id", "day"], "store_id int, day date, rentals bigint")
    from tidyrent.functions.time import utc_date
    from pyspark.sql import functions as F
    expected = (read_clean(spark, folder, "rental").join(inv, "inventory_id")
                .groupBy("store_id", utc_date(F.col("rental_date")).alias("day")).count())
    assert_same_rows(got.collect(), expected.collect())
