"""Estimates within their stated bounds; clusters and lateness against brute force."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import data_dir
from tidyrent import jobs
from tidyrent.sources.sheets import read_clean


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    rental, inv = read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory")
    exact = {r.store_id: r.n for r in rental.join(inv, "inventory_id").groupBy("store_id")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {r.store_id: r.customers_estimate for r in jobs.approx_distinct_customers_by_store(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_frequent_customers(spark):
    folder = data_dir("sf0.01")
    ids = [r.customer_id for r in read_clean(spark, folder, "rental").select("customer_id").collect()]
    counts, n = Counter(ids), len(ids)
    got = {r.customer_id: r.share_estimate for r in jobs.approx_frequent_customers(spark, folder).collect()}
    for c, k in counts.items():
        if k / n >= 0.01:
            assert abs(got[c] - k / n) <= 0.001
        if k / n < 0.005:
            assert c not in got


def test_hold_time_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    rental, inv = read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory")
    stores = {r.inventory_id: [] for r in inv.collect()}
    for r in inv.collect():
        stores[r.inventory_id].append(r.store_id)
    holds = defaultdict(list)
    for r in rental.collect():
        h = (r.return_date - r.rental_date).total_seconds() / 3600
        if h >= 0:
            for s in stores.get(r.inventory_id, []):
                holds[s].append(h)
    for r in jobs.approx_hold_time_quantiles(spark, folder).collect():
        xs = sorted(holds[r.store_id])
        n = len(xs)
        assert r.rentals == n
        for q, v in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            lo = sum(1 for x in xs if x < v - 1e-9)
            hi = sum(1 for x in xs if x <= v + 1e-9)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_identity_clusters_match_union_find(spark):
    folder = data_dir("odd")
    rows = read_clean(spark, folder, "customer").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    for r in rows:
        node = ("id", r.customer_id)
        find(node)
        if r.email is not None:
            union(node, ("e", r.email.strip().lower()))
        code = r.customer_id_old
        if code is not None and code != "" and code.lower() != "null":
            union(node, ("c", code))
    members = defaultdict(list)
    for r in rows:
        members[find(("id", r.customer_id))].append(r.customer_id)
    expected = {cid: min(ids) for ids in members.values() for cid in ids}
    got = {r.customer_id: r.cluster_id for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_late_arrivals_match_running_maximum(spark):
    folder = data_dir("sf0.001")
    got = {r.position for r in jobs.late_arrival_report(spark, folder).collect()}
    from tidyrent.functions import rules
    raw = spark.read.parquet(f"{folder}/rental_sheet.parquet").select(
        F.col("_metadata.row_index").alias("pos"), rules.timestamp_value("rental_date").alias("d")).collect()
    latest, expected = None, set()
    for r in sorted(raw, key=lambda r: r.pos):
        if r.d is not None and latest is not None and r.d < latest:
            expected.add(r.pos)
        if r.d is not None and (latest is None or r.d > latest):
            latest = r.d
    assert got == expected


def test_late_arrivals_across_blocks_and_files(spark, scratch_dir):
    from tidyrent.functions import rules
    from tidyrent.plans import arrival

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/rental_sheet.parquet")
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{scratch_dir}/export/part{i}")
    files = spark.read.parquet(f"{scratch_dir}/export/part*")
    got = {(r.file, r.position) for r in arrival.late_arrivals(arrival.with_arrival_order(files), block_rows=50).collect()}
    rows = arrival.with_arrival_order(files).select(
        "_file", "_pos", rules.timestamp_value("rental_date").alias("d")).collect()
    latest, expected = None, set()
    for r in sorted(rows, key=lambda r: (r["_file"], r["_pos"])):
        if r.d is not None and latest is not None and r.d < latest:
            expected.add((r["_file"], r["_pos"]))
        if r.d is not None and (latest is None or r.d > latest):
            latest = r.d
    assert got == expected and len(expected) > 0
