"""Business questions over the clean rental tables.

Every function takes clean DataFrames and returns an uncollected DataFrame.

Joins follow one pattern so they hold at any scale: the big rental table is
first aggregated per copy (`inventory_id`) or per customer, with partial
aggregation before the shuffle, and only those per-key counts meet the
dimension tables. A hot key (the walk-in customer, the big store) therefore
collapses into one partial row per task instead of skewing a join, and join
multiplicities ("once per matching row") are carried as counts.
No join is forced to broadcast: adaptive execution picks a broadcast only
after measuring the side at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.functions.time import days_between, hours_between, month_index, utc_month
from tidyrent.operators.topk import top_k, top_k_per_group
from tidyrent.session import checkpoint_root


def _per_copy(rental: DataFrame, *keys: str) -> DataFrame:
    """Rental rows counted per copy (and optional extra keys)."""
    return rental.groupBy("inventory_id", *keys).agg(F.count(F.lit(1)).alias("n"))


def _copy_rentals(rental: DataFrame, inventory: DataFrame, *keys: str, inv_cols=("store_id",)) -> DataFrame:
    """Rental counts joined to every matching inventory row (inner)."""
    inv = inventory.select("inventory_id", *inv_cols)
    return _per_copy(rental, *keys).join(inv, "inventory_id")


# ---------------------------------------------------------------------------
# Film catalogue questions


def top_special_features(film: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent special_features values, the whole text one value."""
    counts = film.groupBy("special_features").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.desc("n"), F.asc_nulls_first("special_features")], k)
    return ranked.select("rank", "special_features")


def top_priced_films(film: DataFrame, k: int = 10) -> DataFrame:
    """The k films with the highest rental rate (NaN above infinity above all)."""
    cols = film.select("title", "rental_rate", "special_features")
    order = [F.desc("rental_rate"), F.asc_nulls_first("title"), F.asc_nulls_first("special_features")]
    return top_k(cols, order, k).select("rank", "title", "rental_rate", "special_features")


def avg_rate_by_year(film: DataFrame) -> DataFrame:
    """Mean rental rate per release year, years ascending."""
    return (
        film.groupBy("release_year")
        .agg(F.avg("rental_rate").alias("avg_rental_rate"))
        .orderBy("release_year")
    )


def avg_duration_by_feature(film: DataFrame) -> DataFrame:
    """Mean allowed rental duration per special_features value, highest first."""
    return (
        film.groupBy("special_features")
        .agg(F.avg("rental_duration").alias("avg_rental_duration"))
        .orderBy(F.desc("avg_rental_duration"), F.asc_nulls_first("special_features"))
    )


def features_of(features: str) -> Column:
    """The different features of a comma-separated list."""
    pieces = F.transform(F.split(features, ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def special_feature_counts(film: DataFrame) -> DataFrame:
    """Films per individual feature of the comma-separated lists."""
    return (
        film.select(F.explode(features_of("special_features")).alias("feature"))
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("films"))
    )


def films_by_rating(film: DataFrame) -> DataFrame:
    """Films per rating code, codes compared trimmed and upper-cased."""
    return film.groupBy(F.upper(F.trim("rating")).alias("rating")).agg(F.count(F.lit(1)).alias("films"))


def rate_year_regression(film: DataFrame) -> DataFrame:
    """Least-squares line of rental_rate on release_year, and Pearson's r.

    Built from the five moment sums of a single aggregation, so it is one pass
    with partial aggregation. Undefined results (all years equal) are NULL.
    """
    finite = film.filter(~F.isnan("rental_rate") & (F.abs("rental_rate") != float("inf")))
    x = F.col("release_year").cast("double")
    y = F.col("rental_rate")
    m = finite.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    vx = F.when(F.col("vx") > 0, F.col("vx"))
    slope = F.try_divide(F.col("cxy"), vx)
    r = F.try_divide(F.col("cxy"), F.sqrt(vx * F.when(F.col("vy") > 0, F.col("vy"))))
    return m.select(
        "rows",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r.alias("pearson_r"),
    )


# ---------------------------------------------------------------------------
# Rentals through copies and stores


def top_customers(rental: DataFrame, inventory: DataFrame, customer: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the most rentals whose copy is in inventory.

    Counts the rows of rental ⋈ inventory ⋈ customer grouped by
    (customer_id, first_name, last_name) without materialising the join:
    rentals are counted per copy and customer, copies per inventory_id weigh
    the counts, they are summed per customer, and only the per-customer totals meet the customer rows.
    """
    copies = inventory.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("m"))
    rented = rental.groupBy("inventory_id", "customer_id").agg(F.count(F.lit(1)).alias("r"))
    per_customer = (
        rented.join(copies, "inventory_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("m") * F.col("r")).alias("n"))
    )
    totals = (
        customer.select("customer_id", "first_name", "last_name")
        .join(per_customer, "customer_id")
        .groupBy("customer_id", "first_name", "last_name")
        .agg(F.sum("n").alias("total"))
    )
    order = [
        F.desc("total"),
        F.asc_nulls_first("customer_id"),
        F.asc_nulls_first("first_name"),
        F.asc_nulls_first("last_name"),
    ]
    return top_k(totals, order, k).select("rank", "customer_id", "first_name", "last_name", "total")


def rentals_by_store(rental: DataFrame, inventory: DataFrame, store: DataFrame) -> DataFrame:
    """Rentals per store of the rented copy (rental ⋈ inventory ⋈ store)."""
    per_store = (
        _copy_rentals(rental, inventory).groupBy("store_id").agg(F.sum("n").alias("n"))
    )
    stores = store.groupBy("store_id").agg(F.count(F.lit(1)).alias("m"))
    return per_store.join(stores, "store_id").select(
        "store_id", (F.col("n") * F.col("m")).alias("total")
    )


def top_films_by_rentals(rental: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """The k films rented most often, counted through the copies rented."""
    per_film = (
        _copy_rentals(rental, inventory, inv_cols=("film_id",))
        .groupBy("film_id")
        .agg(F.sum("n").alias("rentals"))
    )
    return top_k(per_film, [F.desc("rentals"), F.asc("film_id")], k).select("rank", "film_id", "rentals")


def top_films_per_store(rental: DataFrame, inventory: DataFrame, k: int = 3) -> DataFrame:
    """For each store holding copies, the k films rented most there."""
    per_pair = (
        _copy_rentals(rental, inventory, inv_cols=("store_id", "film_id"))
        .groupBy("store_id", "film_id")
        .agg(F.sum("n").alias("rentals"))
    )
    ranked = top_k_per_group(
        per_pair, ["store_id"], [F.desc("rentals"), F.asc("film_id")], k, salt=F.col("film_id")
    )
    return ranked.select("store_id", "rank", "film_id", "rentals")


def rentals_by_staff(rental: DataFrame) -> DataFrame:
    """Rentals per staff member, staff_id read by the integer rule."""
    return rental.groupBy(rules.int_value("staff_id").alias("staff_id")).agg(
        F.count(F.lit(1)).alias("rentals")
    )


def monthly_active_customers(active: DataFrame) -> DataFrame:
    """Renting customers per month, from distinct (customer_id, month) pairs."""
    return active.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))


def rental_cohorts(active: DataFrame) -> DataFrame:
    """Customers per first-rental month, counted again in each later month.

    Takes distinct (customer_id, month) pairs, so even the busiest customer
    is one row per month before the per-customer window runs.
    """
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    return with_cohort.groupBy(
        "cohort_month",
        (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def monthly_rentals_by_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals per store of the copy and UTC month of rental_date."""
    per_copy_month = rental.groupBy(
        "inventory_id", utc_month(F.col("rental_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy_month.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("n").alias("rentals"))
    )


def rental_hold_time_by_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals, mean and longest hold in hours per store of the copy."""
    held = rental.select("inventory_id", hours_between(F.col("rental_date"), F.col("return_date")).alias("h"))
    per_copy = (
        held.filter(F.col("h") >= 0)
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("s"), F.max("h").alias("mx"))
    )
    return (
        per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id")
        .agg(
            F.sum("n").alias("rentals"),
            (F.sum("s") / F.sum("n")).alias("avg_hours"),
            F.max("mx").alias("max_hours"),
        )
    )


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals held longer than their film allows, with the days late.

    The two dimension tables are joined first (copy → allowed days), so the
    rental table is shuffled once.
    """
    allowed = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_duration"), "film_id"
    )
    late = (
        rental.select(
            "rental_id",
            "customer_id",
            "inventory_id",
            days_between(F.col("rental_date"), F.col("return_date")).alias("held_days"),
        )
        .join(allowed, "inventory_id")
        .filter(F.col("held_days") > F.col("rental_duration"))
    )
    return late.select(
        "rental_id",
        "customer_id",
        "film_id",
        (F.col("held_days") - F.col("rental_duration")).alias("days_late"),
    ).distinct()


def rental_date_anomalies(rental: DataFrame) -> DataFrame:
    """Rentals returned before they started."""
    return (
        rental.filter(F.col("return_date") < F.col("rental_date"))
        .select("rental_id", "rental_date", "return_date")
        .distinct()
    )


def films_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Catalogue films none of whose copies was rented (films without copies too)."""
    rented_copies = rental.select("inventory_id").distinct()
    rented_films = inventory.join(rented_copies, "inventory_id", "left_semi").select("film_id")
    return film.select("film_id").distinct().join(rented_films, "film_id", "left_anti")


def customers_without_rentals(customer: DataFrame, rental: DataFrame) -> DataFrame:
    """Customers on file that no rental names."""
    renters = rental.select("customer_id")
    return customer.select("customer_id").distinct().join(renters, "customer_id", "left_anti")


def customer_rental_summary(rental: DataFrame) -> DataFrame:
    """Per customer: rentals, first and last rental time, total hours held."""
    return rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.sum(hours_between(F.col("rental_date"), F.col("return_date"))).alias("hours_held"),
    )


def customer_rental_gaps(rental: DataFrame) -> DataFrame:
    """Per customer with two or more rentals: gap count, mean and longest gap.

    The sorted rental times of a customer determine the gaps whatever the
    tie order. The mean telescopes to (last - first) / (n - 1). The longest
    gap is found without sorting a customer's whole history in one task:
    gaps are taken inside (customer, UTC day) buckets, and the gaps across
    buckets come from a second window over one summary row per bucket.
    """
    t = rental.select("customer_id", F.unix_micros("rental_date").alias("t"))
    t = t.withColumn("day", F.floor(F.col("t") / F.lit(86_400_000_000)))
    in_day = Window.partitionBy("customer_id", "day").orderBy("t")
    per_day = (
        t.withColumn("gap", F.col("t") - F.lag("t").over(in_day))
        .groupBy("customer_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("t").alias("lo"),
            F.max("t").alias("hi"),
            F.max("gap").alias("gap"),
        )
    )
    across = Window.partitionBy("customer_id").orderBy("day")
    per_day = per_day.withColumn("cross", F.col("lo") - F.lag("hi").over(across))
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("n").alias("rows"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.greatest(F.max("gap"), F.max("cross")).alias("longest"),
    )
    day = F.lit(86_400_000_000.0)
    return per_customer.filter(F.col("rows") >= 2).select(
        "customer_id",
        (F.col("rows") - 1).alias("gaps"),
        ((F.col("hi") - F.col("lo")) / day / (F.col("rows") - 1)).alias("mean_gap_days"),
        (F.col("longest") / day).alias("max_gap_days"),
    )


def cross_store_rentals(rental: DataFrame, inventory: DataFrame, customer: DataFrame) -> DataFrame:
    """Rentals whose copy's store differs from the customer's home store."""
    per_customer_store = (
        _copy_rentals(rental, inventory, "customer_id")
        .groupBy("customer_id", F.col("store_id").alias("copy_store_id"))
        .agg(F.sum("n").alias("n"))
    )
    homes = customer.select("customer_id", F.col("store_id").alias("home_store_id"))
    return (
        per_customer_store.join(homes, "customer_id")
        .filter(F.col("home_store_id") != F.col("copy_store_id"))
        .groupBy("home_store_id", "copy_store_id")
        .agg(F.sum("n").alias("rentals"))
    )


def rentals_by_segment(rental: DataFrame, customer: DataFrame) -> DataFrame:
    """Rentals and renting customers per normalised customer segment."""
    per_customer = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    segments = customer.select("customer_id", F.lower(rules.unicode_strip("segment")).alias("segment"))
    return (
        per_customer.join(segments, "customer_id")
        .groupBy("segment")
        .agg(F.sum("n").alias("rentals"), F.countDistinct("customer_id").alias("customers"))
    )


# ---------------------------------------------------------------------------
# Stock and customers on file


def copies_per_film_store(inventory: DataFrame) -> DataFrame:
    """Distinct copies of each film at each store."""
    return (
        inventory.select("film_id", "store_id", "inventory_id").distinct()
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def inventory_value_by_store(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Copies and summed replacement cost of the stock per store.

    Copies are counted per (film, store) and films summarised per film_id
    before the join, so neither the big store nor a popular film skews it.
    """
    stock = inventory.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("c"))
    films = film.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("fm"), F.sum("replacement_cost").alias("cost")
    )
    return (
        stock.join(films, "film_id")
        .groupBy("store_id")
        .agg(
            F.sum(F.col("c") * F.col("fm")).alias("copies"),
            F.sum(F.col("c") * F.col("cost")).alias("replacement_value"),
        )
    )


def customers_by_store(customer: DataFrame) -> DataFrame:
    """Distinct customers per home store, and how many are flagged active."""
    active = F.coalesce(rules.int_value(rules.unicode_strip("active")) == 1, F.lit(False))
    per_id = customer.groupBy("store_id", "customer_id").agg(F.max(active.cast("int")).alias("a"))
    return per_id.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("a").cast("bigint").alias("active_customers")
    )


def email_duplicates(customer: DataFrame) -> DataFrame:
    """Normalised emails used by two or more distinct customer ids."""
    pairs = (
        customer.select(F.lower(rules.unicode_strip("email")).alias("email"), "customer_id")
        .filter(F.col("email").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("email")
        .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.size("customer_ids") >= 2)
    )


def legacy_id_crosswalk(customer: DataFrame) -> DataFrame:
    """Legacy code → current customer ids, flagging codes several ids share."""
    pairs = customer.filter(rules.is_code("customer_id_old")).select("customer_id_old", "customer_id").distinct()
    ids_per_code = pairs.groupBy("customer_id_old").agg(F.count(F.lit(1)).alias("ids"))
    return pairs.join(ids_per_code, "customer_id_old").select(
        "customer_id_old", "customer_id", (F.col("ids") >= 2).alias("shared")
    )


def store_utilisation(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and UTC month with rentals: copies the store holds, copies
    rented at least once that month, and the share rented.

    Copies are distinct inventory ids per store (an id listed at two stores
    counts at both); rented copies are distinct (copy, month) pairs, so the
    busiest store is one row per copy and month before the join.
    """
    held = inventory.select("store_id", "inventory_id").distinct()
    copies = held.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    rented = rental.select("inventory_id", utc_month(F.col("rental_date")).alias("month")).distinct()
    per_month = (
        rented.join(held, "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.count(F.lit(1)).alias("rented_copies"))
    )
    return per_month.join(copies, "store_id").select(
        "store_id", "month", "copies", "rented_copies",
        (F.col("rented_copies") / F.col("copies")).alias("utilisation"),
    )


def customer_churn(rental: DataFrame, months: int = 6) -> DataFrame:
    """Per renting customer: last rental, whole calendar months from it to the
    newest rental in the data, and whether that reaches `months` (churned).

    One pass over the rentals: the last rental per customer is checkpointed to
    the shared folder, and the newest rental of all is taken from that small
    table and applied as a literal, so no join or single-partition window is
    needed.
    """
    checkpoint_root(rental.sparkSession)
    last = rental.groupBy("customer_id").agg(F.max("rental_date").alias("last_rental")).checkpoint()
    newest = last.agg(F.max(F.unix_micros("last_rental")).alias("m")).first()["m"]
    if newest is None:
        return last.select(
            "customer_id", "last_rental", F.lit(None).cast("int").alias("months_inactive"),
            F.lit(None).cast("boolean").alias("churned"),
        )
    newest_month = month_index(utc_month(F.timestamp_micros(F.lit(newest))))
    inactive = (newest_month - month_index(utc_month(F.col("last_rental")))).cast("int")
    return last.select(
        "customer_id", "last_rental", inactive.alias("months_inactive"), (inactive >= months).alias("churned")
    )


def film_catalogue_gaps(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Films stocked as copies but missing from the clean catalogue: per film
    id and store, the distinct copies held."""
    stock = inventory.select("film_id", "store_id", "inventory_id").distinct()
    missing = stock.join(film.select("film_id").distinct(), "film_id", "left_anti")
    return missing.groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
