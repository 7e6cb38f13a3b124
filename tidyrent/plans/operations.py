"""Questions that help to run the shops: staff, stock and its use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.functions.time import hours_between, utc_date, utc_month
from tidyrent.plans.facts import latest_per_key
from tidyrent.plans.insights import features_of


def staff_workload(rental: DataFrame) -> DataFrame:
    """Rentals and mean hours held per staff member and UTC month of rental.
    Rentals returned before they started count, but not in the mean."""
    hours = hours_between(F.col("rental_date"), F.col("return_date"))
    return rental.groupBy(
        rules.int_value("staff_id").alias("staff_id"), utc_month(F.col("rental_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("rentals"), F.avg(F.when(hours >= 0, hours)).alias("mean_hold_hours"))


def segment_film_preferences(rental: DataFrame, inventory: DataFrame, film: DataFrame, customer: DataFrame) -> DataFrame:
    """Special features ranked by rentals within each customer segment.

    Rentals are counted per copy and customer, then per film and customer, so
    that the counts shrink before each join."""
    rented = rental.groupBy("inventory_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = rented.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy(
        "film_id", "customer_id").agg(F.sum("n").alias("n"))
    segments = customer.select("customer_id", F.lower(rules.unicode_strip("segment")).alias("segment"))
    per_segment = per_film.join(segments, "customer_id").groupBy("film_id", "segment").agg(F.sum("n").alias("n"))
    features = film.select("film_id", F.explode(features_of("special_features")).alias("feature"))
    counts = per_segment.join(features, "film_id").groupBy("segment", "feature").agg(F.sum("n").alias("rentals"))
    order = Window.partitionBy("segment").orderBy(F.desc("rentals"), "feature")
    return counts.select("segment", F.row_number().over(order).alias("rank"), "feature", "rentals")


def film_payback(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Earnings of each film and price against the cost of its copies."""
    copies = inventory.select("film_id", "inventory_id").distinct().groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    rentals = per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.sum("n").alias("rentals"))
    priced = film.select("film_id", "rental_rate", "replacement_cost").distinct()
    found = priced.join(copies, "film_id", "left").join(rentals, "film_id", "left").fillna(0, ["copies", "rentals"])
    return found.withColumns({
        "earned": F.col("rentals") * F.col("rental_rate"), "cost": F.col("copies") * F.col("replacement_cost"),
    }).withColumn("payback", F.when(F.col("cost") != 0, F.col("earned") / F.col("cost")))


def double_booked_copies(rental: DataFrame) -> DataFrame:
    """Rentals that start while an earlier rental of the copy is still out.

    The latest return before each start is a running maximum: first within a
    copy's day, then over one row per copy and day, so that no task holds the
    whole history of a copy in great demand."""
    # A day that is never null keeps the join from filtering the raw rentals,
    # which would then be read once for each of its sides.
    day = F.coalesce(utc_date(F.col("rental_date")), F.lit("0001-01-01").cast("date")).alias("day")
    rows = rental.select("rental_id", "inventory_id", "rental_date", "return_date", day)
    earlier_days = Window.partitionBy("inventory_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("inventory_id", "day").agg(F.max("return_date").alias("back")).select(
        "inventory_id", "day", F.max("back").over(earlier_days).alias("earlier"))
    today = F.expr("""max(return_date) OVER (PARTITION BY inventory_id, day ORDER BY rental_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)""")
    # Rows that name the same rental, copy and start share a rank. One of them
    # is kept, but all of their return times count.
    order = Window.partitionBy("inventory_id", "day").orderBy("rental_date", "rental_id")
    busy = rows.withColumn("first", F.rank().over(order) == F.row_number().over(order)).withColumn("today", today).join(
        days, ["inventory_id", "day"]).withColumn("busy_until", F.greatest("today", "earlier"))
    return busy.filter(F.col("first") & (F.col("busy_until") > F.col("rental_date"))).select(
        "rental_id", "inventory_id", "rental_date", "busy_until")


def overdue_reminders(open_rentals: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                      customer: DataFrame) -> DataFrame:
    """Open rentals whose copy is out past the film's allowed days, with title
    and customer, as of the latest rental.

    A copy that was rented again later has come back, so its earlier open
    rentals are left out, and so are rentals of unknown copies and films.
    """
    known = open_rentals.select("inventory_id", "rental_date").unionByName(rental.select("inventory_id", "rental_date"))
    latest = known.groupBy("inventory_id").agg(F.max("rental_date").alias("latest"))
    now = latest.agg(F.max("latest")).scalar()
    copies = latest_per_key(inventory, "inventory_id", "store_id", "film_id").join(latest, "inventory_id").join(
        latest_per_key(film, "film_id", "title", "rental_duration"), "film_id")
    held = open_rentals.join(copies, "inventory_id").filter(F.col("rental_date") >= F.col("latest"))
    people = latest_per_key(customer, "customer_id", "first_name", "last_name", "email")
    out = (F.unix_micros(now) - F.unix_micros("rental_date")) / 86_400_000_000
    return held.join(people, "customer_id", "left").filter(out > F.col("rental_duration")).select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "store_id", "film_id", "title", "first_name", "last_name",
        "email", (F.floor(out) - F.col("rental_duration")).cast("int").alias("days_overdue"))
