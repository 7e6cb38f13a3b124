"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (`<name>.parquet`) and returns the job's result as a DataFrame.

These are the entry points a scheduler or the command line calls; the logic
lives in the operator and plan modules they compose.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.functions import rules
from tidyrent.functions.time import utc_month
from tidyrent.operators import cleaning
from tidyrent.plans import (
    arrival, bundles, estimates, facts, identity, insights, loading, master_data, operations, pipeline, quality, recommendations,
)
from tidyrent.session import work_dir
from tidyrent.sinks import jdbc, parquet
from tidyrent.sources import workbooks
from tidyrent.sources.sheets import read_clean, read_distinct, read_latest, read_sheet, read_table, table_path
from tidyrent.streaming import rentals as rentals_stream
from tidyrent.streaming import workbooks as workbook_stream

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Single cleaning operators, each shown on the sheet it matters most for


def trim_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rental sheet with every column name stripped of white space of any kind."""
    return cleaning.trim_headers(read_sheet(spark, folder, "rental"))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Film sheet rows when all required columns are present, else an empty table."""
    df = cleaning.trim_headers(read_sheet(spark, folder, "film"))
    return cleaning.require_columns(df, specs.FILM.names)


def trim_values(spark: SparkSession, folder: str) -> DataFrame:
    """Customer sheet with ordinary spaces removed from both ends of first_name."""
    return cleaning.trim_values(cleaning.trim_headers(read_sheet(spark, folder, "customer")), "first_name")


def coerce_int(spark: SparkSession, folder: str) -> DataFrame:
    """Rental sheet rows whose inventory_id passes the lenient integer rule, typed."""
    return cleaning.coerce_int(cleaning.trim_headers(read_sheet(spark, folder, "rental")), "inventory_id")


def coerce_double(spark: SparkSession, folder: str) -> DataFrame:
    """Film sheet rows whose replacement_cost passes the double rule, typed."""
    return cleaning.coerce_double(cleaning.trim_headers(read_sheet(spark, folder, "film")), "replacement_cost")


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Rental sheet rows whose return_date is an exact UTC timestamp, typed."""
    return cleaning.parse_timestamp(cleaning.trim_headers(read_sheet(spark, folder, "rental")), "return_date")


def keep_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Film sheet rows whose rental_rate is a number of at least zero."""
    df = cleaning.coerce_double(cleaning.trim_headers(read_sheet(spark, folder, "film")), "rental_rate")
    return cleaning.keep_non_negative(df, "rental_rate")


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory sheet with real null store ids replaced by '0'."""
    df = cleaning.trim_headers(read_sheet(spark, folder, "inventory"))
    return cleaning.fill_nulls(df, specs.INVENTORY.fill_nulls)


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rental sheet with rows equal in every column kept once."""
    return cleaning.drop_duplicate_rows(cleaning.trim_headers(read_sheet(spark, folder, "rental")))


def null_token_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Customer sheet with cells spelling NULL, in any case or padding, made null."""
    df = cleaning.trim_headers(read_sheet(spark, folder, "customer"))
    return df.select([rules.null_token_to_null(c).alias(c) for c in df.columns])


# ---------------------------------------------------------------------------
# Table recipes


def clean_store(spark: SparkSession, folder: str) -> DataFrame:
    """The clean store table."""
    return read_clean(spark, folder, "store")


def clean_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The clean customer table."""
    return read_clean(spark, folder, "customer")


def clean_film(spark: SparkSession, folder: str) -> DataFrame:
    """The clean film table."""
    return read_clean(spark, folder, "film")


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The clean inventory table."""
    return read_clean(spark, folder, "inventory")


def clean_rental(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rental table (returned rentals only)."""
    return read_clean(spark, folder, "rental")


# ---------------------------------------------------------------------------
# Questions over the clean tables. Questions whose answer does not depend on
# repeated rows (distinct values, existence, distinct result rows) read the
# distinct rule-passing tuples of only the columns they need (`read_distinct`),
# which shuffles those columns instead of whole rows and skips wide text
# columns; the others read the clean tables.


def top_special_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five most common special_features values of the clean films."""
    return insights.top_special_features(read_clean(spark, folder, "film"))


def top_priced_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten clean films with the highest rental rate."""
    return insights.top_priced_films(read_clean(spark, folder, "film"))


def avg_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rental rate per release year."""
    return insights.avg_rate_by_year(read_clean(spark, folder, "film"))


def avg_duration_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean allowed rental duration per special_features value."""
    return insights.avg_duration_by_feature(read_clean(spark, folder, "film"))


def special_feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per individual special feature."""
    return insights.special_feature_counts(read_clean(spark, folder, "film"))


def films_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Films per rating code, case and padding ignored."""
    return insights.films_by_rating(read_clean(spark, folder, "film"))


def rate_year_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of rental rate on release year, and Pearson's r."""
    return insights.rate_year_regression(read_clean(spark, folder, "film"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the most rentals of copies in stock."""
    return insights.top_customers(
        read_clean(spark, folder, "rental"),
        read_clean(spark, folder, "inventory"),
        read_clean(spark, folder, "customer"),
    )


def rentals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per store holding the rented copy."""
    return insights.rentals_by_store(
        read_clean(spark, folder, "rental"),
        read_clean(spark, folder, "inventory"),
        read_clean(spark, folder, "store"),
    )


def top_films_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films rented most often, through their copies."""
    return insights.top_films_by_rentals(read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory"))


def top_films_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """For each store, the three films rented most there."""
    return insights.top_films_per_store(read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory"))


def rentals_by_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per staff member."""
    return insights.rentals_by_staff(read_clean(spark, folder, "rental"))


def staff_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and mean hours held per staff member and month."""
    return operations.staff_workload(read_clean(spark, folder, "rental"))


def segment_film_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Special features ranked by rentals within each customer segment."""
    return operations.segment_film_preferences(
        *[read_clean(spark, folder, t) for t in ("rental", "inventory", "film", "customer")])


def film_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings of each film against the cost of its copies."""
    return operations.film_payback(*[read_clean(spark, folder, t) for t in ("film", "inventory", "rental")])


def double_booked_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals that start while the same copy is still out."""
    return operations.double_booked_copies(read_clean(spark, folder, "rental"))


def _active_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers and UTC months in which they rented."""
    return read_distinct(spark, folder, "rental", "customer_id", month=utc_month(F.col("rental_date")))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct renting customers per UTC month."""
    return insights.monthly_active_customers(_active_months(spark, folder))


def rental_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per first-rental month, counted again in each later month they rent."""
    return insights.rental_cohorts(_active_months(spark, folder))


def monthly_rentals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per store of the copy and UTC month."""
    return insights.monthly_rentals_by_store(
        read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory")
    )


def rental_hold_time_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals, mean and longest hold hours per store of the copy."""
    return insights.rental_hold_time_by_store(
        read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory")
    )


def overdue_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals held longer than their film allows, with the days late."""
    return insights.overdue_rentals(
        read_distinct(spark, folder, "rental", "rental_id", "customer_id", "inventory_id", "rental_date", "return_date"),
        read_distinct(spark, folder, "inventory", "inventory_id", "film_id"),
        read_distinct(spark, folder, "film", "film_id", "rental_duration"),
    )


def rental_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals returned before they started."""
    return insights.rental_date_anomalies(
        read_distinct(spark, folder, "rental", "rental_id", "rental_date", "return_date")
    )


def films_never_rented(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films none of whose copies was rented."""
    return insights.films_never_rented(
        read_distinct(spark, folder, "film", "film_id"),
        read_distinct(spark, folder, "inventory", "inventory_id", "film_id"),
        read_distinct(spark, folder, "rental", "inventory_id"),
    )


def customers_without_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on file with no rental."""
    return insights.customers_without_rentals(
        read_distinct(spark, folder, "customer", "customer_id"), read_distinct(spark, folder, "rental", "customer_id")
    )


def customer_rental_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: rentals, first and last rental, hours held."""
    return insights.customer_rental_summary(read_clean(spark, folder, "rental"))


def customer_rental_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: gaps between consecutive rentals, mean and longest."""
    return insights.customer_rental_gaps(read_clean(spark, folder, "rental"))


def cross_store_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per (home store, copy store) pair where the two differ."""
    return insights.cross_store_rentals(
        read_clean(spark, folder, "rental"),
        read_clean(spark, folder, "inventory"),
        read_clean(spark, folder, "customer"),
    )


def rentals_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals and renting customers per customer segment."""
    return insights.rentals_by_segment(read_clean(spark, folder, "rental"), read_clean(spark, folder, "customer"))


def copies_per_film_store(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct copies of each film at each store."""
    return insights.copies_per_film_store(
        read_distinct(spark, folder, "inventory", "film_id", "store_id", "inventory_id")
    )


def inventory_value_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and summed replacement cost of each store's stock."""
    return insights.inventory_value_by_store(
        read_clean(spark, folder, "inventory"), read_clean(spark, folder, "film")
    )


def customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per home store and how many are active."""
    return insights.customers_by_store(read_distinct(spark, folder, "customer", "store_id", "customer_id", "active"))


def email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails shared by several customer ids."""
    return insights.email_duplicates(read_distinct(spark, folder, "customer", "email", "customer_id"))


def legacy_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customer codes with the current ids carrying them."""
    return insights.legacy_id_crosswalk(read_distinct(spark, folder, "customer", "customer_id_old", "customer_id"))


# ---------------------------------------------------------------------------
# Data quality


def _raws(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t.name: read_sheet(spark, folder, t.name) for t in specs.TABLES}


def _cleans(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t.name: read_clean(spark, folder, t.name) for t in specs.TABLES}


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, rejected, duplicate and clean rows per table."""
    return quality.row_count_audit(_raws(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, blank and rule-failing cells per sheet column."""
    return quality.column_quality_profile(_raws(spark, folder))


def rejected_rows_quarantine(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write clean rentals and the rejected rows side by side; return the
    quarantine read back. Rejected rows per failing column are logged."""
    out_root = out_root or work_dir(spark, "quarantine")
    annotated = quality.annotate_failures(read_sheet(spark, folder, "rental"), specs.RENTAL)
    parquet.overwrite(quality.clean_from_annotated(annotated), f"{out_root}/rental", "rental")
    names = [c for c in annotated.columns if not c.startswith("_t_") and c != "failed_column"]
    rejected = annotated.filter(F.col("failed_column").isNotNull()).select(*names, "failed_column")
    parquet.overwrite(rejected, f"{out_root}/rental_rejected", "rental_rejected")
    back = spark.read.parquet(f"{out_root}/rental_rejected")
    per_column = back.groupBy("failed_column").agg(F.count(F.lit(1)).alias("n")).collect()
    log.info("rejected rentals per failing column: %s", {r["failed_column"]: r["n"] for r in per_column})
    return back


def conflicting_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding two or more different clean rows, per table."""
    return quality.conflicting_keys(_cleans(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows whose reference matches no clean row, per reference."""
    # film and store are only referenced, so their distinct keys suffice
    tables = {t: read_clean(spark, folder, t) for t in ("rental", "inventory", "customer")}
    tables["film"] = read_distinct(spark, folder, "film", "film_id")
    tables["store"] = read_distinct(spark, folder, "store", "store_id")
    return quality.orphan_references(tables)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rental keys a load would refuse, with the reason."""
    batch = read_clean(spark, folder, "rental")
    target = read_table(spark, folder, "loaded_rental")
    return quality.primary_key_violations(batch, target, "rental_id")


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Clean film values that break their declared database type."""
    return quality.conform_violations(read_clean(spark, folder, "film"), specs.FILM)


def open_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals not yet returned, which the cleaning drops."""
    return quality.open_rentals(read_sheet(spark, folder, "rental"))


# ---------------------------------------------------------------------------
# Loads and the batch run. The database is the session's target database; its
# rental table starts as the `loaded_rental` snapshot, the others empty.


def _database(spark: SparkSession, folder: str) -> jdbc.Database:
    db = jdbc.session_database(spark)
    if not jdbc.table_exists(spark, db, "rental"):
        loading.seed_rental_target(spark, db, read_table(spark, folder, "loaded_rental"))
    return db


def create_declared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create absent declared tables; report whether each existed and its rows."""
    return loading.create_declared_tables(spark, _database(spark, folder))


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the clean rental batch all or nothing; return the target afterwards."""
    return loading.append_rentals(spark, _database(spark, folder), read_clean(spark, folder, "rental"))


def idempotent_rental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append only new, unique rentals; return the target afterwards."""
    return loading.append_new_rentals(spark, _database(spark, folder), read_clean(spark, folder, "rental"))


def rental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the rental batch, newer rows replacing; return the target afterwards."""
    return loading.upsert_rentals(spark, _database(spark, folder), read_clean(spark, folder, "rental"))


def isolated_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five clean tables independently, each all or nothing."""
    return loading.isolated_table_load(spark, _database(spark, folder), _cleans(spark, folder))


def parquet_overwrite(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Replace the Parquet copy of the clean film table; return it read back."""
    out_path = out_path or f"{work_dir(spark, 'film')}/film"
    parquet.overwrite(read_clean(spark, folder, "film"), out_path, "film")
    return spark.read.parquet(out_path)


def publish_clean_parquet(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Replace the Parquet copy of each clean table; report the rows in each."""
    out_root = out_root or work_dir(spark, "clean")
    pipeline.publish_clean_tables(_raws(spark, folder), out_root)
    return pipeline.publish_report(spark, out_root)


def rental_etl_run(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The whole batch run from the sheets: clean, publish, load, answer, report."""
    out_root = out_root or work_dir(spark, "etl")
    return pipeline.rental_etl_run(spark, _raws(spark, folder), _database(spark, folder), out_root)


def rerun_after_stop(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The batch run twice on the same input; the state after the second run."""
    out_root = out_root or work_dir(spark, "etl")
    return pipeline.rerun_after_stop(spark, _raws(spark, folder), _database(spark, folder), out_root)


# ---------------------------------------------------------------------------
# Workbook files


def sheet_scan(spark: SparkSession, folder: str, sheet: str = "rental") -> DataFrame:
    """The rental sheet of every workbook file as one text table."""
    decoded = workbooks.decode_files(workbooks.read_files(spark, folder), (sheet,))
    return workbooks.sheet_table(decoded, sheet)


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook file and sheet name: present or not, and data rows."""
    files = workbooks.read_files(spark, folder)
    found = workbooks.sheet_inventory(workbooks.decode_files(files, workbooks.SHEET_NAMES, with_cells=False))
    return found.drop("problem")


def workbook_etl_run(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Decode, clean and publish the workbooks' five sheets; counts per table."""
    out_root = out_root or work_dir(spark, "workbook-etl")
    return pipeline.workbook_etl_run(spark, workbooks.read_files(spark, folder), out_root)


# ---------------------------------------------------------------------------
# Streams. The rental sheet is read as a file stream; the job runs until the
# source holds nothing new and returns the sink's current content.


def _rental_stream(spark: SparkSession, folder: str) -> DataFrame:
    return rentals_stream.rental_stream(
        spark, rentals_stream.single_file_glob(table_path(folder, specs.RENTAL.sheet))
    )


def rental_stream_clean(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Clean rental rows as a stream into Parquet, exactly once."""
    out_root = out_root or work_dir(spark, "rental-stream")
    rentals_stream.run_clean_sink(_rental_stream(spark, folder), f"{out_root}/rental", f"{out_root}/checkpoint")
    return spark.read.parquet(f"{out_root}/rental")


def rental_stream_store_counts(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rentals per store kept current as rental rows stream in."""
    out_root = out_root or work_dir(spark, "store-counts")
    return rentals_stream.run_store_counts(
        _rental_stream(spark, folder), read_clean(spark, folder, "inventory"),
        read_clean(spark, folder, "store"), out_root, f"{out_root}/checkpoint",
    )


def rental_stream_daily_counts(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rentals per store and day kept current as rental rows stream in."""
    out_root = out_root or work_dir(spark, "daily-counts")
    return rentals_stream.run_daily_counts(
        _rental_stream(spark, folder), read_clean(spark, folder, "inventory"), out_root, f"{out_root}/checkpoint"
    )


def rental_stream_top_customers(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The top five customers kept current as rental rows stream in."""
    out_root = out_root or work_dir(spark, "top-customers")
    return rentals_stream.run_top_customers(
        _rental_stream(spark, folder), read_clean(spark, folder, "inventory"),
        read_clean(spark, folder, "customer"), out_root, f"{out_root}/checkpoint",
    )


# ---------------------------------------------------------------------------
# Estimates, identities and arrival order


def approx_distinct_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct renting customers per store (HLL)."""
    return estimates.approx_distinct_customers_by_store(
        read_distinct(spark, folder, "rental", "inventory_id", "customer_id"),
        read_distinct(spark, folder, "inventory", "inventory_id", "store_id"),
    )


def approx_hold_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile hold hours per store (approximate)."""
    return estimates.approx_hold_time_quantiles(
        read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory")
    )


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least 1% of all rentals, with their share."""
    return estimates.approx_frequent_customers(read_clean(spark, folder, "rental"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped into people through shared ids, emails or codes."""
    return identity.customer_identity_clusters(
        read_distinct(spark, folder, "customer", "customer_id", "email", "customer_id_old")
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rental rows that arrive after rows with later rental dates."""
    raw = spark.read.parquet(table_path(folder, specs.RENTAL.sheet))
    return arrival.late_arrivals(arrival.with_arrival_order(cleaning.trim_headers(raw)))


def workbook_stream_ingest(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """New workbook files as a stream: decode, clean and append per table."""
    out_root = out_root or work_dir(spark, "workbook-stream")
    files = workbook_stream.file_stream(
        spark, rentals_stream.single_file_glob(table_path(folder, "workbook_files"))
    )
    workbook_stream.run_ingest(files, out_root, f"{out_root}/checkpoint")
    return workbook_stream.ingest_report(spark, out_root)


def multi_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the five named sheets of every workbook; report, per sheet, the
    files that have it, the files that lack it and the data rows read."""
    decoded = workbooks.decode_files(workbooks.read_files(spark, folder))
    _, report = workbooks.ingest_sheets(decoded)
    return report


def end_to_end_pipeline(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Workbooks in, answers out: decode every workbook's five sheets, then
    run the whole batch (clean, publish Parquet, load the database, answer)."""
    out_root = out_root or work_dir(spark, "pipeline")
    return pipeline.workbook_pipeline(
        spark, workbooks.read_files(spark, folder), _database(spark, folder), out_root
    )


def store_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: copies held, copies rented and the share rented."""
    return insights.store_utilisation(
        read_distinct(spark, folder, "rental", "inventory_id", "rental_date"),
        read_distinct(spark, folder, "inventory", "store_id", "inventory_id"),
    )


def customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per renting customer: last rental, months inactive and a churn flag."""
    return insights.customer_churn(read_distinct(spark, folder, "rental", "customer_id", "rental_date"))


def film_catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Films stocked as copies but missing from the clean catalogue."""
    return insights.film_catalogue_gaps(
        read_distinct(spark, folder, "inventory", "film_id", "store_id", "inventory_id"),
        read_distinct(spark, folder, "film", "film_id"),
    )


def customer_date_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Customers dropped only because their creation date is written differently."""
    return cleaning.recover_dates(read_sheet(spark, folder, "customer"), specs.CUSTOMER, "create_date")


def rental_fact_table(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Returned rentals with copy, film and customer details, stored by month."""
    tables = [read_clean(spark, folder, t) for t in ("rental", "inventory", "film", "customer")]
    return facts.write_rental_facts(*tables, out_root or work_dir(spark, "rental-facts"))


def overdue_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers to remind of copies that are out past their film's allowed days."""
    # Of the returned rentals, only the last of each copy matters.
    returned = read_latest(spark, folder, "rental", "inventory_id", "rental_date")
    tables = [read_clean(spark, folder, t) for t in ("inventory", "film", "customer")]
    return operations.overdue_reminders(open_rentals(spark, folder), returned, *tables)


def income_report(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rental income per store and month, with subtotals and a grand total."""
    return facts.income_report(rental_fact_table(spark, folder, out_root))


def film_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five films for every renting customer that they have not rented yet."""
    return recommendations.recommend_films(read_clean(spark, folder, "rental"), read_clean(spark, folder, "inventory"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals that differ between the clean export and the loaded table."""
    return loading.reconcile_rentals(read_clean(spark, folder, "rental"), read_table(spark, folder, "loaded_rental"))


def fitting_rows_load(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the clean rows that fit the database; report those set aside."""
    out_root = out_root or work_dir(spark, "fitting-rows")
    return loading.load_fitting_rows(spark, _database(spark, folder), _cleans(spark, folder), out_root)


def workbook_folder_import(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Returned rentals of a folder of .xlsx files, with film and store."""
    out_root = out_root or work_dir(spark, "workbook-import")
    return pipeline.import_workbook_rentals(spark, workbooks.list_files(spark, folder), out_root)


def films_rented_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of films that many of the same customers rent, and their lift."""
    return bundles.films_rented_together(
        read_distinct(spark, folder, "rental", "inventory_id", "customer_id"),
        read_distinct(spark, folder, "inventory", "inventory_id", "film_id"),
    )


def database_restore(spark: SparkSession, folder: str, copies_root: str | None = None) -> DataFrame:
    """Rebuild the database tables from their Parquet copies below copies_root,
    which are published first if no folder is given."""
    if copies_root is None:
        copies_root = work_dir(spark, "clean")
        pipeline.publish_clean_tables(_raws(spark, folder), copies_root)
    return loading.restore_tables(spark, _database(spark, folder), pipeline.read_published(spark, copies_root))


def master_data_merge(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """One current row per store, customer, film and copy from a folder of .xlsx files."""
    out_root = out_root or work_dir(spark, "master-data")
    return master_data.merge_master_data(workbooks.list_files(spark, folder), out_root, workbooks.MISSING_WORDS)
