"""Physical plan checks: what the optimizer must keep for the jobs to scale."""

import pytest

from conftest import data_dir
from tidyrent import jobs
from tidyrent.plans import facts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    """The executed plan; for adaptive plans, the final plan only."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def scans(plan) -> list[str]:
    """The table scans of an executed plan and its subqueries, each that ran."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return scans(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return scans(plan.plan())
    below = [*(plan.children().apply(i) for i in range(plan.children().size())),
             *(plan.subqueries().apply(i).child() for i in range(plan.subqueries().size()))]
    return sum(map(scans, below), [plan.toString()] if plan.nodeName().startswith("Scan") else [])


@pytest.mark.parametrize("name", ["clean_store", "clean_customer", "clean_film", "clean_inventory", "clean_rental"])
def test_recipe_runs_rules_once_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    df.collect()
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES)
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("RLIKE" not in line and "rlike" not in line for line in filters)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["top_customers", "top_special_features", "top_priced_films", "top_films_by_rentals"])
def test_top_k_is_bounded(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    df.collect()
    assert "TakeOrderedAndProject" in plan_of(df)


def test_joins_use_no_rule_filters(spark):
    df = jobs.top_customers(spark, data_dir("sf0.01"))
    df.collect()
    filters = [line for line in plan_of(df).splitlines() if "Filter" in line]
    assert all("RLIKE" not in line for line in filters)


def test_workbook_decoding_runs_on_executors(spark):
    df = jobs.sheet_scan(spark, data_dir("sf0.001"))
    df.collect()
    assert "MapInArrow" in plan_of(df)


QUESTIONS = [
    "top_special_features", "top_priced_films", "avg_rate_by_year", "avg_duration_by_feature", "top_customers",
    "rentals_by_store", "special_feature_counts", "films_by_rating", "rate_year_regression",
    "top_films_by_rentals", "top_films_per_store", "rentals_by_staff", "monthly_active_customers",
    "rental_cohorts", "monthly_rentals_by_store", "rental_hold_time_by_store", "overdue_rentals",
    "rental_date_anomalies", "films_never_rented", "customers_without_rentals", "customer_rental_summary",
    "customer_rental_gaps", "cross_store_rentals", "rentals_by_segment", "copies_per_film_store",
    "inventory_value_by_store", "customers_by_store", "email_duplicates", "legacy_id_crosswalk",
    "store_utilisation", "customer_churn", "film_catalogue_gaps", "row_count_audit", "column_quality_profile",
    "conflicting_key_report", "orphan_references", "primary_key_check", "conform_to_schema", "open_rentals",
    "approx_distinct_customers_by_store", "approx_hold_time_quantiles", "approx_frequent_customers",
    "late_arrival_report",
]


@pytest.mark.parametrize("name", QUESTIONS)
def test_no_pairwise_joins(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_store_counts_aggregate_rentals_per_copy_before_joining(spark):
    df = jobs.rentals_by_store(spark, data_dir("sf0.01"))
    df.collect()
    plan = plan_of(df)
    assert "HashAggregate(keys=[inventory_id" in plan


def test_reminders_read_each_table_once_per_use(spark):
    df = jobs.overdue_reminders(spark, data_dir("sf0.01"))
    df.collect()
    found = scans(df._jdf.queryExecution().executedPlan())
    # Rentals: those still out, the ids of the returned ones, and the last one of each copy.
    reads = {t: sum(f"{t}_sheet.parquet" in scan for scan in found) for t in ("rental", "inventory", "film", "customer")}
    assert reads == {"rental": 3, "inventory": 1, "film": 1, "customer": 1}


def test_double_bookings_clean_the_rentals_once(spark):
    df = jobs.double_booked_copies(spark, data_dir("sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    assert len(scans(plan)) == 1
    # Rows are dealt by all their columns, then by copy and day, and not again.
    assert "hashpartitioning(rental_id" not in "".join(
        line for line in plan.toString().splitlines() if "Exchange" in line and "_ok" not in line)


def test_rentals_get_long_texts_after_the_other_details(spark):
    rental = spark.createDataFrame([], "rental_id int, rental_date timestamp, return_date timestamp, customer_id int, inventory_id int")
    copies = spark.createDataFrame([], "inventory_id int, store_id int, film_id int, title string, special_features string, rental_rate double")
    customers = spark.createDataFrame([], "customer_id int, home_store_id int, segment string")
    # As with tables that are too large to broadcast.
    described = facts.describe_rentals(rental, copies.hint("merge"), customers.hint("merge"))

    def shuffled(plan) -> list[set[str]]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return shuffled(plan.executedPlan())
        found = [shuffled(plan.children().apply(i)) for i in range(plan.children().size())]
        columns = {plan.output().apply(i).name() for i in range(plan.output().size())}
        return sum(found, [columns] if plan.nodeName() == "Exchange" else [])

    of_rentals = [columns for columns in shuffled(described._jdf.queryExecution().executedPlan()) if "rental_id" in columns]
    assert len(of_rentals) == 3
    assert sum("title" in columns for columns in of_rentals) == 1
    assert not any("hold_hours" in columns for columns in of_rentals)
