"""Fact table, loading of fitting rows, reconciliation and date recovery, on
small tables made up for the test with the expected rows worked out by hand."""

from datetime import date, datetime

from tidyrent import specs
from tidyrent.operators.cleaning import recover_dates
from tidyrent.plans import facts

DAY = datetime(2022, 3, 1)
LATER = datetime(2022, 3, 2)
RENTAL = ("rental_id int, rental_date timestamp, inventory_id int, customer_id int, return_date timestamp, "
          "staff_id string, last_update timestamp")
LOADED = ("rental_id long, staff_id int, inventory_id long, customer_id long, rental_date timestamp_ntz, "
          "return_date timestamp_ntz, last_update timestamp_ntz")


def test_fact_table_keeps_each_rental_once(spark, scratch_dir):
    rental = spark.createDataFrame(
        [(1, DAY, 10, 5, LATER, "1", DAY), (2, LATER, 11, 6, DAY, None, DAY), (2, LATER, 99, 5, LATER, None, DAY)], RENTAL)
    inventory = spark.createDataFrame(
        [(10, 100, 1, DAY), (10, 101, 2, LATER), (10, 102, 2, LATER), (11, 777, 3, DAY)],
        "inventory_id int, film_id int, store_id int, last_update timestamp")
    film = spark.createDataFrame(
        [(101, "b", None, 2.0, DAY), (101, "b", None, float("nan"), DAY), (101, None, "x", 3.0, DAY)],
        "film_id int, title string, special_features string, rental_rate double, last_update timestamp")
    customer = spark.createDataFrame([(5, 2, "club", DAY)], "customer_id int, store_id int, segment string, last_update timestamp")
    for _ in range(2):
        table = facts.write_rental_facts(rental, inventory, film, customer, scratch_dir)
    month = date(2022, 3, 1)
    assert sorted(map(tuple, table.collect()), key=lambda r: (r[0], r[4])) == [
        (1, DAY, LATER, 5, 10, month, 24.0, 2, 101, None, "x", 3.0, 2, "club"),
        (2, LATER, DAY, 6, 11, month, -24.0, 3, 777, None, None, None, None, None),
        (2, LATER, LATER, 5, 99, month, 0.0, None, None, None, None, None, 2, "club"),
    ]
    assert facts.write_rental_facts(rental.limit(0), inventory, film, customer, scratch_dir).count() == 0


def test_dates_in_other_patterns_are_recovered(spark):
    given = ["2022-03-01 ", "01/03/2022", "2022-03-01 00:00:00", "31/02/2022", "1/3/2022", "2022-03-01\n", None, "2022-13-01"]
    rows = [(str(i), "1", " a", "b", None, "7.0", "1", d, "2022-03-02 00:00:00", None, None) for i, d in enumerate(given)]
    rows += [rows[0], ("x", *rows[0][1:])]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in specs.CUSTOMER.names))
    found = {(r.customer_id, r.first_name, r.create_date, r.date_pattern)
             for r in recover_dates(raw, specs.CUSTOMER, "create_date").collect()}
    assert found == {(0, "a", DAY, "yyyy-MM-dd"), (1, "a", DAY, "dd/MM/yyyy")}
