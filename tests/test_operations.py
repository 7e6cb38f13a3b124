"""Staff, stock and double bookings, with expected rows worked out by hand or
by comparing every pair."""

import random
from datetime import date, datetime, timedelta

from conftest import assert_same_rows
from tidyrent import specs
from tidyrent.operators import cleaning
from tidyrent.plans import operations

START = datetime(2021, 1, 30)


def rentals(spark, rows):
    return spark.createDataFrame(
        [(i, inv, cust, staff, START + timedelta(hours=a), START + timedelta(hours=b)) for i, inv, cust, staff, a, b in rows],
        "rental_id int, inventory_id int, customer_id int, staff_id string, rental_date timestamp, return_date timestamp")


def test_double_bookings_match_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        start = rng.randrange(0, 200)
        rows.append((i % 290, rng.randrange(4), 1, "1", start, start + rng.randrange(-3, 30)))
    expected = {}
    for i, inv, _, _, a, _ in rows:
        out = max((d for _, other, _, _, c, d in rows if other == inv and c < a), default=a)
        if out > a:
            expected[i, inv, START + timedelta(hours=a)] = START + timedelta(hours=out)
    got = {(r.rental_id, r.inventory_id, r.rental_date): r.busy_until for r in operations.double_booked_copies(rentals(spark, rows)).collect()}
    assert got == expected


def test_double_bookings_of_rows_with_gaps_and_repeats(spark):
    # Made up for the test: a copy rented at an unknown time, repeats, and rows without a copy, rental or return time.
    rows = [(1, 1, None, 9), (2, 1, 1, 2), (2, 1, 1, 2), (None, 1, 30, 40), (3, 2, 1, None), (4, 2, 2, 5), (5, 2, 2, 9), (6, 2, 3, 4),
            (7, None, 1, 9), (8, None, 2, 9)]
    made = spark.createDataFrame([(i, inv, *(None if h is None else START + timedelta(hours=h) for h in times)) for i, inv, *times in rows],
                                 "rental_id int, inventory_id int, rental_date timestamp, return_date timestamp")
    assert_same_rows(operations.double_booked_copies(made).collect(), [
        (2, 1, START + timedelta(hours=1), START + timedelta(hours=9)), (6, 2, START + timedelta(hours=3), START + timedelta(hours=9))])


def test_staff_payback_and_preferences(spark):
    rental = rentals(spark, [(1, 1, 1, " 1.0", 0, 10), (2, 1, 1, "1", 1, 0), (3, 2, 2, "x", 50, 52), (4, 9, 2, None, 50, 54)])
    work = {(r.staff_id, r.month): (r.rentals, r.mean_hold_hours) for r in operations.staff_workload(rental).collect()}
    assert work == {(1, date(2021, 1, 1)): (2, 10.0), (None, date(2021, 2, 1)): (2, 3.0)}
    inventory = spark.createDataFrame([(1, 10), (2, 11), (3, 11)], "inventory_id int, film_id int")
    film = spark.createDataFrame([(10, 2.0, 8.0, "A, B,,A"), (11, 3.0, 0.0, "B"), (12, 1.0, 5.0, None)],
                                 "film_id int, rental_rate double, replacement_cost double, special_features string")
    paid = {r.film_id: (r.copies, r.rentals, r.earned, r.cost, r.payback) for r in operations.film_payback(film, inventory, rental).collect()}
    assert paid == {10: (1, 2, 4.0, 8.0, 0.5), 11: (2, 1, 3.0, 0.0, None), 12: (0, 0, 0.0, 0.0, None)}
    customer = spark.createDataFrame([(1, " Club"), (2, None)], "customer_id int, segment string")
    ranked = {tuple(r) for r in operations.segment_film_preferences(rental, inventory, film, customer).collect()}
    assert ranked == {("club", 1, "A", 2), ("club", 2, "B", 2), (None, 1, "B", 1)}


def test_reminders_name_copies_that_are_still_out(spark):
    def at(days):
        return START + timedelta(days=days)

    # Made up for the test. Copy 2 was rented again, copy 9 is unknown, copy 3 is in time.
    still_open = spark.createDataFrame(
        [(1, at(0), 1, 7), (2, at(0), 2, 7), (3, at(9), 3, 7), (4, at(0), 9, 7), (5, at(1.5), 4, 8)],
        "rental_id int, rental_date timestamp, inventory_id int, customer_id int")
    returned = spark.createDataFrame([(2, at(5)), (8, at(10))], "inventory_id int, rental_date timestamp")
    inventory = spark.createDataFrame([(i, 1, 50, at(0)) for i in range(1, 5)] + [(1, 2, 50, at(1))],
                                      "inventory_id int, store_id int, film_id int, last_update timestamp")
    film = spark.createDataFrame([(50, "Film", 3, at(0))], "film_id int, title string, rental_duration int, last_update timestamp")
    customer = spark.createDataFrame([(7, "A", "B", "a@example.com", at(0))],
                                     "customer_id int, first_name string, last_name string, email string, last_update timestamp")
    found = operations.overdue_reminders(still_open, returned, inventory, film, customer).collect()
    assert {(r.rental_id, r.store_id, r.title, r.email, r.days_overdue) for r in found} == {
        (1, 2, "Film", "a@example.com", 7), (5, 1, "Film", None, 5)}


def test_the_last_rental_of_a_copy_needs_no_whole_rows(spark):
    day = "2021-01-0{} 00:00:00".format
    # Made up for the test: repeats, a rental not returned, and a copy without a number.
    rows = [("1", day(1), "5", "1", day(2), "1", day(2))] * 2 + [
        ("2", day(3), " 5", "1", day(4), None, day(4)), ("3", day(7), "5", "1", None, "1", day(7)),
        ("4", day(2), "6", "1", day(3), "1", day(3)), ("5", day(8), "x", "1", day(9), "1", day(9))]
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in specs.RENTAL.names))
    found = cleaning.latest_passing(raw, specs.RENTAL, "inventory_id", "rental_date")
    assert_same_rows(found.collect(), [(5, datetime(2021, 1, 3)), (6, datetime(2021, 1, 2))])
