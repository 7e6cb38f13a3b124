"""Questions over clean tables, with expected rows worked out by hand."""

import pytest

from tidyrent.plans import insights


@pytest.fixture(scope="module")
def tables(spark):
    rental = spark.createDataFrame(
        # copy 1 is on file twice, copy 9 not at all
        [(i, inv, cust) for i, (inv, cust) in enumerate([(1, 1), (1, 1), (2, 1), (2, 2), (3, 2), (9, 3), (3, 4)])],
        "rental_id int, inventory_id int, customer_id int")
    inventory = spark.createDataFrame([(1, 10, 5), (1, 11, 5), (2, 10, 0), (3, 10, 6)], "inventory_id int, film_id int, store_id int")
    customer = spark.createDataFrame([(1, "A", None), (2, "B", "b"), (3, "C", "c"), (4, None, "d"), (4, None, "e")],
                                     "customer_id int, first_name string, last_name string")
    store = spark.createDataFrame([(5,), (6,), (7,)], "store_id int")
    nan = float("nan")
    film = spark.createDataFrame(
        [(1, "t1", "X", 2.0, 2001, 3), (2, "t2", "X", nan, 2001, 5), (3, "t3", "Y", 4.0, 2002, 4), (4, "t4", None, 4.0, 2002, 7)],
        "film_id int, title string, special_features string, rental_rate double, release_year int, rental_duration int")
    return rental, inventory, customer, store, film


def test_top_customers(tables):
    rental, inventory, customer, _, _ = tables
    got = [tuple(r) for r in insights.top_customers(rental, inventory, customer).collect()]
    assert got == [(1, 1, "A", None, 5), (2, 2, "B", "b", 2), (3, 4, None, "d", 1), (4, 4, None, "e", 1)]


def test_rentals_by_store(tables):
    rental, inventory, _, store, _ = tables
    got = {r.store_id: r.total for r in insights.rentals_by_store(rental, inventory, store).collect()}
    assert got == {5: 4, 6: 2}


def test_film_questions(tables):
    film = tables[4]
    assert [r.title for r in insights.top_priced_films(film, 3).collect()] == ["t2", "t3", "t4"]
    duration = {r[0]: r[1] for r in insights.avg_duration_by_feature(film).collect()}
    assert duration["X"] == 4.0 and duration["Y"] == 4.0
    by_year = [tuple(r) for r in insights.avg_rate_by_year(film).collect()]
    assert by_year[-1][:2] == (2002, 4.0) and by_year[0][1] != by_year[0][1]
    top = {r.special_features: r for r in insights.top_special_features(film).collect()}
    assert "X" in top
