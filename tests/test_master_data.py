"""Master tables merged from several workbooks, and films rented together; rows are made up for the test."""

from collections import Counter
from itertools import combinations

from conftest import assert_same_rows
from test_workbooks import inline
from tidyrent.plans.bundles import films_rented_together
from tidyrent.plans.master_data import merge_master_data


def sheet(*rows: tuple[str, ...]) -> str:
    return "".join(f'<row r="{n}">' + "".join(inline(f"{chr(65 + i)}{n}", c) for i, c in enumerate(cells)) + "</row>"
                   for n, cells in enumerate(rows, 1))


def test_pairs_of_a_customer_who_rented_nearly_everything(spark):
    rented = {0: set(range(600)), 1: set(range(0, 600, 7)), 2: set(range(0, 600, 5)), 3: {999}, 4: {998, 999}}
    rows = [(c, f) for c, films in rented.items() for f in films] * 2
    rental = spark.createDataFrame(rows, "customer_id int, inventory_id int")
    inventory = spark.createDataFrame([(f, f) for f in range(1000)], "inventory_id int, film_id int")
    pairs = Counter(p for films in rented.values() for p in combinations(sorted(films), 2))
    single = Counter(f for films in rented.values() for f in films)
    expected = [(a, b, n, n * 5 / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= 2]
    assert_same_rows(films_rented_together(rental, inventory).collect(), expected)
    assert {r.customers for r in films_rented_together(rental, inventory, one_in=2).collect()} == {3}
    assert films_rented_together(rental.limit(0), inventory).isEmpty()
