"""Suggested films and income, on rentals made up for the test."""

from collections import Counter
from datetime import date

import numpy as np

from tidyrent.plans import facts, recommendations
from tidyrent.plans.recommendations import recommend_films

FILMS = 30


def test_everyone_gets_five_films_they_have_not_rented(spark):
    # Odd customers rent odd films, even ones even films; one rented all but two, one all.
    rented = {c: {f for f in range(FILMS) if f % 2 == c % 2 and (f + c) % 5} for c in range(40)}
    rented |= {50: set(range(FILMS - 2)), 51: set(range(FILMS))}
    # Copy 99 is unknown, so customer 60 has rented no known film.
    rows = [(c, f) for c, films in rented.items() for f in films] + [(0, f) for f in rented[0]] + [(60, 99)]
    rental = spark.createDataFrame(rows, "customer_id int, inventory_id int")
    inventory = spark.createDataFrame([(f, f) for f in range(FILMS)], "inventory_id int, film_id int")
    found = recommend_films(rental, inventory).collect()
    of = {c: sorted((r.rank, r.film_id, r.score) for r in found if r.customer_id == c) for c in {r.customer_id for r in found}}
    assert set(of) == set(rented) - {51}
    for customer, films in of.items():
        assert [rank for rank, _, _ in films] == list(range(1, min(5, FILMS - len(rented[customer])) + 1))
        chosen = {film for _, film, _ in films}
        assert len(chosen) == len(films) and not chosen & rented[customer]
        assert [(-s, f) for _, f, s in films] == sorted((-s, f) for _, f, s in films)
    # What a customer rented decides, not what most people rent.
    assert all(of[c][0][1] % 2 == c % 2 for c in range(40))
    assert recommend_films(rental.limit(0), inventory).isEmpty()


def test_income_levels_add_up(spark):
    months = [date(2022, 1, 1), date(2022, 2, 1)]
    rates = [2.0, 0.5, None, float("nan"), float("inf")]
    rows = [((1, 2, None)[i % 3], months[i % 2], rates[i % 5]) for i in range(60)]
    expected = {}
    for store, month, rate in rows:
        for key in (("store_month", store, month), ("store", store, None), ("month", None, month), ("total", None, None)):
            expected.setdefault(key, Counter())
            expected[key].update(rentals=1, unpriced=rate not in (2.0, 0.5), income=rate if rate in (2.0, 0.5) else 0)
    got = facts.income_report(spark.createDataFrame(rows, "store_id int, month date, rental_rate double")).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[r.level, r.store_id, r.month]
        assert (r.rentals, r.unpriced, r.income) == (want["rentals"], want["unpriced"], want["income"])


def test_the_best_films_are_found_without_trying_all(spark, monkeypatch):
    rng = np.random.default_rng(1)
    customers, films = rng.normal(size=(70, 4)).astype("float32"), rng.normal(size=(3000, 4)).astype("float32")
    films *= rng.random((3000, 1), "float32") ** 4
    seen = {c: set(rng.choice(3000, 20, replace=False).tolist()) for c in range(70)}
    rented = spark.createDataFrame([(c, f) for c in seen for f in seen[c]], "customer_id int, film_id int")
    described = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id int, features array<float>")
                 for rows in (customers, films)]
    scores = customers.astype(float) @ films.T.astype(float)
    expected = {c: sorted(set(range(3000)) - seen[c], key=lambda f: -scores[c, f])[:5] for c in seen}
    for sent in (400_000, 1000):  # the films reach the tasks in one set or in several
        monkeypatch.setattr(recommendations, "FILMS_SENT", sent)
        found = {}
        for r in recommendations.best_films(rented, *described, 5).collect():
            found.setdefault(r.customer_id, []).append((-r.score, r.film_id))
        assert {c: [f for _, f in sorted(v)[:5]] for c, v in found.items()} == expected
    # A film that is too short to be among the best is never multiplied.
    films = films[np.argsort(-np.linalg.norm(films, axis=1))]
    films[2560], films[2561:] = 0, np.nan
    none = np.empty(0, int)
    assert (recommendations._best_places(customers, films, none, none, 5) < 2560).all()
