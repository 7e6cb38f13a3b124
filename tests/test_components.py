"""Connected components and the customer clusters built on them."""

from tidyrent.plans.components import connected_components
from tidyrent.plans.identity import customer_identity_clusters


def test_long_chain_star_and_null_ends(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame(chain + star + [(5, 5), (7777, 7777), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, **{i: 1000 for i in range(1000, 1100)}}


def test_clusters_of_chained_customers(spark):
    # Made-up customers: each shares an email with the one before or a code with the next.
    rows = [(i, f"e{i // 2}@a.example", f"LEG-{(i + 1) // 2}") for i in range(300)]
    rows += [(900, "", "NULL"), (901, " ", "null"), (902, None, None)]
    customers = spark.createDataFrame(rows, "customer_id int, email string, customer_id_old string")
    got = {r.customer_id: r.cluster_id for r in customer_identity_clusters(customers).collect()}
    assert got == {**{i: 0 for i in range(300)}, 900: 900, 901: 901, 902: 902}
