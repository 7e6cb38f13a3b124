"""Customer records that belong to one person, as connected components.

Records link when they share a customer id, a normalised email or a legacy
code. Each email or code links its customers to its smallest customer id, and
the clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.plans.components import connected_components


def identity_links(customer: DataFrame) -> DataFrame:
    """(customer_id, attr): one row per distinct link to an email or code.
    Empty ones and the word null identify nobody."""
    email = F.lower(rules.unicode_strip("email"))
    emails = customer.filter(rules.is_code(email)).select(
        "customer_id", F.concat(F.lit("e:"), email).alias("attr")
    )
    codes = customer.filter(rules.is_code("customer_id_old")).select(
        "customer_id", F.concat(F.lit("c:"), F.col("customer_id_old")).alias("attr")
    )
    return emails.unionByName(codes).distinct()


def customer_identity_clusters(customer: DataFrame) -> DataFrame:
    """(customer_id, cluster_id): cluster_id is the smallest id in the cluster."""
    links = identity_links(customer)
    smallest = links.groupBy("attr").agg(F.min("customer_id").alias("first"))
    clusters = connected_components(links.join(smallest, "attr").select("customer_id", "first"))
    ids = customer.select("customer_id").distinct()
    return ids.join(clusters, ids.customer_id == clusters.node, "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
