"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _links(low: Column, high: Column) -> list[Column]:
    return [low.alias("low"), high.alias("high")]


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    links has two columns of one ordered type; the result has (node,
    component) for each node of a link between different nodes. Nodes in no
    such link, and links with a null end, are left out.

    Each round first hangs a node's larger neighbours on its smallest one,
    then its smaller neighbours (alternating large-star and small-star steps).
    Components keep their links connected and end as stars; the number of
    rounds grows with the logarithm of the component size, not with the length
    of its chains, and the number of links never grows by more than the nodes.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    low, high = F.col("low"), F.col("high")
    edges = _checkpoint(links.filter(a != b).select(*_links(F.least(a, b), F.greatest(a, b))).distinct())
    before = None
    while True:
        both = edges.select(low.alias("node"), high.alias("other")).union(
            edges.select(high.alias("node"), low.alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = both.filter(F.col("other") > F.col("node")).join(smallest, "node").select(
            *_links(F.col("least"), F.col("other"))).distinct()
        parent = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(parent, "high").select(
            F.explode(F.array(F.struct(*_links(F.col("least"), low)), F.struct(*_links(F.col("least"), high)))).alias("link"))
        edges = _checkpoint(small.select("link.*").filter(low != high).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(high.alias("node"), low.alias("component")).union(
                edges.select(low.alias("node"), low.alias("component")).distinct())
        before = now
