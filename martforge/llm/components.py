"""Connected components of a link table, as repeated joins that never gather a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import durable


def _hooked(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the node's smallest neighbour or itself.

    ``larger_only`` moves the neighbours above the node; otherwise the node and
    its neighbours below it move. Alternating both shrinks every component to
    a star around its smallest node.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``root``, the smallest node reachable from it.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Repeated
    links and links of a node to itself are allowed, links with a null end are
    ignored; a node without a link to another one has no row. Joins on a node
    with very many links are split by adaptive execution.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = durable(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = durable(_hooked(_hooked(links, larger_only=True), larger_only=False))
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
