"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.llm.storage import frees_tables, stored


def _closer(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its least neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if larger:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return found.where("a != b").distinct()


@frees_tables
def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id reachable, for every id in a link (columns a and b).

    Each round links nodes to the least one that they or their neighbours
    know, until every node is linked to its component's least.  A node with very
    many links is aggregated before it is shuffled and joined as a skewed key.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        links = stored(_closer(_closer(links, larger=True), larger=False), "links")
        new = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b").cast("long"))).first()
        if new == state:
            break
        state = new
    roots = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
