"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id that it is
    linked to over any number of links.

    Stars are hung under ever smaller centres until nothing moves, which takes a
    logarithmic number of rounds. Only minima are gathered per id, so an id may
    have any number of links."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                   .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            return (edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
                    .unionByName(edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()))
        state = now
        # larger neighbours move to the smallest neighbour, then smaller ones do
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where("v > u").join(lowest, "u").select("v", F.col("m").alias("u")).distinct()
        lowest = moved.groupBy("v").agg(F.min("u").alias("m"))
        hung = moved.join(lowest, "v")
        edges = stored(hung.select(F.col("u").alias("v"), F.col("m").alias("u"))
                       .unionByName(lowest.select("v", F.col("m").alias("u"))).where("v <> u").distinct(), "links")
