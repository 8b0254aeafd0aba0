"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``. Each pass hangs the larger neighbours of an
    id on its smallest neighbour, then the smaller ones too. The number of links
    never grows, and passes end when every id hangs on its component's smallest.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
        mark = seen
        edges = stored(hang(hang(edges, True), False), "links")
