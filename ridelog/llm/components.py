"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: columns ``node``, ``root``.

    The smallest nodes themselves are left out.

    ``links`` has two columns of one orderable type; direction, repeats, self links
    and nulls do not matter. Alternates two steps until nothing changes: each node
    hands its larger neighbours to its smallest neighbour, then its smaller ones.
    The number of steps grows with the logarithm of the longest chain. Links are
    only ever regrouped, never multiplied, and each step is cut off by a checkpoint
    in the shared folder, so a lost executor repeats one step at most.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = materialize(small.select("e.u", "e.v").where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
