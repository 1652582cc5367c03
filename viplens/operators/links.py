"""Groups of things that are linked directly or through others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.session import settled


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (a, b) reaches: node, component.

    Each round ties a node's larger neighbours to the smallest node around it,
    then its smaller ones, until every node is tied to its component alone.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, state = settled(edges.where("a <> b").select(larger, smaller).distinct()), None
    while state != (state := edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        lower = tied.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settled(lower.union(least).distinct())
    roots = edges.select("b", "b").distinct()
    return edges.union(roots).toDF("node", "component")
