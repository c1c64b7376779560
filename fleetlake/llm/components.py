"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import new_path


def _to_least(neighbours: DataFrame) -> DataFrame:
    """Each (``a``, ``b``) with ``least``, the smallest of ``a`` and its neighbours.

    The minimum is pre-aggregated and joined back, so a node with very many
    neighbours is split over tasks.
    """
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return neighbours.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) from edges ``a``, ``b``.

    Alternating star operations: all larger neighbours of a node are tied to the
    smallest one, then all smaller neighbours are.  Rounds grow with the logarithm of
    the number of nodes.  Every round is written to the shared folder.  Nodes without
    an edge don't appear; loops and repeated edges do no harm.
    """
    spark = edges.sparkSession
    root, rounds, before = new_path(spark, "components"), 0, None
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(path := f"{root}/{rounds}")
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large.filter("a > b").distinct())
        edges = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", "least")).filter("a > b").distinct())
        rounds += 1
