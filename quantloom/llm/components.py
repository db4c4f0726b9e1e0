"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantloom.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with.

    ``edges`` has two bigint columns ``a`` and ``b``. Each turn joins a node's
    larger neighbours, then its smaller ones, to the smallest node near it, so
    that every component shrinks to a star around its smallest node in about
    log(n) turns. Only minima are gathered per node, and each turn's edges are
    written, so a lost executor costs one turn at most.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "component_edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (both.filter("b > a").join(nearest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # a > b in every row from here on
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = (wide.join(low, "a")
                  .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                  .select("e.*").filter("a <> b").distinct())
        after = written(narrow, "component_edges")
        # A node with one smaller neighbour, which has none itself, is settled.
        open_nodes = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        branching = after.groupBy("a").count().filter("count > 1").limit(1).count()
        edges = after
        if not open_nodes and not branching:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
