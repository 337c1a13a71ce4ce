"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    passed = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed.union(least.select("a", "m")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of (a, b) links that reaches a smaller one; the root is the smallest.

    Alternates the two star operations until the links stop changing, which
    takes a number of turns that grows with the logarithm of the longest
    chain.  Each turn is written out, so no plan or lost executor reaches
    back beyond it.  Nodes without links to others are left out.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()
    state, seen = written(ordered, "links"), None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if now == seen or now[0] == 0:
            return state.toDF("node", "root")
        seen, state = now, written(_small_star(_large_star(state)), "links")
