"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.session import materialize


def _smallest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with ``least``, the smallest of a and a's neighbours b."""
    least = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("least"))
    # Written first, so that a node with very many edges can be split in the join.
    least = materialize(spark, least, "components-least")
    return edges.join(least, F.col("a") == F.col("_a")).select("a", "b", F.least("a", "least").alias("least"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) of every node on an edge (a, b); the root is the smallest node of its component.

    Edges are rewired until every component is a star around its smallest node:
    first each node hangs its larger neighbours below its smallest one, then
    itself and its smaller neighbours. The number of rounds grows with the
    logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(spark, edges, "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(spark, both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = materialize(spark, large, "components")
        small = _smallest(spark, large)
        rewired = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = materialize(spark, rewired.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
