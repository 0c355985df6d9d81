"""Connected groups of linked nodes, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of the links a, b, also of
    those that link only to themselves.

    Every round points each node's larger neighbours at its smallest one, then its smaller
    neighbours, so that each group shrinks to a star around its root in a number of rounds that
    grows with the logarithm of its size. All steps are joins and minima over links; the links of a
    node with very many neighbours stay spread over rows. Each round is stored.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", F.coalesce("b", "node").alias("root"))
