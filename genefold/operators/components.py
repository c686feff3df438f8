"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genefold.session import fresh_work_path


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    Alternating star contraction: every pass first links each node's larger
    neighbours, then its smaller ones, to the smallest node seen beside it, and
    ends when a pass changes nothing.  Passes grow with the logarithm of the
    graph's size.  Only two numbers per pass reach Spark's driver; the edges of
    each pass are written to the shared work folder, which cuts the lineage.
    Its joins are merged, never broadcast, as their tables grow with the graph.
    Edges with a null end are ignored; a node linked only to itself is its own
    component.
    """
    spark = edges.sparkSession
    pairs = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).dropna()
    nodes_alone = pairs.filter("x = y").select(F.col("x").alias("node")).distinct()
    links = pairs.filter("x <> y").select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct()
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(lowest.hint("merge"), "node").filter("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(lowest.hint("merge"), "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(lowest.select("high", "least")).distinct()
        )
        path = fresh_work_path(spark, "components")
        small.write.parquet(path)
        links = spark.read.schema(small.schema).parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            break
        before = now
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = found.select(F.col("component").alias("node")).distinct().select("node", F.col("node").alias("component"))
    linked = found.union(roots)
    alone = nodes_alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    return linked.union(alone)
