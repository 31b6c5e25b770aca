"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps don't
    work it out again, survive lost executors, and joins on it may split hot keys."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """For links ``(a, b)``, return ``(node, root)`` for every node that has a
    link to another, where ``root`` is the smallest node it can reach.

    Each round points the neighbours of every node to the smallest one, first
    the larger neighbours, then the smaller ones.  Rows never outnumber the
    links, no group is gathered, and the rounds grow with the logarithm of
    the graph.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), f"{folder}/links")
    before, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return edges
        before, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = stored(both.groupBy("node").agg(F.min("root").alias("low"))
                        .select("node", F.least("node", "low").alias("low")), f"{folder}/large-{step}")
        edges = stored(both.join(lowest, "node").where("root > node")
                       .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct(),
                       f"{folder}/links-large-{step}")
        lowest = stored(edges.groupBy("node").agg(F.min("root").alias("low")), f"{folder}/small-{step}")
        edges = stored(edges.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .unionByName(lowest.withColumnRenamed("low", "root")).distinct(), f"{folder}/links-small-{step}")
