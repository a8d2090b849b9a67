"""Connected components of an edge table, by alternating star contractions.

Each round first hangs every larger neighbour of a node on the node's smallest
neighbour, then does the same for the smaller ones, until each component is one star
around its smallest node.  Edges stay in Spark; every round is written to the shared
checkpoint folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.workspace import output_path, write_table


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    hung = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
    least = hung.groupBy("high").agg(F.min("low").alias("least"))
    moved = hung.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges(high, low)`` with high > low -> ``(node, root)`` for every node but the roots."""
    spark = edges.sparkSession
    edges, before = write_table(edges, output_path(spark, "components")), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "root")
        edges, before = write_table(_round(edges), output_path(spark, "components")), state
