"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesight.llm.staging import Stage


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: link every node to the smallest node it can see.

    First each node hands its smallest neighbour to its larger neighbours, then each node
    ties its smaller neighbours to the smallest of them.  Both steps keep the components.
    A node's neighbours are never gathered: only their minimum is.
    """
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    handed = (both.join(least, "node").where("near > node")
              .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
    least = handed.groupBy("high").agg(F.min("low").alias("least"))
    tied = handed.join(least, "high")
    return (tied.select("high", F.col("least").alias("low"))
            .union(tied.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def components(stage: Stage, links: DataFrame) -> DataFrame:
    """(node, root) for every node that isn't the smallest of its component.

    ``links`` has two columns of node numbers; repeated links, both directions and links from
    a node to itself are allowed.
    """
    a, b = links.columns
    links = stage.table(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen, before = state, links
        links = stage.table(_toward_smallest(links))
        stage.drop(before)
