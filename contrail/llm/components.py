"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of edges (a, b), where component is the
    smallest id that the node is connected to, itself included.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller neighbours likewise, until only stars around the smallest ids
    are left. The number of rounds grows with the logarithm of the graph's
    diameter, edges never multiply, and nothing is gathered on the driver but
    one checksum a round. Loops and repeated edges do no harm; edges with a
    null end are ignored.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, seen = written(pairs, "components"), None
    while True:
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = (both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("root").alias("low"))
                 .distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(lowest, "high")
        star = (small.where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                .union(lowest.select("high", F.col("root").alias("low"))).where("high <> low").distinct())
        pairs = written(star, "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        pairs.select(F.col("low"), F.col("low")).distinct())
