"""Connected components of a single large graph, computed using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.groups import has_rows, join_group_summary
from gridlake.runtime import LoopState


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    Each edge in `links` connects a `node` to a smaller `parent`. Each iteration redirects a node's
    minimum edge to its grandparent (pointer jumping) and moves every other edge to the parents of
    its endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Path lengths halve with each iteration, the edge count never grows, and no
    component is collected into a single task.
    """
    state = LoopState()
    links = links.select("node", "parent").distinct()
    links = state.advance(links.withColumn("moved", F.lit(True)))
    while has_rows(links.filter("moved")):
        links = state.advance(_move_up(links))
    return links.select("node", F.col("parent").alias("root"))


def _move_up(links: DataFrame) -> DataFrame:
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    links = join_group_summary(links.drop("moved"), min_parents, ["node"])
    links = join_group_summary(
        links, min_parents.toDF("parent", "grandparent"), ["parent"]
    )

    is_min_edge = F.col("parent") == F.col("least")
    src = F.when(is_min_edge, F.col("node")).otherwise(F.col("least"))
    dst = F.coalesce("grandparent", "parent")
    updated_edges = links.select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("parent"),
        (~is_min_edge | F.col("grandparent").isNotNull()).alias("moved"),
    )
    grouped_edges = updated_edges.filter("node <> parent").groupBy("node", "parent")
    return grouped_edges.agg(F.bool_or("moved").alias("moved"))
