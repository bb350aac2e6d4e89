"""Connected components for graphs of any size, using min-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName
from maintlens.llm.scratch import Scratch
from maintlens.operators.joins import skew_join


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    ``edges_df`` has two node columns; edge direction and duplicates are ignored. Each iteration halves the depth
    of every tree and rewrites each edge into at most one edge, so the table never grows. Adjacency lists are never
    collected: minima use map-side aggregation and are looked up with joins that can split skewed partitions.
    """
    edges = scratch.stage(_orient_edges(edges_df, *edges_df.columns))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("lesser").alias("parent"))
        joined_df = skew_join(edges, parents, ["node"])
        joined_df = skew_join(
            joined_df, parents.toDF("lesser", "beyond"), ["lesser"], "left"
        )
        # Keep each node's edge to its parent and reassign its other edges to that parent.
        src = F.when(F.col("lesser") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = scratch.stage(
            _orient_edges(joined_df, src, F.coalesce("beyond", "lesser"))
        )
    return edges.toDF("node", "component")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it is not in ``components``."""
    return skew_join(df, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``, and ``leads``, true for one node with that id."""
    labelled_df = with_components(nodes, components)
    leader = F.min(F.struct(F.isnull("first_id"), "first_id", "node"))
    leaders = labelled_df.groupBy("component").agg(
        leader["first_id"].alias("component_id"), leader["node"].alias("leads")
    )
    return skew_join(labelled_df, leaders, ["component"]).withColumn(
        "leads", F.col("leads") == F.col("node")
    )


def _orient_edges(df: DataFrame, src: ColumnOrName, dst: ColumnOrName) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lesser")
    )
    return edges.filter("node <> lesser").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("lesser", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
