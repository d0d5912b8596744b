"""Distributed computation of a graph's connected components."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.frames import settle
from tabflow.llm.hot_keys import salted_join

_STEPS_PER_ORDER = 3


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its connected ``component``.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node is labelled with the
    minimum node in its neighbourhood, and nodes with the same label are merged. Nodes are first
    ordered by value, which resolves star graphs immediately, and later by hash, so chains converge
    in logarithmically many iterations. High-degree nodes are partially aggregated before each
    aggregation and salted in each join. Every iteration is checkpointed.
    """
    edges = settle(edge_list_df.toDF("a", "b").filter("a != b"))
    label_mappings = []
    for iteration in count():
        if label_mappings and edges.isEmpty():
            break
        mapping_df = settle(_find_min_neighbours(edges, iteration // _STEPS_PER_ORDER))
        label_mappings.append(mapping_df.drop("count"))
        relabelled_df = salted_join(edges, mapping_df.toDF("a", "x", "count"), ["a"])
        relabelled_df = salted_join(
            relabelled_df, mapping_df.toDF("b", "y", "count"), ["b"]
        )
        endpoints = F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
        edges = settle(relabelled_df.filter("x != y").select(*endpoints).distinct())

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        sizes_df = mapping_df.groupBy("component").count()
        joined_df = salted_join(
            mapping_df,
            labels_df.toDF("component", "final"),
            ["component"],
            sizes_df,
            "left",
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column) if seed else F.col(node_column)

    min_endpoint = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    min_neighbour = F.min_by("offer", priority("offer")).alias("component")
    return candidates_df.groupBy("node").agg(min_neighbour, F.count("*").alias("count"))
