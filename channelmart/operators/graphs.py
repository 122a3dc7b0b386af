"""Graph algorithms over edge tables with the columns ``source`` and ``target``.

Each iteration is a join and a partially aggregated group-by, materialized to shared storage.
This keeps query plans short, and losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.operators.skew import join_lookup
from channelmart.session import materialize, create_scratch_folder

_ITERATIONS_BY_NAME = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected edge list with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum
    of its neighbourhood under a new hash order. The graph shrinks by a constant factor per
    iteration, so even a long chain needs only O(log n) iterations. The first iterations order by
    node name instead, which contracts a star centred on its smallest node in a single step.
    """
    root_mappings = []
    active_edges_df = materialize(edges_df.select("source", "target"))
    while not root_mappings or not active_edges_df.isEmpty():
        mapping_df = materialize(
            _min_in_neighbourhood(active_edges_df, seed=len(root_mappings))
        )
        root_mappings.append(mapping_df)
        relabelled_df = active_edges_df.join(mapping_df.toDF("source", "one"), "source")
        relabelled_df = relabelled_df.join(
            mapping_df.toDF("target", "other"), "target"
        ).filter("one != other")
        endpoints = [
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        ]
        active_edges_df = materialize(relabelled_df.select(*endpoints).distinct())

    node_roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        joined_df = mapping_df.join(
            node_roots_df.toDF("root", "later_root"), "root", "left"
        )
        node_roots_df = joined_df.select(
            "node", F.coalesce("later_root", "root").alias("root")
        )
    node_roots_df = materialize(node_roots_df)
    component_labels_df = node_roots_df.groupBy("root").agg(
        F.min("node").alias("component")
    )
    return join_lookup(node_roots_df, component_labels_df, ["root"]).drop("root")


def _min_in_neighbourhood(edges_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return (
            F.lit(0)
            if seed < _ITERATIONS_BY_NAME
            else F.xxhash64(F.lit(seed), endpoint)
        )

    ranked_endpoints = [
        F.struct(rank_node(endpoint).alias("rank"), F.col(endpoint).alias("name"))
        for endpoint in ("source", "target")
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("source", "target")), F.least(*ranked_endpoints)
    )
    return (
        candidates_df.toDF("node", "offer")
        .groupBy("node")
        .agg(F.min("offer")["name"].alias("root"))
    )


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s ``rank`` with a fixed number of weighted PageRank iterations.

    Rank that is not propagated along an edge is distributed uniformly over all nodes. That base
    rank is a scalar, so only the contributions received over edges are materialized.
    """
    num_nodes = max(nodes_df.count(), 1)
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_weight = (F.col("weight") / F.col("total")).alias("share")
    transitions_df = materialize(
        join_lookup(edges_df, out_weights_df, ["source"]).select(
            "source", "target", normalized_weight
        )
    )

    contributions_df = nodes_df.select("node", F.lit(0.0).alias("received")).limit(0)
    received_rank = F.coalesce("received", F.lit(0.0))
    base_rank = 1 / num_nodes
    for _ in range(iterations):
        joined_df = transitions_df.join(
            contributions_df.toDF("source", "received"), "source", "left"
        )
        contribution = damping * F.col("share") * (base_rank + received_rank)
        contributions_df = materialize(
            joined_df.groupBy("target")
            .agg(F.sum(contribution))
            .toDF("node", "received")
        )
        base_rank = (
            1 - (contributions_df.agg(F.sum("received")).first()[0] or 0)
        ) / num_nodes
    return nodes_df.join(contributions_df, "node", "left").select(
        "node", (base_rank + received_rank).alias("rank")
    )


def breadth_first_search(edges_df: DataFrame, start_node: str) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` and its smallest predecessor."""
    spark = edges_df.sparkSession
    edges_df = materialize(edges_df.select("source", "target"))
    levels_dir = create_scratch_folder(spark, "levels")
    reader = spark.read.schema("node string, reached_from string, hops int")
    next_frontier_df = spark.range(1, numPartitions=1).select(
        F.lit(start_node).alias("node")
    )
    for hops in count():
        next_frontier_df.write.parquet(f"{levels_dir}/hops={hops}")
        frontier_df = reader.parquet(f"{levels_dir}/hops={hops}")
        visited_df = reader.parquet(levels_dir)
        if frontier_df.isEmpty():
            return visited_df.select("node", "hops", "reached_from")
        next_frontier_df = (
            edges_df.join(
                frontier_df.select(F.col("node").alias("source")), "source", "semi"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.min("source").alias("reached_from"))
            .join(visited_df.select("node"), "node", "anti")
        )
