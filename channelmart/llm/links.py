"""Shared similarity join helpers that collapse exact duplicates and aggregate links into counts.

Rows with identical content become one *node*. Nodes are compared in *tiles* (pairs of bounded-size
blocks), and each pair of nodes is compared in at most one tile. A tile emits a link count per node
and a spanning forest instead of an edge list, so its output is linear even for a complete graph.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.operators.graphs import connected_components
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize, get_shuffle_partitions

LINK_COUNTS_SCHEMA = "node bigint, links bigint, root bigint"


class LinkAccumulator:
    """Tracks link counts and union-find roots for one tile, which must be sorted by ``node``."""

    def __init__(self, tile: pa.Table):
        self._nodes = tile["node"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._links = np.zeros(len(tile), np.int64)
        self._roots = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count new links between pairs of tile row indices and merge their components."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots[:] = grandparents

    def table(self) -> pa.Table:
        columns = {
            "node": self._nodes,
            "links": self._links,
            "root": self._nodes[self._roots],
        }
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def distinct_nodes(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with ``copies``, ``first_id`` and content."""
    grouped = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    nodes = grouped.agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.any_value("content").alias("content"),
    )
    numbered = nodes.withColumn("node", F.monotonically_increasing_id())
    return materialize(
        numbered.select("node", "digest", "copies", "first_id", "content.*")
    )


def compare_tiles(
    assignments: DataFrame, compare: Callable[[pa.Table, LinkAccumulator], None]
) -> DataFrame:
    """Run ``compare`` on each tile.

    ``assignments`` has one row for each node and each ``other_block`` paired with its ``block``.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        accumulator = LinkAccumulator(tile)
        compare(tile, accumulator)
        return accumulator.table()

    block_columns = ["block", "other_block"]
    tiled = assignments.withColumns(
        {"low": F.least(*block_columns), "high": F.greatest(*block_columns)}
    )
    tiles = tiled.repartition(
        get_shuffle_partitions(assignments), "low", "high"
    ).groupBy("low", "high")
    return materialize(tiles.applyInArrow(process_tile, LINK_COUNTS_SCHEMA))


def label_components(link_counts: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its connected ``component``, the smallest reachable node."""
    forest = link_counts.filter("node != root").select("node", "root")
    return connected_components(forest.toDF("source", "target"))


def link_classes(
    rows: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` (links to other rows) and ``class_id`` (smallest reachable id) to ``rows``.

    Also adds ``component``, which distinguishes classes whose smallest ids are null or equal. It
    is null for rows with a null digest, which have no links.
    """
    linked_nodes = materialize(
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(label_components(link_counts), "node")
        .join(nodes.select("node", "first_id"), "node")
    )
    class_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    labelled_nodes = join_lookup(
        linked_nodes.drop("first_id"), class_ids, ["component"]
    )
    classes = nodes.join(labelled_nodes, "node", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "first_id").alias("class_id"),
        F.coalesce("component", "node").alias("component"),
    )
    return rows.join(classes, "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": F.coalesce("class_id", "id"),
        }
    )
