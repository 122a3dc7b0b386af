"""Graph analyses of channels linked by shared photos and handle mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.paths import path_channel
from channelmart.functions.text import extract_handles
from channelmart.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize


def photo_sharing_networks(images: DataFrame) -> DataFrame:
    """Group channels into connected components linked by identical photos.

    Channels sharing a photo are linked only to the first of them by name, so a widely used stock
    photo adds one edge per channel rather than one per pair.
    """
    digest = F.when(F.length("file_bytes") > 0, F.unhex(F.sha2("file_bytes", 256)))
    channel_photos = materialize(
        images.select(
            path_channel(F.col("image_path")).alias("node"), digest.alias("digest")
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node", "digest")
        .agg(F.count("*").alias("images"))
    )
    photo_stats = channel_photos.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    shared_photos = join_lookup(channel_photos, photo_stats.filter("n > 1"), ["digest"])
    edges = shared_photos.filter("node != first").select("node", "first").distinct()

    channels = channel_photos.select("node").unionByName(
        shared_photos, allowMissingColumns=True
    )
    channels = channels.groupBy("node").agg(
        F.zeroifnull(F.sum("images")).alias("shared_images")
    )
    members = channels.join(
        connected_components(edges.toDF("source", "target")), "node", "left"
    )
    members = materialize(
        members.withColumn("network_name", F.coalesce("component", "node"))
    )
    network_sizes = members.groupBy("network_name").agg(
        F.count("*").alias("network_size")
    )
    return join_lookup(members, network_sizes, ["network_name"]).select(
        F.col("node").alias("channel_name"),
        "network_name",
        "network_size",
        "shared_images",
    )


def mentions(posts: DataFrame) -> DataFrame:
    """Count posts by ``source`` channel and mentioned ``target`` handle, both lowercased.

    Posts without mentions have a null target, so every channel appears as a source.
    """
    target = F.explode_outer(extract_handles(F.col("message_text")))
    edges = posts.select(
        F.lower("channel_name").alias("source"), target.alias("target")
    )
    return materialize(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def channel_influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank channels by PageRank over their mentions of one another."""
    mention_counts = mentions(posts)
    nodes = materialize(mention_counts.select(F.col("source").alias("node")).distinct())
    edges = mention_counts.filter("source != target").join(
        nodes.toDF("target"), "target", "semi"
    )
    in_degrees = edges.groupBy("target").count().toDF("node", "fans")
    return (
        page_rank(nodes, edges, iterations, damping)
        .join(in_degrees, "node", "left")
        .select(
            F.col("node").alias("channel_handle"),
            F.col("rank").alias("influence"),
            F.zeroifnull("fans").alias("mentioned_by"),
        )
    )


def channel_discovery_hops(posts: DataFrame, start: str) -> DataFrame:
    """Return handles reachable from ``start`` via mentions, flagging those already collected."""
    mention_counts = mentions(posts)
    collected = mention_counts.select(
        F.col("source").alias("node"), F.lit(True).alias("is_collected")
    )
    reachable = breadth_first_search(
        mention_counts.filter("source != target"), start.lower()
    )
    flagged = reachable.join(collected.distinct(), "node", "left").fillna(False)
    return flagged.withColumnRenamed("node", "channel_handle")
