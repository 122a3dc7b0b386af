"""Post engagement metrics and cross-channel repost detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.times import MICROS_PER_HOUR, micros_between
from channelmart.operators.marts import channel_type
from channelmart.operators.ordering import OrderedGroups, agg_with_median, top_per_group
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize
from channelmart.tables import POST_KEY


def top_posts(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's most viewed posts, with their view share and forward rate."""
    order = [F.desc("views"), F.desc("forwards"), "raw_id"]
    posts = posts.filter(F.isnotnull("channel_name"))
    top_ranked = top_per_group(posts, ["channel_name"], order, limit, "post_rank")
    totals = posts.groupBy("channel_name").agg(F.sum("views").alias("channel_views"))
    # Every channel has a total, but a left join lets Spark prune that scan if view_share is unused.
    return top_ranked.join(totals, "channel_name", "left").select(
        "channel_name",
        "post_rank",
        "raw_id",
        "message_id",
        "message_date",
        "views",
        "forwards",
        F.try_divide("views", "channel_views").alias("view_share"),
        F.try_divide("forwards", "views").alias("forward_rate"),
    )


def viral_posts(posts: DataFrame, lookback: int = 20, min_lift: float = 5) -> DataFrame:
    """Return posts with at least ``min_lift`` times their baseline views.

    The baseline is the median view count of the channel's previous ``lookback`` posts.
    """
    post_views = posts.select(
        "raw_id", "channel_name", "message_id", "message_date", "views"
    )
    with_history = OrderedGroups(
        post_views, ["channel_name"], ["message_date", "raw_id"]
    ).annotate(
        post_views,
        lambda window: {
            "before": F.collect_list("views").over(window.rowsBetween(-lookback, -1))
        },
        reach=lookback,
    )
    sorted_views = F.sort_array("before")
    median = (
        F.get(sorted_views, (lookback - 1) // 2).cast("double")
        + F.get(sorted_views, lookback // 2)
    ) / 2
    views = F.col("views")
    baseline = F.col("baseline_views")
    return (
        with_history.filter(F.size("before") == lookback)
        .select(*post_views.columns, median.alias("baseline_views"))
        .filter((baseline > 0) & (views >= min_lift * baseline))
        .withColumn("lift", views / baseline)
    )


def with_latest_category(posts: DataFrame, detections: DataFrame) -> DataFrame:
    """Add the ``image_category`` of each post's latest stored detection, or null if it has none."""
    by_post = detections.dropna(subset=POST_KEY).groupBy(*POST_KEY)
    categories = by_post.agg(
        F.max_by("image_category", "detection_id").alias("image_category")
    )
    return join_lookup(posts, categories, POST_KEY, "left")


def engagement_by_image_category(
    posts: DataFrame, raw_detections: DataFrame
) -> DataFrame:
    """Aggregate views and forwards by channel type and image category, counting each post once."""
    classified = raw_detections.dropna(subset=["detected_class", "image_category"])
    fallback_category = F.when(F.col("has_image"), "unscored").otherwise("no_image")
    categorized_posts = channel_type(with_latest_category(posts, classified)).select(
        "channel_type",
        F.coalesce("image_category", fallback_category).alias("content_kind"),
        "views",
        "forwards",
    )
    group_cols = ["channel_type", "content_kind"]
    return agg_with_median(
        materialize(categorized_posts),
        group_cols,
        "views",
        "median_views",
        F.count("*").alias("posts"),
        F.avg("views").alias("avg_views"),
        F.avg("forwards").alias("avg_forwards"),
    ).select(*group_cols, "posts", "avg_views", "median_views", "avg_forwards")


def cross_channel_reposts(posts: DataFrame, min_length: int = 40) -> DataFrame:
    """Compute the repost count and median delay for each pair of origin and copying channels.

    Texts are shuffled as SHA-256 digests. Each copy is joined only to the original, never to
    other copies.
    """
    fingerprints = materialize(
        posts.filter(F.col("message_length") >= min_length).select(
            F.unhex(F.sha2("message_text", 256)).alias("digest"),
            "message_date",
            "raw_id",
            "channel_name",
        )
    )
    originals = fingerprints.groupBy("digest").agg(
        F.min(F.struct("message_date", "raw_id", "channel_name")).alias("original"),
        (F.min("channel_name") != F.max("channel_name")).alias("is_copied"),
    )
    copies = join_lookup(
        fingerprints, originals.filter("is_copied"), ["digest"]
    ).select(
        F.col("original.channel_name").alias("origin_channel"),
        F.col("channel_name").alias("copying_channel"),
        "digest",
        (
            micros_between("original.message_date", "message_date") / MICROS_PER_HOUR
        ).alias("delay"),
    )
    pair_cols = ["origin_channel", "copying_channel"]
    return agg_with_median(
        materialize(copies.filter("origin_channel != copying_channel")),
        pair_cols,
        "delay",
        "median_delay_hours",
        F.count("*").alias("reposts"),
        F.count_distinct("digest").alias("texts"),
    ).select(*pair_cols, "reposts", "texts", "median_delay_hours")
