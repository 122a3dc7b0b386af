"""Posting activity over time.

Posts are pre-aggregated by channel and period, so downstream window functions process at most one
row per period, regardless of how many posts a channel has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions.times import day_of_week, utc_day, utc_hour
from channelmart.operators.marts import channel_type


def daily_totals(posts: DataFrame) -> DataFrame:
    """Aggregate posts, images, views and forwards by channel and UTC day. Supports streaming."""
    return posts.groupBy(
        "channel_name", utc_day("message_date").alias("activity_date")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if("has_image").alias("messages_with_images"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    )


def channel_daily_trends(posts: DataFrame) -> DataFrame:
    """Return daily activity per channel, with rolling 7-day and cumulative totals.

    Inactive days between a channel's first and last post are filled with zeros.
    """
    active_days = daily_totals(posts).withColumnRenamed("activity_date", "posted")
    next_posted = F.lead("posted").over(
        Window.partitionBy("channel_name").orderBy("posted")
    )
    date_ranges = active_days.withColumn(
        "until", F.coalesce(F.date_sub(next_posted, 1), "posted")
    )
    days = date_ranges.withColumn(
        "activity_date", F.explode(F.sequence("posted", "until"))
    )

    def zero_fill(name: str) -> Column:
        has_posts = F.col("activity_date") == F.col("posted")
        return F.when(has_posts, F.col(name)).otherwise(0).alias(name)

    channel_window = Window.partitionBy("channel_name").orderBy("activity_date")
    rolling_window = channel_window.rowsBetween(-6, 0)
    cumulative_window = channel_window.rowsBetween(Window.unboundedPreceding, 0)
    filled = days.select(
        "channel_name",
        "activity_date",
        zero_fill("message_count"),
        zero_fill("total_views"),
    )
    return filled.withColumns(
        {
            "messages_7d": F.sum("message_count").over(rolling_window),
            "views_7d": F.sum("total_views").over(rolling_window),
            "messages_to_date": F.sum("message_count").over(cumulative_window),
        }
    )


def activity_rollup(posts: DataFrame) -> DataFrame:
    """Roll up totals by channel type, year, quarter and month.

    ``depth`` is the number of grouping columns at each rollup level.
    """
    levels = ["channel_type", "year", "quarter", "month"]
    metric_cols = ["posts_with_images", "total_views", "total_forwards"]
    months = channel_type(_monthly_totals(posts)).withColumns(
        {
            "year": F.year("start"),
            "quarter": F.quarter("start"),
            "month": F.month("start"),
        }
    )
    totals = months.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("channel_name").alias("channels"),
        *(F.sum(name).alias(name) for name in ["posts", *metric_cols]),
    )
    return totals.select("depth", *levels, "posts", "channels", *metric_cols)


def posting_heatmap(posts: DataFrame) -> DataFrame:
    """Count posts by channel type, weekday and hour, with views relative to the channel mean."""
    slot_cols = ["day_of_week", "hour_of_day"]
    slot_totals = posts.groupBy(
        "channel_name",
        day_of_week(utc_day("message_date")).alias("day_of_week"),
        utc_hour("message_date").alias("hour_of_day"),
    ).agg(F.count("*").alias("posts"), F.sum("views").alias("views"))

    channel_window = Window.partitionBy("channel_name")
    mean_views = F.sum("views").over(channel_window) / F.sum("posts").over(
        channel_window
    )
    normalized = slot_totals.withColumn(
        "relative_views", F.try_divide("views", mean_views)
    )
    normalized_post_count = F.sum(
        F.when(F.col("relative_views").isNotNull(), F.col("posts"))
    )
    heatmap = (
        channel_type(normalized)
        .groupBy("channel_type", *slot_cols)
        .agg(
            F.sum("posts").alias("posts"),
            (F.sum("relative_views") / normalized_post_count).alias(
                "avg_relative_views"
            ),
        )
    )
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("channel_type"))
    return heatmap.select(
        "channel_type",
        *slot_cols,
        "posts",
        share.alias("share_of_type"),
        "avg_relative_views",
    )


def channel_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of channels, grouped by month of first post."""
    first_month = F.min("start").over(Window.partitionBy("channel_name"))
    cohort_activity = (
        _monthly_totals(posts)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", _months_since(F.col("start")).alias("age"))
        .agg(F.count("*").alias("channels"), F.sum("posts").alias("posts"))
    )
    last_month = posts.agg(F.trunc(utc_day(F.max("message_date")), "month")).scalar()
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    age_ranges = (
        cohort_activity.withColumn(
            "cohort_channels", F.first("channels").over(cohort_window)
        )
        .withColumn("next_age", F.lead("age").over(cohort_window))
        .withColumn(
            "until", F.coalesce(F.col("next_age") - 1, _months_since(last_month))
        )
    )

    is_active = F.col("months_since") == F.col("age")
    months = age_ranges.withColumn(
        "months_since", F.explode(F.sequence("age", "until"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_channels",
        F.when(is_active, F.col("channels")).otherwise(0).alias("active_channels"),
        F.when(is_active, F.col("posts")).otherwise(0).alias("posts"),
    )
    return months.withColumn(
        "retention", F.col("active_channels") / F.col("cohort_channels")
    )


def _monthly_totals(posts: DataFrame) -> DataFrame:
    month_start = F.trunc(utc_day("message_date"), "month").alias("start")
    return posts.groupBy("channel_name", month_start).agg(
        F.count("*").alias("posts"),
        F.count_if("has_image").alias("posts_with_images"),
        F.sum("views").alias("total_views"),
        F.sum("forwards").alias("total_forwards"),
    )


def _months_since(month: Column) -> Column:
    return F.months_between(month, "cohort_month").cast("int")
