"""Forecast daily posting volume per channel type for the coming weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.times import utc_day
from channelmart.operators.marts import channel_type

_LEVEL_DAYS = 28
_SEASONALITY_DAYS = 26 * 7
# Pseudocount that shrinks a sparse history towards flat weekly seasonality and zero growth.
_PRIOR_POSTS = 20
# Fraction of recent growth that is expected to continue.
_DAMPING = 0.3


def posting_forecast(posts: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast daily post counts from ``start`` using only earlier posts, alongside the actuals.

    Each prediction is the product of the recent daily level, a day-of-week seasonality factor and
    a damped trend. Days without posts count as 0.
    """
    offset = F.col("ahead")
    daily_counts = (
        channel_type(posts)
        .withColumn("ahead", F.datediff(utc_day("message_date"), F.lit(start)))
        .filter(offset < days)
        .groupBy("channel_type", "ahead")
        .agg(F.count("*").alias("posts"))
    )

    def sum_posts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("posts")).otherwise(0))

    in_lookback = offset.between(-_SEASONALITY_DAYS, -1)
    weekday_counts = [
        sum_posts_if(in_lookback & (F.pmod(offset, 7) == day)) for day in range(7)
    ]
    type_stats = daily_counts.groupBy("channel_type").agg(
        F.min(offset).alias("first_day"),
        sum_posts_if(offset.between(-_LEVEL_DAYS, -1)).alias("recent"),
        sum_posts_if(offset.between(-2 * _LEVEL_DAYS, -_LEVEL_DAYS - 1)).alias(
            "earlier"
        ),
        F.array(*weekday_counts).alias("weekdays"),
        sum_posts_if(in_lookback).alias("all_weekdays"),
        F.array(*(sum_posts_if(offset == day) for day in range(days))).alias("actual"),
    )

    recent = F.col("recent")
    earlier = F.col("earlier")
    prior = 7 * _PRIOR_POSTS
    seasonality = (7 * F.col("weekdays")[offset % 7] + prior) / (
        F.col("all_weekdays") + prior
    )
    has_enough_history = F.col("first_day") <= -2 * _LEVEL_DAYS
    growth = F.when(has_enough_history, (recent + prior) / (earlier + prior)).otherwise(
        1
    )
    trend = F.pow(growth, _DAMPING * (0.5 + offset / _LEVEL_DAYS))
    seen_types = type_stats.filter(F.col("first_day") < 0)
    return seen_types.select(
        "*", F.posexplode("actual").alias("ahead", "actual_posts")
    ).select(
        "channel_type",
        F.date_add(F.lit(start), offset).alias("forecast_date"),
        "actual_posts",
        (recent / _LEVEL_DAYS * seasonality * trend).alias("predicted_posts"),
    )
