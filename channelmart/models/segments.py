"""Cluster channels into segments by post count, views, image usage and post length."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.session import materialize


def channel_features(posts: DataFrame) -> DataFrame:
    """Compute the four clustering features for each channel."""
    return posts.groupBy("channel_name").agg(
        F.log(F.count("*")).alias("log_posts"),
        F.avg(F.log1p("views")).alias("mean_log_views"),
        F.avg(F.col("has_image").cast("int")).alias("image_share"),
        F.log1p(F.avg("message_length")).alias("log_length"),
    )


def channel_segments(posts: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each channel's features and ``segment``, using k-means on standardized features."""
    channels = materialize(channel_features(posts))
    if len(channels.drop("channel_name").distinct().take(2)) < 2:
        return channels.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=channels.columns[1:], outputCol="raw"
    ).transform(channels)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    model = KMeans(k=k, seed=seed, predictionCol="segment", maxIter=30, tol=0.01).fit(
        scaled
    )
    return model.transform(scaled).select(*channels.columns, "segment")
