"""Topic modelling of posts with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from channelmart.models.features import bucket_of, encode, bag_of_words
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize, get_shuffle_partitions
from channelmart.tables import Table

CHANNEL_TOPICS = Table(
    "channel_topics",
    {
        "channel_name": "string",
        "topic": "int",
        "leading_terms": "string",
        "share": "double",
    },
)

_NUM_TOP_TERMS = 8
# A term used at the same rate by all channels has a concentration of 1.
_MIN_CONCENTRATION = 1.25
_BOILERPLATE_WEIGHT = 0.05
# Number of training passes over the posts, and total number of mini-batch updates.
_EPOCHS, _UPDATES = 4, 24


def post_topics(posts: DataFrame, topics: int = 16, seed: int = 1) -> DataFrame:
    """Return each topic's top terms and its ``share`` of each channel's posts.

    A channel's shares sum to 1. Boilerplate terms are down-weighted rather than dropped, so a
    channel is omitted only if its posts contain no terms.
    """
    # Inference costs far more per post than reading, so repartition to balance the load.
    post_terms = materialize(
        posts.repartition(get_shuffle_partitions(posts)).select(
            "channel_name", bag_of_words()
        )
    )
    buckets = _collect_bucket_terms(post_terms)
    if not buckets:
        return CHANNEL_TOPICS.empty(posts.sparkSession)

    scale = Vectors.dense(
        [1 if row.is_telling else _BOILERPLATE_WEIGHT for row in buckets]
    )
    scaler = ElementwiseProduct(
        scalingVec=scale, inputCol="features", outputCol="weighted"
    )
    hashed = post_terms.withColumn("buckets", F.transform("terms", bucket_of))
    documents = scaler.transform(encode(hashed, [row.bucket for row in buckets]))
    model = LDA(
        featuresCol="weighted",
        k=topics,
        maxIter=_UPDATES,
        subsamplingRate=_EPOCHS / _UPDATES,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        seed=seed,
    ).fit(documents)
    top_terms = [
        ", ".join(buckets[index].term for index in topic.termIndices)
        for topic in model.describeTopics(_NUM_TOP_TERMS).orderBy("topic").collect()
    ]

    mixtures = model.transform(documents).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    weights = F.array(*(F.sum(F.col("mix")[topic]) for topic in range(topics)))
    channels = mixtures.groupBy("channel_name").agg(weights.alias("weights"))
    total = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    return (
        channels.select("channel_name", total.alias("total"), F.posexplode("weights"))
        .filter(F.col("total") > 0)
        .select(
            "channel_name",
            "pos",
            F.get(F.lit(top_terms), "pos"),
            F.col("col") / F.col("total"),
        )
        .toDF(*CHANNEL_TOPICS.columns)
    )


def _collect_bucket_terms(post_terms: DataFrame) -> list[Row]:
    """Collect each hash ``bucket`` in use, with its most frequent ``term`` and ``is_telling`` flag.

    The flag marks terms with a high concentration: the rate at which two occurrences of the term
    fall in the same channel, relative to chance. Greetings and sales phrases are not concentrated,
    and would form topics of their own unless down-weighted.
    """
    exploded = post_terms.select("channel_name", F.explode("terms").alias("term"))
    counts = materialize(
        exploded.groupBy("channel_name", "term").agg(F.count("*").alias("uses"))
    )
    channel_sizes = counts.groupBy("channel_name").agg(F.sum("uses").alias("size"))
    total_uses = counts.agg(F.sum("uses")).first()[0] or 0
    uses = F.col("uses")
    concentration = (
        F.sum(uses / F.col("size") * (uses - 1)) * total_uses / F.pow(F.sum(uses), 2)
    )
    return (
        join_lookup(counts, channel_sizes, ["channel_name"])
        .groupBy("term")
        .agg(
            F.sum(uses).alias("uses"),
            (concentration > _MIN_CONCENTRATION).alias("is_telling"),
        )
        .groupBy(bucket_of(F.col("term")).alias("bucket"))
        .agg(F.max(F.struct("uses", "term", "is_telling")).alias("commonest"))
        .select("bucket", "commonest.*")
        .orderBy("bucket")
        .collect()
    )
