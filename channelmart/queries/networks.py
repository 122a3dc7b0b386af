"""Graph queries over channel networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import networks
from channelmart.queries.images import PATH_KEYS_SQL
from channelmart.queries.reports import CHANNEL
from channelmart.queries.snapshot import IMAGES_SQL, Source, read_images, read_posts


def photo_sharing_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of channels linked by identical photos."""
    return networks.photo_sharing_networks(read_images(spark, source))


PHOTO_SHARING_NETWORKS_SQL = f"""
WITH RECURSIVE photos AS (
    SELECT *, octet_length(file_bytes) > 0
              AND count(DISTINCT channel_name) OVER (PARTITION BY file_bytes) > 1 AS is_shared
    FROM (SELECT {PATH_KEYS_SQL}, file_bytes FROM ({IMAGES_SQL})) WHERE channel_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.channel_name, b.channel_name AS other
    FROM photos a JOIN photos b USING (file_bytes) WHERE a.is_shared
), reached AS (
    SELECT channel_name AS origin, channel_name FROM photos
    UNION SELECT origin, other FROM reached JOIN links USING (channel_name)
)
SELECT * FROM (
    SELECT channel_name, min(origin) AS network_name, count(DISTINCT origin) AS network_size
    FROM reached GROUP BY ALL
) JOIN (
    SELECT channel_name, count(*) FILTER (is_shared) AS shared_images FROM photos GROUP BY ALL
) USING (channel_name)
"""


def channel_influence(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank channels by PageRank over the mention graph."""
    return networks.channel_influence(read_posts(spark, source), iterations, damping)


def channel_discovery_hops(
    spark: SparkSession, source: Source, start: str = CHANNEL
) -> DataFrame:
    """Return the channels reachable from ``start`` in the mention graph."""
    return networks.channel_discovery_hops(read_posts(spark, source), start)
