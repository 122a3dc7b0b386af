"""Replay stored tables through a streaming job, for backfills or testing on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.session import create_scratch_folder


class Feed(NamedTuple):
    """Rows to replay and the non-null column that defines their arrival order."""

    rows: DataFrame
    arrival: Column


def replay(
    start_query: Callable[..., StreamingQuery],
    feeds: Sequence[Feed],
    num_batches: int = 3,
) -> None:
    """Replay all rows in batches of roughly equal size.

    ``start_query`` receives one stream per feed. It is called once per batch, so the job stops
    between batches and has to resume from its checkpoint.
    """
    spark = feeds[0].rows.sparkSession
    input_folders = [create_scratch_folder(spark, "inbox") for _ in feeds]
    streams = [
        spark.readStream.schema(feed.rows.schema).parquet(input_folder)
        for feed, input_folder in zip(feeds, input_folders, strict=True)
    ]
    for feed_batches in zip(
        *(_split_into_batches(feed, num_batches) for feed in feeds), strict=True
    ):
        for batch_df, input_folder in zip(feed_batches, input_folders, strict=True):
            batch_df.write.mode("append").parquet(input_folder)
        start_query(*streams).awaitTermination()


def _split_into_batches(feed: Feed, num_batches: int) -> list[DataFrame]:
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        feed.rows.agg(F.percentile_approx(feed.arrival, percentiles)).first()[0]
        or [0] * num_batches
    )
    batches, remaining = [], feed.rows
    for boundary in boundaries[:-1]:
        batches.append(remaining.filter(feed.arrival <= boundary))
        remaining = remaining.filter(feed.arrival > boundary)
    return [*batches, remaining]
