"""Match streaming posts against saved searches and join them with their detections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.analytics.search import search_matches
from channelmart.session import materialize
from channelmart.sources.warehouse import Step, Warehouse
from channelmart.streaming.sinks import is_compaction_batch, start_stream
from channelmart.tables import POST_KEY, Table

KEYWORD_ALERTS = Table(
    "keyword_alerts",
    {
        "search_id": "bigint",
        "raw_id": "bigint",
        "channel_name": "string",
        "message_id": "bigint",
        "message_date": "timestamp",
    },
)
POST_DETECTIONS = Table(
    "post_detections",
    {
        "detection_id": "bigint",
        "raw_id": "bigint",
        "channel_name": "string",
        "message_id": "bigint",
        "detected_class": "string",
        "confidence_score": "decimal(6,4)",
        "image_category": "string",
        "message_date": "timestamp",
        "views": "int",
    },
)

_POST_COLUMNS = ["raw_id", "message_date", "views"]
_DETECTION_COLUMNS = [
    "detection_id",
    "detected_class",
    "confidence_score",
    "image_category",
]
JOIN_STATE = Table(
    "waiting_for_partner",
    {"loaded": "bigint", "is_post": "boolean", **POST_DETECTIONS.columns},
)


def stream_keyword_alerts(
    posts: DataFrame,
    searches: DataFrame,
    warehouse_root: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row to ``KEYWORD_ALERTS`` per matching pair of staged post and saved search."""

    def append_alerts(
        _warehouse: Warehouse, step: Step, batch_df: DataFrame, _batch_id: int
    ) -> None:
        step.append(KEYWORD_ALERTS, search_matches(batch_df, searches))

    return start_stream(
        posts, warehouse_root, KEYWORD_ALERTS.name, append_alerts, every=every
    )


def stream_post_detections(
    posts: DataFrame,
    raw_detections: DataFrame,
    warehouse_root: str,
    *,
    join_window: timedelta = timedelta(days=7),
    allowed_lateness: timedelta = timedelta(days=1),
    every: str | None = None,
) -> StreamingQuery:
    """Join detections to posts loaded within ``join_window`` and append to ``POST_DETECTIONS``.

    Rows are buffered in ``JOIN_STATE``, and each batch is joined with the state inside the join
    window. Spark's stream-stream join would keep all rows of a skewed image key in one task's
    state, whereas a batch join can split them. Each stream must arrive in load order, to within
    ``allowed_lateness``; rows are evicted from the state once they can no longer match.
    """
    window_micros = join_window // timedelta(microseconds=1)
    retention_micros = (join_window + allowed_lateness) // timedelta(microseconds=1)
    keys = [*POST_KEY, F.unix_micros("loaded_at").alias("loaded")]
    valid_detections = raw_detections.dropna(subset=[*POST_KEY, "detected_class"])
    events = posts.select(
        *keys, F.lit(True).alias("is_post"), *_POST_COLUMNS
    ).unionByName(
        valid_detections.select(
            *keys, F.lit(False).alias("is_post"), *_DETECTION_COLUMNS
        ),
        allowMissingColumns=True,
    )

    def join_events(post_side: DataFrame, detection_side: DataFrame) -> DataFrame:
        posts_df = post_side.filter("is_post").select(
            *POST_KEY, *_POST_COLUMNS, F.col("loaded").alias("at")
        )
        detections_df = detection_side.filter("NOT is_post").select(
            *POST_KEY, *_DETECTION_COLUMNS, "loaded"
        )
        is_in_window = F.abs(F.col("loaded") - F.col("at")) <= window_micros
        return (
            detections_df.join(posts_df, POST_KEY)
            .filter(is_in_window)
            .select(*POST_DETECTIONS.columns)
        )

    def join_batch(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, batch_id: int
    ) -> None:
        state = warehouse.read(JOIN_STATE)
        if is_compaction_batch(batch_id):
            new_events = materialize(batch_df)
            step.replace(
                JOIN_STATE,
                _drop_expired_state(state.unionByName(new_events), retention_micros),
            )
        else:
            new_events = step.append(JOIN_STATE, batch_df)
        min_loaded = new_events.agg(F.min("loaded")).first()[0] or 0
        recent_state = state.filter(F.col("loaded") >= min_loaded - window_micros)
        # Join new posts with all detections, and buffered posts with new detections only.
        step.append(
            POST_DETECTIONS,
            join_events(new_events, recent_state.unionByName(new_events)).union(
                join_events(recent_state, new_events)
            ),
        )

    return start_stream(
        events, warehouse_root, POST_DETECTIONS.name, join_batch, every=every
    )


def _drop_expired_state(state: DataFrame, retention_micros: int) -> DataFrame:
    """Drop rows more than ``retention_micros`` behind the other stream's latest load time."""
    max_loaded_by_side = dict(state.groupBy("is_post").agg(F.max("loaded")).collect())
    if len(max_loaded_by_side) < 2:
        return state
    other_side_max = F.when(F.col("is_post"), max_loaded_by_side[False]).otherwise(
        max_loaded_by_side[True]
    )
    return state.filter(F.col("loaded") >= other_side_max - retention_micros)
