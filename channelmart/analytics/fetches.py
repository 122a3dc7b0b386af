"""Track edits, deletions and view growth across repeated fetches of the same posts.

A fetch is the set of rows exported for one channel at one ``scraped_at``. Duplicate rows are
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from channelmart.operators.marts import channel_type
from channelmart.operators.ordering import OrderedGroups, top_per_group
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize
from channelmart.tables import POST_KEY


def post_edit_history(exports: DataFrame) -> DataFrame:
    """Return every version of each post's text, with its validity period and fetch count."""
    post_groups = OrderedGroups(exports, POST_KEY, ["scraped_at"])
    snapshots = post_groups.annotate(
        exports.select(*POST_KEY, "scraped_at", "message_text").distinct(),
        lambda window: {"previous_text": F.lag("message_text").over(window)},
        numbered=True,
    )
    is_edit = ~F.col("message_text").eqNullSafe(F.col("previous_text"))
    version_starts = snapshots.filter((F.col("group_index") == 0) | is_edit).select(
        *POST_KEY,
        "scraped_at",
        "message_text",
        (F.col("group_size") - F.col("group_index")).alias("fetches_left"),
    )
    versions = post_groups.annotate(
        version_starts,
        lambda window: {
            "valid_to": F.lead("scraped_at").over(window),
            "fetches": F.col("fetches_left")
            - F.lead("fetches_left", default=0).over(window),
        },
        numbered=True,
    )
    return versions.select(
        *POST_KEY,
        (F.col("group_index") + 1).cast("int").alias("version_number"),
        "message_text",
        F.col("scraped_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "fetches",
    )


def view_growth_curve(exports: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Compute views gained per hour between consecutive fetches, by channel type and post age."""
    is_valid = (F.col("views") >= 0) & (F.col("message_date") <= F.col("scraped_at"))
    snapshots = exports.filter(is_valid).select(
        *POST_KEY, "scraped_at", "message_date", "views"
    )
    intervals = OrderedGroups(snapshots, POST_KEY, ["scraped_at"]).annotate(
        snapshots.distinct(),
        lambda window: {
            "gain": F.lead("views").over(window) - F.col("views"),
            "until": F.lead("scraped_at").over(window),
        },
    )
    age_days = F.floor(micros_between("message_date", "scraped_at") / MICROS_PER_DAY)
    capped_age = F.least(age_days, F.lit(max_age_days))
    # Sum as decimal: roughly 100 million days in microseconds would overflow a bigint.
    micros = F.sum(micros_between("scraped_at", "until").cast("decimal(28,0)"))
    hours = micros.cast("double") / MICROS_PER_HOUR
    return (
        channel_type(intervals.filter(F.col("until").isNotNull()))
        .groupBy("channel_type", capped_age.cast("int").alias("age_days"))
        .agg(
            F.count("*").alias("intervals"),
            F.sum("gain").alias("views_gained"),
            (F.sum("gain") / hours).alias("views_per_hour"),
        )
    )


def deleted_posts(exports: DataFrame, fan_out: int = 64) -> DataFrame:
    """Return posts that are missing from a later fetch even though it includes older posts.

    Comparing each post with every later fetch would be quadratic. Instead, a channel's fetches are
    numbered and indexed in a tree whose nodes store the earliest message date under each of their
    ``fan_out`` children. Each post's cursor traverses up and down the tree, one join per level.
    """
    fetches = materialize(
        exports.groupBy("channel_name", "scraped_at").agg(
            F.min("message_date").alias("reach")
        )
    )
    channel_groups = OrderedGroups(fetches, ["channel_name"], ["scraped_at"])
    fetches = materialize(channel_groups.annotate(fetches, numbered=True))
    fetch_index = fetches.select(
        "channel_name", "scraped_at", F.col("group_index").alias("cursor")
    )

    levels = _build_fetch_coverage_tree(fetches, fan_out)
    latest_snapshots = top_per_group(exports, POST_KEY, [F.desc("scraped_at")], 1)
    posts = latest_snapshots.filter(F.col("message_date").isNotNull())
    posts = posts.join(fetch_index, ["channel_name", "scraped_at"]).select(
        *POST_KEY,
        "message_date",
        F.col("scraped_at").alias("last_seen"),
        (F.col("cursor") + 1).alias("cursor"),
    )
    for level in [*range(len(levels)), *reversed(range(len(levels) - 1))]:
        posts = _advance_cursors(posts, levels[level], fan_out**level, fan_out)

    fetch_times = fetch_index.withColumnRenamed("scraped_at", "missing_since")
    join_keys = [*POST_KEY, "last_seen"]
    deleted = posts.join(fetch_times, ["channel_name", "cursor"]).select(
        *join_keys, "missing_since"
    )
    # Join the message text back last to avoid shuffling it during the tree search.
    enriched = join_lookup(
        exports.withColumnRenamed("scraped_at", "last_seen"), deleted, join_keys
    )
    return enriched.select(
        *POST_KEY, "message_date", "message_text", "views", "last_seen", "missing_since"
    ).distinct()


def _build_fetch_coverage_tree(fetches: DataFrame, fan_out: int) -> list[DataFrame]:
    """Return the nodes of each tree level, bottom-up, ending with one root per channel."""
    max_fetches = fetches.agg(F.max("group_size")).first()[0] or 0
    children = fetches.select(
        "channel_name", F.col("group_index").alias("node"), "reach"
    )
    levels = []
    while not levels or fan_out ** len(levels) < max_fetches:
        child = F.struct(F.col("node").alias("number"), "reach")
        parents = children.groupBy(
            "channel_name", F.expr(f"node div {fan_out}").alias("node")
        )
        children = materialize(
            parents.agg(
                F.min("reach").alias("reach"), F.collect_list(child).alias("children")
            )
        )
        levels.append(children)
    return levels


def _advance_cursors(
    posts: DataFrame, nodes: DataFrame, child_span: int, fan_out: int
) -> DataFrame:
    """Advance each cursor to the next child of its node with a message older than the post.

    If no child qualifies, the cursor moves past the node's last child.
    """
    node = F.expr(f"cursor div {child_span * fan_out}")
    with_nodes = posts.withColumn("node", node).join(nodes, ["channel_name", "node"])
    covering_children = F.filter(
        "children",
        lambda child: ((child["number"] + 1) * child_span > F.col("cursor"))
        & (child["reach"] < F.col("message_date")),
    )
    next_child = F.coalesce(
        F.array_min(covering_children["number"]), (F.col("node") + 1) * fan_out
    )
    advanced = with_nodes.withColumn(
        "cursor", F.greatest("cursor", next_child * child_span)
    )
    return advanced.select(*posts.columns)
