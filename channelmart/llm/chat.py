"""Convert chat logs to training text using only DataFrame operations.

A service that logs the full history with every request stores each conversation many times, one
turn longer each time. A rolling hash identifies every prefix of every conversation, and an anti
join drops conversations that are a prefix of another. Until rendering, only hashes are shuffled.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm.columns import prefix_scan, text_or_empty
from channelmart.operators.ordering import OrderedGroups
from channelmart.session import configure, materialize

PART_TURNS = 1024

_TURN_KEY = ["conv_id", "place"]
_HASH_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns count toward the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_conversations(
    turns_df: DataFrame, part_turns: int = PART_TURNS
) -> DataFrame:
    """Drop conversations that duplicate another or are a prefix of a longer one.

    Returns ``conv_id``, ``position``, ``role`` and ``text`` for each remaining turn. Conversations
    are compared by role and text; among exact duplicates, the smallest ID is kept. Turn numbers
    are used only for ordering, with nulls last and ties broken by a digest.

    Duplicate rows count once, null text becomes empty, a null role becomes ``unknown``, and rows
    with a null ``conv_id`` are dropped. Other columns are ignored, and empty input gives an empty
    result. Each task hashes a conversation in chunks of ``part_turns`` turns.
    """
    configure(turns_df.sparkSession)
    role = F.coalesce("role", F.lit("unknown"))
    digest = F.unhex(F.md5(F.concat(F.md5(role), text_or_empty())))
    sort_key = F.struct(
        F.col("turn").isNull().alias("is_late"), "turn", digest.alias("digest")
    )
    normalized_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text_or_empty()
    )
    keys_df = materialize(normalized_df.select(*_TURN_KEY).distinct())
    numbered_df = OrderedGroups(keys_df, ["conv_id"], ["place"]).annotate(
        keys_df, numbered=True
    )
    prefixes_df = materialize(_with_prefix_hashes(numbered_df, part_turns))

    deduped_df = (
        prefixes_df.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes_df = (
        prefixes_df.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    )
    # Materialize first, or Spark would run the join before aggregating duplicate conversations.
    retained_ids_df = materialize(
        materialize(deduped_df)
        .join(proper_prefixes_df, _HASH_COLUMNS, "anti")
        .select("conv_id")
    )
    positions_df = prefixes_df.select(*_TURN_KEY, "position").join(
        retained_ids_df, "conv_id", "semi"
    )
    return (
        normalized_df.dropDuplicates(_TURN_KEY)
        .join(positions_df, _TURN_KEY)
        .select("conv_id", "position", "role", "text")
    )


def render_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render the output of ``deduplicate_conversations`` as one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``text`` and ``loss_spans``. Each span holds the ``start`` and
    ``end`` code point offsets of a trained turn's text, including its closing delimiter. Offsets
    are computed from lengths, so delimiters inside the text do not affect them. If ``part_turns``
    is set, each conversation is split into rows of up to that many turns, numbered by ``part``.
    """
    group_keys = ["conv_id", "part"] if part_turns else ["conv_id"]
    if part_turns:
        turns_df = turns_df.withColumn(
            "part", F.expr(f"position div {part_turns}").cast("int")
        )
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    turn = F.struct(
        "position",
        F.concat(header, "text", F.lit(template.after_text)).alias("rendered"),
        (F.length("text") + len(template.after_text)).alias("spoken"),
        (F.col("role") == template.trained_role).alias("is_trained"),
    )
    grouped_df = turns_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        span = F.struct((end - turn["spoken"]).alias("start"), end.alias("end"))
        return F.when(turn["is_trained"], span)

    end_offsets = prefix_scan(
        F.transform("turns.rendered", lambda text: F.length(text)), operator.add
    )
    return grouped_df.select(
        *group_keys,
        F.size("turns").alias("n_turns"),
        F.array_join("turns.rendered", "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _with_prefix_hashes(numbered_df: DataFrame, part_turns: int) -> DataFrame:
    """Add a 128-bit hash of the conversation prefix ending at each turn.

    The prefix hash is the cumulative XOR of per-turn hashes of position and content. XOR is
    associative, so each chunk is hashed independently and combined with earlier chunks' totals.
    """
    position = F.col("group_index")
    turn_hashes_df = materialize(
        numbered_df.select(
            *_TURN_KEY,
            position.alias("position"),
            F.expr(f"group_index div {part_turns}").alias("part"),
            (position == F.col("group_size") - 1).alias("is_last"),
            (F.col("group_size") > part_turns).alias("is_long"),
            *(
                F.xxhash64(F.lit(col), position, "place.digest").alias(col)
                for col in _HASH_COLUMNS
            ),
        )
    )
    carry_window = Window.partitionBy("conv_id").orderBy("part")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        turn_hashes_df.filter("is_long")
        .groupBy("conv_id", "part")
        .agg(
            *(
                F.bit_xor(F.bit_xor(col)).over(carry_window).alias(f"{col}_carry")
                for col in _HASH_COLUMNS
            )
        )
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    prefix_hashes = {
        col: F.bit_xor(col)
        .over(part_window)
        .bitwiseXOR(F.coalesce(f"{col}_carry", F.lit(0)))
        for col in _HASH_COLUMNS
    }
    prefixes_df = turn_hashes_df.join(
        carry_df, ["conv_id", "part"], "left"
    ).withColumns(prefix_hashes)
    return prefixes_df.select(*_TURN_KEY, "position", "is_last", *_HASH_COLUMNS)
