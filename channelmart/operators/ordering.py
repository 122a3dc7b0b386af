"""Skew-safe row numbering, lag/lead, top-N and medians that spread hot groups across tasks."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelmart.operators.skew import HotKeys, get_hot_key_threshold, join_lookup
from channelmart.session import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked by ``order``.

    Spark also applies a constant limit of up to 1,000 before the shuffle, so a hot group shuffles
    at most ``limit`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("_rank", rank).filter(F.col("_rank") <= limit)
    return (
        top_df.withColumnRenamed("_rank", rank_as) if rank_as else top_df.drop("_rank")
    )


def with_position(
    df: DataFrame, order: Sequence[str], output_col: str, weight: str | None = None
) -> DataFrame:
    """Add each row's zero-based global position, or the total ``weight`` of all preceding rows.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one total per
    partition is collected to the driver, to convert local positions into global ones.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    partitioned_df = materialize(sorted_df.withColumns(id_cols))
    partition_totals = dict(
        partitioned_df.groupBy("_slice").agg(F.sum(weight or F.lit(1))).collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))

    if weight:
        partition_window = Window.partitionBy("_slice").orderBy("_id")
        local_position = F.sum(weight).over(partition_window) - F.col(weight)
    else:
        local_position = _row_in_partition(F.col("_id"))
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return partitioned_df.withColumn(output_col, offset + local_position).drop(
        "_slice", "_id"
    )


def with_new_ids(df: DataFrame, last_id: int, output_col: str) -> DataFrame:
    """Assign unique, non-consecutive ids greater than ``last_id`` without a shuffle.

    The partition id occupies the low bits, so each load consumes little of the id range.
    """
    row_index = _row_in_partition(F.monotonically_increasing_id())
    return df.select(
        (last_id + 1 + F.shiftleft(row_index, 21) + F.spark_partition_id()).alias(
            output_col
        ),
        "*",
    )


def _row_in_partition(increasing_id: Column) -> Column:
    return increasing_id.bitwiseAND(2**33 - 1)


class OrderedGroups:
    """Window functions over groups of any size, such as the posts of a channel in time order.

    Regular groups use a standard window. Hot groups are sorted across the cluster and split into
    blocks that overlap by the maximum lag or lead offset.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        """Detect hot groups from ``df``. ``order`` must have no ties within a group."""
        self._keys, self._order = list(keys), list(order)
        self._hot_keys = HotKeys(df, keys)

    def annotate(
        self,
        df: DataFrame,
        build_columns: WindowColumns = lambda window: {},
        *,
        reach: int = 1,
        numbered: bool = False,
    ) -> DataFrame:
        """Add the columns of ``build_columns(window)``, which may lag or lead up to ``reach`` rows.

        If ``numbered``, also add each row's zero-based ``group_index`` and its ``group_size``.
        """
        regular_df, hot_df = self._hot_keys.split(df)
        group_window = Window.partitionBy(*self._keys)
        ordered_window = group_window.orderBy(*self._order)
        window_cols = build_columns(ordered_window)
        if numbered:
            window_cols["group_index"] = (
                F.row_number().over(ordered_window).cast("bigint") - 1
            )
            window_cols["group_size"] = F.count("*").over(group_window)
        result_df = regular_df.withColumns(window_cols)
        if self._hot_keys:
            result_df = result_df.unionByName(
                self._in_blocks(hot_df, build_columns, reach, numbered)
            )
        return result_df

    def _in_blocks(
        self, df: DataFrame, build_columns: WindowColumns, reach: int, numbered: bool
    ) -> DataFrame:
        df = with_position(df, self._keys + self._order, "_position")
        if numbered:
            group_stats_df = df.groupBy(*self._keys).agg(
                F.min("_position").alias("_start"), F.count("*").alias("group_size")
            )
            df = join_lookup(df, group_stats_df, self._keys)
            df = df.withColumn("group_index", F.col("_position") - F.col("_start"))

        block_size = max(get_hot_key_threshold(df.sparkSession), reach)
        lag_block, current_block, lead_block = (
            F.expr(f"(_position + {offset}) div {block_size}")
            for offset in (-reach, 0, reach)
        )
        window_cols = build_columns(
            Window.partitionBy(*self._keys, "_block").orderBy("_position")
        )
        if window_cols:
            blocks = F.explode(
                F.array_distinct(F.array(lag_block, current_block, lead_block))
            )
            df = df.withColumn("_block", blocks).withColumns(window_cols)
            df = df.filter(F.col("_block") == current_block)
        return df.drop("_position", "_start", "_block")


def agg_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Group by ``keys`` and compute the exact median of a non-null column, plus any ``aggregates``.

    Spark's ``median`` holds all of a group's values in memory, so the medians of hot groups are
    computed from cumulative counts over their sorted values instead.
    """
    keys = list(keys)
    hot_keys = HotKeys(df, keys)
    regular_df, hot_df = hot_keys.split(df)
    result_df = regular_df.groupBy(*keys).agg(
        F.median(value_col).alias(output_col), *aggregates
    )
    if not hot_keys:
        return result_df
    hot_medians_df = _sorted_median(hot_df, keys, value_col, output_col)
    if aggregates:
        hot_medians_df = hot_medians_df.join(
            hot_df.groupBy(*keys).agg(*aggregates), keys
        )
    return result_df.unionByName(hot_medians_df)


def _sorted_median(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = with_position(
        value_counts_df, [*keys, value_col], "_before", weight="_rows"
    )
    median_positions_df = cumulative_df.groupBy(*keys).agg(
        F.expr("min(_before) + (sum(_rows) - 1) div 2").alias("_lower"),
        F.expr("min(_before) + sum(_rows) div 2").alias("_upper"),
    )
    covers_median = F.expr("_before <= _upper AND _before + _rows > _lower")
    middle_values_df = join_lookup(cumulative_df, median_positions_df, keys).filter(
        covers_median
    )
    return middle_values_df.groupBy(*keys).agg(
        F.avg(F.col(value_col).cast("double")).alias(output_col)
    )
