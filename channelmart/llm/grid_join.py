"""Finding near-duplicate embeddings by an epsilon grid order join (Böhm and others, 2001).

On the unit sphere a cosine threshold is a distance, epsilon. Vectors are sorted by their cells in a
grid of that width on the leading principal axes. Two intervals of that sequence can only link if
their bounding boxes lie within epsilon, so intervals are split recursively and distant pairs are
skipped: by joins down to blocks, and inside a task from there on. No link is lost. How much is
skipped depends on how much of the spread lies along the leading axes.

Each block is stored once. Only the numbers of the block pairs that remain are dealt to tasks, which
read their blocks themselves, so a vector is not shuffled once for each block that it meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.blocks import BlockStore
from channelmart.llm.grid_intervals import (
    Grid,
    Interval,
    find_leaf_links,
    find_candidate_leaf_pairs,
)
from channelmart.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    distinct_nodes,
    link_classes,
)
from channelmart.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    to_lists,
    to_matrix,
    normalize_rows,
)
from channelmart.operators.ordering import with_position
from channelmart.session import configure, materialize, get_shuffle_partitions

_FAN_OUT = 8
# A task holds the blocks of one square of tiles at a time, at most twice this many.
_SQUARE_SIDE = 4


def grid_join(
    embeddings: DataFrame,
    threshold: float = 0.95,
    axes: int = 16,
    block_vectors: int = 4096,
) -> DataFrame:
    """For every row its ``vec_id``, ``n_links``, ``component_id`` and whether it is ``kept``.

    Two rows link if the cosine of their ``embedding``, in double precision, reaches the threshold.
    ``component_id`` is the smallest id that a row reaches over links, and rows of that id are kept.

    Null, empty and zero vectors, and those with a null or non-finite component, link with nothing.
    Shorter vectors are padded with zeros. Repeated rows link with each other. A null id takes
    part, but names no component and is not kept. Other columns are ignored, and an empty table
    gives an empty result. ``axes`` and ``block_vectors`` affect only the speed.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    configure(embeddings.sparkSession)
    digest = F.struct(
        *(F.xxhash64(F.lit(n), "embedding").alias(f"h{n}") for n in range(2))
    )
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid_vector(), digest).alias("digest"),
        F.struct("embedding").alias("content"),
    )
    nodes = distinct_nodes(rows)
    count, width = get_count_and_dimension(nodes)
    grid = Grid(_principal_axes(nodes, width)[:, :axes], threshold)

    nodes = _sort_by_grid_cell(nodes, grid).withColumn(
        "block", F.expr(f"node div {block_vectors}")
    )
    blocks = BlockStore.store(
        nodes.select("block", "node", "copies", "embedding"), "block"
    )
    tiles = find_candidate_block_pairs(
        nodes, math.ceil(count / block_vectors), grid.axes.shape[1], grid.epsilon
    )
    return link_classes(rows, nodes, _join_tiles(tiles, blocks, grid)).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("kept"),
    )


def find_candidate_block_pairs(
    points: DataFrame, blocks: int, axes: int, epsilon: float
) -> DataFrame:
    """The pairs ``one <= other`` of blocks whose boxes of ``coordinates`` lie within epsilon."""

    def box(low: str, high: str) -> list[Column]:
        return [
            F.array(*(F.min(F.col(low)[axis]) for axis in range(axes))).alias("low"),
            F.array(*(F.max(F.col(high)[axis]) for axis in range(axes))).alias("high"),
        ]

    def squared_gap(axis: Column) -> Column:
        above = F.col("one_low")[axis] - F.col("other_high")[axis]
        below = F.col("other_low")[axis] - F.col("one_high")[axis]
        return F.greatest(above, below, F.lit(0.0)) ** 2

    every_axis = F.sequence(F.lit(0), F.lit(axes - 1))
    gap = F.aggregate(
        every_axis, F.lit(0.0), lambda total, axis: total + squared_gap(axis)
    )
    boxes = materialize(points.groupBy("block").agg(*box("coordinates", "coordinates")))
    whole = points.sparkSession.range(min(blocks, 1), numPartitions=1)
    pairs = whole.selectExpr("id AS one", "id AS other")
    span = 1
    while span < blocks:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        intervals = boxes.groupBy(F.expr(f"block div {span}")).agg(*box("low", "high"))
        for side in ("one", "other"):
            first_child = F.col(side) * _FAN_OUT
            children = F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            named = intervals.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(named, side)
        pairs = (
            pairs.filter("one <= other")
            .filter(gap <= epsilon**2)
            .select("one", "other")
        )
    return materialize(pairs)


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of all unit vectors as columns, the one of largest spread first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            units = normalize_rows(to_matrix(batch["embedding"], width))
            with_ones = np.column_stack([units, np.ones(len(units))])
            total += with_ones.T @ with_ones
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial = vectors.select("embedding").mapInArrow(
        moments, "cell bigint, moment double"
    )
    summed = partial.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    total = np.zeros((width + 1, width + 1))
    total.flat[summed["cell"].to_numpy()] = summed["moment"].to_numpy()
    sums = total[-1, :-1]
    count = max(total[-1, -1], 1)
    return np.linalg.eigh(total[:-1, :-1] - np.outer(sums, sums) / count).eigenvectors[
        :, ::-1
    ]


def _sort_by_grid_cell(nodes: DataFrame, grid: Grid) -> DataFrame:
    """The nodes with their ``coordinates``, numbered anew in the order of their cells."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_lists(normalize_rows(to_matrix(vectors, len(grid.axes))) @ grid.axes)

    points = nodes.withColumn("coordinates", project("embedding"))
    cell = F.transform("coordinates", lambda x: F.floor(x / grid.epsilon))
    placed = with_position(
        points.withColumn("cell", cell), ["cell", "node"], "position"
    )
    return placed.drop("node", "cell").withColumnRenamed("position", "node")


def _join_tiles(tiles: DataFrame, blocks: BlockStore, grid: Grid) -> DataFrame:
    """The tallies of all tiles. Each task gets an equal run of them, and tallies it by squares."""

    def join_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(2 * _SQUARE_SIDE)
        def load(block: int) -> tuple[pa.Table, Interval]:
            rows = blocks.read(block).sort_by("node")
            vectors = to_matrix(rows["embedding"], len(grid.axes))
            return rows.select(["node", "copies"]), grid.interval(
                rows["node"][0].as_py(), vectors
            )

        def join_square(pairs: list[tuple[int, int]]) -> pa.Table:
            members, intervals = {}, {}
            for block in sorted(set(chain(*pairs))):
                members[block], intervals[block] = load(block)
            square = pa.concat_tables(members.values())
            tally = LinkAccumulator(square)
            nodes = square["node"].to_numpy()
            for one, other in pairs:
                for leaves in find_candidate_leaf_pairs(
                    intervals[one], intervals[other]
                ):
                    tally.add(*map(nodes.searchsorted, find_leaf_links(*leaves)))
            return tally.table()

        run = (tile for batch in batches for tile in batch.to_pylist())
        for _, in_square in groupby(run, itemgetter("square")):
            yield from join_square(
                list(map(itemgetter("one", "other"), in_square))
            ).to_batches()

    corner = F.expr(f"array(one div {_SQUARE_SIDE}, other div {_SQUARE_SIDE})")
    order = ["square", "one", "other"]
    runs = tiles.withColumn("square", corner).repartitionByRange(
        get_shuffle_partitions(tiles), *order
    )
    return materialize(
        runs.sortWithinPartitions(*order).mapInArrow(join_run, LINK_COUNTS_SCHEMA)
    )
