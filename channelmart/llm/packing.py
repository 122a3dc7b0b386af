"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are sorted by length and assigned to shards round-robin, so every shard has the same length
distribution regardless of the corpus. Each shard is packed by an island-model grouping genetic
algorithm. Each island is a Spark group, and between epochs a shuffle migrates its best packing to
the next island in the shard. The search uses only lengths, not texts or token ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmart.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    slice_text_batches,
)
from channelmart.llm.bin_evolution import Island
from channelmart.llm.columns import text_or_empty
from channelmart.llm.tokens import BYTES_PER_CALL, END_ID, ID_TYPE, broadcast_encoder
from channelmart.operators.ordering import with_position
from channelmart.session import materialize, get_shuffle_partitions

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_INDIVIDUAL_SCHEMA = (
    "shard bigint, island int, rank int, bins int, sizes array<int>, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm.

    Each shard wastes half a sequence on average, so larger shards pack more efficiently.
    """

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = 0


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode each ``text`` with a tokenizer definition, splitting any longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's first piece can be shorter than ``capacity``. Each row is treated
    as a document, even if its id is null or duplicated. Null or empty text encodes to just the end
    id. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BYTES_PER_CALL):
            yield _build_piece_batch(
                batch["doc_id"], get_encoder().encode(batch["text"]), capacity
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Input columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties in length are broken by id and piece, and duplicate rows
    are each packed. No shard uses more sequences than it would with best-fit decreasing. Empty
    input gives an empty result.
    """
    columns = [F.monotonically_increasing_id().alias("row"), F.struct("*").alias("p")]
    indexed = materialize(pieces.drop("sequence_id", "offset").select(*columns))
    is_valid_length = F.coalesce(F.col("p.length").between(1, capacity), F.lit(False))
    n_pieces, n_invalid = indexed.agg(
        F.count("*"), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces are not from 1 to {capacity} ids long")

    sort_columns = ["length", "doc_id", "piece", "row"]
    ranked = with_position(
        indexed.select("p.length", "p.doc_id", "p.piece", "row"), sort_columns, "rank"
    )
    n_shards = max(math.ceil(n_pieces / config.shard_pieces), 1)
    items = ranked.select(
        "row",
        F.col("length").cast("int"),
        (F.col("rank") % n_shards).alias("shard"),
        F.expr(f"rank div {n_shards}").alias("item"),
    )
    bins = _find_best_packings(items, n_shards, capacity, config).select(
        "shard", F.posexplode("packing").alias("item", "bin")
    )
    sequence_id = F.col("bin").cast("bigint") * n_shards + F.col("shard")
    end_offset = F.sum("length").over(
        Window.partitionBy(sequence_id).orderBy(F.desc("item"))
    )
    assignments = items.join(bins, ["shard", "item"]).select(
        "row",
        sequence_id.alias("sequence_id"),
        (end_offset - F.col("length")).alias("offset"),
    )
    return indexed.join(assignments, "row").select("p.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for an attention mask.

    ``pieces`` holds each segment's piece index within its document. Group size is bounded by the
    sequence capacity, so the collected lists stay small.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.piece").alias("pieces"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int
) -> pa.RecordBatch:
    data, byte_offsets = to_byte_buffer(encoded)
    lengths = np.diff(byte_offsets) // ID_TYPE.itemsize
    piece_counts = -(-lengths // capacity)
    row_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = (
        np.arange(len(row_indices)) - sizes_to_offsets(piece_counts)[row_indices]
    )
    end = (
        lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    ids = from_byte_buffer(data, sizes_to_offsets(end - start) * ID_TYPE.itemsize).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(row_indices),
        piece_indices.astype(np.int32),
        start,
        end - start,
        ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _find_best_packings(
    items: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``shard``, as an array of each item's bin."""
    # Items were numbered by length, so sorting the lengths restores their order.
    individuals = (
        items.groupBy("shard")
        .agg(F.sort_array(F.collect_list("length")).alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        )
    )
    n_partitions = min(get_shuffle_partitions(items), 2 * n_shards * config.islands)
    for epoch in range(config.epochs):
        if epoch:
            next_island = (F.col("island") + 1) % config.islands
            target_islands = F.array("island", F.when(F.col("rank") == 0, next_island))
            individuals = individuals.withColumn(
                "island", F.explode(F.array_compact(target_islands))
            )
        islands = individuals.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_step(epoch, capacity, config), _INDIVIDUAL_SCHEMA
        )
    best_packing = F.min_by("packing", F.struct("bins", "rank", "island"))
    return individuals.groupBy("shard").agg(best_packing.alias("packing"))


def _make_epoch_step(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that evolves one island for one epoch.

    Its result is deterministic regardless of row order or task retries.
    """

    def evolve(individuals: pa.Table) -> pa.Table:
        shard_id = individuals["shard"][0].as_py()
        island_id = individuals["island"][0].as_py()
        sizes = individuals["sizes"][0].values.to_numpy()
        island = Island(sizes, capacity, [config.seed, shard_id, island_id, epoch])
        if epoch:
            packings = [packing.values.to_numpy() for packing in individuals["packing"]]
            packings.sort(key=np.ndarray.tobytes)
        else:
            packings = island.founders(config.population)
        packings = island.evolve(packings, config.population, config.generations)
        n_packings = len(packings)
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "shard": np.full(n_packings, shard_id, np.int64),
                "island": np.full(n_packings, island_id, np.int32),
                "rank": np.arange(n_packings, dtype=np.int32),
                "bins": pa.array(
                    [packing.max() + 1 for packing in packings], pa.int32()
                ),
                "sizes": pa.array([sizes] * n_packings, int_list_type),
                "packing": pa.array(
                    [packing.astype(np.int32) for packing in packings], int_list_type
                ),
            }
        )

    return evolve
