"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

One frame per document allows random access. The dictionary improves compression for documents
that are too short to compress well on their own. A store is a folder with:

``dictionary.zstd``  the dictionary; empty if there was too little training data.
``shards/*.bin``     a header (magic, bytes per id, SHA-256 of the dictionary), then one frame of
                     little-endian ids per document, in ascending ``doc_id`` order.
``documents/``       Parquet: each document's shard, byte offset, byte length and token offset.
``manifest/``        Parquet: each shard's file and starting token offset. It is written last.

Each task attempt writes its own file, and only files listed in the manifest are committed, so
partial output from a lost executor is never visible to readers.
"""

from __future__ import annotations

import hashlib
import logging
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm.batches import slice_text_batches
from channelmart.llm.columns import text_or_empty
from channelmart.llm.tokens import (
    BYTES_PER_CALL,
    END_ID,
    ID_TYPE,
    Encoder,
    broadcast_encoder,
)
from channelmart.operators.ordering import with_position
from channelmart.session import get_shuffle_partitions
from channelmart.sources.folders import Folder
from channelmart.sources.walk import to_arrow_uri

log = logging.getLogger(__name__)

_HEADER = "<8sB32s"
_MAGIC = b"TOKZSTD1"
_SLICE_BYTES = 1024
# The minimum sample count and dictionary size in bytes that zstandard needs for training.
_FEWEST_SAMPLES, _SMALLEST_DICTIONARY = 8, 256
_BYTES_PER_READ = 2**20
_DOCUMENTS = """
    doc_id bigint, shard int, file string, byte_offset bigint, n_bytes bigint,
    start_in_shard bigint, n_tokens bigint
"""


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int = END_ID,
    dictionary_bytes: int = 64 * 2**10,
    sample_slices: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize every ``text`` with the ``tokenizer`` definition and write a new store to ``folder``.

    The dictionary is trained on at most ``sample_slices`` slices of up to a kilobyte, sampled from
    texts of any length. Training is skipped, with a warning, only for a corpus of a few kilobytes.

    Every row is stored as a document, including duplicates. A null or empty text is stored as just
    the end id, and a very long text is still one frame. Null ids sort first, and rows with the same
    id are ordered by text. Other columns are ignored, and an empty table produces an empty store.
    """
    spark = documents.sparkSession
    uri = Folder(spark, folder).uri
    arrow_uri = to_arrow_uri(uri)
    fs, root = FileSystem.from_uri(arrow_uri)
    if fs.get_file_info(f"{root}/dictionary.zstd").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a token store")

    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    dictionary = _train_dictionary(
        Encoder(tokenizer, end_id),
        _sample_slices(texts, sample_slices),
        dictionary_bytes,
    )
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as file:
        file.write(dictionary)
    get_encoder = broadcast_encoder(spark, tokenizer, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield from _write_shard(
                chain([first], batches), arrow_uri, get_encoder(), dictionary, level
            )

    # A text prefix preserves the sort order and keeps the sample of range bounds small.
    partitioned = texts.repartitionByRange(
        get_shuffle_partitions(texts), "doc_id", F.left("text", F.lit(64))
    )
    index = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _DOCUMENTS
    )
    index.write.parquet(f"{uri}/documents")

    shards = (
        _read_index(spark, uri)
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    manifest = with_position(shards, ["shard"], "shard_start", weight="n_tokens")
    digest = hashlib.sha256(dictionary).hexdigest()
    manifest.withColumn("dictionary_sha256", F.lit(digest)).write.parquet(
        f"{uri}/manifest"
    )


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids``.

    ``where`` is a predicate on ``doc_id``, ``start`` or ``n_tokens``. Only the frames of matching
    documents are read. The read fails if a shard was written with a different dictionary or a
    frame is corrupt.
    """
    uri = Folder(spark, folder).uri
    manifest = spark.read.parquet(f"{uri}/manifest").select("shard", "shard_start")
    index = _read_index(spark, uri).join(manifest, "shard")
    index = index.withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
    if where is not None:
        index = index.filter(where)
    frames = (
        index.select("doc_id", "start", "file", "byte_offset", "n_bytes")
        .withColumn("stretch", F.expr(f"byte_offset div {_BYTES_PER_READ}"))
        .repartition(get_shuffle_partitions(index), "file", "stretch")
        .sortWithinPartitions("file", "byte_offset")
    )
    arrow_uri = to_arrow_uri(uri)
    return frames.mapInArrow(
        lambda batches: _read_frames(batches, arrow_uri),
        "doc_id bigint, start bigint, ids binary",
    )


def _read_index(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS).parquet(f"{uri}/documents")


def _storage_dtype(encoder: Encoder) -> np.dtype:
    return np.dtype("<u2") if encoder.largest_id < 2**16 else ID_TYPE


def _serialize(encoder: Encoder, texts: pa.Array) -> list[bytes]:
    dtype = _storage_dtype(encoder)
    encoded = encoder.encode(texts).to_pylist()
    return [np.frombuffer(ids, ID_TYPE).astype(dtype).tobytes() for ids in encoded]


def _sample_slices(texts: DataFrame, count: int) -> pa.Array:
    """Sample at most ``count`` text slices. Duplicate rows are sampled independently."""
    slices_per_text = F.ceil(F.octet_length("text") / _SLICE_BYTES).cast("int")
    total_slices = texts.agg(F.sum(slices_per_text)).first()[0] or 1
    slice_positions = F.posexplode(F.array_repeat(F.lit(0), slices_per_text))
    exploded = texts.select(F.col("text").cast("binary")).select(
        "text", slice_positions
    )
    candidates = exploded.sample(min((1.1 * count + 50) / total_slices, 1.0), seed=0)
    text_slice = F.substr(
        "text", F.col("pos") * _SLICE_BYTES + 1, F.lit(_SLICE_BYTES)
    ).cast("string")
    sample = candidates.select(F.make_valid_utf8(text_slice).alias("text")).orderBy(
        F.xxhash64("text")
    )
    return sample.limit(count).toArrow()["text"].combine_chunks()


def _train_dictionary(encoder: Encoder, texts: pa.Array, size: int) -> bytes:
    samples = _serialize(encoder, texts)
    size = min(size, sum(map(len, samples)) // 10)
    if len(samples) < _FEWEST_SAMPLES or size < _SMALLEST_DICTIONARY:
        log.warning(
            "the corpus is too small to train a dictionary on, and is stored without one"
        )
        return b""
    return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    bytes_per_id = _storage_dtype(encoder).itemsize
    file_name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, root = FileSystem.from_uri(uri)
    tokens_written = 0
    with fs.open_output_stream(f"{root}/shards/{file_name}") as file:
        file.write(
            struct.pack(
                _HEADER, _MAGIC, bytes_per_id, hashlib.sha256(dictionary).digest()
            )
        )
        for batch in slice_text_batches(batches, BYTES_PER_CALL):
            serialized = _serialize(encoder, batch["text"])
            frames = [compressor.compress(ids) for ids in serialized]
            n_bytes = np.array([len(frame) for frame in frames])
            n_tokens = np.array([len(ids) // bytes_per_id for ids in serialized])
            entries = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "file": pa.repeat(file_name, len(batch)),
                "byte_offset": file.tell() + np.cumsum(n_bytes) - n_bytes,
                "n_bytes": n_bytes,
                "start_in_shard": tokens_written + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
            }
            file.write(b"".join(frames))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(entries)


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/dictionary.zstd") as file:
        dictionary = file.read()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (file_name, _), range_entries in groupby(
        entries, itemgetter("file", "stretch")
    ):
        range_entries = list(range_entries)
        range_start = range_entries[0]["byte_offset"]
        last_entry = range_entries[-1]
        with fs.open_input_file(f"{root}/shards/{file_name}") as file:
            magic, bytes_per_id, digest = struct.unpack(
                _HEADER, file.read(struct.calcsize(_HEADER))
            )
            content = file.read_at(
                last_entry["byte_offset"] + last_entry["n_bytes"] - range_start,
                range_start,
            )
        if (magic, digest) != (_MAGIC, hashlib.sha256(dictionary).digest()):
            raise ValueError(
                f"{file_name} was not written with the dictionary of {uri}"
            )
        for entry in range_entries:
            offset = entry["byte_offset"] - range_start
            serialized = decompressor.decompress(
                content[offset : offset + entry["n_bytes"]]
            )
            entry["ids"] = (
                np.frombuffer(serialized, f"<u{bytes_per_id}").astype(ID_TYPE).tobytes()
            )
        yield pa.RecordBatch.from_pylist(range_entries, schema)
