"""Parse records and validate their files. Each file is either loaded in full or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.session import materialize, get_shuffle_partitions
from channelmart.tables import QUARANTINE

_RECORDS_PER_CHUNK = 2_000


def file_digest() -> Column:
    """Return the SHA-256 of ``file_text``, used to detect content changes."""
    return F.sha2("file_text", 256)


def validate_files(files: DataFrame, records: Column) -> DataFrame:
    """Parse typed records, validate each file, and materialize the results to scratch storage.

    Alongside its file columns, ``files`` has ``items``, the text of each record, and ``flaw``, the
    file-level error if any. ``records`` converts ``items`` to structs with an ``is_bad`` field.

    The result has one row per file chunk, starting at ``first_pos``. Chunks of a valid file hold
    its ``records``. A rejected file has its ``file_text`` and a ``reason``: the file-level error,
    or otherwise bad_value with a count in ``bad_records``.

    Most files fit in one chunk and are validated where they are read, without a shuffle. Only the
    chunks of long files are repartitioned. A file read as several splits, numbered by ``part``, is
    already distributed, so each split is used as a chunk.
    """
    has_parts = "part" in files.columns
    defaults = {"digest": file_digest(), "part": F.lit(None).cast("int")}
    files = files.withColumns(
        {name: defaults[name] for name in defaults if name not in files.columns}
    )
    is_long = F.col("is_long")
    is_valid = F.col("bad_records").eqNullSafe(0)
    chunks = _split_into_chunks(files)
    chunks = _with_records(chunks, F.when(~is_long & F.isnull("flaw"), records))
    pruned_columns = {
        "items": F.when(is_long, F.col("items")),
        "file_text": F.when(~is_valid, F.make_valid_utf8("file_text")),
    }
    chunks = materialize(chunks.withColumns(pruned_columns))

    long_file_chunks = chunks.filter(is_long)
    if not long_file_chunks.isEmpty():
        long_file_chunks = materialize(
            _with_records(
                long_file_chunks.repartition(get_shuffle_partitions(long_file_chunks)),
                records,
            )
        )
        error_counts = long_file_chunks.groupBy("file_path").agg(
            F.sum("bad_records").alias("bad_records")
        )
        long_file_chunks = long_file_chunks.drop("bad_records").join(
            materialize(error_counts), "file_path"
        )
        chunks = chunks.filter(~is_long).unionByName(long_file_chunks)

    validated_df = chunks.select(
        "file_path",
        "modified_at",
        "digest",
        F.when(~is_valid, F.col("file_text")).alias("file_text"),
        F.when(~is_valid, F.coalesce("flaw", F.lit("bad_value"))).alias("reason"),
        F.nullifzero("bad_records").alias("bad_records"),
        "first_pos",
        "size",
        "records",
        "part",
    )
    if has_parts:
        parts = validated_df.filter(F.isnotnull("part"))
        validated_df = validated_df.filter(F.isnull("part")).unionByName(
            _merge_file_parts(parts)
        )
    return validated_df.drop("part")


def _merge_file_parts(parts: DataFrame) -> DataFrame:
    """Number records consecutively across each file's splits and merge their validation results.

    For a rejected file, only the first split with the most severe error is kept for inspection.
    A file that changed while being read is deferred to the next load.
    """
    reason = F.col("reason")
    file_window = Window.partitionBy("file_path")
    severity_rank = (
        F.when(reason == "syntax", 0).when(reason == "bad_value", 2).otherwise(1)
    )
    part_stats = parts.select(
        "file_path",
        "part",
        (F.sum("size").over(file_window.orderBy("part")) - F.col("size"))
        .cast("int")
        .alias("before"),
        F.min(F.when(reason.isNotNull(), F.struct(severity_rank, "part")))
        .over(file_window)
        .alias("worst"),
        F.sum("bad_records").over(file_window).alias("bad_in_file"),
        F.bool_and(F.isnotnull("digest")).over(file_window).alias("is_unchanged"),
    )
    selected_parts = part_stats.filter(
        "is_unchanged AND part = coalesce(worst.part, part)"
    )
    merged_columns = {
        "first_pos": F.when(reason.isNull(), F.col("before")).otherwise(0),
        "bad_records": F.when(reason == "bad_value", F.col("bad_in_file")),
    }
    joined_df = parts.join(materialize(selected_parts), ["file_path", "part"])
    return joined_df.withColumns(merged_columns).select(*parts.columns)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's items into one or more chunks. Only the first keeps ``file_text``."""
    is_whole_file = F.isnull("part")

    def build_chunk(offset: Column) -> Column:
        chunk_items = F.slice("items", offset + 1, _RECORDS_PER_CHUNK)
        return F.struct(
            offset.alias("first_pos"),
            F.when(is_whole_file, chunk_items).otherwise(F.col("items")).alias("items"),
            F.when(offset == 0, F.col("file_text")).alias("file_text"),
        )

    last_pos = F.greatest(
        F.when(is_whole_file & F.isnull("flaw"), F.size("items") - 1), F.lit(0)
    )
    offsets = F.sequence(F.lit(0), last_pos, F.lit(_RECORDS_PER_CHUNK))
    return files.select(
        *files.drop("items", "file_text").columns,
        (last_pos >= _RECORDS_PER_CHUNK).alias("is_long"),
        F.inline(F.transform(offsets, build_chunk)),
    )


def _with_records(chunks: DataFrame, records: Column) -> DataFrame:
    bad_record_count = F.array_size(
        F.filter("records", lambda record: record["is_bad"])
    )
    return chunks.withColumn("records", records).withColumns(
        {
            "size": F.array_size("records"),
            "bad_records": bad_record_count.cast("bigint"),
        }
    )


def get_accepted_records(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per record in the valid files, with its ``source_file`` and ``record_pos``."""
    records = parsed_df.filter(F.isnull("reason")).select("*", F.posexplode("records"))
    return records.select(
        F.col("file_path").alias("source_file"),
        (F.col("first_pos") + F.col("pos")).alias("record_pos"),
        "col.*",
        *file_columns,
    ).drop("is_bad")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL AND first_pos = 0").select(
        *QUARANTINE.columns
    )


def get_validation_results(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its record count (``records``) or rejection reason."""
    files = parsed_df.groupBy("file_path", "reason", "bad_records")
    return files.agg(F.sum(F.when(F.isnull("reason"), F.col("size"))).alias("records"))
