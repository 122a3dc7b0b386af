"""Read and write the JSON lake of message records, partitioned by scrape date and channel."""

from __future__ import annotations

import logging
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.defaults import LAKE_EXTENSIONS
from channelmart.functions.binding import let
from channelmart.functions.json_values import (
    convert,
    count_objects,
    is_present,
    parse_elements,
    protect_numbers,
    restore_numbers,
)
from channelmart.functions.paths import (
    channel_slug,
    escape_partition_value,
    is_too_long,
)
from channelmart.session import configure, materialize
from channelmart.sources.arrivals import TextFileSource, find_new_files
from channelmart.sources.borders import JsonArraySyntax, LineSyntax
from channelmart.sources.files import list_files
from channelmart.sources.folders import Folder
from channelmart.sources.tree_writer import write_tree
from channelmart.sources.verdicts import get_accepted_records, validate_files
from channelmart.sources.walk import open_store, read_lines
from channelmart.tables import MESSAGE_FIELDS, Table

log = logging.getLogger(__name__)

# Defaults for keys missing from a record. An explicit null stays null.
MISSING_FIELD_DEFAULTS = {"has_media": False, "views": 0, "forwards": 0}

_LANDED_TABLE = Table(
    "lake", {**MESSAGE_FIELDS, "scrape_date": "date", "channel_slug": "string"}
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_SLUG_PARTITION_PREFIX = "channel_slug="
# The partition value that Spark's readers interpret as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Layout(StrEnum):
    """The record layout of a lake's files."""

    DOCUMENTS = (
        "documents"  # An array of objects or a single object, as written by collectors.
    )
    LINES = "lines"  # One object per line, as written by ``lake_json_write``.


def build_lake_source(root: str, layout: Layout = Layout.DOCUMENTS) -> TextFileSource:
    """Build a text source that splits large lake files across tasks by line or array element."""
    syntax = LineSyntax() if Layout(layout) is Layout.LINES else JsonArraySyntax()
    return TextFileSource(root, LAKE_EXTENSIONS, syntax)


def lake_json_write(messages: DataFrame, root: str) -> None:
    """Write one message file per ``scrape_date`` and channel slug, overwriting only those files.

    A slug that is too long for a folder name is replaced by its SHA-256, with a warning. If the
    write tasks fail, no output is left behind. A lake that is not locally mounted uses Spark's JSON
    writer, and therefore Hadoop's file systems, configuration and credentials.
    """
    slug = F.nullif(channel_slug(F.col("channel_name")), F.lit(""))
    records = materialize(
        messages.select(
            F.coalesce(
                F.col("scrape_date").cast("string"), F.lit(_HIVE_DEFAULT_PARTITION)
            ).alias("scrape_date"),
            F.coalesce(slug, F.lit(_HIVE_DEFAULT_PARTITION)).alias("channel_slug"),
            *MESSAGE_FIELDS,
        )
    )
    slug = F.col("channel_slug")
    is_slug_too_long = is_too_long(
        F.concat(F.lit(_SLUG_PARTITION_PREFIX), escape_partition_value(slug))
    )
    count, example = (
        records.filter(is_slug_too_long).agg(F.count("*"), F.min(slug)).first()
    )
    if count:
        log.warning(
            "%d records are filed by the digest of a too long slug: %s", count, example
        )
    output_df = records.withColumn(
        "channel_slug", F.when(is_slug_too_long, F.sha2(slug, 256)).otherwise(slug)
    )

    if _is_mounted(messages.sparkSession, root):
        path_template = f"scrape_date=%s/{_SLUG_PARTITION_PREFIX}%s/messages.json"
        path = F.format_string(
            path_template, "scrape_date", escape_partition_value(slug)
        )
        write_tree(output_df.select(path, F.concat(record_json(), F.lit("\n"))), root)
    else:
        partition_columns = ["scrape_date", "channel_slug"]
        writer = (
            output_df.repartition(*partition_columns)
            .sortWithinPartitions(*partition_columns, record_json())
            .write
        )
        writer.options(partitionOverwriteMode="dynamic", **_JSON_OPTIONS)
        writer.partitionBy(*partition_columns).json(root, mode="overwrite")


def record_json(*extra_columns: str) -> Column:
    """Serialize the message fields and any extra columns as a JSON object in the lake's format."""
    return F.to_json(F.struct(*MESSAGE_FIELDS, *extra_columns), _JSON_OPTIONS)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read a lake written by ``lake_json_write``. Filters on ``scrape_date`` prune partitions.

    A mounted lake is listed on the executors, since it has a folder for every day and channel.
    """
    if _is_mounted(spark, root) and Folder(spark, root).exists():
        store = open_store(spark, root)
        path = F.col("relative_path")
        files = list_files(spark, store, LAKE_EXTENSIONS).filter(
            ~path.rlike("(^|/)[._]")
        )
        scrape_date = F.regexp_extract(path, "(?:^|/)scrape_date=([^/]*)/", 1).try_cast(
            "date"
        )
        record = F.from_json("line", Table("record", MESSAGE_FIELDS).ddl, _JSON_OPTIONS)
        parsed_df = read_lines(files, store).select(
            scrape_date.alias("scrape_date"), record.alias("record")
        )
        landed_df = parsed_df.select("scrape_date", "record.*")
    else:
        landed_df = (
            configure(spark)
            .read.schema(_LANDED_TABLE.ddl)
            .options(**_JSON_OPTIONS)
            .json(root)
        )
    slug = channel_slug(F.col("channel_name")).alias("channel_slug")
    return landed_df.select("scrape_date", slug, *MESSAGE_FIELDS)


def _is_mounted(spark: SparkSession, root: str) -> bool:
    return Folder(spark, root).uri.startswith("file:")


def lake_json_scan(
    spark: SparkSession, root: str, layout: Layout = Layout.DOCUMENTS
) -> DataFrame:
    """Read and validate every file in a lake; see ``validate_files`` for the result."""
    return parse_files(
        find_new_files(spark, build_lake_source(root, layout)).texts, layout
    )


def parse_json_documents(files: DataFrame, layout: Layout) -> DataFrame:
    """Add ``document``: each file's text as one JSON value, or null if it is not valid UTF-8."""
    configure(files.sparkSession)
    text = F.col("file_text")
    if Layout(layout) is Layout.LINES:
        text = F.concat(
            F.lit("["), F.array_join(_non_blank_lines(text), ","), F.lit("]")
        )
    return files.withColumn("document", F.when(F.is_valid_utf8("file_text"), text))


def parse_files(files: DataFrame, layout: Layout = Layout.DOCUMENTS) -> DataFrame:
    """Parse typed records, rejecting files with syntax errors, non-objects or invalid values."""
    documents = parse_json_documents(files, Layout.DOCUMENTS)
    documents = documents.withColumn("document", protect_numbers(F.col("document")))
    items_df = (
        _split_lines(documents)
        if Layout(layout) is Layout.LINES
        else _split_document(documents)
    )
    file_error = F.when(F.isnull("items"), "syntax").when(
        ~F.col("only_objects"), "not_object"
    )
    items_df = items_df.withColumn("flaw", file_error).drop("document", "only_objects")
    return validate_files(items_df, F.transform("items", _parse_record))


def _split_document(documents: DataFrame) -> DataFrame:
    document = F.col("document")
    items_df = documents.withColumn("items", parse_elements(document, "string"))
    return items_df.withColumn(
        "only_objects", count_objects(document).eqNullSafe(F.size("items"))
    )


def _split_lines(documents: DataFrame) -> DataFrame:
    """Parse each line independently, so validation does not depend on where a file was split."""

    def parse_line(line: Column) -> Column:
        return parse_elements(F.concat(F.lit("["), line, F.lit("]")), "string")

    lines_df = documents.withColumn("lines", _non_blank_lines(F.col("document")))
    has_one_value_per_line = F.forall(
        "values", lambda values: F.array_size(values) == 1
    )
    item_columns = {
        "items": F.when(has_one_value_per_line, F.flatten("values")),
        "only_objects": F.forall("lines", lambda line: line.startswith("{")),
    }
    parsed_df = lines_df.withColumn("values", F.transform("lines", parse_line))
    return parsed_df.withColumns(item_columns).drop("lines", "values")


def _non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines with leading whitespace removed."""
    return F.regexp_extract_all(text, F.lit(r"\S[^\n]*"), 0)


def raw_project(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return one typed row per accepted record, with its source file, position and raw JSON."""
    records = get_accepted_records(parsed_df, *file_columns)
    return records.select(
        "source_file", "record_pos", *MESSAGE_FIELDS, "raw_json", *file_columns
    )


def _parse_record(item: Column) -> Column:
    """Parse a record into its message fields, raw JSON and an ``is_bad`` flag for failed casts."""

    def build_record(raw_record: Column) -> Column:
        fields = [_cast_field(raw_record[name], name) for name in MESSAGE_FIELDS]
        converted = F.struct(*fields, restore_numbers(item).alias("raw_json"))
        return let(
            converted,
            lambda record: record.withField(
                "is_bad", _has_cast_failure(raw_record, record)
            ),
        )

    variant_schema = ", ".join(f"{name} variant" for name in MESSAGE_FIELDS)
    return let(F.from_json(item, variant_schema), build_record)


def _cast_field(value: Column, name: str) -> Column:
    converted = convert(value, MESSAGE_FIELDS[name])
    return (
        F.when(value.isNull(), MISSING_FIELD_DEFAULTS.get(name))
        .otherwise(converted)
        .alias(name)
    )


def _has_cast_failure(raw_record: Column, record: Column) -> Column:
    return reduce(
        or_,
        (
            is_present(raw_record[name]) & record[name].isNull()
            for name in MESSAGE_FIELDS
        ),
    )
