"""Read and write detection rows as CSV, the interchange format used with other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.functions.csv_text import (
    format_csv_field,
    parse_csv_fields,
    split_csv_records,
)
from channelmart.functions.numbers import parse_integer
from channelmart.functions.times import parse_instant
from channelmart.session import materialize
from channelmart.sources.arrivals import TextFileSource, find_new_files
from channelmart.sources.borders import CsvSyntax
from channelmart.sources.tree_writer import write_tree
from channelmart.sources.verdicts import (
    get_accepted_records,
    validate_files,
    get_rejected_files,
)
from channelmart.tables import DETECTION_FIELDS

_EXPORT = "detections_export"
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# Most tools cannot split a CSV file that has quoted line breaks, so keep each file small.
_ROWS_PER_FILE = 200_000
_DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\s*\z"


def detections_csv_write(df: DataFrame, folder: str) -> None:
    """Overwrite the CSV files in ``<folder>/detections_export``, unless ``df`` is empty.

    Nulls are written as empty fields. A null timestamp is instead omitted along with its comma,
    because the loader rejects an empty timestamp but reads a missing one as null.
    """
    row_count, timestamp_count = df.agg(F.count("*"), F.count("processed_at")).first()
    if row_count:
        writer = df.filter(F.isnotnull("processed_at")).select(*DETECTION_FIELDS).write
        writer.options(maxRecordsPerFile=_ROWS_PER_FILE, **_DIALECT)
        writer.csv(f"{folder}/{_EXPORT}", mode="overwrite")
    if timestamp_count < row_count:
        null_timestamp_files = _build_short_record_files(
            df.filter(F.isnull("processed_at"))
        )
        write_tree(null_timestamp_files, f"{folder}/{_EXPORT}")


def _build_short_record_files(df: DataFrame) -> DataFrame:
    """Build files whose records omit the last field, which Spark's CSV writer cannot do."""
    *leading_fields, _ = DETECTION_FIELDS
    line = F.concat_ws(",", *(format_csv_field(F.col(name)) for name in leading_fields))
    file_number = F.floor(F.monotonically_increasing_id() / _ROWS_PER_FILE)
    lines = materialize(df.select(file_number.alias("number"), line.alias("line")))
    text = F.concat_ws(
        "\n", F.lit(",".join(DETECTION_FIELDS)), F.collect_list("line"), F.lit("")
    )
    return lines.groupBy(F.format_string("untimed-%d.csv", "number")).agg(text)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by ``detections_csv_write`` using the loader's parsing rules.

    CSV has no null: empty text is read as an empty string, and an empty score or total as 0.
    """
    parsed = detections_csv_scan(spark, f"{folder}/{_EXPORT}")
    if rejected := get_rejected_files(parsed).select("file_path", "reason").first():
        raise ValueError(f"{rejected.file_path} cannot be read back: {rejected.reason}")
    return get_accepted_rows(parsed).drop("source_file")


def build_csv_source(root: str) -> TextFileSource:
    """Build a splittable text source for a folder of detection CSVs with any file extension."""
    return TextFileSource(root, extensions=(), syntax=CsvSyntax())


def detections_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read and validate every CSV file under ``root``; see ``validate_files`` for the result."""
    return parse_files(find_new_files(spark, build_csv_source(root)).texts)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file using its own header, rejecting it for a missing column or invalid value."""

    def get_column_indices(header: Column) -> Column:
        # Duplicate column names resolve to the last occurrence. Missing columns get a null index.
        reverse_positions = [
            F.array_position(F.reverse(header), name) for name in DETECTION_FIELDS
        ]
        return F.array(
            *(
                F.size(header) - F.nullifzero(pos).cast("int")
                for pos in reverse_positions
            )
        )

    has_missing_column = F.exists("places", lambda index: index.isNull())
    rejection_reason = F.when(~F.is_valid_utf8("file_text"), "syntax").when(
        has_missing_column, "missing_column"
    )
    files_with_records = (
        files.withColumn("lines", split_csv_records(F.col("file_text")))
        .withColumn(
            "places", let(parse_csv_fields(F.get("lines", 0)), get_column_indices)
        )
        .withColumns(
            {"items": F.slice("lines", 2, F.size("lines")), "flaw": rejection_reason}
        )
        .drop("lines")
    )
    return validate_files(
        files_with_records,
        F.transform("items", lambda line: let(parse_csv_fields(line), _parse_record)),
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return one detection row per record in the accepted files, with its ``source_file``."""
    return get_accepted_records(parsed).select("source_file", *DETECTION_FIELDS)


def _parse_record(values: Column) -> Column:
    """Parse the detection fields and add an ``is_bad`` flag. Short records are null-padded."""
    raw_fields = {
        name: F.get(values, F.col("places")[i])
        for i, name in enumerate(DETECTION_FIELDS)
    }
    has_value = {
        name: F.coalesce(value != "", F.lit(False))
        for name, value in raw_fields.items()
    }
    score = F.when(
        has_value["confidence_score"], raw_fields["confidence_score"]
    ).otherwise("0")
    total = F.when(
        has_value["total_detections"], raw_fields["total_detections"]
    ).otherwise("0")
    typed_fields = raw_fields | {
        "message_id": parse_integer(raw_fields["message_id"], "bigint"),
        "confidence_score": F.when(
            score.rlike(_DECIMAL), score.try_cast("decimal(6,4)")
        ),
        "total_detections": parse_integer(total, "int"),
        "processed_at": parse_instant(raw_fields["processed_at"]),
    }

    def flag_invalid(record: Column) -> Column:
        return record.withField(
            "is_bad",
            (has_value["message_id"] & record["message_id"].isNull())
            | record["confidence_score"].isNull()
            | record["total_detections"].isNull()
            | (
                raw_fields["processed_at"].isNotNull() & record["processed_at"].isNull()
            ),
        )

    return let(
        F.struct(*(value.alias(name) for name, value in typed_fields.items())),
        flag_invalid,
    )
