"""Explicit schemas for all input and stored tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name and schema, as a mapping from column name to SQL type."""

    name: str
    columns: dict[str, str]
    id_column: str | None = None  # Surrogate key assigned to new rows at load time.
    month_column: str | None = (
        None  # Timestamp used to partition rows by month on rewrite.
    )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)


# Message ids are only unique within a channel.
POST_KEY = ["channel_name", "message_id"]

# Bounding box coordinates, in pixels from the top left corner of the image.
BOX_EDGES = ("x_min", "y_min", "x_max", "y_max")

MESSAGE_FIELDS = {
    "message_id": "bigint",
    "channel_name": "string",
    "message_date": "timestamp",
    "message_text": "string",
    "has_media": "boolean",
    "image_path": "string",
    "views": "int",
    "forwards": "int",
}
DETECTION_FIELDS = {
    "image_path": "string",
    "message_id": "bigint",
    "channel_name": "string",
    "detected_class": "string",
    "confidence_score": "decimal(6,4)",
    "image_category": "string",
    "total_detections": "int",
    "processed_at": "timestamp",
}
_TEXT_FILE = {"file_path": "string", "modified_at": "timestamp", "file_text": "string"}

# Input tables.

POST_EXPORTS = Table(
    "post_exports",
    {
        "message_id": "bigint",
        "channel_name": "string",
        "scraped_at": "timestamp",
        "message_date": "timestamp",
        "message_text": "string",
        "photo_id": "bigint",
        "downloaded": "boolean",
        "views": "int",
        "forwards": "int",
    },
)
CHANNEL_LISTS = Table("channel_lists", {"list_id": "bigint", "channels": "string"})
LAKE_FILES = Table("lake_files", _TEXT_FILE)
DETECTION_CSV_FILES = Table("detection_csv_files", _TEXT_FILE)
IMAGE_FILES = Table(
    "image_files",
    {"image_path": "string", "modified_at": "timestamp", "file_bytes": "binary"},
)
DETECTOR_OUTPUTS = Table(
    "detector_outputs",
    {
        "image_path": "string",
        "boxes": "array<struct<class_id: int, class_name: string, confidence: double>>",
        "error_text": "string",
    },
)
DETECTOR_CLASSES = Table(
    "detector_classes", {"class_id": "bigint", "class_name": "string"}
)
DETECTOR_NETWORK = Table(
    "detector_network", {"network_id": "bigint", "model_bytes": "binary"}
)
LABELLED_PHOTOS = Table(
    "labelled_photos",
    {
        "image_path": "string",
        "file_bytes": "binary",
        "marks": "array<struct<class_id: bigint, x_min: int, y_min: int, x_max: int, y_max: int>>",
    },
)
SAVED_SEARCHES = Table(
    "saved_searches",
    {"search_id": "bigint", "search_text": "string", "max_results": "int"},
)

# Raw tables. A column added to the schema reads as null in previously stored rows.

RAW_MESSAGES = Table(
    "raw_messages",
    {
        "raw_id": "bigint",
        **MESSAGE_FIELDS,
        "raw_json": "string",
        "loaded_at": "timestamp",
        "source_file": "string",
        "record_pos": "int",
        "edit_date": "timestamp",
    },
    id_column="raw_id",
    month_column="message_date",
)
RAW_DETECTIONS = Table(
    "raw_detections",
    {
        "detection_id": "bigint",
        **DETECTION_FIELDS,
        "loaded_at": "timestamp",
        "source_file": "string",
    },
    id_column="detection_id",
)

# The star schema.

DIM_CHANNELS = Table(
    "dim_channels",
    {
        "channel_key": "bigint",
        "channel_name": "string",
        "channel_type": "string",
        "first_post_date": "timestamp",
        "last_post_date": "timestamp",
        "total_posts": "bigint",
        "avg_views": "decimal(12,2)",
        "total_views": "bigint",
    },
)
DIM_DATES = Table(
    "dim_dates",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_week": "int",
        "day_name": "string",
        "day_of_month": "int",
        "week_of_year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
)
FCT_MESSAGES = Table(
    "fct_messages",
    {
        "message_id": "bigint",
        "channel_key": "bigint",
        "date_key": "int",
        "channel_name": "string",
        "message_text": "string",
        "message_length": "int",
        "views": "int",
        "forwards": "int",
        "has_media": "boolean",
        "has_image": "boolean",
        "message_date": "timestamp",
        "loaded_at": "timestamp",
        "raw_id": "bigint",
    },
)
FCT_IMAGE_DETECTIONS = Table(
    "fct_image_detections",
    {
        "message_id": "bigint",
        "channel_key": "bigint",
        "date_key": "int",
        "channel_name": "string",
        "detected_class": "string",
        "confidence_score": "decimal(6,4)",
        "image_category": "string",
        "total_detections": "int",
        "views": "int",
        "forwards": "int",
        "message_date": "timestamp",
        "processed_at": "timestamp",
    },
)
MARTS = (DIM_CHANNELS, DIM_DATES, FCT_MESSAGES, FCT_IMAGE_DETECTIONS)

# Audit and job metadata tables.

QUARANTINE = Table(
    "quarantine",
    {**_TEXT_FILE, "reason": "string", "bad_records": "bigint", "digest": "string"},
)
FILE_STAMPS = Table("file_stamps", {"file_path": "string", "stamp": "binary"})
LOAD_AUDIT = Table(
    "load_audit",
    {
        "source_file": "string",
        "modified_at": "timestamp",
        "digest": "string",
        "status": "string",
        "records": "bigint",
        "inserted": "bigint",
        "skipped": "bigint",
        "loaded_at": "timestamp",
    },
)
FAILED_IMAGES = Table(
    "failed_images",
    {"image_path": "string", "error_text": "string", "failed_at": "timestamp"},
)
LANDED_FETCHES = Table(
    "landed_fetches",
    {
        "lake": "string",
        "channel_name": "string",
        "scraped_at": "timestamp",
        "posts": "bigint",
    },
)
MART_PROGRESS = Table(
    "mart_progress",
    {
        "as_of": "timestamp",
        "loaded_before": "timestamp",
        "raw_folders": "array<string>",
    },
)
JOB_REPORTS = Table(
    "job_reports", {"run_time": "timestamp", "report": "string", "figures": "string"}
)
CHECK_RESULTS = Table(
    "check_results",
    {
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
        "run_time": "timestamp",
    },
)
RUN_STATUS = Table(
    "run_status",
    {"run_time": "timestamp", "failed_checks": "bigint", "status": "string"},
)

STORED_TABLES = {
    table.name: table
    for table in (
        RAW_MESSAGES,
        RAW_DETECTIONS,
        *MARTS,
        QUARANTINE,
        FILE_STAMPS,
        LOAD_AUDIT,
        FAILED_IMAGES,
        LANDED_FETCHES,
        MART_PROGRESS,
        JOB_REPORTS,
        CHECK_RESULTS,
        RUN_STATUS,
    )
}
