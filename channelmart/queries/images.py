"""Queries that score and categorize images and maintain the detections table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.analytics import images
from channelmart.defaults import IMAGE_CATEGORIES, PRODUCT_CLASSES
from channelmart.operators import detections, marts
from channelmart.operators.inference import Detector, recorded_detector
from channelmart.operators.ingest import with_total_row
from channelmart.plans import enrichment
from channelmart.plans.upkeep import prune_detections
from channelmart.queries.snapshot import (
    AS_OF_SQL,
    IMAGES_SQL,
    Source,
    as_of,
    path_of,
    read,
    read_images,
    sql_list,
    create_scratch_warehouse,
)
from channelmart.session import create_scratch_folder
from channelmart.sources import detections_csv
from channelmart.sources.verdicts import get_validation_results
from channelmart.tables import (
    DETECTION_CSV_FILES,
    DETECTION_FIELDS,
    DETECTOR_OUTPUTS,
    IMAGE_FILES,
    RAW_DETECTIONS,
)

_FIELDS = ", ".join(DETECTION_FIELDS)
_SCORED = (
    "SELECT * FROM detector_outputs WHERE error_text IS NULL AND boxes IS NOT NULL"
)
_KEPT = (
    "[b for b in boxes if b.class_name IS NOT NULL AND b.confidence BETWEEN {} AND 1]"
)
_CATEGORY = f"""
['other', 'lifestyle', 'product_display', 'promotional'][
    1 + list_contains([b.class_name for b in kept], 'person')::INT
    + 2 * list_has_any([b.class_name for b in kept], [{sql_list(PRODUCT_CLASSES)}])::INT]
"""
_CONFIDENT = f"SELECT image_path, {_KEPT.format(0.35)} AS kept FROM ({_SCORED})"
PATH_KEYS_SQL = r"""
try_cast(regexp_extract(image_path, '(?:^|/)([0-9]+)(?:\.[^./]*)?$', 1) AS BIGINT) AS message_id,
split(image_path, '/')[list_position(split(image_path, '/'), 'images') + 1] AS channel_name
"""


def snapshot_detector(spark: SparkSession, source: Source) -> Detector:
    """Return a detector that replays the outputs recorded in a snapshot."""
    return recorded_detector(read(spark, source, DETECTOR_OUTPUTS))


def image_path_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the message ID and channel name from each stored image's path."""
    return detections.add_image_path_keys(
        read_images(spark, source).select("image_path")
    )


IMAGE_PATH_KEYS_SQL = f"SELECT image_path, {PATH_KEYS_SQL} FROM ({IMAGES_SQL})"


def confidence_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recorded boxes that meet the confidence threshold, with rounded scores."""
    filtered_outputs = detections.filter_by_confidence(
        read(spark, source, DETECTOR_OUTPUTS)
    )
    return filtered_outputs.select("image_path", F.inline("boxes"))


CONFIDENCE_FILTER_SQL = f"""
SELECT image_path, box.class_id, box.class_name,
       printf('%.4f', box.confidence)::DECIMAL(6, 4) AS confidence
FROM (SELECT image_path, unnest(kept) AS box FROM ({_CONFIDENT}))
"""


def image_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category of each image scored by the detector."""
    filtered_outputs = detections.filter_by_confidence(
        read(spark, source, DETECTOR_OUTPUTS)
    )
    return detections.image_category(filtered_outputs).drop("boxes")


IMAGE_CATEGORY_SQL = (
    f"SELECT image_path, {_CATEGORY} AS image_category FROM ({_CONFIDENT})"
)


def detection_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Explode all recorded detector outputs into rows, even if the image file no longer exists."""
    return detections.rows_from_replies(
        read(spark, source, DETECTOR_OUTPUTS), as_of(source)
    )


DETECTION_ROWS_SQL = f"""
SELECT image_path, {PATH_KEYS_SQL}, coalesce(box.class_name, 'none') AS detected_class,
       printf('%.4f', coalesce(box.confidence, 0))::DECIMAL(6, 4) AS confidence_score,
       {_CATEGORY} AS image_category, len(kept)::INT AS total_detections,
       {AS_OF_SQL} AS processed_at
FROM (SELECT *, unnest(if(len(kept) = 0, [NULL], kept)) AS box FROM ({_CONFIDENT}))
"""


def image_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Score all stored images, write the detections to a new table and to CSV, and return them."""
    new_detections = enrichment.enrich_images(
        spark,
        path_of(source, IMAGE_FILES),
        create_scratch_warehouse(spark, source).root,
        snapshot_detector(spark, source),
        as_of(source),
        csv_folder=create_scratch_folder(spark, "export"),
        skip_known=False,
    )
    return new_detections.select(*DETECTION_FIELDS)


IMAGE_ENRICHMENT_SQL = f"""
SELECT * FROM ({DETECTION_ROWS_SQL}) SEMI JOIN ({IMAGES_SQL}) USING (image_path)
"""


def detections_append_new(spark: SparkSession, source: Source) -> DataFrame:
    """Score only images with no stored detections and return the table with new rows flagged."""
    warehouse = create_scratch_warehouse(spark, source, RAW_DETECTIONS)
    max_existing_id = warehouse.read(RAW_DETECTIONS).agg(F.max("detection_id")).scalar()
    detector = snapshot_detector(spark, source)
    enrichment.enrich_images(
        spark, path_of(source, IMAGE_FILES), warehouse.root, detector, as_of(source)
    )
    is_new = F.coalesce(F.col("detection_id") > max_existing_id, F.lit(True))
    return warehouse.read(RAW_DETECTIONS).select(
        *DETECTION_FIELDS, is_new.alias("is_new")
    )


DETECTIONS_APPEND_NEW_SQL = f"""
SELECT {_FIELDS}, false AS is_new FROM raw_detections
UNION ALL SELECT *, true FROM ({IMAGE_ENRICHMENT_SQL}) ANTI JOIN raw_detections USING (image_path)
"""


def detections_append(spark: SparkSession, source: Source) -> DataFrame:
    """Append recorded detections for images not yet in the table and return the inserted rows."""
    warehouse = create_scratch_warehouse(spark, source, RAW_DETECTIONS)
    with warehouse.step("append recorded replies") as step:
        inserted = enrichment.detections_append(
            warehouse, step, detection_rows(spark, source), as_of(source)
        )
    return inserted.select(*DETECTION_FIELDS)


DETECTIONS_APPEND_SQL = f"""
SELECT * FROM ({DETECTION_ROWS_SQL}) ANTI JOIN raw_detections USING (image_path)
"""


def detections_csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the CSV load and return each file's record count or rejection reason."""
    parsed = detections_csv.detections_csv_scan(
        spark, path_of(source, DETECTION_CSV_FILES)
    )
    return get_validation_results(parsed)


def detections_csv_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the detection CSV files into a new table and return it."""
    warehouse = create_scratch_warehouse(spark, source)
    csv_path = path_of(source, DETECTION_CSV_FILES)
    enrichment.load_detection_csvs(spark, csv_path, warehouse.root, as_of(source))
    return warehouse.read(RAW_DETECTIONS).select("source_file", *DETECTION_FIELDS)


def load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Load the detection CSV files and return per-file audit counts with a total row."""
    warehouse = create_scratch_warehouse(spark, source)
    csv_path = path_of(source, DETECTION_CSV_FILES)
    return with_total_row(
        enrichment.load_detection_csvs(spark, csv_path, warehouse.root, as_of(source))
    )


def detections_csv_write(spark: SparkSession, source: Source) -> DataFrame:
    """Write all recorded detections to CSV and read them back with the CSV loader's parser."""
    export_path = create_scratch_folder(spark, "export")
    detections_csv.detections_csv_write(detection_rows(spark, source), export_path)
    parsed = detections_csv.detections_csv_scan(spark, export_path)
    return detections_csv.get_accepted_rows(parsed).drop("source_file")


DETECTIONS_CSV_WRITE_SQL = DETECTION_ROWS_SQL


def detections_csv_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the stored detections to CSV and read the export back."""
    export_path = create_scratch_folder(spark, "export")
    enrichment.export_detections(
        spark, create_scratch_warehouse(spark, source, RAW_DETECTIONS).root, export_path
    )
    return detections_csv.read_export(spark, export_path)


DETECTIONS_CSV_EXPORT_SQL = """
SELECT coalesce(image_path, '') AS image_path, message_id,
       coalesce(channel_name, '') AS channel_name, coalesce(detected_class, '') AS detected_class,
       coalesce(confidence_score, 0)::DECIMAL(6, 4) AS confidence_score,
       coalesce(image_category, '') AS image_category,
       coalesce(total_detections, 0) AS total_detections, processed_at
FROM raw_detections
"""


def detections_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned detections that feed the detection fact table."""
    return marts.clean_detections(read(spark, source, RAW_DETECTIONS))


DETECTIONS_CLEAN_SQL = """
SELECT * EXCLUDE (detection_id, image_path, loaded_at)
FROM raw_detections WHERE detected_class IS NOT NULL
"""


def detections_keep_latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Prune the detections table to each image's latest load and return it."""
    pruned = prune_detections(
        spark,
        create_scratch_warehouse(spark, source, RAW_DETECTIONS).root,
        as_of(source),
    )
    return pruned.select("detection_id", *DETECTION_FIELDS, "loaded_at", "loads_seen")


DETECTIONS_KEEP_LATEST_RUN_SQL = """
SELECT *, if(image_path IS NULL, 1, count(DISTINCT loaded_at) OVER image) AS loads_seen
FROM raw_detections WINDOW image AS (PARTITION BY image_path)
QUALIFY image_path IS NULL OR loaded_at = max(loaded_at) OVER image
"""


def image_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each detector output's category, classes and highest-confidence box, or its error."""
    return detections.image_categories(read(spark, source, DETECTOR_OUTPUTS))


IMAGE_CATEGORIES_SQL = f"""
SELECT image_path, kept IS NULL AS failed, error_text, {_CATEGORY} AS image_category,
       len(kept)::INT AS total_detections,
       list_sort(list_distinct([b.class_name for b in kept])) AS classes,
       list_min([b.class_name for b in kept if b.confidence = best]) AS top_class,
       printf('%.4f', best)::DECIMAL(6, 4) AS top_confidence
FROM detector_outputs LEFT JOIN (
    SELECT *, list_max([b.confidence for b in kept]) AS best FROM ({_CONFIDENT})
) USING (image_path)
"""


def image_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored image's keys, size, detected format, content hash and copy count."""
    return images.image_catalog(read_images(spark, source))


IMAGE_CATALOG_SQL = f"""
SELECT image_path, {PATH_KEYS_SQL}, octet_length(file_bytes) AS size_bytes,
       CASE WHEN hex(file_bytes) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(file_bytes) LIKE '89504E47%' THEN 'png'
            WHEN hex(file_bytes) LIKE '52494646%' THEN 'webp'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'unknown' END AS file_format,
       sha256(file_bytes) AS digest, count(*) OVER (PARTITION BY file_bytes) AS copies
FROM ({IMAGES_SQL})
"""


def confidence_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count images per category at confidence thresholds from 25 to 90 percent."""
    return images.confidence_threshold_sweep(read(spark, source, DETECTOR_OUTPUTS))


CONFIDENCE_THRESHOLD_SWEEP_SQL = f"""
WITH outcomes AS (
    SELECT *, {_CATEGORY} AS image_category FROM (
        SELECT image_path, threshold_pct, {_KEPT.format("threshold_pct / 100")} AS kept
        FROM (SELECT *, unnest(range(25, 95, 5)) AS threshold_pct FROM ({_SCORED}))
    ) JOIN ({IMAGE_CATEGORY_SQL}) usual(image_path, today) USING (image_path)
), grid AS (
    SELECT threshold_pct, unnest([{sql_list(IMAGE_CATEGORIES)}]) AS image_category
    FROM range(25, 95, 5) steps(threshold_pct)
)
SELECT threshold_pct::INT AS threshold_pct, image_category, count(image_path) AS images,
       coalesce(sum(len(kept)), 0)::BIGINT AS kept_boxes,
       count(*) FILTER (image_category <> today) AS moved_images
FROM grid LEFT JOIN outcomes USING (threshold_pct, image_category) GROUP BY ALL
"""


def object_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """Return frequent itemsets of object classes that appear in at least 0.5% of images."""
    return images.object_combinations(read(spark, source, RAW_DETECTIONS))


OBJECT_COMBINATIONS_SQL = """
WITH RECURSIVE objects AS (
    SELECT DISTINCT image_path, detected_class FROM raw_detections
    WHERE image_path IS NOT NULL AND detected_class NOT IN ('', 'none')
), subsets AS (
    SELECT image_path, [detected_class] AS classes FROM objects
    UNION ALL
    SELECT image_path, list_append(classes, detected_class)
    FROM subsets JOIN objects USING (image_path) WHERE detected_class > classes[-1]
)
SELECT classes, len(classes)::INT AS set_size, count(*) AS images,
       count(*) / (SELECT count(DISTINCT image_path) FROM raw_detections) AS support
FROM subsets GROUP BY classes
HAVING images >= 2 AND 200 * images >= (SELECT count(DISTINCT image_path) FROM raw_detections)
"""


def detection_review_sample(
    spark: SparkSession, source: Source, per_category: int = 50
) -> DataFrame:
    """Draw a stratified sample of up to ``per_category`` images per category for manual review."""
    return images.detection_review_sample(
        read(spark, source, RAW_DETECTIONS), per_category
    )


DETECTION_REVIEW_SAMPLE_SQL = f"""
SELECT *, (row_number() OVER (category ORDER BY sha256(image_path)))::INT AS sample_rank,
       count(*) OVER category AS category_images,
       category_images / least(category_images, 50) AS weight
FROM (
    SELECT image_path, arg_max(image_category, detection_id) AS image_category FROM raw_detections
    WHERE image_path IS NOT NULL AND image_category IN ({sql_list(IMAGE_CATEGORIES)}) GROUP BY ALL
) WINDOW category AS (PARTITION BY image_category) QUALIFY sample_rank <= 50
"""
