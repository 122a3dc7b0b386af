"""Test marts, reports, data quality checks and maintenance against hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from channelmart.analytics import engagement, prices
from channelmart.operators import quality, reports
from channelmart.operators.skew import HOT_GROUP_ROWS
from channelmart.plans import marts, upkeep
from channelmart.queries.daily import channel_standings
from channelmart.sources.warehouse import Warehouse, table_scan
from channelmart.tables import (
    DIM_CHANNELS,
    DIM_DATES,
    FCT_IMAGE_DETECTIONS,
    FCT_MESSAGES,
    MARTS,
    POST_EXPORTS,
    RAW_DETECTIONS,
    RAW_MESSAGES,
)
from tests.helpers import (
    NOW,
    Stopped,
    at,
    make_df,
    collect_in_order,
    parquet_writes,
    plan_of,
    make_raw_rows,
    settings,
    stop_at_publication,
    values,
    write_table,
)

COLUMNS = [
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "image_path",
    "views",
]
MESSAGES = [
    (
        1,
        "CityPharma",
        at("2024-12-28 08:00"),
        "  Aspirin 500mg, aspirin syrup ",
        "1.jpg",
        100,
    ),
    (2, "CityPharma", at("2024-12-30 22:30"), "Vitamin-C price 250 ETB", None, None),
    (3, "CityPharma", at("2024-12-30 09:00"), "   ", " ", -5),
    (None, "CityPharma", at("2025-01-01"), "no id", None, 1),
    (4, "CityPharma", at("2025-07-03"), "future", None, 1),
    (5, "CityPharma", None, "no date", None, 1),
    (1, "lobelia", at("2025-01-01 10:00"), "\tሰላም vitamin cream 50% off", "1.jpg", 40),
]
DETECTIONS = [
    (1, "CityPharma", "promotional"),
    (99, "lobelia", "lifestyle"),
    (None, "lobelia", "other"),
]


def load(warehouse, rows):
    with warehouse.step("load") as step:
        step.append(
            RAW_MESSAGES, make_df(warehouse.spark, RAW_MESSAGES, make_raw_rows(rows))
        )


def build_warehouse(spark, root):
    warehouse = Warehouse(spark, str(root))
    load(warehouse, (dict(zip(COLUMNS, row, strict=True)) for row in MESSAGES))
    defaults = {"detected_class": "person", "confidence_score": Decimal("0.5")}
    detections = [
        defaults | {"message_id": n, "channel_name": c, "image_category": k}
        for n, c, k in DETECTIONS
    ]
    with warehouse.step("detect") as step:
        step.append(RAW_DETECTIONS, make_df(spark, RAW_DETECTIONS, detections * 2))
    marts.build_marts(spark, warehouse.root, NOW)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return build_warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return build_warehouse(spark, tmp_path_factory.mktemp("warehouse")).read_together(
        MARTS
    )


def test_channel_dimension(stored):
    columns = [
        "channel_key",
        "channel_name",
        "channel_type",
        "total_posts",
        "avg_views",
    ]
    assert values(stored["dim_channels"], *columns) == [
        (1, "CityPharma", "Pharmaceutical", 3, Decimal("33.33")),
        (2, "lobelia", "Cosmetics", 1, Decimal("40.00")),
    ]


def test_date_dimension_has_no_gaps(stored):
    assert values(
        stored["dim_dates"], "date_key", "day_of_week", "day_name", "week_of_year"
    ) == [
        (20241228, 6, "Saturday ", 52),
        (20241229, 0, "Sunday   ", 52),
        (20241230, 1, "Monday   ", 1),
        (20241231, 2, "Tuesday  ", 1),
        (20250101, 3, "Wednesday", 1),
    ]


def test_fact_tables(stored):
    columns = [
        "channel_key",
        "message_id",
        "date_key",
        "message_length",
        "views",
        "has_image",
    ]
    assert values(stored["fct_messages"], *columns) == [
        (1, 1, 20241228, 28, 100, True),
        (1, 2, 20241230, 23, 0, False),
        (1, 3, 20241230, 0, 0, True),
        (2, 1, 20250101, 26, 40, True),
    ]
    detections = stored["fct_image_detections"].groupBy(
        "message_id", "channel_key", "views"
    )
    assert values(detections.count()) == [
        (None, None, None, 2),
        (1, 1, 100, 2),
        (99, None, None, 2),
    ]


def test_reports_on_stored_marts_return_sorted_rows(stored):
    channels_df = stored["dim_channels"]
    facts_df = stored["fct_messages"]
    assert collect_in_order(reports.top_terms(facts_df, 3)) == [
        ("aspirin", 2),
        ("vitamin", 2),
        ("cream", 1),
    ]
    activity_df = reports.channel_activity(channels_df, facts_df, "CityPharma")
    assert collect_in_order(
        activity_df, "avg_views", "activity_date", "message_count", "total_views"
    ) == [
        (33.33, "2024-12-28", 1, 100),
        (33.33, "2024-12-30", 2, 0),
    ]
    assert reports.channel_activity(channels_df, facts_df, "citypharma").isEmpty()
    assert collect_in_order(
        reports.visual_content(facts_df, stored["fct_image_detections"])
    ) == [
        ("CityPharma", 3, 2, 66.7, 1, 0, 0, 0),
        ("lobelia", 1, 1, 100.0, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("text", "views"),
    [
        ("VITAMIN", [40, 0]),
        ("50%", [40, 0, 100]),
        ("50\\%", [40]),
        ("s\\yrup", [100]),
        ("zz", []),
    ],
)
def test_search_messages(stored, text, views):
    assert (
        collect_in_order(reports.search_messages(stored["fct_messages"], text), "views")
        == views
    )


def test_price_analytics_run_on_stored_fact_table(stored):
    quotes_df = prices.price_quotes(stored["fct_messages"])
    comparison_df = prices.price_comparison(quotes_df, min_channels=1)
    assert values(comparison_df) == [("vitamin", 1, 250, 250, 250, "CityPharma")]


def test_reports_reject_invalid_arguments(stored):
    facts_df = stored["fct_messages"]
    with pytest.raises(ValueError, match="at least 2"):
        reports.search_messages(facts_df, "💊")
    for limit in (0, 101):
        with pytest.raises(ValueError, match="between 1 and 100"):
            reports.top_terms(facts_df, limit)
        with pytest.raises(ValueError, match="between 1 and 100"):
            reports.search_messages(facts_df, "zinc", limit)


def test_registers_tables_and_staging_as_sql_views(spark, warehouse):
    session = spark.newSession()
    marts.register_views(session, warehouse.root, NOW)
    assert (
        session.sql(
            "FROM stg_messages JOIN fct_messages USING (raw_id) SELECT 1"
        ).count()
        == 4
    )


def test_interrupted_build_keeps_surrogate_keys_consistent(spark, warehouse):
    load(warehouse, [{"channel_name": "A first in order"}])
    with stop_at_publication(), pytest.raises(Stopped):
        marts.build_marts(spark, warehouse.root, NOW)
    for table in (DIM_CHANNELS, FCT_MESSAGES):
        keys_df = warehouse.read(table).select("channel_key", "channel_name").distinct()
        assert values(keys_df) == [(1, "CityPharma"), (2, "lobelia")]


def test_refresh_matches_full_rebuild_except_for_surrogate_keys(spark, warehouse):
    later = at("2025-07-05")
    late_post = {
        "message_date": at("2024-12-01"),
        "loaded_at": at("2025-07-02"),
        "views": 7,
    }
    load(
        warehouse,
        [late_post | {"channel_name": name} for name in ("B", "A", "lobelia")],
    )
    with stop_at_publication(), pytest.raises(Stopped):
        marts.refresh_marts(spark, warehouse.root, later)
    for as_of in (later, NOW, later):
        marts.refresh_marts(spark, warehouse.root, as_of)

    refreshed = warehouse.read_together([DIM_CHANNELS, DIM_DATES, FCT_MESSAGES])
    keys = [(1, "CityPharma"), (2, "lobelia"), (3, "A"), (4, "B")]
    assert values(refreshed["dim_channels"], "channel_key", "channel_name") == keys
    assert (
        sorted(set(values(refreshed["fct_messages"], "channel_key", "channel_name")))
        == keys
    )
    marts.build_marts(spark, warehouse.root, later)
    for name, refreshed_df in refreshed.items():
        rebuilt_df = table_scan(spark, warehouse.root, name)
        assert values(refreshed_df.drop("channel_key")) == values(
            rebuilt_df.drop("channel_key")
        )


def test_refresh_includes_loads_committed_out_of_order(spark, warehouse):
    for message_id, loaded_at in ((21, "2025-06-30 06:05"), (22, "2025-06-30 06:00")):
        load(warehouse, [{"message_id": message_id, "loaded_at": at(loaded_at)}])
        marts.refresh_marts(spark, warehouse.root, NOW)
    upkeep.compact_table(spark, warehouse.root, RAW_MESSAGES, NOW)
    marts.refresh_marts(spark, warehouse.root, NOW)
    assert values(warehouse.read(FCT_MESSAGES), "message_id") == [1, 1, 2, 3, 21, 22]


def test_fact_files_are_clustered_by_channel(spark, warehouse):
    load(warehouse, ({"channel_name": f"shop{n % 40}"} for n in range(800)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        marts.build_marts(spark, warehouse.root, NOW)
    facts_df = warehouse.read(FCT_MESSAGES)
    channel_files = set(
        values(facts_df.filter("channel_name = 'shop7'"), "_metadata.file_path")
    )
    assert len(channel_files) <= 2 and len(facts_df.inputFiles()) == 8


@pytest.mark.parametrize(("hot_rows", "suspects"), [("7", [("shop", 1)]), ("100", [])])
def test_hot_key_detection_scans_only_large_channels(
    spark, warehouse, hot_rows, suspects
):
    load(
        warehouse,
        [{"message_id": 1}] * 8 + [{"channel_name": None}, {"message_id": None}],
    )
    keys = [("shop", 1), ("shop", 2), ("shop", None), (None, 1)]
    detections = [
        {"channel_name": c, "message_id": n, "detected_class": "cup"} for c, n in keys
    ]
    with warehouse.step("detect more") as step:
        step.append(RAW_DETECTIONS, make_df(spark, RAW_DETECTIONS, detections))
    with settings(spark, {HOT_GROUP_ROWS: hot_rows}), parquet_writes() as written_dfs:
        marts.build_marts(spark, warehouse.root, NOW)

    [hot_keys_df] = [
        df for df in written_dfs if df.columns == ["channel_name", "message_id"]
    ]
    assert values(hot_keys_df) == suspects
    assert ("LessThanOrEqual(channel_key,3)" if suspects else "<empty>") in plan_of(
        hot_keys_df
    )
    cups_df = warehouse.read(FCT_IMAGE_DETECTIONS).filter("detected_class = 'cup'")
    unmatched = [(None, 1, None), ("shop", None, None), ("shop", 2, None)]
    actual = values(cups_df, "channel_name", "message_id", "channel_key")
    assert actual == [*unmatched[:2], *[("shop", 1, 3)] * 8, unmatched[2]]


def test_channel_standings_scans_raw_messages_once(spark, warehouse):
    duplicates = [{"message_id": 1, "views": views} for views in (30, 30, 60, None)]
    load(
        warehouse,
        [*duplicates, {"channel_name": "unseen"}, {"channel_name": None, "views": 9}],
    )
    marts.build_marts(spark, warehouse.root, NOW)
    standings_df = channel_standings(spark, warehouse.root, NOW)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line for line in plan_of(standings_df).splitlines() if "FileScan" in line
        ]
    assert sum("/raw_messages/" in scan for scan in scans) == 1

    shares = [("CityPharma", 1.0), ("lobelia", 1.0), ("shop", 0.5), ("unseen", None)]
    assert values(standings_df, "channel_name", "top_view_share") == shares
    posts_df = warehouse.read(FCT_MESSAGES)
    with_nulls_df = posts_df.union(posts_df.withColumn("channel_name", F.lit(None)))
    assert (
        values(engagement.top_posts(with_nulls_df, 1), "channel_name", "view_share")
        == shares
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse, tmp_path):
    upkeep.compact_table(spark, warehouse.root, RAW_MESSAGES, NOW)
    partitions_before = set(warehouse.folders(RAW_MESSAGES))
    post = {
        "channel_name": "lobelia",
        "message_id": 1,
        "scraped_at": NOW,
        "message_text": "new",
    }
    exports_path = write_table(tmp_path / "e.parquet", POST_EXPORTS, [post])
    merged_df = upkeep.upsert_messages(spark, exports_path, warehouse.root, NOW)
    assert values(merged_df, "merge_action") == ["unchanged"] * 6 + ["updated"]
    (rewritten_partition,) = partitions_before - set(warehouse.folders(RAW_MESSAGES))
    assert (
        len(partitions_before) == 4
    )  # Three monthly partitions, plus one for null dates.
    assert rewritten_partition.endswith("month=202501")
    assert warehouse.path_of(rewritten_partition) in warehouse.unused_folders()


def test_failed_quality_check_marks_run_as_failed(spark, warehouse):
    passed, results_df = marts.check_marts(spark, warehouse.root, NOW)
    assert not passed
    assert results_df.count() == 26
    expected_failures = [("fct_image_detections", "message_id", "not_null", 2, False)]
    assert values(results_df.filter("NOT passed")) == expected_failures

    custom_check = quality.RowCheck(
        "fct_messages", "views", "plausible", lambda views: views > 10**6
    )
    assert marts.check_marts(spark, warehouse.root, at("2025-07-02"), [custom_check])[0]
    statuses = values(table_scan(spark, warehouse.root, "run_status"))
    assert statuses == [(NOW, 1, "failed"), (at("2025-07-02"), 0, "passed")]


def test_every_quality_check_detects_invalid_data(spark, stored):
    def make_invalid_df(table_name, **overrides):
        null_row_df = (
            stored[table_name]
            .limit(0)
            .unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
        )
        df = stored[table_name].withColumns(
            {key: F.lit(value) for key, value in overrides.items()}
        )
        return df.union(df).union(null_row_df)

    tables = {
        "stg_messages": make_invalid_df(
            "fct_messages", views=-1, message_date=at("2099-01-01")
        ),
        "dim_channels": make_invalid_df("dim_channels", channel_type="medical"),
        "dim_dates": make_invalid_df("dim_dates"),
        "fct_messages": make_invalid_df("fct_messages", channel_key=77, date_key=1),
        "fct_image_detections": make_invalid_df(
            "fct_image_detections", image_category=""
        ),
    }
    report_df = quality.quality_report(tables, quality.warehouse_checks(NOW))
    assert set(values(report_df, "check_name", "failures")) == {
        ("accepted_values", 1),
        ("no_future", 8),
        ("non_negative", 8),
        ("not_null", 1),
        ("not_null", 5),
        ("relationships", 8),
        ("unique", 2),
        ("unique", 5),
    }


def test_quality_checks_share_one_scan_per_table(stored):
    checks = [check for check in quality.warehouse_checks(NOW) if check.table in stored]
    # Both dimensions are scanned again for the fact table's referential integrity checks.
    assert (
        plan_of(quality.quality_report(stored, checks)).count("FileScan")
        == len(stored) + 2
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_quality_checks_sharing_a_scan_are_independent(spark, broadcast_bytes):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "x"),
        (2, None),
        (2, "x"),
        (-3, "y"),
        (None, "a"),
        (None, None),
    ]
    child_df = spark.createDataFrame(rows, "key int, kind string")
    parent_df = spark.createDataFrame([(1,), (1,), (None,)], "id bigint")
    checks = [
        quality.relationship("child", "key", "parent", "id"),
        quality.unique("child", "key"),
        *quality.not_null("child", "key"),
        quality.non_negative("child", "key"),
        quality.accepted_values("child", "kind", ["a"]),
        quality.TableCheck(
            "child", "*", "rows", lambda tables: tables["child"].groupBy().count()
        ),
    ]

    def count_failures(child_df, parent_df):
        report_df = quality.quality_report(
            {"child": child_df, "parent": parent_df}, checks
        )
        failures_by_check = dict(values(report_df, "check_name", "failures"))
        return [failures_by_check[check.name] for check in checks]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert count_failures(child_df, parent_df) == [4, 2, 2, 1, 2, 8]
        assert count_failures(child_df, parent_df.limit(0)) == [6, 2, 2, 1, 2, 8]
        assert count_failures(child_df.limit(0), parent_df) == [0] * 6


def test_upsert_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    post = {
        "channel_name": "lobelia",
        "scraped_at": at("2025-06-30"),
        "message_text": "new",
    }
    exports_path = write_table(
        tmp_path / "e.parquet", POST_EXPORTS, (post | {"message_id": n} for n in (1, 2))
    )
    rows_before = values(warehouse.read(RAW_MESSAGES))
    with stop_at_publication(), pytest.raises(Stopped):
        upkeep.upsert_messages(spark, exports_path, warehouse.root, NOW)
    assert values(warehouse.read(RAW_MESSAGES)) == rows_before

    merged_df = upkeep.upsert_messages(spark, exports_path, warehouse.root, NOW)
    changed_df = merged_df.filter("merge_action != 'unchanged'")
    assert values(changed_df, "message_id", "views", "merge_action") == [
        (1, 40, "updated"),
        (2, None, "inserted"),
    ]
    assert values(changed_df, "raw_id") == [7, 8]
    assert json.loads(values(changed_df, "raw_json")[1])["views"] is None
    rows_after_upsert = values(warehouse.read(RAW_MESSAGES))
    upkeep.upsert_messages(spark, exports_path, warehouse.root, NOW)
    assert values(warehouse.read(RAW_MESSAGES)) == rows_after_upsert


def test_edit_date_backfill_preserves_other_columns(spark, warehouse):
    load(
        warehouse,
        [{"raw_id": 99, "raw_json": '{"edit_date": "2025-02-01T12:00:00+03:00"}'}],
    )
    rows_before = values(warehouse.read(RAW_MESSAGES).drop("edit_date"))
    upkeep.backfill_edit_dates(spark, warehouse.root, NOW)
    result_df = warehouse.read(RAW_MESSAGES)
    assert values(result_df.drop("edit_date")) == rows_before
    assert values(result_df.select("raw_id", "edit_date").dropna()) == [
        (99, at("2025-02-01 09:00"))
    ]
