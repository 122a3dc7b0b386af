"""Edge-case tests for the queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import sha256
from math import log

import pytest

from channelmart import tables
from channelmart.queries.catalog import all_queries
from tests.helpers import NOW, at, make_raw_rows, values, write_table

ONE_MICROSECOND = timedelta(microseconds=1)
COLUMN_ALIASES = {
    "channel": "channel_name",
    "id": "message_id",
    "date": "message_date",
    "text": "message_text",
    "path": "image_path",
    "class": "detected_class",
    "category": "image_category",
}


def rows(header, *records):
    columns = [COLUMN_ALIASES.get(name, name) for name in header.split()]
    return [
        dict(zip(columns, record if len(columns) > 1 else [record], strict=True))
        for record in records
    ]


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on a snapshot of the given rows and return sorted, optionally projected results."""

    def run_query(query_name, columns="", *, posts=(), detections=(), **extra_tables):
        detections_with_ids = [
            {"detection_id": n} | row for n, row in enumerate(detections, 1)
        ]
        inputs = {
            "raw_messages": make_raw_rows(posts),
            "raw_detections": detections_with_ids,
            **extra_tables,
        }
        for table, records in inputs.items():
            write_table(
                tmp_path / f"{table}.parquet", getattr(tables, table.upper()), records
            )
        return values(all_queries()[query_name](spark, str(tmp_path)), *columns.split())

    return run_query


def test_rolling_seven_day_window_excludes_eighth_day(ask):
    posts = rows("date views", (at("2025-01-01 23:59"), 5), (at("2025-01-08"), 2))
    columns = "activity_date message_count views_7d messages_to_date"
    actual = [row[1:] for row in ask("channel_daily_trends", columns, posts=posts)]
    assert actual == [(1, 5, 1), *[(0, 5, 1)] * 6, (1, 2, 2)]


def test_rollup_counts_distinct_channels_across_quarters(ask):
    posts = rows(
        "date path views", (at("2025-03-31"), " ", 3), (at("2025-04-01"), "", -1)
    )
    assert ask("activity_rollup", posts=posts) == [
        (0, None, None, None, None, 2, 1, 1, 3, 0),
        (1, "Medical", None, None, None, 2, 1, 1, 3, 0),
        (2, "Medical", 2025, None, None, 2, 1, 1, 3, 0),
        (3, "Medical", 2025, 1, None, 1, 1, 1, 3, 0),
        (3, "Medical", 2025, 2, None, 1, 1, 0, 0, 0),
        (4, "Medical", 2025, 1, 3, 1, 1, 1, 3, 0),
        (4, "Medical", 2025, 2, 4, 1, 1, 0, 0, 0),
    ]


def test_heatmap_excludes_zero_view_channels_from_averages(ask):
    sunday = at("2025-01-05")
    saturday = at("2025-01-04 23:59")
    monday = at("2025-01-06 07:00")
    records = [
        ("a", sunday, 30),
        ("a", saturday, 10),
        ("b", sunday, 0),
        ("b", monday, None),
    ]
    assert ask("posting_heatmap", posts=rows("channel date views", *records)) == [
        ("Medical", 0, 0, 2, 0.5, 1.5),
        ("Medical", 1, 7, 1, 0.25, None),
        ("Medical", 6, 23, 1, 0.25, 0.5),
    ]


def test_cohort_retention_counts_reactivated_channels(ask):
    records = [
        ("a", at("2024-12-31")),
        ("b", at("2024-12-01")),
        *[("a", at("2025-02-01"))] * 2,
    ]
    assert ask("channel_cohort_retention", posts=rows("channel date", *records)) == [
        (date(2024, 12, 1), 0, 2, 2, 2, 1.0),
        (date(2024, 12, 1), 1, 2, 0, 0, 0.0),
        (date(2024, 12, 1), 2, 2, 1, 2, 0.5),
    ]


def test_top_posts_break_ties_at_the_limit(ask):
    posts = rows(
        "channel views forwards", *[("a", 10, 0)] * 10, ("a", 10, 5), ("b", 0, 1)
    )
    columns = "channel_name post_rank raw_id view_share forward_rate"
    assert ask("top_posts", columns, posts=posts) == [
        ("a", 1, 11, 1 / 11, 0.5),
        *(("a", n + 1, n, 1 / 11, 0.0) for n in range(1, 10)),
        ("b", 1, 12, None, None),
    ]


def test_viral_threshold_includes_exactly_five_times_baseline(ask):
    history = [1_000, *[11] * 9, *[9] * 10]
    records = [
        (channel, views)
        for channel, latest in (("a", 50), ("b", 49))
        for views in (*history, latest)
    ]
    actual = ask(
        "viral_posts",
        "raw_id baseline_views lift",
        posts=rows("channel views", *records),
    )
    assert actual == [(21, 10.0, 5.0)]


def test_engagement_uses_latest_complete_detection(ask):
    posts = rows("path views", ("1.jpg", 1), ("2.jpg", 4), (" ", 7), ("", 9))
    boxes = [
        (1, "cup", "other"),
        (1, "cup", "odd"),
        (1, None, "lifestyle"),
        (2, "cup", "odd"),
    ]
    detections = rows("channel id class category", *(("shop", *box) for box in boxes))
    columns = "content_kind posts median_views"
    actual = ask(
        "engagement_by_image_category", columns, posts=posts, detections=detections
    )
    assert actual == [("no_image", 1, 9.0), ("odd", 2, 2.5), ("unscored", 1, 7.0)]


def test_reposts_require_at_least_forty_code_points(ask):
    long_text, short_text = "💊" * 40, "💊" * 39
    records = [
        ("a", 0, long_text),
        ("b", 0, f" {long_text} "),
        ("b", 3, long_text),
        ("a", 9, long_text),
    ]
    records += [("a", 0, f"{short_text} "), ("c", 1, f"{short_text} ")]
    posts = rows(
        "channel date text", *((c, at(f"2025-01-01 0{h}:00"), t) for c, h, t in records)
    )
    assert ask("cross_channel_reposts", posts=posts) == [("a", "b", 2, 1, 1.5)]


def test_reverted_text_creates_new_version(ask):
    snapshots = [(6, "x"), (1, "x"), (2, "x"), (2, "x"), (3, None), (4, None), (5, "")]
    day = {n: at(f"2025-06-0{n}") for n, _ in snapshots}
    exports = rows(
        "channel id scraped_at text", *(("a", 1, day[n], text) for n, text in snapshots)
    )
    assert [row[2:] for row in ask("post_edit_history", post_exports=exports)] == [
        (1, "x", day[1], day[3], False, 2),
        (2, None, day[3], day[5], False, 2),
        (3, "", day[5], day[6], False, 1),
        (4, "x", day[6], None, True, 1),
    ]


def test_view_growth_is_bucketed_by_post_age_at_interval_start(ask):
    views_by_age = {23: 10, 24: 16, 25: -1, 26: 12, 1_000: 12, 1_010: 32}
    records = [
        ("a", 1, NOW, NOW + timedelta(hours=age), views)
        for age, views in views_by_age.items()
    ]
    actual = ask(
        "view_growth_curve",
        post_exports=rows("channel id date scraped_at views", *records),
    )
    assert [row[1:] for row in actual] == [
        (0, 1, 6, 6.0),
        (1, 2, -4, -4 / 976),
        (30, 1, 20, 2.0),
    ]


def test_price_changes_use_only_first_quote_per_post(ask):
    texts = [
        "The Zinc 1,000 ETB\nzinc 5 etb",
        "zinc 1000.00etb",
        "zinc 0 etb",
        "zinc 1250.5 etb",
    ]
    actual = ask(
        "price_changes",
        "raw_id old_price new_price change_pct",
        posts=rows("text", *texts),
    )
    assert actual == [(4, 1000, 1250.5, pytest.approx(25.05))]


def test_terms_are_counted_by_mention_post_and_channel(ask):
    posts = rows(
        "channel text", ("a", "Zinc2zinc, the café"), ("A", "zinc of"), ("a", None)
    )
    actual = ask(
        "term_counts", "term mention_count message_count channel_count", posts=posts
    )
    assert actual == [("caf", 1, 1, 1), ("zinc", 3, 2, 2)]


def test_trending_terms_require_three_posts_and_week_over_week_growth(ask):
    sunday = at("2025-01-05 23:59")
    monday = at("2025-01-06")
    records = [
        (sunday, "zinc iron"),
        *[(sunday, "iron iron")] * 2,
        *[(monday, "zinc iron balm")] * 3,
    ]
    assert ask("trending_terms", posts=rows("date text", *records)) == [
        (date(2024, 12, 30), 1, "iron", 3, 0, 4.0),
        (date(2025, 1, 6), 1, "balm", 3, 0, 4.0),
        (date(2025, 1, 6), 2, "zinc", 3, 1, 2.0),
    ]


def test_term_shared_by_all_channels_with_terms_is_not_distinctive(ask):
    posts = rows(
        "channel text",
        ("a", "zinc iron iron gauze balm"),
        ("b", "zinc"),
        ("mute", "of"),
    )
    assert ask("channel_distinctive_terms", posts=posts) == [
        ("a", 1, "iron", 2, 1, pytest.approx(2 * log(2))),
        ("a", 2, "balm", 1, 1, pytest.approx(log(2))),
        ("a", 3, "gauze", 1, 1, pytest.approx(log(2))),
    ]


def test_saved_search_limit_does_not_affect_total_matches_or_alerts(ask):
    records = [("b", "zinc zinc"), ("a", "ZINC"), ("B", "zonc"), ("a", "iron")]
    posts = rows(
        "channel text loaded_at",
        *((*record, NOW + n * ONE_MICROSECOND) for n, record in enumerate(records)),
    )
    searches = rows(
        "search_id search_text max_results", (1, "z_nc", 2), (2, "iron", 0), (3, "z", 1)
    )
    inputs = {"posts": posts, "saved_searches": searches}
    actual = ask(
        "saved_search_results", "search_id result_rank raw_id total_matches", **inputs
    )
    assert actual == [(1, 1, 3, 3), (1, 2, 2, 3)]
    alerts = ask("stream_keyword_alerts", "search_id raw_id", **inputs)
    assert alerts == [(1, 1), (1, 2), (1, 3), (2, 4)]


def test_image_catalog_derives_metadata_from_content_and_path(ask):
    files = [
        ("images/a/007.jpg", b"\x89PNG"),
        ("images/5.png", b"\x89PNG"),
        ("x/a.jpeg", b""),
    ]
    images = rows("path file_bytes", *files, ("images/a/8.JPG", b"\x89PNG"))
    columns = "message_id channel_name size_bytes file_format copies"
    assert ask("image_catalog", columns, image_files=images) == [
        (None, None, 0, "empty", 1),
        (5, "5.png", 4, "png", 2),
        (7, "a", 4, "png", 2),
    ]


REPLIES = rows(
    "path boxes error_text",
    (
        "a",
        [
            None,
            *rows("class_name confidence", ("person", 0.35), ("cup", 0.35), ("x", 1.1)),
        ],
        None,
    ),
    ("b", rows("class_name confidence", ("cup", 0.3)), None),
    ("c", [], ""),
)


def test_image_category_confidence_threshold_is_inclusive(ask):
    columns = "image_path failed image_category total_detections classes top_class"
    assert ask("image_categories", columns, detector_outputs=REPLIES) == [
        ("a", False, "promotional", 2, ["cup", "person"], "cup"),
        ("b", False, "other", 0, [], None),
        ("c", True, None, None, None, None),
    ]


def test_threshold_sweep_counts_reclassified_images(ask):
    actual = ask("confidence_threshold_sweep", detector_outputs=REPLIES)
    assert len(actual) == 56
    assert [row for row in actual if 30 <= row[0] <= 40 and row[2]] == [
        (30, "product_display", 1, 1, 1),
        (30, "promotional", 1, 2, 0),
        (35, "other", 1, 0, 0),
        (35, "promotional", 1, 2, 0),
        (40, "other", 2, 0, 1),
    ]


def test_object_combinations_require_half_percent_minimum_support(ask):
    boxes = [(f"{n}.jpg", "none") for n in range(600)] + [
        ("0.jpg", "car"),
        ("1.jpg", "car"),
    ]
    boxes += [(f"{n}.jpg", name) for n in range(3) for name in ("cup", "cup", "Person")]
    assert ask("object_combinations", detections=rows("path class", *boxes)) == [
        (["Person"], 1, 3, 0.005),
        (["Person", "cup"], 2, 3, 0.005),
        (["cup"], 1, 3, 0.005),
    ]


def test_review_sample_is_weighted_and_capped_at_fifty_per_latest_category(ask):
    paths = sorted(
        (f"{n}.jpg" for n in range(76)), key=lambda p: sha256(p.encode()).hexdigest()
    )
    boxes = [
        *((path, "other") for path in paths),
        (paths[0], "lifestyle"),
        (paths[0], "Other"),
    ]
    assert ask(
        "detection_review_sample", detections=rows("path category", *boxes)
    ) == sorted(
        [
            (paths[0], "lifestyle", 1, 1, 1.0),
            *((paths[n], "other", n, 75, 1.5) for n in range(1, 51)),
        ]
    )


def test_photo_sharing_links_channels_transitively_and_ignores_empty_files(ask):
    channel_files = [
        ("c", b"x"),
        ("b", b"x"),
        ("b", b"y"),
        ("a", b"y"),
        ("a", b""),
        ("d", b""),
    ]
    channel_files += [("d", b"z")] * 2
    images = rows(
        "path file_bytes",
        *((f"images/{c}/{n}.jpg", b) for n, (c, b) in enumerate(channel_files)),
    )
    actual = ask("photo_sharing_networks", image_files=images)
    assert actual == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 0),
    ]


def test_reconciliation_reports_paths_missing_from_any_source(ask):
    assert ask(
        "image_reconciliation",
        posts=rows("path", " a.jpg ", "b.jpg", " "),
        image_files=rows("path", "a.jpg", "B.jpg", "c.gif"),
        detections=rows("path", "a.jpg", "b.jpg", ""),
    ) == [("B.jpg", False, True, False), ("b.jpg", True, False, True)]


def test_validation_rules_flag_values_just_outside_bounds(ask):
    records = [
        (1, "", NOW, 0),
        (2, "a", NOW + ONE_MICROSECOND, -1),
        (3, "a", NOW, -1),
        (None, "a", NOW, None),
    ]
    posts = rows("id channel date views", *records)
    assert ask("message_rule_violations", "raw_id rule_name dropped", posts=posts) == [
        (2, "future_date", True),
        (2, "negative_views", True),
        (3, "negative_views", False),
        (4, "null_message_id", True),
    ]
    expected_failures = {
        "check_not_null": [4],
        "check_no_future": [2],
        "check_non_negative": [2, 3],
    }
    assert {
        name: ask(name, "raw_id", posts=posts) for name in expected_failures
    } == expected_failures


def test_duplicate_key_check_counts_empty_strings_and_ignores_nulls(ask):
    posts = rows("id path", (-7, ""), (-7, ""), (None, "a"), (None, "a "))
    assert ask(
        "repeated_key_check", posts=posts, detections=rows("path", None, None)
    ) == [
        ("raw_messages", "image_path", "", 2),
        ("raw_messages", "message_id", "-7", 2),
    ]


def test_accepted_values_require_exact_match(ask):
    boxes = [("none", None), ("Cup", "other"), ("cup", "other "), ("Cup", "")]
    classes = rows("class_id class_name", (0, "cup"), (1, None))
    inputs = {"detections": rows("class category", *boxes), "detector_classes": classes}
    assert ask("accepted_values_check", **inputs) == [
        ("detected_class", "Cup", 2, 2),
        ("image_category", "", 1, 4),
        ("image_category", "other ", 1, 3),
    ]


def test_orphan_detections_distinguish_dropped_from_never_loaded_posts(ask):
    detections = rows(
        "channel id", ("shop", 1), ("shop", 2), ("Shop", 1), (None, 9), ("shop", None)
    )
    inputs = {"posts": rows("date", NOW, None), "detections": detections}
    actual = ask("orphan_detections", "detection_id reason", **inputs)
    assert actual == [(2, "dropped_by_staging"), (3, "never_loaded")]
    assert ask("check_relationships", "detection_id", **inputs) == [3]


def test_gaps_are_reported_only_between_existing_ids(ask):
    posts = rows("id", -1, 1, 1, 2, 10**10, None)
    actual = ask("message_id_gaps", posts=posts)
    assert actual == [("shop", 0, 0, 1), ("shop", 3, 10**10 - 1, 10**10 - 3)]


def test_load_lag_of_exactly_48_hours_is_not_late(ask):
    deadline = at("2025-01-03")
    records = [
        ("a", deadline),
        ("a", at("2024-12-01")),
        ("b", deadline + ONE_MICROSECOND),
        ("c", deadline - ONE_MICROSECOND),
    ]
    columns = "channel_name late_posts days_behind median_lag_hours"
    assert ask(
        "load_freshness", columns, posts=rows("channel loaded_at", *records)
    ) == [
        ("a", 0, 0, 24.0),
        ("b", 1, 0, pytest.approx(48)),
        ("c", 0, 1, pytest.approx(48)),
    ]
