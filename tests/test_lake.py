"""Test landing, parsing, loading and compacting the JSON lake. Malformed files are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from hashlib import sha256
from random import Random

import pytest

from channelmart.analytics.monitoring import lake_schema_drift
from channelmart.plans.lake_load import Lake, compact_lake, load_lake
from channelmart.plans.landing import land_new_posts, land_posts
from channelmart.queries.lake import TYPED_RECORDS_SQL, lake_records
from channelmart.queries.snapshot import read
from channelmart.sources import lake
from channelmart.sources.verdicts import get_validation_results, get_rejected_files
from channelmart.sources.warehouse import table_scan
from channelmart.tables import (
    CHANNEL_LISTS,
    LAKE_FILES,
    MESSAGE_FIELDS,
    POST_EXPORTS,
    RAW_MESSAGES,
)
from tests.compare import assert_matches_sql
from tests.helpers import (
    NOW,
    Stopped,
    at,
    make_df,
    collect_in_order,
    overwrite_keeping_mtime,
    stop_at_publication,
    values,
    write_table,
    write_tree,
)


def make_lake_files(spark, texts):
    rows = (
        {"file_path": f"{n:05}.json", "file_text": text} for n, text in enumerate(texts)
    )
    return make_df(spark, LAKE_FILES, rows)


def get_rejection_reasons(spark, texts):
    return collect_in_order(
        lake.parse_files(make_lake_files(spark, texts)).orderBy("file_path"), "reason"
    )


def record(message_id, text, channel="shop"):
    return {"message_id": message_id, "channel_name": channel, "message_text": text}


def test_reports_first_applicable_rejection_reason_per_file(spark):
    cases = {
        None: ["[]", " {} \n", '[{"unknown": {"a": 1, "a": 2}}]', '{"VIEWS": "many"}'],
        "syntax": [
            "",
            " ",
            "{}\n{}",
            "{},{}",
            "[{}]]",
            "[{}],[{}]",
            "[{},]",
            "{'a': 1}",
            "[NaN]",
        ],
        "not_object": [
            "7",
            "null",
            '"{}"',
            "[[]]",
            '[{}, "{}"]',
            '[""]',
            "[[{}]]",
            '[{"views": true}, null]',
        ],
        "bad_value": [
            *(
                f'{{"views": {v}}}'
                for v in ["true", '"1.5"', '""', "2147483647.5", "1e400", "[1]"]
            ),
            *['{"has_media": 1}', '{"has_media": "true"}', '{"channel_name": 5}'],
            *['{"message_date": 20250616}', '{"message_id": 9223372036854775808}'],
        ],
    }
    expected = {text: reason for reason, texts in cases.items() for text in texts}
    reasons = get_rejection_reasons(spark, expected)
    assert dict(zip(expected, reasons, strict=True)) == expected


def test_syntax_validation_matches_strict_json_parser(spark):
    rng = Random(3)
    tokens = [*'[]{},:1 \n"\\\f', '"a"', "null", "{}", "[{}]"]
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(6000)}
    )

    def get_expected_reason(text):
        try:
            value = json.loads(text)
        except ValueError:
            return "syntax"
        elements = value if isinstance(value, list) else [value]
        return (
            None
            if all(isinstance(element, dict) for element in elements)
            else "not_object"
        )

    reasons = get_rejection_reasons(spark, texts)
    results = zip(texts, reasons, strict=True)
    assert [
        text for text, reason in results if reason != get_expected_reason(text)
    ] == []


def test_defaults_missing_fields_and_rounds_numbers(spark):
    cases = {
        "{}": (None, False, 0, 0),
        '{"has_media": null, "views": null}': (None, None, None, 0),
        '{"message_id": "-7", "views": 2.5, "forwards": -2.5}': (-7, False, 3, -3),
        '{"message_id": 9223372036854775807, "views": 1e2, "forwards": 0.49}': (
            2**63 - 1,
            False,
            100,
            0,
        ),
        '{"views": "many", "views": 4}': (None, False, 4, 0),
    }
    raw_df = lake.raw_project(lake.parse_files(make_lake_files(spark, cases))).orderBy(
        "source_file"
    )
    assert collect_in_order(
        raw_df, "message_id", "has_media", "views", "forwards"
    ) == list(cases.values())
    assert list(map(json.loads, collect_in_order(raw_df, "raw_json"))) == list(
        map(json.loads, cases)
    )


def test_casts_and_preserves_numbers_without_precision_loss(spark):
    cases = {
        '{"message_id":9007199254740993.0,"views":2.49999999999999999}': (2**53 + 1, 2),
        '{"message_id":9223372036854775807.0,"views":-1e-999999999}': (2**63 - 1, 0),
        '{"message_id":9.007199254740993e15,"x":"1.5 \\" 2.5"}': (2**53 + 1, 0),
        f'{{"x":[1e400,0.{"3" * 60},{"7" * 1_200}]}}': (None, 0),
    }
    raw_df = lake.raw_project(lake.parse_files(make_lake_files(spark, cases))).orderBy(
        "source_file"
    )
    assert collect_in_order(raw_df, "raw_json", "message_id", "views") == [
        (t, *v) for t, v in cases.items()
    ]
    invalid = [
        "{1.5: 2}",
        '{"x": 01.5}',
        '{"x": 1.5.2}',
        '{"x": 1.}',
        '{"channel_name": 1.5}',
    ]
    assert get_rejection_reasons(spark, invalid) == ["syntax"] * 4 + ["bad_value"]


def test_snapshot_records_match_sql_and_preserve_raw_json(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.1"
    records_df = lake_records(spark, snapshot_dir)
    assert_matches_sql(records_df.drop("raw_json"), TYPED_RECORDS_SQL, snapshot_dir)

    rows_by_file = defaultdict(list)
    for path, _, raw_json in values(
        records_df, "source_file", "record_pos", "raw_json"
    ):
        rows_by_file[path].append(json.loads(raw_json))
    texts = dict(
        collect_in_order(
            read(spark, snapshot_dir, LAKE_FILES), "file_path", "file_text"
        )
    )
    assert all(
        json.loads(texts[path]) in (rows, rows[0])
        for path, rows in rows_by_file.items()
    )


def test_chunked_parsing_validates_at_file_level(spark):
    valid = [{"views": n} for n in range(4_001)]
    texts = [
        json.dumps(valid),
        json.dumps([{"views": "x"}, *valid, {"views": "y"}]),
        "{}",
    ]
    parsed_df = lake.parse_files(make_lake_files(spark, texts))
    assert values(
        lake.raw_project(parsed_df), "source_file", "record_pos", "views"
    ) == [
        *(("00000.json", n, n) for n in range(4_001)),
        ("00002.json", 0, 0),
    ]
    assert values(get_rejected_files(parsed_df), "file_text", "bad_records") == [
        (texts[1], 2)
    ]
    assert values(get_validation_results(parsed_df), "records") == [None, 1, 4_001]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    drift_df = lake_schema_drift(
        make_lake_files(spark, ['{"views": 1, "views": "1", "": {"x": 1}}', "[{}, 1]"])
    )
    assert values(drift_df, "field_name", "json_type", "expected") == [
        ("", "object", False),
        ("views", "string", True),
    ]


@pytest.fixture
def small_lake(tmp_path):
    files = {
        "2024-12-31/shop.json": json.dumps(
            [record(1, "first"), record(1, "again"), record(None, "x")]
        ),
        "2025-01-01/shop.json": json.dumps([record(1, "edited"), record(None, "x")]),
        "2025-01-01/other.json": json.dumps(record(1, "ሰላም", "Shop")),
        "2025-01-01/bad.json": json.dumps(
            [record(2, "lost with its file"), {"views": "many"}]
        ),
        "2025-01-01/empty.json": "",
        "2025-01-01/latin.json": '{"message_text": "café"}'.encode("latin-1"),
        "2025-01-01/ignored.json.tmp": json.dumps(record(3, "unfinished")),
    }
    return Lake(write_tree(tmp_path / "lake", files))


def test_load_keeps_first_version_per_key_and_is_idempotent(
    spark, tmp_path, small_lake
):
    root = str(tmp_path / "warehouse")
    with stop_at_publication(), pytest.raises(Stopped):
        load_lake(spark, [small_lake], root, NOW)
    assert table_scan(spark, root, "raw_messages").isEmpty()

    for _ in range(2):
        audit_df = load_lake(spark, [small_lake], root, NOW).filter("status = 'loaded'")
        assert values(audit_df, "source_file", "inserted", "skipped") == [
            ("2024-12-31/shop.json", 2, 1),
            ("2025-01-01/other.json", 1, 0),
            ("2025-01-01/shop.json", 1, 1),
        ]
    assert values(table_scan(spark, root, "raw_messages"), "message_text") == [
        "first",
        "x",
        "x",
        "ሰላም",
    ]

    rewritten_files = {
        "2024-12-31/shop.json": json.dumps(
            [record(1, ""), record(1, ""), record(7, "y", None)]
        ),
        "2025-01-01/bad.json": json.dumps(record(2, "fixed")),
        "2025-01-01/shop.json": json.dumps([record(1, "edited"), record(None, "x")]),
    }
    write_tree(tmp_path / "lake", rewritten_files)
    audit_df = load_lake(spark, [small_lake], root, at("2025-07-02"))
    assert values(audit_df, "source_file", "inserted") == list(
        zip(rewritten_files, [1, 1, 0], strict=True)
    )
    assert len(set(values(table_scan(spark, root, "raw_messages"), "raw_id"))) == 6
    assert values(table_scan(spark, root, "quarantine"), "file_path", "reason") == [
        ("2025-01-01/bad.json", "bad_value"),
        ("2025-01-01/empty.json", "syntax"),
        ("2025-01-01/latin.json", "syntax"),
    ]


@pytest.mark.parametrize("is_packed", [False, True])
def test_load_detects_rewrites_with_same_mtime_and_size(spark, tmp_path, is_packed):
    versions = [
        '[{"views": "x"}]',
        '[{"views": "x"},',
        '[{"message_text": "ETB", "views": 1}, {"message_text": "é", "views": 2}]',
        '[{"message_text": "etb", "views": 1}, {"views":2,"message_text":"\\u00e9"}]',
    ]
    lake_dir = write_tree(tmp_path / "lake", {"a.json": ""})
    root = str(tmp_path / "warehouse")
    counts = []
    for day, text in enumerate([*versions, versions[-1]], 1):
        overwrite_keeping_mtime(
            tmp_path / "lake/a.json", text + " " * (99 - len(text.encode()))
        )
        file_row = {"file_path": "a.json", "modified_at": NOW, "file_text": text}
        packed_path = write_table(tmp_path / f"{day}.parquet", LAKE_FILES, [file_row])
        audit_df = load_lake(
            spark,
            [Lake(packed_path if is_packed else lake_dir)],
            root,
            at(f"2025-07-0{day}"),
        )
        counts += values(audit_df, "inserted", "skipped")
    assert counts == [(0, 0), (0, 0), (2, 0), (1, 1)]
    assert values(table_scan(spark, root, "raw_messages"), "message_text") == [
        "ETB",
        "etb",
        "é",
    ]
    assert values(table_scan(spark, root, "quarantine"), "reason") == [
        "bad_value",
        "syntax",
    ]


def test_compaction_overwrites_only_affected_date_partitions(
    spark, tmp_path, small_lake
):
    output_dir = str(tmp_path / "compacted")
    assert compact_lake(spark, small_lake, output_dir).count() == 6
    rejected_df = spark.read.parquet(f"{output_dir}/files").dropna(subset="reason")
    assert values(rejected_df, "reason") == ["bad_value", "syntax", "syntax"]
    new_lake = Lake(
        write_tree(
            tmp_path / "newer", {"2025-01-01/a.json": "{}", "undated.json": "{}"}
        )
    )
    counts_df = compact_lake(spark, new_lake, output_dir).groupBy("scrape_date").count()
    assert values(counts_df) == [
        (None, 1),
        (date(2024, 12, 31), 3),
        (date(2025, 1, 1), 1),
    ]
    assert values(spark.read.parquet(f"{output_dir}/files"), "records") == [1, 1, 3]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that lands scraped posts and reads back the entire lake."""
    channel_lists = [{"channels": "\tMy Shop ,, other,other"}, {"channels": "my_shop "}]
    lists_path = write_table(tmp_path / "lists.parquet", CHANNEL_LISTS, channel_lists)

    def land_and_read(rows, **options):
        defaults = {
            "channel_name": "My Shop",
            "scraped_at": at("2025-06-23 10:00"),
            "message_id": 1,
        }
        exports_path = write_table(
            tmp_path / "exports.parquet", POST_EXPORTS, (defaults | r for r in rows)
        )
        land_posts(spark, exports_path, lists_path, str(tmp_path / "lake"), **options)
        return lake.read_landed(spark, str(tmp_path / "lake"))

    return land_and_read


def test_landing_keeps_latest_posts_from_latest_scrape(land):
    dates = {1: at("2025-01-02"), 2: at("2025-01-01"), 3: at("2025-01-01"), 4: None}
    latest = [{"message_id": n, "message_date": day} for n, day in dates.items()]
    earlier = {
        "message_id": 9,
        "message_date": at("2025-06-01"),
        "scraped_at": at("2025-06-23"),
    }
    landed_df = land([*latest, *latest, earlier, {"channel_name": "my shop"}], limit=2)
    assert values(landed_df, "message_id") == [1, 3]


def test_landing_overwrites_only_affected_date_and_slug_partitions(land):
    next_day = {"scraped_at": at("2025-06-24")}
    land([{}, next_day, {"channel_name": "other"}])
    landed_df = land([{"message_id": 2}, {"channel_name": "my_shop", "message_id": 3}])
    assert values(landed_df, "scrape_date", "channel_slug", "message_id") == [
        (date(2025, 6, 23), "my_shop", 2),
        (date(2025, 6, 23), "my_shop", 3),
        (date(2025, 6, 23), "other", 1),
        (date(2025, 6, 24), "my_shop", 1),
    ]


def test_incremental_run_lands_and_loads_only_changed_files(spark, tmp_path):
    lists_path = write_table(
        tmp_path / "lists.parquet", CHANNEL_LISTS, [{"channels": "a b,a_b,c"}]
    )
    lake_dir = str(tmp_path / "lake")
    root = str(tmp_path / "warehouse")
    posts = []

    def run_incremental_load(day, *scrapes):
        for channel, time in scrapes:
            post = {
                "channel_name": channel,
                "message_id": len(posts),
                "scraped_at": at(time),
            }
            posts.append(post)
        exports_path = write_table(tmp_path / f"{day}.parquet", POST_EXPORTS, posts)
        land_new_posts(spark, exports_path, lists_path, lake_dir, root, at(day))
        audit_df = load_lake(spark, [Lake(lake_dir, lake.Layout.LINES)], root, at(day))
        return values(audit_df, "records", "inserted")

    assert (
        run_incremental_load("2025-06-24", ("a b", "2025-06-21"), ("c", "2025-06-23"))
        == [(1, 1)] * 2
    )
    assert run_incremental_load("2025-06-25") == []
    assert run_incremental_load("2025-06-26", ("a_b", "2025-06-21 09:00")) == [(2, 1)]


def test_hashes_only_slugs_too_long_for_a_directory_name(spark, tmp_path, caplog):
    names = ["ሰ" * 27, "a/b=%\n", "ሰ" * 81]
    df = make_df(spark, RAW_MESSAGES, ({"channel_name": name} for name in names))
    lake.lake_json_write(
        df.selectExpr("*", "DATE '2025-06-23' AS scrape_date"), str(tmp_path)
    )
    slugs = set(values(spark.read.json(str(tmp_path)), "channel_slug"))
    assert slugs == {*names[:2], sha256(names[2].encode()).hexdigest()}
    assert "1 records are filed by the digest" in caplog.text


def test_landed_records_round_trip(spark, tmp_path, land):
    text = ' "ሰላም"\r\n \\ \x00💊 '
    post = {
        "message_text": text,
        "message_date": at("2025-01-01 10:00:00.000001"),
        "photo_id": 5,
    }
    landed_df = land(
        [post | {"downloaded": True}, {"message_id": 2, "message_text": ""}]
    )
    expected = [
        (
            1,
            "My Shop",
            post["message_date"],
            text,
            True,
            "data/raw/images/My Shop/1.jpg",
            None,
            None,
        ),
        (2, "My Shop", None, "", False, None, None, None),
    ]
    assert values(landed_df, *MESSAGE_FIELDS) == expected
    scanned_df = lake.lake_json_scan(spark, str(tmp_path / "lake"), lake.Layout.LINES)
    assert values(lake.raw_project(scanned_df), *MESSAGE_FIELDS) == expected
