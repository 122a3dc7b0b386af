"""Unit tests for column expressions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from channelmart.functions import boxes, numbers, paths, text, times
from tests.helpers import at, collect_in_order, settings


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of a dict to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(key,) for key in cases], f"given {data_type}"
        )
        results = collect_in_order(input_df.select(expression(F.col("given"))))
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu"])
def test_parses_iso_timestamps_strictly_in_utc(spark, check, zone):
    valid = {
        "2025-06-16T06:47:21": at("2025-06-16 06:47:21"),
        "2025-06-16 06:47:21Z": at("2025-06-16 06:47:21"),
        "2024-12-31T01:30+03:00": at("2024-12-30 22:30"),
        "2025-06-16T06:47:21.25-0130": at("2025-06-16 08:17:21.25"),
        "2025-06-16T06:47:21,123456789+03": at("2025-06-16 03:47:21.123456"),
        "20250616T064721Z": at("2025-06-16 06:47:21"),
        "2024-02-29": at("2024-02-29"),
    }
    invalid = [
        "",
        "2025",
        "now",
        "2025-02-30T00:00:00",
        "2025-06-16T25:00:00",
        "2025-6-1",
        None,
    ]
    invalid += [
        "2025-06-16T06:47:21 x",
        "2025-06-16T06:47:21\n",
        "2025-06-16T06:47:21+99:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(times.parse_instant, valid | dict.fromkeys(invalid))
        check(
            lambda day: times.parse_instant(day, time_required=True),
            {"2024-02-29": None},
        )


def test_parses_full_timestamps_with_offsets_strictly(spark, check):
    valid = {
        "2025-06-16T06:47:21Z": at("2025-06-16 06:47:21"),
        "2025-06-16T06:47:21+00:00": at("2025-06-16 06:47:21"),
        "2025-06-16T06:47:21.9999999-01:30": at("2025-06-16 08:17:21.999999"),
    }
    invalid = ["2025-02-29T00:00:00Z", "2025-06-16T24:00:00Z", "2025-06-16T06:47:21Z\n"]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(times.parse_instant, valid | dict.fromkeys(invalid))


def test_utc_day_and_hour_before_epoch(check):
    check(
        lambda s: times.utc_day(times.parse_instant(s)),
        {"1969-12-31T23:59:59.9": date(1969, 12, 31)},
    )
    check(
        lambda s: times.utc_hour(times.parse_instant(s)), {"1969-12-31T23:59:59.9": 23}
    )


def test_exact_mean_rounds_half_up_once(check):
    cases = {
        (50, 10_001): Decimal("0.00"),
        (1, 8): Decimal("0.13"),
        (100, 3): Decimal("33.33"),
    }
    check(
        lambda c: numbers.exact_mean(c.total, c.n),
        cases,
        "struct<total: bigint, n: bigint>",
    )


def test_rounding_of_doubles_matches_python(check):
    rates = {100 * k / n for n in (16, 80, 400, 2000) for k in range(n + 1)}
    check(
        lambda x: numbers.round_double(x, 1).cast("double"),
        {r: round(r, 1) for r in rates},
        "double",
    )
    scores = [0.40625, 0.71875, 0.56405, 0.61235, 0.99996]
    check(
        boxes.stored_score,
        {score: Decimal(f"{score:.4f}") for score in scores},
        "double",
    )


def test_extracts_message_id_and_channel_from_image_path(check):
    ids = {
        "a/007.jpg": 7,
        "5.png": 5,
        "a/1.thumb.jpg": None,
        "a/-1.jpg": None,
        "a/٣.jpg": None,
    }
    check(
        paths.path_message_id, ids | {f"a/{2**63}.jpg": None, f"a/{'0' * 30}1.jpg": 1}
    )
    channels = {
        "images/5.jpg": "5.jpg",
        "x/images/a/images/1.jpg": "a",
        "myimages/a/1.jpg": None,
    }
    check(paths.path_channel, channels)


def test_extracts_first_valid_date_from_path(check):
    expected_date = date(2025, 6, 1)
    cases = {
        "2025-02-30/2025-06-01/a": expected_date,
        "scrape_date=2025-06-01/a": expected_date,
        "2025-06-01.json": None,
    }
    check(paths.path_date, cases)


def test_tokenizes_text_and_removes_stopwords(check):
    cases = {
        "The CAFÉ of zinc_50mg zinc": ["caf", "zinc", "zinc"],
        "ሰላም": [],
        None: None,
    }
    check(text.terms, cases)
    check(
        lambda column: text.terms(column, stopwords=[]), {"the zinc": ["the", "zinc"]}
    )


def test_extracts_first_price(check):
    check(
        text.first_price,
        {
            "a 500mg - 1,250.50 etb or 3 etb": Decimal("1250.50"),
            ",,7etb": Decimal(7),
            "1.234 etb": Decimal(234),
            "7  etb": None,
            "1," * 200_000: None,
        },
    )


def test_channel_type_uses_first_matching_rule(check):
    check(
        text.type_by_name,
        {"lobeliaCHEM": "Medical", "cosmetpharma": "Pharmaceutical", "x": None},
    )
