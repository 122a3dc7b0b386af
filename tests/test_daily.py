"""Tests for the daily job and the other CLI commands, run against real directories."""

from __future__ import annotations

import json

import pytest

from channelmart.cli import main
from channelmart.operators.inference import model_detector
from channelmart.plans.daily import LandingPaths, run_scheduled
from channelmart.sources.warehouse import table_scan
from channelmart.tables import (
    CHANNEL_LISTS,
    DETECTOR_OUTPUTS,
    POST_EXPORTS,
    RAW_MESSAGES,
)
from tests.helpers import (
    Stopped,
    at,
    make_raw_rows,
    stop_at_publication,
    values,
    write_table,
    write_tree,
)

DAILY = "exports channel-lists landing lake images detector csv warehouse"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command with the named paths of a small test dataset."""
    post = {
        "channel_name": "shop",
        "message_date": at("2025-06-01"),
        "message_text": "fetched zinc",
    }
    fetched = [
        post | {"message_id": n, "scraped_at": at(f"2025-06-2{n}")} for n in (1, 2, 3)
    ]
    fetched.append(
        post | {"message_id": 2, "scraped_at": at("2025-06-29"), "message_text": "late"}
    )
    lake_json = json.dumps(
        post | {"message_id": 1, "message_text": "collected"}, default=str
    )
    box = {"class_id": 1, "class_name": "bottle", "confidence": 0.9}
    outputs = [
        {"image_path": f"data/raw/images/shop/{n}.jpg", "boxes": [box]}
        for n in (1, "logo")
    ]
    paths = {
        "exports": write_table(tmp_path / "exports.parquet", POST_EXPORTS, fetched),
        "channel-lists": write_table(
            tmp_path / "l.parquet", CHANNEL_LISTS, [{"channels": "shop"}]
        ),
        "lake": write_tree(
            tmp_path / "lake", {"z/shop.json": lake_json, "z/cut.json": "[{"}
        ),
        "images": write_tree(tmp_path / "images", {"shop/1.jpg": b"photo"}),
        "detector": write_table(
            tmp_path / "replies.parquet", DETECTOR_OUTPUTS, outputs
        ),
    }

    def run_command(name, path_keys, *extra_args, day=1):
        options = [
            f"--{key}={paths.get(key, tmp_path / key)}" for key in path_keys.split()
        ]
        run_time = [f"--run-time=2025-07-0{day}"] if "warehouse" in path_keys else []
        return main([name, *options, *run_time, *extra_args])

    return run_command


def read_stored_values(spark, tmp_path, table, *columns):
    return values(table_scan(spark, str(tmp_path / "warehouse"), table), *columns)


def test_daily_run_recovers_from_interruption_at_every_step(spark, tmp_path, run):
    # Each attempt publishes one step and is interrupted with the next written but unpublished.
    with stop_at_publication(1), pytest.raises(Stopped):
        run("daily", DAILY, "--rescore")
    interruptions = 0
    while True:
        try:
            with stop_at_publication(2):
                assert run("daily", DAILY, "--rescore") == 0
            break
        except Stopped:
            interruptions += 1
            assert interruptions < 10
    assert interruptions >= 4
    assert read_stored_values(
        spark, tmp_path, "fct_messages", "message_id", "message_text"
    ) == [
        (1, "collected"),
        (2, "fetched zinc"),
        (3, "fetched zinc"),
    ]
    assert read_stored_values(
        spark, tmp_path, "fct_image_detections", "message_id", "channel_key"
    ) == [(1, 1)]
    assert read_stored_values(spark, tmp_path, "quarantine", "file_path") == [
        "z/cut.json"
    ]
    assert read_stored_values(spark, tmp_path, "run_status", "status") == ["passed"]


def test_failed_checks_fail_the_run_but_keep_the_marts(spark, tmp_path, run, caplog):
    assert run("daily", DAILY) == 0
    write_tree(tmp_path / "images", {"shop/logo.jpg": b"belongs to no message"})
    assert run("daily", DAILY, day=2) == 1
    assert run("daily", DAILY, day=2) == 1
    assert read_stored_values(spark, tmp_path, "fct_messages", "message_id") == [
        1,
        2,
        3,
    ]
    assert read_stored_values(
        spark, tmp_path, "fct_image_detections", "message_id"
    ) == [None, 1]
    assert read_stored_values(spark, tmp_path, "run_status", "status") == [
        "failed",
        "passed",
    ]
    assert "not_null on fct_image_detections.message_id" in caplog.text


def test_report_fails_when_warehouse_is_missing(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("top-terms", "warehouse")
    assert "there is no warehouse" in capsys.readouterr().err


def test_streaming_and_batch_runs_share_processed_file_state(spark, tmp_path, run):
    assert (
        run("stream-lake", "lake warehouse") == run("load-lake", "lake warehouse") == 0
    )
    assert run("enrich", "images detector csv warehouse") == 0
    assert run("stream-images", "images detector warehouse") == 0
    assert read_stored_values(spark, tmp_path, "raw_messages", "message_text") == [
        "collected"
    ]
    assert read_stored_values(spark, tmp_path, "raw_detections", "detected_class") == [
        "bottle"
    ]
    assert read_stored_values(spark, tmp_path, "quarantine", "file_path") == [
        "z/cut.json"
    ]


def cup_detector(_spark):
    return model_detector(lambda: lambda content: [(2, len(content) / 10)], {2: "cup"})


def test_detector_option_accepts_a_function_reference(spark, tmp_path, run):
    assert (
        run("enrich", "images csv warehouse", f"--detector={__name__}:cup_detector")
        == 0
    )
    detections = read_stored_values(
        spark, tmp_path, "raw_detections", "detected_class", "confidence_score"
    )
    assert detections == [("cup", 0.5)]


def test_individual_commands_run_end_to_end(
    spark, tmp_path, run, capsys, caplog, data_dir
):
    def run_and_capture(*command, **options):
        assert run(*command, **options) == 0
        return capsys.readouterr().out

    run_and_capture("land", "exports channel-lists landing")
    run_and_capture(
        "load-lake", "warehouse", f"--lake={tmp_path / 'landing'}", "--layout=lines"
    )
    assert "records=4, inserted=3, skipped=1" in caplog.text
    run_and_capture("compact-lake", "lake into")
    assert "unchanged" in run_and_capture("upsert", "exports warehouse")
    assert "absent" in run_and_capture("backfill", "warehouse")
    run_and_capture("enrich", "images detector csv warehouse")
    assert "label=bottle, amount=1" in caplog.text
    run_and_capture("export-csv", "warehouse csv")
    run_and_capture("load-csv", "csv warehouse", day=2)
    assert (
        read_stored_values(spark, tmp_path, "raw_detections", "detected_class")
        == ["bottle"] * 2
    )
    run_and_capture("prune-detections", "warehouse")
    run_and_capture(
        "adopt",
        "warehouse",
        "raw_messages",
        write_table(tmp_path / "old", RAW_MESSAGES, [{}]),
    )
    run_and_capture("compact-table", "warehouse", "raw_messages")
    assert read_stored_values(spark, tmp_path, "raw_messages", "message_id") == [
        None,
        1,
        2,
        3,
    ]
    assert run_and_capture("unused-folders", "warehouse").count("/raw_messages/") == 3
    run_and_capture("build", "warehouse")
    run_and_capture("refresh", "warehouse")
    assert "relationships" in run_and_capture("check", "warehouse")
    assert "fetched" in run_and_capture("top-terms", "warehouse", "--limit=1")
    assert "2025-06-01" in run_and_capture("activity", "warehouse", "shop")
    assert "fetched zinc" in run_and_capture("search", "warehouse", "ZINC")
    assert "shop" in run_and_capture("visual-content", "warehouse")
    assert "mention_count" in run_and_capture(
        "query", "", f"--snapshot={data_dir}/sf0.001", "top_terms"
    )
    run_and_capture(
        "sql", "warehouse output", "SELECT count(*) AS n FROM fct_image_detections"
    )
    assert values(spark.read.parquet(str(tmp_path / "output"))) == [1]


def test_query_defaults_to_current_time_and_prints_all_rows(spark, tmp_path, capsys):
    recent = make_raw_rows(
        {"message_date": at("2025-09-01"), "views": n} for n in range(150)
    )
    warehouse = f"--warehouse={tmp_path / 'warehouse'}"
    main(
        [
            "adopt",
            warehouse,
            "raw_messages",
            write_table(tmp_path / "raw", RAW_MESSAGES, recent),
        ]
    )

    def count_output_rows(*options):
        assert main(["query", warehouse, *options]) == 0
        return len(capsys.readouterr().out.splitlines()) - 1

    assert count_output_rows("top_posts", "--set=limit=120") == 120
    assert count_output_rows("top_posts", "--run-time=2025-07-01") == 0
    assert count_output_rows("views_prediction", "--set=train_before=2025-08-01") == 150
    assert read_stored_values(spark, tmp_path, "job_reports", "report") == [
        "held-out views"
    ]
    with pytest.raises(SystemExit, match="2"):
        count_output_rows("top_posts", "--set=limt=3")


def test_scheduled_run_defers_files_newer_than_run_time(spark, tmp_path, run):
    paths = LandingPaths(*(str(tmp_path / name) for name in ("lake", "images", "csv")))
    for run_time, expected in ((at("2025-07-01"), []), (None, [1])):
        run_scheduled(
            spark, paths, str(tmp_path / "warehouse"), cup_detector(spark), run_time
        )
        for fact_table in ("fct_messages", "fct_image_detections"):
            assert (
                read_stored_values(spark, tmp_path, fact_table, "message_id")
                == expected
            )
