"""Splitting a large file preserves rows and validation results. Malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmart.plans.enrichment import load_detection_csvs
from channelmart.sources import detections_csv, lake, splits
from channelmart.sources.arrivals import find_new_files
from channelmart.sources.borders import (
    JsonArraySyntax,
    CsvSyntax,
    resolve_record_boundaries,
)
from channelmart.sources.files import read_csv_files, lake_files
from channelmart.sources.verdicts import (
    get_accepted_records,
    get_validation_results,
    get_rejected_files,
)
from channelmart.tables import DETECTION_FIELDS
from tests.helpers import at, overwrite_keeping_mtime, values, write_tree
from tests.test_detections_csv import (
    HEADER,
    ROW,
    random_edge_case_texts,
    reference_parse_csv,
)

LINES = lake.Layout.LINES


@pytest.fixture(autouse=True)
def tiny_ranges(monkeypatch):
    monkeypatch.setattr(splits, "_RANGE_BYTES", 701)
    monkeypatch.setattr(splits, "_USUAL_HEADER_BYTES", 16)


def json_lines(count):
    records = ({"views": n, "x": "ሰ\n"} for n in range(count))
    return "".join(
        f"{json.dumps(record, ensure_ascii=False)}\r\n\n" for record in records
    )


def test_csv_splits_only_at_python_csv_record_boundaries():
    def parse_csv(data):
        return list(csv.reader(io.StringIO(data.decode(), newline="")))

    rng, split_count = Random(1), 0
    for _ in range(3_000):
        data = b"".join(rng.choices([b"a", b",", b'"', b'""', b"\n", b"\r\n"], k=40))
        chunk_size, state = rng.randint(1, 9), 0
        for start in range(0, len(data), chunk_size):
            boundary, state, *_ = CsvSyntax().scan(data[start : start + chunk_size])[
                state
            ]
            if boundary:
                split_count = split_count + 1
                offset = start + boundary
                assert parse_csv(data[:offset]) + parse_csv(data[offset:]) == parse_csv(
                    data
                )
    assert split_count > 10_000


def array_parts(data, chunk_size):
    syntax = JsonArraySyntax()
    scans = (
        (n, syntax.scan(data[n : n + chunk_size]))
        for n in range(0, len(data), chunk_size)
    )
    ranges = pairwise(sorted({0, *resolve_record_boundaries(scans), len(data)}))
    return [
        syntax.framed(data[start:end], start == 0, end == len(data))
        for start, end in ranges
    ]


def nested_value(rng, depth):
    text = "".join(rng.choices('a",\\[]{}\nሰ', k=rng.randrange(5)))
    items = [
        nested_value(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)
    ]
    return rng.choice(
        [text, 7, items, {f"{text}{n}": value for n, value in enumerate(items)}]
    )


def is_json(data):
    try:
        json.loads(data.decode())
    except ValueError:
        return False
    return True


def test_json_splits_only_between_top_level_array_elements():
    rng = Random(2)
    for _ in range(100):
        elements = [nested_value(rng, 2) for _ in range(5)]
        data = json.dumps(
            elements, ensure_ascii=False, indent=rng.choice([None, 1])
        ).encode()
        assert list(map(json.loads, array_parts(data, 1))) == [
            [element] for element in elements
        ]
        parts = array_parts(data, rng.randint(2, 40))
        assert [element for part in parts for element in json.loads(part)] == elements
        json_object = b'{"a": %b, "b": %b}' % (data, data)
        assert array_parts(json_object, 7) == [json_object]


def test_splitting_preserves_json_array_validity():
    rng = Random(3)
    samples = [
        b"[,1]",
        b"[1,]",
        b"[1, ,2]",
        b"[1,",
        b"[1],[2,3]",
        b"1,[2,3]",
        b"[1,2]]",
        b" [ ] ",
    ]
    for _ in range(1_000):
        data = json.dumps([nested_value(rng, 1) for _ in range(4)]).encode()
        offset = rng.randrange(len(data))
        replacement = rng.choice(["", *'",\\[]{}']).encode()
        samples.append(data[:offset] + replacement + data[offset + rng.randrange(3) :])
    for index, data in enumerate(samples):
        chunk_size = 1 if index < 8 else rng.randint(2, 12)
        assert all(map(is_json, array_parts(data, chunk_size))) == is_json(data)


def test_split_json_arrays_use_file_level_positions_and_rejection(spark, tmp_path):
    rows = [
        {"views": n, "message_text": '"},\n{"ሰ\\', "x": [{}, [n, 1.10]]}
        for n in range(40)
    ]
    text = json.dumps(rows, indent=2, ensure_ascii=False)
    files = {
        "good.json": text,
        "one object.json": json.dumps({"views": 0, "x": rows}),
        "values.json": json.dumps([{"views": "x"}, *rows, {"views": "y"}]),
        "stray.json": json.dumps([{"views": "x"}, *rows, 7]),
        "cut off.json": text[:-40],
        "last comma.json": f"{text[:-1]}{' ' * 800}, ]",
        "two commas.json": f"{text[:-1]}{' ' * 800},{' ' * 800},{{}}]",
        "twice.json": text * 2,
    }
    root = write_tree(tmp_path, files)
    texts_df = find_new_files(spark, lake.build_lake_source(root)).texts
    tasks_df = texts_df.select("file_path", F.spark_partition_id()).filter(
        "file_path = 'good.json'"
    )
    assert len(set(values(tasks_df))) >= 5

    split_df, unsplit_df = map(lake.parse_files, (texts_df, lake_files(spark, root)))
    assert (
        values(get_validation_results(split_df))
        == values(get_validation_results(unsplit_df))
        == [
            ("cut off.json", "syntax", None, None),
            ("good.json", None, None, 40),
            ("last comma.json", "syntax", None, None),
            ("one object.json", None, None, 1),
            ("stray.json", "not_object", None, None),
            ("twice.json", "syntax", None, None),
            ("two commas.json", "syntax", None, None),
            ("values.json", "bad_value", 2, None),
        ]
    )
    assert values(lake.raw_project(split_df)) == values(lake.raw_project(unsplit_df))
    assert lake.raw_project(split_df).filter("views != record_pos").isEmpty()


def test_split_json_lines_use_file_level_positions_and_rejection(spark, tmp_path):
    valid_lines = json_lines(50)
    files = {
        "good.json": f'{valid_lines}{{"message_text": "{"x" * 2_000}"}}\n{{"views": 51}}',
        "small.json": "{}",
        "values.json": f'{{"views": "x"}}\n{valid_lines}{{"views": "y"}}',
        "stray.json": f'{{"views": "x"}}\n{valid_lines}7',
        "broken.json": f'7\n{valid_lines}{{"views": 1\n"forwards": 2}}',
        "two in a line.json": f"{valid_lines}{{}},{{}}",
        "latin.json": valid_lines.encode() + '{"x": "é"}'.encode("latin-1"),
    }
    root = write_tree(tmp_path, files)
    texts_df = find_new_files(spark, lake.build_lake_source(root, LINES)).texts
    tasks_df = texts_df.select("file_path", F.spark_partition_id()).filter(
        "file_path = 'good.json'"
    )
    assert len(set(values(tasks_df))) >= 3

    split_df = lake.parse_files(texts_df, LINES)
    unsplit_df = lake.parse_files(lake_files(spark, root), LINES)
    assert (
        values(get_validation_results(split_df))
        == values(get_validation_results(unsplit_df))
        == [
            ("broken.json", "syntax", None, None),
            ("good.json", None, None, 52),
            ("latin.json", "syntax", None, None),
            ("small.json", None, None, 1),
            ("stray.json", "not_object", None, None),
            ("two in a line.json", "syntax", None, None),
            ("values.json", "bad_value", 2, None),
        ]
    )
    assert values(lake.raw_project(split_df)) == values(lake.raw_project(unsplit_df))
    assert values(
        lake.raw_project(split_df).filter("views != record_pos"), "record_pos"
    ) == [50]
    rejected_files = values(get_rejected_files(split_df), "file_path", "file_text")
    assert len(rejected_files) == 5 and dict(rejected_files)["stray.json"].endswith("7")


def test_csv_with_quoted_newlines_is_parsed_across_splits(spark, tmp_path):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [text, 1, text, text] for text in random_edge_case_texts(120)
    )
    repeated_rows = f"\n{ROW}" * 30
    body = f'{buffer.getvalue()}5" tall,2\n"{repeated_rows}",3\n{ROW}'
    files = {
        "good.csv": f"{HEADER}\r\n{body}",
        "late header.csv": "\n" * 800 + f"{HEADER}{repeated_rows}",
        "bad.csv": f"{HEADER}\nb,x{repeated_rows}\nc,y",
        "never closed.csv": f'{HEADER}{repeated_rows}\n"{repeated_rows}',
        "headless.csv": repeated_rows,
    }
    root = write_tree(tmp_path, files)
    texts_df = find_new_files(spark, detections_csv.build_csv_source(root)).texts
    assert texts_df.filter("file_path = 'good.csv'").count() >= 4

    split_df, unsplit_df = map(
        detections_csv.parse_files, (texts_df, read_csv_files(spark, root))
    )
    assert values(get_validation_results(split_df)) == values(
        get_validation_results(unsplit_df)
    )
    assert values(get_accepted_records(split_df)) == values(
        get_accepted_records(unsplit_df)
    )
    valid_df = get_accepted_records(split_df).filter("source_file = 'good.csv'")
    actual = [row[1:] for row in values(valid_df, "record_pos", *DETECTION_FIELDS)]
    assert actual == reference_parse_csv(files["good.csv"])


def test_file_modified_between_passes_is_deferred_to_next_load(spark, tmp_path):
    root = write_tree(tmp_path, dict.fromkeys(["a.json", "b.json"], json_lines(50)))
    texts_df = find_new_files(spark, lake.build_lake_source(root, LINES)).texts
    overwrite_keeping_mtime(tmp_path / "a.json", json_lines(50).replace("1", "2"))
    assert values(
        get_validation_results(lake.parse_files(texts_df, LINES)), "file_path"
    ) == ["b.json"]


def test_large_csv_is_reloaded_only_when_content_changes(spark, tmp_path):
    text = "\n".join([HEADER, *[ROW] * 20])
    root = write_tree(tmp_path / "csv", {"run.csv": text})
    warehouse = str(tmp_path / "warehouse")
    inserted_counts = []
    for day, content in enumerate([text, text, text.replace("cup", "car")], 1):
        overwrite_keeping_mtime(tmp_path / "csv/run.csv", content)
        audit_df = load_detection_csvs(spark, root, warehouse, at(f"2025-07-0{day}"))
        inserted_counts.append(values(audit_df, "inserted"))
    assert inserted_counts == [[20], [], [20]]
