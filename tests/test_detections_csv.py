"""Test detection CSV handling against Python's CSV reader. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import UTC
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from channelmart.plans.enrichment import load_detection_csvs
from channelmart.queries import images as queries
from channelmart.queries.snapshot import read
from channelmart.sources import detections_csv
from channelmart.sources.warehouse import table_scan
from channelmart.tables import DETECTION_CSV_FILES, DETECTION_FIELDS, RAW_DETECTIONS
from tests.helpers import (
    NOW,
    Stopped,
    at,
    make_df,
    collect_in_order,
    stop_at_publication,
    values,
    write_tree,
)

HEADER = ",".join(DETECTION_FIELDS)
ROW = "a.jpg,1,shop,cup,0.5,other,1,2025-06-01T10:00:00"


def reference_parse_csv(text):
    """Parse CSV text into typed rows, or return None if the file should be rejected."""

    def parse_int(literal, bits):
        if (
            not re.fullmatch(r"\s*[+-]?[0-9]+\s*", literal)
            or abs(int(literal) + 0.5) > 2**bits
        ):
            raise ValueError(literal)
        return int(literal)

    def cast_row(row):
        score = Decimal(row["confidence_score"] or 0).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        if not -100 < score < 100:
            raise ValueError(score)
        processed_at = None if row["processed_at"] is None else at(row["processed_at"])
        return row | {
            "message_id": (
                parse_int(row["message_id"], 63) if row["message_id"] else None
            ),
            "confidence_score": score,
            "total_detections": parse_int(row["total_detections"] or "0", 31),
            "processed_at": processed_at
            and processed_at.astimezone(UTC).replace(tzinfo=None),
        }

    reader = csv.DictReader(io.StringIO(text, newline=""))
    if not set(DETECTION_FIELDS) <= set(reader.fieldnames or []):
        return None
    try:
        return [
            tuple(row[name] for name in DETECTION_FIELDS)
            for row in map(cast_row, reader)
        ]
    except (ValueError, ArithmeticError):
        return None


def random_edge_case_texts(count):
    rng = Random(5)
    tokens = [*'a,"\n\r \t\\#ሰ💊\x00', '""', "\r\n", "null"]
    return ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(count)]


def test_edge_case_parsing_matches_python_csv_reader(spark):
    quoted = io.StringIO()
    csv.writer(quoted).writerows(
        [text, 1, text, text] for text in random_edge_case_texts(300)
    )
    bodies = [
        *[
            "",
            ROW,
            f"\n{ROW}\r\n\r\n{ROW}\n",
            "short.jpg,2",
            f"{ROW},extra",
            'a"b,,"c"d,',
            " ",
        ],
        ",,,,,,,2025-06-01 10:00:00+03:00",
        f'"{"x," * 50_000}",1',
        quoted.getvalue(),
        *(
            ROW.replace("0.5", s)
            for s in ["0.56405", "-.00005", "5e-1", "99.99995", "high", "NaN"]
        ),
        *(ROW.replace(",1,", f",{n},") for n in ["2.0", "-3", "n/a", 2**31]),
        *(ROW[:-19] + timestamp for timestamp in ["", "2025-02-30T10:00:00"]),
    ]
    texts = [f"{HEADER}\r\n{body}" for body in bodies]
    texts += [
        "",
        HEADER.replace("image_category", "Image_category"),
        f"{HEADER},image_path\n{ROW},b",
    ]
    texts.append(
        "\n".join(",".join(reversed(line.split(","))) for line in (HEADER, ROW))
    )

    files = (
        {"file_path": f"{n:03}", "file_text": text} for n, text in enumerate(texts)
    )
    parsed = detections_csv.parse_files(make_df(spark, DETECTION_CSV_FILES, files))
    parsed = collect_in_order(
        parsed.orderBy("file_path").selectExpr("if(reason IS NULL, records, NULL)")
    )
    for text, records in zip(texts, parsed, strict=True):
        rows = records and [record[:8] for record in records]
        assert rows == reference_parse_csv(text), text[:200]


def test_snapshot_load_matches_python_csv_reader(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    files = collect_in_order(
        read(spark, folder, DETECTION_CSV_FILES), "file_path", "file_text"
    )
    expected = [
        (path, *row) for path, text in files for row in reference_parse_csv(text) or []
    ]
    loaded = collect_in_order(queries.detections_csv_load(spark, folder))
    assert sorted(loaded, key=str) == sorted(expected, key=str)

    rejected = sorted(path for path, text in files if reference_parse_csv(text) is None)
    scan_results = queries.detections_csv_scan(spark, folder)
    assert values(scan_results.dropna(subset="reason"), "file_path") == rejected
    audit = queries.load_audit(spark, folder)
    assert values(audit.filter("status = 'rejected'"), "source_file") == rejected
    assert values(audit.filter("status = 'total'"), "inserted", "skipped") == [
        (len(expected), 0)
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    processed_at = at("2025-06-01 10:00:00.000001")
    rows = [
        (text, n, text, "x", Decimal("-0.0001"), text, 0, processed_at)
        for n, text in enumerate(random_edge_case_texts(600))
    ]
    detections = make_df(
        spark,
        RAW_DETECTIONS,
        (dict(zip(DETECTION_FIELDS, r, strict=True)) for r in rows),
    )
    detections_csv.detections_csv_write(detections.limit(5), str(tmp_path))
    detections_csv.detections_csv_write(detections, str(tmp_path))
    detections_csv.detections_csv_write(detections.limit(0), str(tmp_path))

    assert values(detections_csv.read_export(spark, str(tmp_path))) == sorted(rows)
    reloaded = detections_csv.get_accepted_rows(
        detections_csv.detections_csv_scan(spark, str(tmp_path))
    )
    assert values(reloaded, *DETECTION_FIELDS) == sorted(rows)
    texts = [
        file.read_bytes().decode() for file in tmp_path.glob("detections_export/*.csv")
    ]
    assert sorted(row for text in texts for row in reference_parse_csv(text)) == sorted(
        rows
    )


def test_file_loads_are_idempotent_and_atomic(spark, tmp_path):
    valid_csv = f"{HEADER}\n{ROW}\n{ROW}"
    folder = write_tree(
        tmp_path / "csv", {"good.csv": valid_csv, "bad.csv": f"{valid_csv}\nb.jpg,x"}
    )
    root = str(tmp_path / "warehouse")
    with stop_at_publication(), pytest.raises(Stopped):
        load_detection_csvs(spark, folder, root, NOW)
    for run_time in (NOW, NOW, at("2025-07-02")):
        load_detection_csvs(spark, folder, root, run_time)
        assert (
            values(table_scan(spark, root, "raw_detections"), "source_file")
            == ["good.csv"] * 2
        )
    quarantine = table_scan(spark, root, "quarantine")
    assert values(quarantine, "file_path", "bad_records") == [("bad.csv", 1)]

    write_tree(tmp_path / "csv", {"bad.csv": valid_csv})
    audit = load_detection_csvs(spark, folder, root, at("2025-07-03"))
    assert values(audit, "source_file", "inserted") == [("bad.csv", 2)]

    write_tree(tmp_path / "csv", {"bad.csv": valid_csv, "good.csv": f"{HEADER}\n{ROW}"})
    audit = load_detection_csvs(spark, folder, root, at("2025-07-04"))
    assert values(audit, "source_file", "inserted") == [("good.csv", 1)]


def test_export_omits_null_timestamp_and_writes_header_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(detections_csv, "_ROWS_PER_FILE", 2)
    null_rows = make_df(spark, RAW_DETECTIONS, [{}] * 3).coalesce(1)
    detections_csv.detections_csv_write(null_rows, str(tmp_path))
    texts = sorted(
        file.read_text() for file in tmp_path.glob("detections_export/*.csv")
    )
    assert texts[-2:] == [f"{HEADER}\n" + ",,,,,,\n" * count for count in (1, 2)]
    reloaded = values(detections_csv.read_export(spark, str(tmp_path)))
    assert reloaded == [("", None, "", "", 0, "", 0, None)] * 3
