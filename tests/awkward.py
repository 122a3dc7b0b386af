"""A small synthetic snapshot of edge cases: ties, nulls, duplicates, hot keys and unusual text."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from channelmart import tables
from tests.helpers import NOW, make_arrow_table, at
from tests.toy_network import build_toy_network

CHANNELS = [
    *["ZelvoraPharmaHub"] * 7,
    *[
        "zelvorapharmahub",
        "a b",
        "a_b",
        "A B",
        "",
        " lobelia ",
        "chem/=%20x",
        "ሰላም",
        "Ａ",
        "😀",
    ],
    *["images", "007", "cosmet" + "x" * 300],
]
LINES = [
    *[
        "Vitamin zinc syrup - 1,250.50 ETB",
        "the price aspirin 30etb",
        "aspirin 45.5 Etb\r",
    ],
    *[
        "aspirin 1.234 etb 7 etb",
        "tablets 0 etb",
        "tablets 9999999999999 etb",
        "99 etb",
        "",
    ],
    *[
        "tablets 12, ETB",
        "VITAMIN café 50% off_ 24\\7",
        "see @A_B @007 @nobody@ZelvoraPharmaHub",
    ],
    *[
        "\tሰላም 💊 ",
        "a long advert that several shops copy word for word",
        "  ",
        "gauze balm",
    ],
]
RARE_LINES = ["vitamen", "vitaminn", "vitamn tablet", "aspirni", "ablets"]
CLASSES = ["person", "bottle", "cup", "car", "none", "", "Person", 'a,"b"\r\n', None]
CATEGORIES = [
    "promotional",
    "product_display",
    "lifestyle",
    "other",
    "other ",
    "",
    None,
]
COUNTERS = [None, -5, 0, 1, 2, 10, 10, 10, 50, 700, 2**31 - 1]
SEARCHES = ["vitamin", "%%", "__", "50\\%", "f_ ", "4\\\\7", "off\\", "\\z\\inc"]
SEARCHES += ["etb%etb", "É ", "v"]


def write_snapshot(folder: Path, *, empty: bool = False) -> str:
    """Write all input tables, either with edge-case rows or empty."""
    added_columns = {"source_file", "record_pos", "edit_date"}
    for table, rows in _RowFactory().tables():
        arrow_table = make_arrow_table(
            table, [] if empty and table is not tables.DETECTOR_NETWORK else rows
        )
        arrow_table = arrow_table.drop_columns(
            list(added_columns & set(arrow_table.column_names))
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


class _RowFactory(Random):
    def __init__(self) -> None:
        super().__init__(7)

    def tables(self) -> list[tuple[tables.Table, list[dict]]]:
        paths = sorted({self.path() for _ in range(150)} - {None, "", " "})
        contents = [b"", b"\xff\xd8\xff\xd9", b"\xff\xd8", b"\x89PNG", b"RIFF"]
        images = [
            (
                {
                    "image_path": path,
                    "modified_at": self.time(),
                    "file_bytes": self.choice(contents),
                }
                if self.random() < 0.2
                else {
                    "image_path": path,
                    "modified_at": self.time(),
                    "file_bytes": path.encode(),
                }
            )
            for path in paths[5:]
        ]
        channel_lists = [",".join(CHANNELS), " ,\ta b ,,", ""]
        searches = [
            (text, limit) for text in [*SEARCHES, None] for limit in (None, 0, 3)
        ]
        return [
            (
                tables.RAW_MESSAGES,
                [self.raw_message(n) for n in self.sample(range(9000), 700)],
            ),
            (
                tables.RAW_DETECTIONS,
                [self.detection(n) for n in self.sample(range(9000), 400)],
            ),
            (tables.POST_EXPORTS, self.exports()),
            (tables.LAKE_FILES, [self.lake_file(n) for n in range(40)]),
            (tables.IMAGE_FILES, images),
            (tables.DETECTOR_OUTPUTS, [self.reply(path) for path in paths[:-5]]),
            (tables.DETECTION_CSV_FILES, []),
            (
                tables.LABELLED_PHOTOS,
                [{"image_path": "a.png", "file_bytes": b"", "marks": [None]}],
            ),
            (
                tables.DETECTOR_NETWORK,
                [{"network_id": 1, "model_bytes": build_toy_network()}],
            ),
            (tables.DETECTOR_CLASSES, [{"class_id": 0, "class_name": "person"}]),
            (
                tables.CHANNEL_LISTS,
                [{"list_id": n, "channels": c} for n, c in enumerate(channel_lists)],
            ),
            (
                tables.SAVED_SEARCHES,
                [
                    {"search_id": n, "search_text": text, "max_results": limit}
                    for n, (text, limit) in enumerate(searches)
                ],
            ),
        ]

    def sometimes_null(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def time(self):
        day = self.choice(
            [
                at("2024-12-29"),
                at("2025-03-02"),
                at("2025-03-09"),
                at("2025-04-01"),
                NOW,
            ]
        )
        return day + timedelta(
            minutes=30 * self.randint(-3, 3), microseconds=self.choice([0, 0, 1])
        )

    def message_id(self) -> int:
        return self.choice([1, 1, self.randint(-3, 40), self.randint(1, 9), 10**12])

    def path(self) -> str | None:
        standard_path = (
            f"data/raw/images/{self.choice(CHANNELS)}/{self.message_id()}.jpg"
        )
        edge_cases = [
            None,
            "",
            " ",
            "images/5.png",
            "x/1.webp",
            "images/a/007.jpeg",
            "images/a/1.JPG",
        ]
        return (
            standard_path
            if self.random() < 0.8
            else self.choice([*edge_cases, f"images//{'9' * 20}.jpg"])
        )

    def message(self) -> dict:
        lines = self.choices(LINES, k=self.choice([1, 1, 2, 4]))
        if self.random() < 0.02:
            lines.append(self.choice(RARE_LINES))
        return {
            "message_id": self.sometimes_null(self.message_id()),
            "channel_name": self.sometimes_null(self.choice(CHANNELS)),
            "message_date": self.sometimes_null(self.time()),
            "message_text": self.sometimes_null("\n".join(lines)),
            "has_media": self.choice([True, False, None]),
            "image_path": self.path(),
            "views": self.choice(COUNTERS),
            "forwards": self.choice(COUNTERS),
        }

    def record(self) -> dict:
        edit_date = self.choice(
            [None, 0, "", "never", "2025-02-30T10:00:00", "2025-02-03T10:00:00Z"]
        )
        record = self.message() | {"edit_date": edit_date, "extra": {"edit_date": [1]}}
        return {key: value for key, value in record.items() if self.random() < 0.9}

    def raw_message(self, raw_id: int) -> dict:
        payload = json.dumps(self.record(), default=str)
        raw_json = self.choice(
            [payload] * 8 + [payload[:-3], f"{payload} x", f"[{payload}]", "7", ""]
        )
        return self.message() | {
            "raw_id": raw_id,
            "raw_json": raw_json,
            "loaded_at": self.time(),
        }

    def lake_file(self, file_index: int) -> dict:
        records = [self.record() for _ in range(self.randint(0, 12))]
        records += self.choice(
            [[]] * 8 + [[None], [{"views": True}], [{"views": -2.5}]]
        )
        text = json.dumps(records, default=str, indent=2)
        day = self.choice(
            ["2025-06-16", "2025-06-17", "2025-02-30/2025-06-18", "undated"]
        )
        return {
            "file_path": f"messages/{day}/{file_index}.{self.choice(['json'] * 9 + ['JSON'])}",
            "modified_at": self.time(),
            "file_text": self.choice([text] * 12 + [f"{text}]", text[:-1], "", "{}"]),
        }

    def exports(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(700):
            key = {
                "channel_name": self.choice(CHANNELS),
                "message_id": self.message_id(),
            }
            key["scraped_at"] = self.time()
            photo = {
                "photo_id": self.choice([None, 1]),
                "downloaded": self.choice([None, True, False]),
            }
            rows_by_key[tuple(key.values())] = self.message() | key | photo
        rows = list(rows_by_key.values())
        return rows + self.choices(rows[:20], k=200)

    def detection(self, detection_id: int) -> dict:
        return {
            "detection_id": detection_id,
            "image_path": self.path(),
            "message_id": self.sometimes_null(self.message_id()),
            "channel_name": self.sometimes_null(self.choice([*CHANNELS, "unknown"])),
            "detected_class": self.choice(CLASSES),
            "confidence_score": self.sometimes_null(
                Decimal(self.randint(-9, 9999)) / 10_000
            ),
            "image_category": self.choice(CATEGORIES),
            "total_detections": self.choice(COUNTERS),
            "processed_at": self.sometimes_null(self.time()),
            "loaded_at": self.time(),
        }

    def reply(self, path: str) -> dict:
        scores = [
            None,
            0.35,
            0.3499999940395355,
            0.40625,
            0.56405,
            0.7,
            1.0,
            1.5,
            float("nan"),
        ]
        boxes = [
            self.sometimes_null(
                {
                    "class_id": 1,
                    "class_name": self.choice(CLASSES),
                    "confidence": self.choice(scores),
                }
            )
            for _ in range(self.randint(0, 5))
        ]
        error = self.choice([None] * 8 + ["", "out of memory"])
        return {
            "image_path": path,
            "boxes": self.sometimes_null(boxes),
            "error_text": error,
        }
