"""Synthetic tables full of edge cases: ties, boundary values, duplicates, gaps and malformed data.

The malformed messages and CSV lines are synthetic too. Values are sampled from short lists so that
rows collide often, and the data is skewed: one vehicle ID accounts for a third of the rows.
"""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

from tests.building import (
    timestamp_at,
    make_csv_lines,
    make_message,
    make_payload,
    make_reading,
    write_tables,
)

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
IDS = ["veh0"] * 4 + ["veh1", "VEH1", "veh1 ", "", "車両", "\U0001f68c", "ｖeh"]
TYPES = [
    "bus",
    "Bus",
    " bus ",
    "truck",
    "",
    "all",
    "unknown",
    'truck "XL"',
    "bus, articulated",
]
# Hub boundaries, rounding ties on both grids, and points inside, near and far from the hub.
LATITUDES = [39.7507, 39.7545, 39.7515, 39.752, 39.752, 39.7525, 39.745, 39.755, 39.76]
LONGITUDES = [
    -104.9733,
    -104.9685,
    -104.9705,
    -104.97,
    -104.97,
    -104.971,
    -104.975,
    -104.96,
]
FAR_AWAY = [
    (0.0, 0.0),
    (-0.0004, -0.004),
    (999.0, 999.0),
    (-104.97, 39.75),
    (-39.752, 75.03),
]
# Multiples of 0.25 sum exactly in floating point, so results do not depend on summation order.
SPEEDS = [0.0, 0.0, 0.75, 1.0, 9.5, 20.0, 100.0, 120.0, 120.75, 130.0, 130.0, -1.0]
STEPS = [0, 1, 1, 1, 2, 5, 10, 10, 10, 10.000001, 60, 60.000001]
NUMBER_TEXTS = [
    "",
    "n/a",
    "nan",
    "inf",
    "5d",
    "0x1p3",
    "1e999",
    " 7.5 ",
    "+.5",
    "1E1",
    "5.",
    "\t5",
]
TIME_TEXTS = ["", "unset", "2025-03-05", "2025-02-30 00:00:00", "2025-03-05T00:00:00Z"]
OLD_CLOCKS = [
    datetime(year, 12, 31, 23, 59, 55, tzinfo=timezone.utc) for year in (1969, 1999)
]

BOUNDS = [
    (39.7507, 39.7545, -104.9733, -104.9685),
    (39.7507, 39.7545, -104.9733, -104.9685),
    (39.75199, 39.75201, -104.97001, -104.96999),
    (-90.0, 90.0, -180.0, 180.0),
    (-1e308, 1e308, -1e308, 1e308),
    (39.7519, 39.7521, -1e6, 1e6),
    (-0.01, 0.01, -0.01, 0.01),
    (40.0, 39.0, -106.0, -104.0),
    (39.752, 39.752, -106.0, -104.0),
    (None, 40.0, -106.0, -104.0),
    (39.0, math.nan, -106.0, -104.0),
    (-math.inf, 40.0, -106.0, -104.0),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    bound_cols = ("lat_min", "lat_max", "lon_min", "lon_max")
    tables = {
        "vehicle_readings": _generate_readings(rng),
        "vehicle_messages": _generate_messages(rng),
        "vehicle_csv_lines": _generate_csv_lines(rng),
        "area_boxes": [
            {"box_id": i, **dict(zip(bound_cols, box))} for i, box in enumerate(BOUNDS)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, files=3, **tables)


def _random_motion_fields(rng: random.Random) -> dict:
    near_hub = (rng.choice(LATITUDES), rng.choice(LONGITUDES))
    latitude, longitude = rng.choice(FAR_AWAY) if rng.random() < 0.1 else near_hub
    return {
        "latitude": latitude,
        "longitude": longitude,
        "speed_kmh": rng.choice(SPEEDS),
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for vehicle_id in [*IDS, None]:
        second = rng.choice([-2400, -1800, -610])
        odometer = 0.0
        motion = _random_motion_fields(rng)
        for _ in range(170):
            second += 1500 if rng.random() < 0.005 else rng.choice(STEPS)
            odometer += rng.choice([0, 5, 70, 70.25, 700, -100])
            if rng.random() < 0.25:
                motion = _random_motion_fields(rng)
            row = make_reading(
                second,
                ingest_time=timestamp_at(
                    second + rng.choice([0, 0.5, 0.5, 10, 15, 20, -3, 1900])
                ),
                vehicle_id=vehicle_id,
                vehicle_type=rng.choice([*TYPES, None]),
                acceleration=rng.choice([0.0, 3.0, 3.25, -3.0, -3.25]),
                odometer=odometer,
                **motion,
            )
            if rng.random() < 0.15:
                row[rng.choice([*motion, "acceleration", "odometer"])] = rng.choice(
                    NOT_FINITE
                )
            if rng.random() < 0.04:
                row["event_time"] = rng.choice([None, *OLD_CLOCKS])
            rows.append(row)
    exact_duplicates = rng.sample(rows, 150)
    redeliveries = [
        {**row, "reading_id": make_reading()["reading_id"], "ingest_time": ingest_time}
        for row in rng.choices(rows, k=200)
        for ingest_time in [
            rng.choice([row["ingest_time"], timestamp_at(-2400), timestamp_at(3000)])
        ]
    ]
    return rows + exact_duplicates + redeliveries


def _generate_messages(rng: random.Random) -> list[dict]:
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"[]",
        b"42",
        b"{}",
        b"\xff\xfe",
        make_payload()[:40],
    ]
    malformed += [
        make_payload() + b" x",
        make_payload() * 2,
        b"[" + make_payload() + b"]",
    ]
    rows = []
    # The second partition crosses the boundary between two offset blocks.
    for partition, offset in enumerate([0, 2**16 - 150, 2**40]):
        second = -100.0
        for _ in range(250):
            offset += rng.choice([1] * 30 + [2, 5, 200_000])
            second += rng.choice([0, 0.5, 1, 2.5])
            fields = {
                "id": rng.choice(IDS),
                "type": rng.choice(TYPES),
                **_random_motion_fields(rng),
            }
            if rng.random() < 0.15:
                corrupt_field = rng.choice(["latitude", "speed_kmh", "pos", "ts"])
                fields[corrupt_field] = rng.choice(
                    [*NOT_FINITE, *NUMBER_TEXTS, True, [1], 12]
                )
            if rng.random() < 0.1:
                fields[rng.choice(["timestamp", "id"])] = rng.choice(
                    [*TIME_TEXTS, None, 17]
                )
            if rng.random() < 0.1:
                fields |= {
                    "without": rng.choice(["type", "speed_kmh"]),
                    "Speed_kmh": 1.0,
                }
                fields["trailer"] = {"id": "inner", "speed_kmh": 0.0}
            payload = (
                rng.choice(malformed) if rng.random() < 0.1 else make_payload(**fields)
            )
            delay = rng.choice([0] * 8 + [9.5, 10, 20, 45])
            rows.append(make_message(payload, second - delay, partition, offset))
    return rows


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        time_text = f"{timestamp_at(rng.randrange(-650, -550)):%Y-%m-%d %H:%M:%S}"
        numeric_fields = [
            *map(str, _random_motion_fields(rng).values()),
            "0.5",
            "1",
            "2e0",
            "-3",
        ]
        fields = [time_text, rng.choice(IDS), rng.choice(TYPES), *numeric_fields]
        if rng.random() < 0.15:
            fields[rng.randrange(3, 10)] = rng.choice([*NUMBER_TEXTS, "12,5"])
        if rng.random() < 0.05:
            fields[0] = rng.choice(TIME_TEXTS)
        if rng.random() < 0.1:
            fields = [*fields, "checked, ok", ""][: rng.randrange(13)]
        quote_all = rng.random() < 0.1
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or {",", '"'} & set(text)
                else text
            )
            for text in fields
        )

    line_counts = {1: 300, 2: 150, 3: 1, 4: 0}
    files = (
        make_csv_lines(file_id, *(generate_line() for _ in range(count)))
        for file_id, count in line_counts.items()
    )
    return [row for rows in files for row in rows] + make_csv_lines(
        5, "", "   ", "a;b;c", "id,type"
    )
