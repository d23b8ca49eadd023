"""Builders for small test datasets. All readings, including the malformed ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hydroprofile.runtime import small_table
from hydroprofile.schema import ARCHIVE_SCHEMA, CLEAN_SCHEMA, CORE, FLAGS, MEASURES

READING_TABLES = ("float_readings", "reading_feed", "legacy_readings")

_TEXT = [(name, pa.string()) for name in (*CORE, *FLAGS)]
_NUMBERS = [(name, pa.float64()) for name in MEASURES]
SCHEMAS = {
    "float_readings": [
        ("obs_id", pa.int64()),
        ("platform_number", pa.string()),
        *_TEXT,
    ],
    "legacy_readings": [("obs_id", pa.int64()), *_TEXT[:5], _TEXT[6]],
    "reading_feed": [
        ("message_id", pa.int64()),
        ("obs_id", pa.int64()),
        ("sent_at", pa.timestamp("us")),
        *_TEXT,
    ],
    "target_points": [("point_id", pa.int64()), *_NUMBERS[:3]],
    "water_types": [("type_id", pa.int64()), ("type_name", pa.string()), *_NUMBERS],
}

# Rows 1 to 7 are valid and fall on band, month and label boundaries. Rows 8 to 11 have an invalid
# value, rows 12 to 14 have a failing QC flag, and row 15 is a units header.
EDGE_ROWS = [
    (1, "2020-01-05T00:00:00Z", "10.0", "-30.0", "-5.3", "20.0", "1", "1"),
    (2, "2020-01-31T23:59:59Z", "20.0", "-25.0", "99.9", "16.0", "1", "1"),
    (3, "2020-02-01T00:00:00Z", "30.0", "-40.0", "100.0", "12.0", "1", "1"),
    (4, "2020-02-10T00:00:00Z", "40.0", "-10.0", "499.9", "9.0", "1", "1"),
    (5, "2020-04-01T00:00:00Z", "50.0", "5.0", "500.0", "5.0", "1", "1"),
    (6, "2020-04-02T00:00:00Z", "60.0", "-50.0", "999.9", "2.0", "1", "1"),
    (7, "2020-04-03T00:00:00Z", "70.0", "0.0", "1000.0", "-1.0", "1", "1"),
    (8, None, "10.0", "-30.0", "50.0", "15.0", "1", "1"),
    (9, "2020-01-06T00:00:00Z", "", "-30.0", "50.0", "15.0", "1", "1"),
    (10, "2020-01-07T00:00:00Z", "10.0", "-30.0", "50.0", "NaN", "1", "1"),
    (11, "2020-01-08T00:00:00Z", "10.0", "-30.0", "abc", "15.0", "1", "1"),
    (12, "2020-01-09T00:00:00Z", "10.0", "-30.0", "50.0", "15.0", "4", "1"),
    (13, "2020-01-10T00:00:00Z", "10.0", "-30.0", "50.0", "15.0", "1", "1.0"),
    (14, "2020-01-11T00:00:00Z", "10.0", "-30.0", "50.0", "15.0", None, "1"),
    (
        15,
        "UTC",
        "degrees_north",
        "degrees_east",
        "decibar",
        "degree_Celsius",
        None,
        None,
    ),
]

_EDGE_CASE_NUMBERS = [
    *(None, "", " ", "NaN", " nan ", "n/a", "1,5", "−1.5", "7.5 °C", "٣", "1_0"),
    *(
        "Infinity",
        "-inf",
        "+INF",
        "-0.0",
        "0",
        " 12.5\t",
        "+3.",
        ".5",
        "125E-1",
        "-999.999",
    ),
]
_EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "unknown",
        "0000-00-00",
        "2019/03/04",
        "2019-13-01",
        " 2019-03-04",
        "2019",
    ),
    *(
        "2019-03",
        "2019-03-31T23:30:00-05:00",
        "\U0001f30a\U0001f30a2019-03",
        "～2019-03",
    ),
]
_EDGE_CASE_FLAGS = [None, "", "1.0", " 1", "2", "4"]


def edge_archive(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_ROWS`` as a DataFrame with the raw archive schema."""
    return small_table(spark, EDGE_ROWS, ARCHIVE_SCHEMA)


def readings(spark: SparkSession, measures, times=None) -> DataFrame:
    """Build clean readings from rows of four measures, with sequential IDs starting at 0."""
    values = np.asarray(measures, dtype=float).reshape(-1, len(MEASURES)).tolist()
    times = ["2020-01-01"] * len(values) if times is None else times
    rows = [
        (obs_id, time, *row) for obs_id, (time, row) in enumerate(zip(times, values))
    ]
    return small_table(spark, rows, f"obs_id bigint, {CLEAN_SCHEMA}")


def generate_ocean_measures(n: int, seed: int = 0, noise: float = 0.5) -> np.ndarray:
    """Generate measures where temperature falls with latitude and exponentially with pressure."""
    rng = np.random.default_rng(seed)
    latitude, longitude, pressure = rng.uniform(
        [-10, -60, -5], [80, 15, 2000], (n, 3)
    ).T
    temperature = 2 + (28 - 0.3 * np.abs(latitude)) * np.exp(-pressure / 500)
    return np.column_stack(
        [latitude, longitude, pressure, temperature + rng.normal(0, noise, n)]
    )


def message(
    message_id, obs_id, day, temperature, pressure="50", time="2020-01-01", flag="1"
):
    """Build a feed row sent on the given day of 2026."""
    sent_at = datetime(2026, 1, 1) + timedelta(days=day - 1)
    return (
        message_id,
        obs_id,
        sent_at,
        time,
        "10",
        "-20",
        pressure,
        temperature,
        flag,
        "1",
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, skewed so a third of the readings share a location."""
    rng = random.Random(seed)

    def choice_or_default(choices, default, probability):
        return rng.choice(choices) if rng.random() < probability else default

    def generate_rows(n):
        for row in generate_ocean_measures(n, rng.randrange(1000)):
            time = f"{rng.randint(2018, 2021)}-{rng.randint(1, 4):02d}-15T06:00:00Z"
            values = [f"{value:.2f}" for value in row]
            if rng.random() < 1 / 3:
                values[:3] = (
                    rng.choice(["0", "-0.0"]),
                    "-0.2",
                    rng.choice(["100", "500", "1000"]),
                )
            yield (
                choice_or_default(_EDGE_CASE_TIMES, time, 0.1),
                *[
                    choice_or_default(_EDGE_CASE_NUMBERS, value, 0.06)
                    for value in values
                ],
                *[choice_or_default(_EDGE_CASE_FLAGS, "1", 0.05) for _ in FLAGS],
            )

    platforms = ["901", "901", " 901", "902", "", None]
    archive = [
        (7 * i - 50, rng.choice(platforms), *row)
        for i, row in enumerate(generate_rows(900))
    ]
    archive += [(10**15 + i, *row[1:]) for i, row in enumerate(archive[:40])]
    send_times = [datetime(2026, 1, day, 23, 59, 59) for day in range(1, 6)]
    feed = [
        (
            i,
            choice_or_default([6], 7 * rng.randrange(700, 1100) - 50, 1 / 3),
            rng.choice(send_times),
            *row,
        )
        for i, row in enumerate(generate_rows(400))
    ]
    feed += rng.choices(feed, k=60)
    points = [
        [None, 0, 5],
        [0, math.nan, 5],
        [0, 0, -math.inf],
        [1e6, 0, 5],
        [1, 2, 3],
        [1, 2, 3],
    ]
    rng.shuffle(archive)
    rng.shuffle(feed)
    return {
        "float_readings": archive,
        "reading_feed": feed,
        "legacy_readings": [
            (i, *row[:5], row[6]) for i, row in enumerate(generate_rows(300))
        ],
        "target_points": [
            (i, *row)
            for i, row in enumerate(
                points + generate_ocean_measures(20)[:, :3].tolist()
            )
        ],
        "water_types": [
            (9, "twin of the lower id", 20.0, -35.0, 50.0, 23.0),
            (2, "the surface's own", 20.0, -35.0, 50.0, 23.0),
            (1, "not finite", math.nan, 0.0, 0.0, 0.0),
            (-3, "deep", 55.0, -40.0, 1400.0, 3.0),
            (10**12, "polar", 75.0, 0.0, 800.0, 0.0),
        ],
    }


def write_part(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a table, so running streams never see a partial file."""
    schema = pa.schema(SCHEMAS[table_name])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files and return the data directory path."""
    for table_name, rows in tables.items():
        for part in range(3):
            write_part(data_dir, table_name, rows[part::3])
    return str(data_dir)
