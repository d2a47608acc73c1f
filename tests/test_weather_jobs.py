import csv
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.building import (
    make_forecast_body,
    iso_date,
    make_weather_reading,
    response,
    table,
    write_parquet_file,
    write_text,
)
from tillcast.transforms.forecasts import validate_payloads
from tillcast.transforms.weather import aggregate_daily_weather

EXISTING_READINGS = [
    make_weather_reading(1, "2026-01-04T15:00", rain=1.0),
    make_weather_reading(2, "2026-01-05T15:00", rain=2.0),
    make_weather_reading(3, "2026-01-06T15:00", rain=3.0),
    make_weather_reading(4, "2026-01-07T15:00", "2026-01-07", rain=4.0),
    make_weather_reading(5, "2026-01-20T00:00", rain=5.0),
    make_weather_reading(6, None, rain=6.0),
    make_weather_reading(7, "2026-01-05T15:00", site_id=2, rain=7.0),
    make_weather_reading(8, "2025-11-05T15:00", rain=8.0),
]
FORECAST_TIMES = [
    "2026-01-05T16:00",
    "2026-01-05T14:00",
    "2026-01-05T14:00",
    "2026-01-07T14:00",
]
RAW_RESPONSES = [
    response(
        1,
        "2026-01-05",
        make_forecast_body(FORECAST_TIMES, precipitation=[10, 11, 12, 13]),
    ),
    response(2, "2026-01-06", "{cut off"),
]


@pytest.fixture
def places(tmp_path):
    write_parquet_file(
        tmp_path / "hourly/part.parquet", "weather_hourly", EXISTING_READINGS
    )
    write_text(
        tmp_path / "archive/old.csv",
        "ts_text,rain",
        "2026-01-06T15:00,20",
        "junk,21",
        "2026-01-05 14:00:30,22",
    )
    return {
        "payloads": write_parquet_file(
            tmp_path / "landed.parquet", "forecast_payloads", RAW_RESPONSES
        ),
        "archive": str(tmp_path / "archive"),
        "table": str(tmp_path / "hourly"),
        "quarantine": str(tmp_path / "quarantine"),
        "default_site": 1,
    }


def collect_rain_values(df):
    return sorted(row.rain for row in df.collect())


def read_archive_files(spark, path):
    """Read the archive with a plain CSV reader, in file path order, as an external consumer would."""
    contents = [
        Path(urlparse(file).path).read_text()
        for file in sorted(spark.read.text(path).inputFiles())
    ]
    return [
        (row["ts_text"], float(row["rain"]))
        for text in contents
        for row in csv.DictReader(text.splitlines())
    ]


def test_validate_payloads_rejects_json_injection_and_allows_duplicate_keys(spark):
    valid_body = make_forecast_body(["2026-01-05T14:00"])
    expected = {
        valid_body + '],"x":[1': "bad_json",
        f'{valid_body}],"bodies":[{{}},{valid_body}': "bad_json",
        f"{valid_body},{valid_body}": "bad_json",
        '{"a":1,"a":2,"hourly":5} x': "bad_json",
        '{"hourly":5,"a":1,"a":2}': "missing_array",
        '{"a":1,"a":2,' + valid_body[1:]: "ok",
    }
    payloads_df = table(
        spark,
        "forecast_payloads",
        [response(n, "2026-01-05", body) for n, body in enumerate(expected)],
    )
    assert (
        dict(
            validate_payloads(payloads_df, keep_bodies=True)
            .select("payload", "outcome")
            .collect()
        )
        == expected
    )


def test_aggregate_daily_weather_matches_hand_computed_values(spark):
    hourly_values = {
        "temperature": [31.0, 29.9, 27.5, 27.2, 26.0, 26.2, 25.9, 25.3, 24.9, 24.4],
        "feels_like": [36.7, 34.4, 31.8, 31.6, 29.9, 31.4, 31.0, 30.1, 29.5, 29.2],
        "humidity": [60, 65, 77, 78, 85, 86, 88, 90, 91, 94],
        "wind": [5.7, 9.4, 8.0, 7.9, 12.4, 5.3, 6.2, 7.2, 7.2, 5.3],
        "rain": [0.2, 0.3] + [0.0] * 8,
        "cloud": [45, 71, 66, 57, 80, 98, 91, 97, 90, 82],
        "weather_condition": ["Drizzle"] * 2 + ["Clouds"] * 8,
        "weather_description": ["Gerimis Ringan"] * 2
        + ["Berawan"] * 2
        + ["Mendung"] * 6,
    }
    rows = [
        make_weather_reading(
            n,
            f"2026-04-01T{14 + n}:00",
            **{name: hourly_values[name][n] for name in hourly_values},
        )
        for n in range(10)
    ]
    assert aggregate_daily_weather(table(spark, "weather_hourly", rows)).collect() == [
        (
            1,
            iso_date("2026-04-01"),
            26.83,
            31.56,
            81.4,
            7.46,
            0.5,
            77.7,
            "Clouds",
            "Mendung",
        )
    ]
