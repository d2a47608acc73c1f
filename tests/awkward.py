"""Synthetic edge-case data for a fictional chain, far dirtier than real data. The corrupted text is deliberate.

Values are sampled from short lists so that ties, boundary values and duplicates are common. The dates span a month
boundary and the DST transition on 2025-10-05, when the test session's time zone skips an hour.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.building import make_forecast_body
from tillcast.schemas import CALENDAR_FLAGS, MEASURES
from tillcast.transforms.forecasts import VARIABLES

FIRST_DAY = date(2025, 8, 20)
FIRST_RUN = date(2025, 10, 1)
LAST_REVENUE_DAY = date(2025, 10, 3)
SITE_IDS = (1, 1, 1, 2, 3, 4, 5, 6, 7, 99)
LABELS = ("Clouds", "Rain", "rain", "Émbun", "Unknown", 'Rain, "heavy"', "", None)


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def _generate_sites() -> list[dict]:
    locations = {
        1: ("North", -7.0, 110.0),
        2: ("North", -7.0, 110.0),
        3: ("north", -7.04, 110.0),
        4: (None, -7.08, 110.01),
        5: ("(none)", None, 110.0),
        6: ("Isles", -16.5, 179.99),
        7: ("Isles", -16.5, -179.99),
        8: ("Isles", 89.999, 12.0),
    }
    return [
        {
            "site_id": site,
            "area": area,
            "latitude": lat,
            "longitude": lon,
            "time_zone": "UTC" if site % 2 else None,
        }
        for site, (area, lat, lon) in locations.items()
    ]


def _generate_forecast_payloads(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in rng.sample(range(1000), 130):
        run_date = FIRST_RUN + timedelta(rng.randrange(5))
        minutes = [
            rng.choice((0, 1, 1, 2, 3, 4, 14)) * 1440
            + rng.choice((0, 120, 780, 840, 870, 900, 960, 1380, 1439))
            for _ in range(rng.randrange(1, 40))
        ]
        times = [
            (_start_of_day(run_date) + timedelta(minutes=m)).isoformat(
                timespec="minutes"
            )
            for m in minutes
        ]
        arrays = {
            name: [rng.choice((None, 25.9, 26, 27.1, 28, 1.005)) for _ in times]
            for name in VARIABLES
        }
        arrays["precipitation"] = [
            rng.choice((None, 0, 0, 0.1, 0.2, 1.7, 2, 3.3, -0.1)) for _ in times
        ]
        arrays["weather_code"] = [rng.choice((None, 0, 3, 53, 61, 99)) for _ in times]
        valid_body = make_forecast_body(times, **arrays)
        edge_case_bodies = (
            None,
            "",
            "null",
            valid_body[:-9],
            valid_body + " trailing",
            valid_body + valid_body,
            valid_body + "}",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
            '{"hourly": 5}',
            json.dumps(json.loads(valid_body), indent=1, sort_keys=True),
            make_forecast_body([]),
            make_forecast_body(times, cloud_cover="overcast"),
            make_forecast_body(times, cloud_cover={"a": [1]}),
            make_forecast_body(times, cloud_cover=[1] * (len(times) + 1)),
            make_forecast_body([*times, None]),
            make_forecast_body(
                [
                    *times,
                    rng.choice(
                        (f"{run_date}T24:00", f"{run_date} 10:00", "2025-10-32T00:00")
                    ),
                ]
            ),
            make_forecast_body(
                [*times, f"{run_date + timedelta(rng.choice((-1, 15)))}T00:00"]
            ),
        )
        rows.append(
            {
                "fetch_id": fetch_id,
                "site_id": rng.choice(SITE_IDS),
                "run_date": run_date,
                "landed_at": _start_of_day(run_date)
                + timedelta(hours=rng.choice((0, 1, 24, 60))),
                "http_status": rng.choice((200,) * 10 + (503, None)),
                "payload": (
                    rng.choice(edge_case_bodies) if rng.random() < 0.35 else valid_body
                ),
            }
        )
    return rows


def _generate_weather_hourly(rng: random.Random) -> list[dict]:
    rows = []
    for reading_id in rng.sample(range(100_000), 5000):
        day = FIRST_DAY + timedelta(
            rng.choice((rng.randrange(60), rng.randrange(40, 48)))
        )
        offset_seconds = rng.choice((0,) * 12 + (30, 1800, 3599))
        ts = _start_of_day(day) + timedelta(
            hours=rng.randrange(24), seconds=offset_seconds
        )
        row = {
            "reading_id": reading_id,
            "site_id": rng.choice(SITE_IDS),
            "ts": ts if rng.random() < 0.98 else None,
            "run_date": day - timedelta(rng.choice((0, 1, 5, 14))),
            **{
                name: rng.choice((None, 24.3, 25.99, 26.0, 27.0, 27.005, 28.0, 29.1))
                for name in MEASURES
            },
            "wind": rng.choice((None, -2.675, 1.005, 7.0)),
            "cloud": rng.choice((0.0, 100.0, 127.0)),
            "rain": rng.choice((None, 0.0, 0.0, 0.0, 0.1, 0.2, 1.7, 2.0, 3.0, -0.1)),
            "weather_condition": rng.choice(LABELS),
            "weather_description": rng.choice(LABELS),
        }
        rows += [row] * rng.choice((1,) * 8 + (2, 3))
    return rows


def _random_timestamp_string(rng: random.Random) -> str:
    day = rng.choice(
        ("2025-09-29", "2025-09-30", "2025-10-01", "2025-10-04", "2025-10-05")
    )
    time_str = (
        f"{rng.choice((0, 2, 5, 13, 14, 17, 20, 23)):02d}:{rng.choice(('00', '30'))}"
    )
    valid = (
        f"{day} {time_str}",
        f"{day}T{time_str}",
        f"{day} {time_str}:01",
        f" {day}T{time_str}:59 ",
        day,
    )
    invalid = (
        "",
        "junk",
        "2025-02-30 10:00",
        f"{day} 24:00",
        f"{day} {time_str}:60",
        f"{day} {time_str}Z",
        "05/10/2025",
    )
    return rng.choice(valid if rng.random() < 0.85 else invalid)


def _generate_weather_archive(rng: random.Random) -> list[dict]:
    numbers = (
        None,
        "",
        "27.5",
        " 3 ",
        "-.5",
        "+2.",
        "1e2",
        "1e999",
        "NaN",
        "Infinity",
        "27,5",
        "12 mm",
        "1d",
        "0x1F",
    )
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "site_id": rng.choice(SITE_IDS),
            "ts_text": _random_timestamp_string(rng) or None,
            **{name: rng.choice(numbers) for name in MEASURES},
            "weather_condition": rng.choice(LABELS),
            "weather_description": rng.choice(
                (*LABELS, " padded ", "back\\slash", "two\nlines", '"')
            ),
        }
        for file_id in rng.sample(range(50), 6)
        for line_no in rng.sample(range(1, 500), 60)
    ]


def _generate_order_exports(rng: random.Random) -> list[dict]:
    valid_headers = (
        "Order No;Order Date;Order Type;Total Amount;Net Amount;Note",
        " ORDER DATE ;\tORDER NO\t; TOTAL AMOUNT ",
        '\N{BYTE ORDER MARK}"Note; long";" Order Date ";Order No;Net Amount;Net Amount;Order Type',
        "order date;total amount",
    )
    invalid_headers = (
        None,
        "",
        "Order No;Order_Date;Total Amount",
        "Order Date;Net  Amount",
    )
    return [
        {
            "export_id": export_id,
            "site_id": rng.choice((1, 1, 1, 2, 5, 99)),
            "exported_at": datetime(
                2025, 10, rng.choice((1, 4, 5)), rng.choice((2, 14))
            ),
            "file_name": "orders.csv",
            "header_line": rng.choice(
                valid_headers if rng.random() < 0.85 else invalid_headers
            ),
        }
        for export_id in rng.sample(range(1, 200), 45)
    ]


def _generate_export_lines(rng: random.Random, exports: list[dict]) -> list[dict]:
    amounts = (
        "45.000",
        "45,000",
        "45000",
        '" 45,000"',
        "-2.000",
        "+7",
        "12.500,50",
        "Rp 5.000",
        "1e3",
        "",
        "9" * 20,
    )
    field_generators = {
        "date": lambda: rng.choice(("{}", "{}", '"{}"')).format(
            _random_timestamp_string(rng)
        ),
        "amount": lambda: rng.choice(amounts),
        "type": lambda: rng.choice(("Dine In", "DINE IN ", "Délivery", "")),
        "note": lambda: rng.choice(("", '"the ""usual""; two cups"', "back\\", '";"')),
        "no": lambda: rng.choice(("", " K1", "k1", *(f"K{n}" for n in range(12)))),
    }
    rows = []
    for export in [
        *exports,
        {"export_id": 0, "header_line": "order date;total amount"},
    ]:
        column_names = (
            (export["header_line"] or "date").lower().replace("; long", "").split(";")
        )
        generators = [
            next(generate for key, generate in field_generators.items() if key in name)
            for name in column_names
        ]
        september_only = rng.random() < 0.3
        for line_no in range(1, rng.choice((1, 3, 30, 30))):
            text = ";".join(generate() for generate in generators)
            text = text.replace("2025-10-0", "2025-09-2") if september_only else text
            text = rng.choice(
                (text,) * 15 + (None, "", f"{text};extra", text.partition(";K")[0])
            )
            rows.append(
                {
                    "export_id": export["export_id"],
                    "line_no": line_no,
                    "site_id": 77,
                    "line_text": text,
                }
            )
    return rows


def _generate_revenue_staged(rng: random.Random) -> list[dict]:
    dates = ("2025-09-01", " 2025-09-02 ", "2025-10-01", "2025-10-31", "2024-10-01")
    amounts = (None, "", "5", " -7 ", "+8.0", "9.00", "1.250.000", "closed", "9" * 20)
    return [
        {
            "batch_id": batch_id,
            "line_no": line_no,
            "site_id": rng.choice(SITE_IDS),
            "date_text": rng.choice(
                dates if rng.random() < 0.96 else (None, "2025-02-30", "2025-9-1")
            ),
            "revenue_text": rng.choice(amounts),
        }
        for batch_id in rng.sample(range(100), 14)
        for line_no in rng.sample(range(1, 99), rng.randrange(1, 16))
    ]


def _generate_revenue_daily(rng: random.Random) -> list[dict]:
    amounts_by_site = {3: (100,), 4: (0,), 5: (-5, 5)}
    return [
        {
            "site_id": site,
            "local_date": LAST_REVENUE_DAY - timedelta(days_back),
            "revenue": rng.choice(
                amounts_by_site.get(
                    site, (None, 0, -50, 90, 100, 100, 101, 110, 120, 5000)
                )
            ),
        }
        for site in (*sorted(set(SITE_IDS)), 100)
        for days_back in range(50)
        if rng.random() < 0.8
    ]


def _generate_holidays() -> list[dict]:
    max_length_name = "\N{HOT BEVERAGE}" * 100
    too_long_name = "x" * 101
    names = (
        "",
        "Cuti Bersama A",
        "cuti bersama b",
        'Hari, "Cuti Bersama"',
        max_length_name,
        too_long_name,
        " a\nb ",
    )
    holidays = [
        {"local_date": date(2025, 10, 3 + 3 * n), "holiday_name": name}
        for n, name in enumerate(names)
    ]
    return [*holidays, {"local_date": date(2028, 2, 29), "holiday_name": "y" * 101}]


def _generate_calendar_staged(rng: random.Random) -> list[dict]:
    dates = (
        None,
        "junk",
        "2021-02-29",
        "2025-09-01",
        " 2021-01-01 ",
        *(f"2021-01-{n:02d}" for n in range(1, 20)),
    )
    return [
        {
            "line_no": line_no,
            "date_text": rng.choice(dates),
            "day_name": rng.choice(
                (None, "", "Senin", "\N{SUN WITH FACE}" * 10, "Hari Minggu")
            ),
            **{
                flag: rng.choice((None, "", "True", "False", "FALSE", " false", "0"))
                for flag in CALENDAR_FLAGS
            },
            "day_note": rng.choice((None, "", 'a, "b"', "n" * 100, "n" * 101)),
        }
        for line_no in rng.sample(range(1, 999), 70)
    ]


def _generate_calendar_days(rng: random.Random) -> list[dict]:
    return [
        {
            "calendar_id": 3 * offset,
            "local_date": FIRST_DAY + timedelta(offset),
            "day_name": "Senin",
            **{flag: rng.random() < 0.45 for flag in CALENDAR_FLAGS},
            "is_public_holiday": rng.random() < 0.15,
            "day_note": rng.choice((None, "", "note")),
        }
        for offset in range(42)
        if rng.random() < 0.93
    ]
