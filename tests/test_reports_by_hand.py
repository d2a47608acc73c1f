"""Test each report against hand-computed results, using small inputs that cover ties, boundaries and nulls.

Day numbers refer to January 2026, in which the 5th is a Monday.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from tests.building import (
    make_forecast_body,
    iso_datetime,
    response,
    make_export_tables,
    write_data_folder,
)
from tests.comparing import assert_same_rows
from tillcast.functions.labels import (
    COLD,
    DRY,
    HEAVY,
    HOT,
    LIGHT,
    MODERATE,
    NORMAL,
    WARM,
    WEEKDAY,
    WEEKEND,
)
from tillcast.reports import queries

_serials = count(1)


def jan_date(day: int) -> date:
    return date(2025, 12, 31) + timedelta(days=day)


def jan_timestamp(day: int, time: str) -> datetime:
    return iso_datetime(f"{jan_date(day)}T{time}")


def make_revenue_rows(
    revenue_by_day: dict[int, int | None], site: int = 1
) -> list[dict]:
    return [
        {"site_id": site, "local_date": jan_date(day), "revenue": revenue}
        for day, revenue in revenue_by_day.items()
    ]


def hour(day: int, time: str = "14:00", site: int = 1, run: int = 1, **values) -> dict:
    return {
        "reading_id": next(_serials),
        "site_id": site,
        "ts": jan_timestamp(day, time),
        "run_date": jan_date(run),
        **values,
    }


def make_rain_rows(rain_by_day: dict[int, float], **values) -> list[dict]:
    return [hour(day, rain=rain, **values) for day, rain in rain_by_day.items()]


def make_calendar_rows(*days: int, holidays: tuple[int, ...] = ()) -> list[dict]:
    def make_row(day: int) -> dict:
        is_weekend = jan_date(day).weekday() >= 4
        is_holiday = day in holidays
        flags = {
            "is_day_off": is_weekend or is_holiday,
            "is_weekend": is_weekend,
            "is_public_holiday": is_holiday,
        }
        return {
            "calendar_id": day,
            "local_date": jan_date(day),
            "is_collective_leave": False,
            "day_note": "",
            **flags,
        }

    return [make_row(day) for day in {*days, *holidays}]


def export(export_id: int, export_day: int, *orders: tuple) -> tuple:
    """Build a site 1 export taken at noon on `export_day`. Each order is (day, time, amount[, number, type])."""
    lines = [
        ";".join(map(str, (f"{jan_date(day)} {time}", *fields)))
        for day, time, *fields in orders
    ]
    return (
        export_id,
        1,
        f"{jan_date(export_day)}T12:00",
        ["order date;total amount;order no;order type", *lines],
    )


def make_forecast_response(
    fetch_id: int, run: int, hours: list[tuple[int, str]], site: int = 1, **arrays
) -> dict:
    return response(
        fetch_id,
        str(jan_date(run)),
        make_forecast_body(
            [f"{jan_date(day)}T{time}" for day, time in hours], **arrays
        ),
        site,
    )


def make_sites_on_meridian(*latitudes: float | None) -> list[dict]:
    """Build sites at longitude 0 with IDs starting at 1. A hundredth of a degree of latitude is 1,112 metres."""
    return [
        {"site_id": site, "latitude": latitude, "longitude": 0.0}
        for site, latitude in enumerate(latitudes, 1)
    ]


CASES = {
    "feed_freshness": (
        {
            "sites": make_sites_on_meridian(0, 0, 0),
            "weather_hourly": [
                hour(9, run=9),
                hour(9, site=2, run=7),
                hour(9, site=2, run=1),
                hour(9, site=4, run=6),
            ],
            "revenue_daily": make_revenue_rows({8: 1})
            + make_revenue_rows({8: None}, 2)
            + make_revenue_rows({8: 1}, 4),
        },
        [
            (1, True, 1, 1, jan_date(9), jan_date(8), 0, 0, False),
            (2, True, 2, 1, jan_date(7), jan_date(8), 2, 0, False),
            (3, True, 0, 0, None, None, None, None, True),
            (4, False, 1, 1, jan_date(6), jan_date(8), 3, 0, True),
        ],
    ),
    "weather_quality": (
        {
            "weather_hourly": [
                hour(1, temperature=50.0),
                hour(1, rain=-0.1, cloud=101.0),
                hour(1, "13:30"),
                hour(3),
            ]
        },
        [
            (1, jan_date(1), 3, 1, 22, 9, 3, 1),
            (1, jan_date(2), 0, 0, 24, 10, 0, 0),
            (1, jan_date(3), 1, 0, 23, 9, 1, 0),
        ],
    ),
    "double_load_impact": (
        {
            "weather_hourly": [
                *make_rain_rows({1: 2.0, 2: 0.5, 3: 0.0, 4: 9.0}),
                *make_rain_rows({1: 2.0, 2: 0.5, 3: 0.0, 4: None}),
            ]
        },
        [
            (1, jan_date(1), 4.0, 2.0, MODERATE, LIGHT, True),
            (1, jan_date(2), 1.0, 0.5, LIGHT, LIGHT, False),
            (1, jan_date(4), 9.0, None, HEAVY, HEAVY, False),
        ],
    ),
    "weather_gap_fill": (
        {
            "weather_hourly": [
                hour(1, "22:00", temperature=20.0),
                hour(1, "23:30", temperature=99.0),
                hour(2, "04:00", temperature=26.0),
                hour(2, "11:00", temperature=30.0),
            ]
        },
        [
            (1, jan_timestamp(1, "22:00"), 20.0, "stored"),
            (1, jan_timestamp(1, "23:00"), 21.0, "filled"),
            *[(1, jan_timestamp(2, f"0{n}:00"), 22.0 + n, "filled") for n in range(4)],
            (1, jan_timestamp(2, "04:00"), 26.0, "stored"),
            *[
                (1, jan_timestamp(2, f"{n:02}:00"), None, "missing")
                for n in range(5, 11)
            ],
            (1, jan_timestamp(2, "11:00"), 30.0, "stored"),
        ],
    ),
    "analysis_blind_spots": (
        {
            "revenue_daily": make_revenue_rows({1: 1, 2: 10, 5: 100, 6: None}),
            "weather_hourly": [
                *make_rain_rows({1: 0.0, 2: 0.0}, temperature=27.0),
                hour(5, rain=1.0),
            ],
            "calendar_days": make_calendar_rows(1, 5),
        },
        [(1, jan_date(1), 3, 0, 1, 1, 1, 110)],
    ),
    "calendar_drift": (
        {
            "calendar_days": make_calendar_rows(2, 5, 6),
            "holidays": [
                {"local_date": jan_date(day), "holiday_name": "Declared late"}
                for day in (2, 5)
            ],
            "revenue_daily": make_revenue_rows({5: 7})
            + make_revenue_rows({5: None}, 2),
        },
        [
            (jan_date(2), "is_public_holiday", False, True, 0, 0),
            (jan_date(5), "is_public_holiday", False, True, 1, 7),
            (jan_date(5), "is_day_off", False, True, 1, 7),
        ],
    ),
    "load_counts": (
        {
            "calendar_days": make_calendar_rows(1),
            "calendar_staged": [
                {"line_no": n, "date_text": text}
                for n, text in enumerate(
                    ["2026-01-01", "2026-01-02", "2026-01-02", "x"]
                )
            ],
            "revenue_staged": [
                {"batch_id": n // 2, "line_no": n, "site_id": 1, "date_text": text}
                for n, text in enumerate(
                    ["2026-01-01", "2026-01-01", "2026-01-02", "2026-02-30"]
                )
            ],
            **make_export_tables(
                export(1, 5, (1, "15:00", 1)),
                export(2, 6, (0, "15:00", 1), (2, "15:00", 1), (2, "25:00", 1)),
            ),
        },
        [
            ("calendar_staged", 4, 1, 2, 1),
            ("revenue_staged", 4, 1, 1, 2),
            ("export_lines", 4, 1, 2, 1),
        ],
    ),
    "export_snapshot_changes": (
        make_export_tables(
            export(
                2,
                5,
                (1, "15:00", 10, "void"),
                (1, "15:00", 20, "fix"),
                (1, "15:00", 30, "same"),
            ),
            export(
                1,
                6,
                (1, "15:00", 21, "fix"),
                (1, "15:00", 31, "same"),
                (1, "15:00", 30, "same"),
                (5, "12:00", 40, "late"),
                (5, "12:01", 50, "new"),
            ),
        ),
        [
            (1, "void", 1, 2, "voided", 10, None),
            (1, "fix", 1, 2, "corrected", 20, 21),
            (1, "late", 1, 2, "late", None, 40),
        ],
    ),
    "revenue_reconciliation": (
        {
            "revenue_daily": make_revenue_rows({0: 9, 1: 5, 2: None, 3: 4}),
            **make_export_tables(
                export(1, 5, (1, "15:00", 5), (2, "15:00", 0), (4, "15:00", 6))
            ),
        },
        [
            (1, jan_date(1), 5, 5, 0, "equal"),
            (1, jan_date(2), None, 0, 0, "differs"),
            (1, jan_date(3), 4, None, -4, "only_stored"),
            (1, jan_date(4), None, 6, 6, "only_export"),
        ],
    ),
    "unknown_weather_codes": (
        {
            "weather_codes": [
                {
                    "weather_code": 1,
                    "weather_condition": "Clouds",
                    "weather_description": "Berawan",
                }
            ],
            "forecast_payloads": [
                make_forecast_response(
                    1,
                    1,
                    [(1, "14:00")] * 5,
                    weather_code=[7, 7, 7, None, 1],
                    precipitation=[3, 0, None, 9, 9],
                )
            ],
        },
        [(7, 3, 1, 1, 1.5, 0.6)],
    ),
    "forecast_error_by_lead": (
        {
            "forecast_payloads": [
                make_forecast_response(1, 1, [(3, "14:00")], temperature_2m=[99]),
                make_forecast_response(
                    2,
                    1,
                    [(3, "14:00"), (3, "15:00")],
                    temperature_2m=[27, 19],
                    precipitation=[None, None],
                ),
                make_forecast_response(
                    3,
                    3,
                    [(3, "14:00"), (3, "15:00")],
                    temperature_2m=[20, 20],
                    cloud_cover=[3, None],
                ),
            ]
        },
        [
            (2, "temperature", 2, 3.0, 4.0, 5.0),
            (2, "cloud", 1, -2.0, 2.0, 2.0),
            *[
                (2, measure, 2, 0.0, 0.0, 0.0)
                for measure in ("feels_like", "humidity", "wind")
            ],
        ],
    ),
    "day_ahead_rain_skill": (
        {
            "forecast_payloads": [
                make_forecast_response(
                    1, 1, [(3, "14:00"), (4, "14:00")], precipitation=[2, 2]
                ),
                make_forecast_response(2, 2, [(3, "14:00")], precipitation=[9])
                | {"landed_at": jan_timestamp(3, "00:00")},
                make_forecast_response(
                    3, 3, [(3, "14:00"), (4, "13:00")], precipitation=[5, 9]
                ),
                make_forecast_response(4, 4, [(4, "23:00")], precipitation=[0]),
            ]
        },
        [(LIGHT, MODERATE, 1, 0.5), (LIGHT, DRY, 1, 0.5)],
    ),
    "weather_normals": (
        {
            "sites": [{"site_id": 1, "area": "North"}],
            "weather_hourly": [
                hour(1, temperature=20.0, rain=0.1),
                hour(2, "14:30", temperature=22.0, rain=0.0),
                hour(3, temperature=24.0),
                hour(1, site=2, temperature=30.0),
            ],
        },
        [("North", 1, 14, 3, 22.0, 2.0, 0.5), ("(none)", 1, 14, 1, 30.0, None, None)],
    ),
    "nearest_site_weather": (
        {
            "sites": make_sites_on_meridian(0, 0.01, -0.01, 0.001, 0.24),
            "revenue_daily": make_revenue_rows({1: None})
            + make_revenue_rows({1: 1}, 2)
            + make_revenue_rows({1: 1}, 5),
            "weather_hourly": [
                hour(1, site=site, temperature=20.0 + site, rain=0.0) for site in (2, 3)
            ]
            + [hour(1, site=4, temperature=30.0)],
        },
        [
            (1, jan_date(1), 2, 1112, 22.0, 0.0),
            (5, jan_date(1), None, None, None, None),
        ],
    ),
    "forecast_zones": (
        {"sites": make_sites_on_meridian(0.08, 0, 0.04, 0.125, None)},
        [
            (1, 1, 3, 0.04, 0.0),
            (2, 1, 3, 0.04, 0.0),
            (3, 1, 3, 0.04, 0.0),
            (4, 4, 1, 0.125, 0.0),
        ],
    ),
    "revenue_factor_cube": (
        {
            "revenue_daily": make_revenue_rows({5: 9, 6: None})
            + make_revenue_rows({5: -2}, 2),
            "weather_hourly": make_rain_rows({5: 5.1}, temperature=28.1),
        },
        [
            (day_type, rain_category, temp_category, 2, 2, 1, 7, 3.5)
            for day_type in (WEEKDAY, "ALL")
            for rain_category in (HEAVY, "ALL")
            for temp_category in (HOT, "ALL")
        ],
    ),
    "revenue_by_condition": (
        {
            "revenue_daily": make_revenue_rows({1: 1, 2: 2, 3: 9, 4: None})
            + make_revenue_rows({1: 0}, 2),
            "weather_hourly": [
                hour(day, weather_condition="Unknown") for day in (1, 2, 4)
            ],
        },
        [
            (1, "Unknown", 2, 1.5, 1.5, 0.375),
            (1, "(none)", 1, 9.0, 9.0, 2.25),
            (2, "(none)", 1, 0.0, 0.0, None),
        ],
    ),
    "rain_effect_by_site": (
        {
            "revenue_daily": make_revenue_rows(
                {2: 7, 5: 100, 6: 60, 7: 80, 8: 110, 12: 1}
            ),
            "weather_hourly": make_rain_rows({2: 5.1, 5: 0.0, 6: 2.0, 7: -1.0, 8: 5.0}),
            "calendar_days": make_calendar_rows(2),
        },
        [
            (1, WEEKDAY, LIGHT, 2, 70.0, 100.0, 0.7, 60.0),
            (1, WEEKDAY, MODERATE, 1, 110.0, 100.0, 1.1, -10.0),
            (1, WEEKEND, HEAVY, 1, 7.0, None, None, None),
        ],
    ),
    "weather_revenue_correlation": (
        {
            "revenue_daily": make_revenue_rows({1: 1, 2: 2, 3: 6}),
            "weather_hourly": [
                *make_rain_rows({1: 0.0, 2: 0.0, 3: 3.0}, cloud=50.0),
                hour(1, wind=1.0),
                hour(2, wind=2.0),
            ],
        },
        [
            (1, "total_rain", 3, 9 / 84**0.5, 0.75**0.5),
            (1, "avg_cloud", 3, None, None),
            (1, "avg_wind", 2, None, None),
        ],
    ),
    "top_revenue_days": (
        {
            "revenue_daily": make_revenue_rows(
                {1: 5, 2: 5, 3: 5, 4: 5, 5: 5, 6: -1, 7: None}
            )
        },
        [
            (
                1,
                ranking,
                rank,
                jan_date(day),
                -1 if day == 6 else 5,
                WEEKDAY,
                None,
                None,
                HEAVY,
                HOT,
            )
            for ranking, days in (("best", [1, 2, 3, 4, 5]), ("worst", [6, 1, 2, 3, 4]))
            for rank, day in enumerate(days, 1)
        ],
    ),
    "revenue_anomalies": (
        {
            "revenue_daily": make_revenue_rows(
                dict(enumerate([4, 9, 9, 9, 9, 11, 11, 11, 11, 15], 1))
            )
            + make_revenue_rows(dict(enumerate([1, 2, 3, 4, 5, 6, 7, 8, 999], 1)), 2)
        },
        [(1, jan_date(1), WEEKDAY, 4, 10.0, -6.0, None, None)],
    ),
    "weekday_profile": (
        {
            "revenue_daily": make_revenue_rows({2: 30, 5: 10, 6: 99, 7: None, 12: 30})
            + make_revenue_rows({2: 1, 5: 0}, 2),
            "calendar_days": make_calendar_rows(holidays=(6,)),
        },
        [
            (1, 3, 20.0, None, None, None, 30.0, None, None, 1.5),
            (2, 2, 0.0, None, None, None, 1.0, None, None, None),
        ],
    ),
    "holiday_uplift": (
        {
            "revenue_daily": make_revenue_rows(
                {1: 30, 8: 10, 15: None, 22: 99, 29: 30, 36: 99}
            )
            + make_revenue_rows({1: 5}, 2),
            "calendar_days": make_calendar_rows(8, 15, 29, 36, holidays=(1,)),
        },
        [
            (1, jan_date(1), "", False, 30, 2, 20.0, 1.5),
            (2, jan_date(1), "", False, 5, 0, None, None),
        ],
    ),
    "holiday_proximity": (
        {
            "revenue_daily": make_revenue_rows({3: 30, 8: 7, 9: 7, 17: 10})
            + make_revenue_rows({3: 0}, 2),
            "calendar_days": make_calendar_rows(holidays=(1, 5)),
        },
        [(-2, 1, 1, 1.5), (3, 1, 1, 1.0)],
    ),
    "day_off_runs": (
        {
            "revenue_daily": make_revenue_rows(
                {1: None, 2: 4, 3: 4, 4: 1, 5: 99, 11: 2}
            ),
            "calendar_days": make_calendar_rows(2, 3, 4, 5, 9, 11, holidays=(1,)),
        },
        [
            (1, jan_date(1), 4, 1, 3, 9, 3.0, jan_date(2)),
            (1, jan_date(11), 1, 0, 1, 2, 2.0, jan_date(11)),
        ],
    ),
    "revenue_rolling_trend": (
        {"revenue_daily": make_revenue_rows({0: 10, 6: 20, 7: None, 28: 60})},
        [
            (1, jan_date(0), 10, 10.0, 10.0, 10, None),
            (1, jan_date(6), 20, 15.0, 15.0, 20, None),
            (1, jan_date(7), None, 20.0, 15.0, 20, 10),
            (1, jan_date(28), 60, 60.0, 40.0, 80, None),
        ],
    ),
    "revenue_gaps": (
        {
            "revenue_daily": make_revenue_rows(
                {0: None, 1: 0, 3: None, 6: -1, 7: 1, 9: 1, 11: None}
            ),
            "calendar_days": make_calendar_rows(2, 3, 5),
        },
        [(1, jan_date(2), jan_date(5), 4, 2), (1, jan_date(8), jan_date(8), 1, 0)],
    ),
    "monthly_site_ranking": (
        {
            "revenue_daily": make_revenue_rows({0: 2, 1: 1, 2: 3})
            + make_revenue_rows({1: 4}, 2)
            + make_revenue_rows({-31: 0, 1: 2, 2: None}, 3)
        },
        [
            (3, date(2025, 11, 1), "(none)", 1, 0, None, 1, None),
            (1, date(2025, 12, 1), "(none)", 1, 2, None, 1, 1.0),
            (1, jan_date(1), "(none)", 2, 4, 2.0, 1, 0.4),
            (2, jan_date(1), "(none)", 1, 4, None, 1, 0.4),
            (3, jan_date(1), "(none)", 1, 2, None, 3, 0.2),
        ],
    ),
    "weather_outlook": (
        {
            "revenue_daily": make_revenue_rows({1: 99, 2: 10, 3: 20, 4: None}),
            "weather_hourly": [
                *make_rain_rows({1: 1.0, 2: 2.0, 3: 0.1, 4: 1.0}),
                *[
                    hour(day, temperature=temperature)
                    for day, temperature in {5: 25.9, 6: 26.0, 7: 27.0, 8: 28.0}.items()
                ],
                hour(9, rain=1.0),
            ],
            "holidays": [{"local_date": jan_date(5), "holiday_name": ""}],
        },
        [
            (1, jan_date(5), WEEKDAY, "", 25.9, None, None, COLD, 0, None),
            (1, jan_date(6), WEEKDAY, None, 26.0, None, None, WARM, 0, None),
            (1, jan_date(7), WEEKDAY, None, 27.0, None, None, WARM, 0, None),
            (1, jan_date(8), WEEKDAY, None, 28.0, None, None, NORMAL, 0, None),
            (1, jan_date(9), WEEKEND, None, None, 1.0, LIGHT, None, 2, 15.0),
        ],
    ),
    "similar_days": (
        {
            "revenue_daily": make_revenue_rows({1: 1, 2: 2, 5: 5, 6: 6, 7: None}),
            "weather_hourly": [
                *make_rain_rows(
                    {1: 0.2, 2: 0.0, 7: 0.0, 8: 0.0}, temperature=27.0, humidity=80.0
                ),
                hour(5, rain=0.0, temperature=27.1, humidity=80.0),
                hour(6, rain=0.0, temperature=27.0, humidity=83.0),
            ],
        },
        [
            (1, jan_date(8), 1, jan_date(5), 0.1, 5),
            (1, jan_date(8), 2, jan_date(1), 0.1, 1),
            (1, jan_date(8), 3, jan_date(6), 0.3, 6),
        ],
    ),
    "hourly_orders_weather": (
        {
            "weather_hourly": [
                hour(1, rain=9.0),
                hour(1, rain=1.0),
                hour(1, "15:30", rain=2.0),
            ],
            **make_export_tables(
                export(1, 5, (1, "13:59", 9), (1, "14:00", 5), (1, "14:59", -2))
            ),
        },
        [
            (1, jan_timestamp(1, "14:00"), 2, 3, None, 1.0, None),
            *[
                (1, jan_timestamp(1, f"{n}:00"), 0, 0, None, None, None)
                for n in range(15, 24)
            ],
        ],
    ),
    "order_hour_profile": (
        make_export_tables(
            export(
                1,
                20,
                (5, "09:00", 2**63 - 1),
                (5, "09:59", 1),
                (12, "09:00", 5),
                (19, "10:00", 0),
            )
        ),
        [(1, 1, 9, 3, None, 1.0, 0.75), (1, 1, 10, 1, 0, 1 / 3, 0.25)],
    ),
    "own_hours_rain": (
        {
            "weather_hourly": [
                hour(1, "06:00", rain=9.0),
                hour(1, "07:00", rain=1.0),
                hour(2, "17:00", rain=3.0),
            ],
            **make_export_tables(export(1, 5, (1, "07:00", 1), (1, "12:00", 1))),
        },
        [
            (1, jan_date(1), 7, 1.0, None, LIGHT, None),
            (1, jan_date(2), 7, None, 3.0, None, MODERATE),
        ],
    ),
    "order_type_by_rain": (
        {
            "weather_hourly": [
                hour(1, "23:00", rain=0.1),
                hour(2, "00:00"),
                hour(2, "10:00", rain=0.0),
            ],
            **make_export_tables(
                export(1, 4, (1, "23:00", 99, 1, "voided")),
                export(
                    2,
                    5,
                    (1, "23:00", 1, 1, "Delivery"),
                    (2, "00:59", 2),
                    (2, "01:00", 3),
                    (2, "10:00", 4),
                ),
            ),
        },
        [
            (1, "wet", "delivery", 1, 1, 0.5),
            (1, "wet", "(none)", 1, 2, 0.5),
            (1, "unknown", "(none)", 1, 3, 1.0),
            (1, "dry", "(none)", 1, 4, 1.0),
        ],
    ),
    "rain_spell_orders": (
        {
            "weather_hourly": [
                hour(1, "23:00", rain=0.1),
                hour(2, "00:00", rain=0.2),
                hour(2, "02:00", rain=1.0),
            ],
            **make_export_tables(
                export(
                    1,
                    5,
                    (1, "20:59", 1),
                    (1, "21:00", 1),
                    (1, "23:00", 1),
                    (2, "01:00", 1),
                    (2, "03:00", 1),
                )
            ),
        },
        [
            (
                1,
                jan_timestamp(1, "23:00"),
                jan_timestamp(2, "01:00"),
                0.3,
                0.2,
                1,
                1,
                1,
            ),
            (
                1,
                jan_timestamp(2, "02:00"),
                jan_timestamp(2, "03:00"),
                1.0,
                1.0,
                1,
                0,
                1,
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons in a thread pool, because one query on tiny tables leaves most cores idle."""
    root = tmp_path_factory.mktemp("by_hand")
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def check_report(name):
        tables, expected = CASES[name]
        assert_same_rows(
            getattr(queries, name)(
                spark.newSession(), write_data_folder(root / name, **tables)
            ),
            expected,
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check_report, name) for name in selected_names}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(comparisons, name):
    comparisons[name].result()
