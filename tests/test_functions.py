from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tests.building import iso_date, make_df, iso_datetime
from tillcast.functions import clock, exact, labels, text


def apply(spark, function, data_type, values):
    return [
        row[0]
        for row in make_df(spark, f"v {data_type}", [(value,) for value in values])
        .select(function("v"))
        .collect()
    ]


TEXT_CASES = {
    text.parse_amount: {
        "15.000": 15000,
        "1.250.000": 1250000,
        "12,500": 12500,
        "-2.000": -2000,
        "12.500,50": 1250050,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(["Rp 5.000", "1e3", "", None, "5\n", str(2**63)], 0),
    },
    text.parse_whole: {
        " 12 ": 12,
        "+8.0": 8,
        "-3": -3,
        **dict.fromkeys(["1.250.000", "9.00", ".0", "", None]),
    },
    text.parse_decimal: {
        " 27.5 ": 27.5,
        "-.5": -0.5,
        "2.": 2.0,
        "1E2": 100.0,
        **dict.fromkeys(["NaN", "Infinity", "1e999", "27,5", "12 mm", "1d", "", None]),
    },
    text.parse_date: {
        " 2024-02-29 ": iso_date("2024-02-29"),
        **dict.fromkeys(
            ["2026-02-30", "2026", "2026-1-5", "2026-01-05 10:00", "0000-01-01", None]
        ),
    },
    text.parse_timestamp: {
        "2026-01-05": iso_datetime("2026-01-05T00:00"),
        "2026-01-05T19:20": iso_datetime("2026-01-05T19:20"),
        "2026-01-05 19:20:41": iso_datetime("2026-01-05T19:20:41"),
        **dict.fromkeys(
            [
                "2026-01-05 24:00",
                "2026-01-05 19:60",
                "2026-01-05 19",
                "2026-01-05T19:20Z",
                "05/01/2026",
            ]
        ),
    },
    text.parse_flag: {
        "False": False,
        "FALSE": False,
        "True": True,
        "": True,
        None: True,
        "0": True,
    },
    text.split_fields: {
        ';a;"b;c";': ["", "a", '"b;c"', ""],
        '"open;end': ['"open;end'],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_parsers_are_strict(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(zip(cases, apply(spark, function, "string", cases), strict=True)) == cases
    )


def test_parse_timestamp_accepts_explicit_extra_formats(spark):
    def parse_day_first(col_name):
        return text.parse_timestamp(col_name, ["dd/MM/yyyy HH:mm"])

    actual = apply(
        spark,
        parse_day_first,
        "string",
        ["05/10/2025 02:30", "2025-10-06", "31/02/2025 10:00"],
    )
    assert actual == [
        iso_datetime("2025-10-05T02:30"),
        iso_datetime("2025-10-06T00:00"),
        None,
    ]


@pytest.mark.parametrize("line", [" a ;;c", '" a ";;c'])
def test_quoted_and_unquoted_fields_parse_identically(spark, line):
    fields = apply(
        spark, lambda position: text.extract_field(lit(line), position), "int", range(6)
    )
    assert [field or "" for field in fields] == ["", "a", "", "c", "", ""]


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'say "hi"; ' * 20_000 + "end"
    line = 'first;"{}";last'.format(long_field.replace('"', '""'))
    assert apply(
        spark, lambda position: text.extract_field(lit(line), position), "int", [2, 3]
    ) == [long_field, "last"]


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    def convert_timestamp(col_name):
        round_tripped = clock.from_epoch_seconds(clock.to_epoch_seconds(col_name))
        return struct(
            clock.hour_start(col_name), clock.format_iso_minute(col_name), round_tripped
        )

    dst_gap_ts = iso_datetime("2025-10-05T02:30:15")
    actual = apply(spark, convert_timestamp, "timestamp_ntz", [dst_gap_ts])
    assert actual == [
        (iso_datetime("2025-10-05T02:00"), "2025-10-05T02:30", dst_gap_ts)
    ]


def test_trading_hours_run_from_2pm_to_midnight(spark):
    timestamps = [
        iso_datetime(f"2026-01-05T{time_of_day}")
        for time_of_day in ("13:59", "14:00", "23:59", "00:00")
    ]
    assert apply(spark, clock.in_trading_hours, "timestamp_ntz", timestamps) == [
        False,
        True,
        True,
        False,
    ]


def test_category_boundaries(spark):
    rain_categories = apply(
        spark, labels.rain_category, "double", [-1, 0, 2, 2.01, 5, 5.01, None]
    )
    dry = "Tidak Hujan"
    light = "Hujan Ringan"
    moderate = "Hujan Sedang"
    heavy = "Hujan Lebat"
    assert rain_categories == [light, dry, light, moderate, moderate, heavy, heavy]
    temp_categories = apply(
        spark, labels.temp_category, "double", [25.99, 26, 27, 27.01, 28, 28.01, None]
    )
    assert temp_categories == [
        "Dingin",
        "Hangat",
        "Hangat",
        "Normal",
        "Normal",
        "Panas",
        "Panas",
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.decimals(-99, 99, places=3), min_size=1, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_rounding_matches_decimal_arithmetic(spark, groups):
    groups = [
        *groups,
        [Decimal("1.005")],
        [Decimal("-2.675")],
        [Decimal("0.01"), Decimal("0.02")],
    ]
    df = make_df(
        spark,
        "id int, v double",
        [(n, float(v)) for n, group in enumerate(groups) for v in group],
    )
    actual = (
        df.groupBy("id").agg(exact.rounded_sum("v"), exact.rounded_mean("v")).collect()
    )

    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert sorted(actual) == [
        (n, round_half_up(sum(group)), round_half_up(sum(group) / len(group)))
        for n, group in enumerate(groups)
    ]
