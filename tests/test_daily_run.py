"""End-to-end tests, from source files through to the views and the database."""

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tests.building import (
    make_forecast_body,
    response,
    table,
    make_revenue_record,
    write_parquet_file,
    write_text,
)
from tillcast import cli
from tillcast.transforms import analysis
from tillcast.transforms.confinement import ForbiddenQueryError
from tillcast.transforms.queries import dashboard_sql
from tillcast.transforms.weather import aggregate_daily_weather

EVENING_FORECAST_BODY = make_forecast_body(
    [f"2026-05-14T{hour}:00" for hour in (13, 14, 18, 20, 23)],
    temperature_2m=[35, 29.0, 27.1, 26.0, 26.0],
    precipitation=[9, 0.1, 0.2, 1.7, None],
    weather_code=[0, 51, 51, 3, 2],
)


@pytest.fixture
def inputs(tmp_path):
    responses = [response(1, "2026-05-14", EVENING_FORECAST_BODY)]
    write_parquet_file(
        tmp_path / "in/forecast_payloads/part.parquet", "forecast_payloads", responses
    )
    return tmp_path / "in"


def test_keep_nulls_leaves_categories_null_for_missing_weather(spark):
    revenue = table(spark, "revenue_daily", [make_revenue_record("2026-01-05", 1)])
    weather = aggregate_daily_weather(table(spark, "weather_hourly", []))
    calendar = table(spark, "calendar_days", [])
    row = analysis.revenue_analysis(revenue, weather, calendar, keep_nulls=True).first()
    assert (row.day_type, row.rain_category, row.temp_category) == (None, None, None)


def test_dashboard_sql_binds_parameters_and_preserves_sort_order(spark, small_data):
    statement = """
        WITH days AS (SELECT * FROM revenue_analysis)
        SELECT local_date FROM days WHERE site_id = :site ORDER BY 1 DESC;
    """
    dates = [
        row[0]
        for row in dashboard_sql(spark, small_data, statement, {"site": 1}).collect()
    ]
    assert dates == sorted(set(dates), reverse=True) != []


@pytest.mark.parametrize(
    "statement",
    ["DROP VIEW daily_weather", "SET some.option=1", "SELECT 1); SELECT (2"],
)
def test_dashboard_sql_is_read_only(spark, statement):
    with pytest.raises(ParseException):
        analysis.run_query(spark, statement)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM text.`/any/path`",
        "SELECT * FROM other_table",
        "SELECT 1 FROM revenue_daily WHERE EXISTS (SELECT 1 FROM other_table)",
        "WITH inner_rows AS (SELECT * FROM csv.`/any/path`) SELECT * FROM inner_rows",
        "SELECT * FROM (WITH other_table AS (SELECT 1) SELECT * FROM other_table), other_table",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
        "SELECT (SELECT REFLECT('java.util.UUID', 'randomUUID'))",
        "SELECT rank() OVER w FROM revenue_daily WINDOW w AS (ORDER BY try_reflect('java.util.UUID', 'randomUUID'))",
        "SELECT * FROM IDENTIFIER('other' || '_table')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.util.UUID', 'randomUUID')",
        "SELECT TRANSFORM (revenue) USING 'cat' FROM revenue_daily",
        "SELECT '${env:HOME}'",
    ],
)
def test_dashboard_sql_rejects_access_outside_allowed_views(spark, statement):
    spark.range(1).createOrReplaceTempView("other_table")
    with pytest.raises(ForbiddenQueryError):
        analysis.run_query(spark, statement)


def test_cli_runs_jobs_and_queries(spark, tmp_path):
    path_args = [
        f"--staging={tmp_path}/staging",
        f"--table={tmp_path}/calendar_days",
        f"--quarantine={tmp_path}/refused",
    ]
    holidays_path = write_parquet_file(tmp_path / "none.parquet", "holidays", [])
    cli.main(
        [
            "refresh-calendar",
            *path_args,
            f"--holidays={holidays_path}",
            "--years",
            "2023",
            "2024",
        ]
    )
    cli.main(
        [
            "query",
            "--name=calendar_summary",
            f"--data={tmp_path}",
            f"--output={tmp_path / 'summary'}",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "summary")).agg(F.sum("day_count")).first()[0]
        == 731
    )
