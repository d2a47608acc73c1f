"""Read-only queries that apply the business rules to the tables in a data directory."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import read_table, read_tables
from tillcast.transforms import analysis, forecasts, orders, weather
from tillcast.transforms.folder import (
    load_validated_payloads,
    load_till_exports,
    load_daily_weather,
)

DEFAULT_RUN_DATE = date(2026, 1, 19)

# Default dashboard query, used when the user has not supplied one.
MONTHLY_OVERVIEW_SQL = """
    SELECT make_date(year(local_date), month(local_date), 1) AS month_start, day_type, rain_category,
           count(*) AS site_days, avg(revenue) AS avg_revenue, avg(avg_temp) AS avg_temp
    FROM revenue_analysis
    WHERE revenue IS NOT NULL AND total_rain IS NOT NULL
    GROUP BY ALL
"""


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and query the view of afternoon and evening weather per site and day."""
    analysis.register_daily_weather(read_table(spark, data_dir, "weather_hourly"))
    return spark.sql("SELECT * FROM daily_weather")


def revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views and query `revenue_analysis` for daily revenue, day type, weather and categories."""
    return dashboard_sql(spark, data_dir, "SELECT * FROM revenue_analysis")


def dashboard_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = MONTHLY_OVERVIEW_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a dashboard user's ad hoc SQL against the three stored tables and the two views."""
    analysis.register_views(
        *read_tables(
            spark, data_dir, "revenue_daily", "weather_hourly", "calendar_days"
        )
    )
    return analysis.run_query(spark, statement, parameters)


def revenue_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue joined with all weather measures and day-off flags."""
    daily_revenue, calendar_days = read_tables(
        spark, data_dir, "revenue_daily", "calendar_days"
    )
    return analysis.revenue_factors(
        daily_revenue, load_daily_weather(spark, data_dir), calendar_days
    )


def forecast_requests(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a forecast request for each geocoded site on the given run date."""
    return forecasts.forecast_requests(
        read_table(spark, data_dir, "sites"), run_date
    ).drop("run_date")


def forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded hourly forecasts, including every version of each hour."""
    return forecasts.forecast_hours(
        load_validated_payloads(spark, data_dir),
        read_table(spark, data_dir, "weather_codes"),
    )


def weather_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored hourly readings per site."""
    return weather.preview_readings(read_table(spark, data_dir, "weather_hourly"))


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till export's column names, its amount column, and whether it can be loaded."""
    headers = orders.export_headers(read_table(spark, data_dir, "order_exports"))
    return headers.select(
        "export_id", "site_id", "column_names", "amount_column", "usable"
    )


def parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orders parsed from all till exports."""
    parsed = load_till_exports(spark, data_dir).orders()
    return parsed.select(
        "export_id",
        "line_no",
        "site_id",
        "ordered_at",
        "amount",
        "order_no",
        "order_type",
    )
