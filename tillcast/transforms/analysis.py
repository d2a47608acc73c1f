"""Dashboard views that join revenue with weather and calendar data."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast import schemas
from tillcast.functions.labels import (
    day_type,
    fill_missing_label,
    rain_category,
    temp_category,
)
from tillcast.transforms.confinement import validate_query_access
from tillcast.transforms.weather import SITE_DAY, aggregate_daily_weather

VIEWS = (
    "weather_hourly",
    "revenue_daily",
    "calendar_days",
    "daily_weather",
    "revenue_analysis",
)


def _join_weather_and_calendar(
    revenue_df: DataFrame, weather_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    return revenue_df.join(weather_df, SITE_DAY, "left").join(
        calendar_df, "local_date", "left"
    )


def revenue_factors(
    revenue_df: DataFrame, weather_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Join daily revenue with all daily weather metrics and day-off flags, leaving nulls where unknown."""
    metric_cols = [
        name for name in schemas.WEATHER_SUMMARY.names if name != "dominant_description"
    ]
    return _join_weather_and_calendar(revenue_df, weather_df, calendar_df).select(
        *SITE_DAY, "revenue", *metric_cols, "is_day_off", "is_weekend"
    )


def revenue_analysis(
    revenue_df: DataFrame,
    weather_df: DataFrame,
    calendar_df: DataFrame,
    keep_nulls: bool = False,
) -> DataFrame:
    """Enrich daily revenue with day type, daily weather, and rain and temperature categories."""
    return categorise_days(
        _join_weather_and_calendar(revenue_df, weather_df, calendar_df), keep_nulls
    )


def categorise_days(daily_df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Add category labels to daily rows that already have revenue, weather and calendar columns.

    Unless `keep_nulls` is set, a day without weather is labelled as heavy rain and hot, and a day missing from the
    calendar as a weekday.
    """
    labels = {
        "day_type": day_type("is_weekend", keep_nulls),
        "rain_category": rain_category("total_rain", keep_nulls),
        "temp_category": temp_category("avg_temp", keep_nulls),
    }
    return daily_df.withColumns(labels).select(schemas.REVENUE_ANALYSIS.names)


def filter_reported_days(daily_df: DataFrame) -> DataFrame:
    """Keep days with non-null revenue, including zero and negative values."""
    return daily_df.filter(col("revenue").isNotNull())


def filter_trading_days(daily_df: DataFrame) -> DataFrame:
    """Keep days with positive revenue."""
    return daily_df.filter(col("revenue") > 0)


def last_revenue_date(revenue_df: DataFrame) -> Column:
    """Return the latest date in the revenue table, used as the as-of date in forward-looking reports."""
    return revenue_df.agg(F.max("local_date")).scalar()


def with_area(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the site's `area`, defaulting to `(none)` if it is missing or the site is not registered."""
    return df.join(sites_df.select("site_id", "area"), "site_id", "left").withColumn(
        "area", fill_missing_label("area")
    )


def register_daily_weather(hourly_df: DataFrame) -> None:
    """Create or replace the SQL views `weather_hourly` and `daily_weather`."""
    hourly_df.createOrReplaceTempView("weather_hourly")
    aggregate_daily_weather(hourly_df).createOrReplaceTempView("daily_weather")


def register_views(
    revenue_df: DataFrame, hourly_df: DataFrame, calendar_df: DataFrame
) -> None:
    """Create or replace SQL views for the three inputs and the derived `daily_weather` and `revenue_analysis`."""
    register_daily_weather(hourly_df)
    revenue_df.createOrReplaceTempView("revenue_daily")
    calendar_df.createOrReplaceTempView("calendar_days")
    weather_df = hourly_df.sparkSession.table("daily_weather")
    revenue_analysis(revenue_df, weather_df, calendar_df).createOrReplaceTempView(
        "revenue_analysis"
    )


def run_query(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query against the registered views, binding `parameters` to its `:name` markers.

    The statement is wrapped in a subquery, so Spark's parser rejects anything that would modify a table or a
    setting. A query that accesses anything outside the views raises ForbiddenQueryError.
    """
    query = f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
    validate_query_access(spark, query, VIEWS)
    return spark.sql(query, args=dict(parameters or {}))
