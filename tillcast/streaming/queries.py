"""Trial runs of the streaming jobs: each uses a data directory as its landing zone and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.rehearsal import TrialRunPaths
from tillcast.streaming import days, forecasts


def stream_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts into a copy of the hourly table and return the result."""
    paths = TrialRunPaths(spark, data_dir)
    hourly_df = forecasts.follow_forecasts(
        spark,
        paths.given("forecast_payloads"),
        paths.copy("weather_hourly"),
        paths.quarantine,
        paths.given("weather_codes"),
    )
    return hourly_df.drop("reading_id")


def stream_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for forecasts that predict heavy rain in a three-hour window."""
    paths = TrialRunPaths(spark, data_dir)
    return forecasts.follow_rain_alerts(
        spark, paths.given("forecast_payloads"), paths.new("rain_alerts")
    )


def stream_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast runs that changed a day's rain category."""
    paths = TrialRunPaths(spark, data_dir)
    return forecasts.follow_forecast_changes(
        spark, paths.given("forecast_payloads"), paths.new("forecast_changes")
    )


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather from the latest version of each streamed hour."""
    paths = TrialRunPaths(spark, data_dir)
    return days.follow_daily_weather(
        spark, paths.given("weather_hourly"), paths.new("daily_weather")
    )


def stream_revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revenue and weather into the analysis table and return the result."""
    paths = TrialRunPaths(spark, data_dir)
    input_paths = [
        paths.given(name)
        for name in ("revenue_daily", "weather_hourly", "calendar_days")
    ]
    return days.follow_revenue_analysis(
        spark, *input_paths, paths.new("revenue_analysis")
    )
