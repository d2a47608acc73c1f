"""Resolve versions of stored hourly weather readings and aggregate them by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    explode,
    hour,
    isnull,
    lit,
    max_by,
    minute,
    mode,
    shiftleft,
    struct,
    when,
)

from tillcast import schemas
from tillcast.functions.clock import TRADING_HOURS, truncate_to_date, in_trading_hours
from tillcast.functions.exact import rounded_mean, rounded_sum
from tillcast.operators.ranking import top_n_per_key, keep_latest_row
from tillcast.transforms.forecasts import covered_dates, is_ok

SITE_DAY = ["site_id", "local_date"]

# Each load allocates reading ids from its own range, which avoids scanning the table for the maximum id.
# Archive rows use the highest range: they are only added after a forecast, which overwrites all rows for its dates.
FIRST_FORECAST_READING_ID = 1 << 61
FIRST_ARCHIVE_READING_ID = 1 << 62
_MINUTE_BITS = 15


def get_latest_readings(hourly: DataFrame) -> DataFrame:
    """Return the latest reading per site and timestamp. Forecast run date takes precedence over load order."""
    latest = keep_latest_row(
        hourly.filter(col("ts").isNotNull()),
        ["site_id", "ts"],
        ["run_date", "reading_id"],
    )
    return latest.select(
        "site_id", "ts", "reading_id", "run_date", *schemas.READING.names
    )


def preview_readings(hourly: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` readings per site by timestamp, as a sanity check after a load."""
    earliest = top_n_per_key(
        hourly, ["site_id"], [asc_nulls_last("ts"), "reading_id"], limit, "row_no"
    )
    return earliest.select(
        "site_id", "row_no", "reading_id", "ts", "run_date", *schemas.READING.names
    )


def filter_trading_hours(hourly: DataFrame, hours: range = TRADING_HOURS) -> DataFrame:
    """Filter to rows within trading hours and add `local_date`."""
    return hourly.filter(in_trading_hours("ts", hours)).withColumn(
        "local_date", truncate_to_date("ts")
    )


def build_daily_aggregations() -> list[Column]:
    """Build the daily aggregations. Each label's mode is computed independently; ties resolve to the lowest value."""
    return [
        rounded_mean("temperature").alias("avg_temp"),
        rounded_mean("feels_like").alias("avg_feels_like"),
        rounded_mean("humidity").alias("avg_humidity"),
        rounded_mean("wind").alias("avg_wind"),
        rounded_sum("rain").alias("total_rain"),
        rounded_mean("cloud").alias("avg_cloud"),
        mode("weather_condition", deterministic=True).alias("dominant_condition"),
        mode("weather_description", deterministic=True).alias("dominant_description"),
    ]


def aggregate_daily_weather(
    hourly: DataFrame, hours: range = TRADING_HOURS
) -> DataFrame:
    """Aggregate trading-hours weather to one row per site and day. Input rows are not deduplicated."""
    return (
        filter_trading_hours(hourly, hours)
        .groupBy(SITE_DAY)
        .agg(*build_daily_aggregations())
    )


def diff_daily_weather(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of daily weather."""
    summary = struct(*schemas.WEATHER_SUMMARY.names)
    joined = old.select(*SITE_DAY, summary.alias("old")).join(
        new.select(*SITE_DAY, summary.alias("new")), SITE_DAY, "full"
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = joined.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*SITE_DAY, change_type.alias("change_type"), "new.*")


def select_superseding_forecasts(
    validated: DataFrame, stored: DataFrame, applied_forecasts: DataFrame
) -> DataFrame:
    """Return the `run_date` and `fetch_id` of the incoming forecast that supersedes each site and date's data.

    Selects the latest run, then the latest fetch. An incoming forecast is skipped if `stored` has a row from a
    later run or `applied_forecasts` has a later forecast, which may not have produced any stored rows.
    """
    incoming = validated.filter(is_ok()).select(
        "site_id",
        explode(covered_dates()).alias("local_date"),
        "run_date",
        "fetch_id",
        lit(True).alias("new"),
    )
    existing = stored.groupBy(
        "site_id", truncate_to_date("ts").alias("local_date")
    ).agg(F.max("run_date").alias("run_date"))
    candidates = incoming.unionByName(existing, True).unionByName(
        applied_forecasts, True
    )
    return (
        keep_latest_row(candidates, SITE_DAY, ["run_date", "fetch_id", "new"])
        .filter("new")
        .drop("new")
    )


def build_forecast_reading_id() -> Column:
    """Build a deterministic id for an hourly forecast reading that increases with `fetch_id`."""
    minute_offset = (
        datediff(truncate_to_date("ts"), "run_date") * 24 + hour("ts")
    ) * 60 + minute("ts")
    return shiftleft("fetch_id", _MINUTE_BITS).bitwiseOR(
        minute_offset + FIRST_FORECAST_READING_ID
    )


def get_latest_hourly_forecasts(hourly: DataFrame) -> DataFrame:
    """Return the latest forecast per site and timestamp, with the version count as `versions`.

    `hourly` must contain at most one row per site, timestamp and run date.
    """
    reading = struct(
        build_forecast_reading_id().alias("reading_id"),
        "run_date",
        *schemas.READING.names
    )
    latest = hourly.groupBy("site_id", "ts").agg(
        count("*").alias("versions"), max_by(reading, "run_date").alias("reading")
    )
    return latest.select("site_id", "ts", "versions", "reading.*")
