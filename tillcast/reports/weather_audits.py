"""Freshness and data quality reports for stored weather, and interpolation of short gaps in the hourly series."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tillcast import schemas
from tillcast.functions.clock import (
    HOURS_PER_DAY,
    TRADING_HOURS,
    truncate_to_date,
    from_epoch_hours,
    to_epoch_hours,
    is_on_the_hour,
)
from tillcast.functions.columns import all_not_null
from tillcast.functions.exact import exact_sum, rounded_sum
from tillcast.functions.labels import rain_category
from tillcast.operators.evaluation import pinned
from tillcast.operators.series import with_date_spine, with_spine
from tillcast.transforms.weather import (
    SITE_DAY,
    get_latest_readings,
    filter_trading_hours,
)

# Inclusive (min, max) range of plausible values for each measure.
VALID_RANGES = {
    "temperature": (-10, 50),
    "humidity": (0, 100),
    "cloud": (0, 100),
    "wind": (0, float("inf")),
    "rain": (0, float("inf")),
}

_HOURS_PER_BLOCK = 1024


def feed_freshness(
    sites: DataFrame, hourly: DataFrame, revenue: DataFrame, max_lag_days: int = 2
) -> DataFrame:
    """Compute each site's weather and revenue lag behind the most up-to-date site, and flag `stale` sites."""
    weather_feeds = hourly.groupBy("site_id").agg(
        count("*").alias("weather_rows"), F.max("run_date").alias("last_run_date")
    )
    revenue_feeds = revenue.groupBy("site_id").agg(
        count("*").alias("revenue_rows"), F.max("local_date").alias("last_revenue_date")
    )
    feeds = pinned(
        sites.select("site_id", lit(True).alias("registered"))
        .join(weather_feeds, "site_id", "full")
        .join(revenue_feeds, "site_id", "full")
        .fillna({"registered": False, "weather_rows": 0, "revenue_rows": 0})
        .select(
            "site_id",
            "registered",
            "weather_rows",
            "revenue_rows",
            "last_run_date",
            "last_revenue_date",
        )
    )
    lag_columns = {
        lag_col: datediff(feeds.agg(F.max(date_col)).scalar(), date_col)
        for lag_col, date_col in (
            ("weather_lag_days", "last_run_date"),
            ("revenue_lag_days", "last_revenue_date"),
        )
    }
    is_fresh = (F.col("weather_lag_days") <= max_lag_days) & (
        F.col("revenue_lag_days") <= max_lag_days
    )
    return feeds.withColumns(lag_columns).withColumn(
        "stale", ~is_fresh.eqNullSafe(True)
    )


def weather_quality(hourly: DataFrame) -> DataFrame:
    """Count missing hours and duplicate, incomplete and out-of-range rows for every day in each site's date range."""
    is_out_of_range = reduce(
        or_, [~F.col(name).between(*bounds) for name, bounds in VALID_RANGES.items()]
    )
    hours_mask = bit_or(F.expr("shiftleft(1, hour(ts))"))
    trading_hours_mask = hours_mask.bitwiseAND(sum(1 << hour for hour in TRADING_HOURS))
    # Metric name -> (aggregate expression, default for days with no rows).
    metrics = {
        "stored_rows": (count("*"), 0),
        "surplus_rows": (count("*") - count_distinct("ts"), 0),
        "missing_hours": (HOURS_PER_DAY - bit_count(hours_mask), HOURS_PER_DAY),
        "missing_evening_hours": (
            len(TRADING_HOURS) - bit_count(trading_hours_mask),
            len(TRADING_HOURS),
        ),
        "null_rows": (count_if(~all_not_null(*schemas.MEASURES)), 0),
        "impossible_rows": (count_if(is_out_of_range), 0),
    }
    next_stored_date = lead("stored_date").over(
        Window.partitionBy("site_id").orderBy("stored_date")
    )
    daily_metrics = (
        hourly.filter(all_not_null("ts"))
        .groupBy("site_id", truncate_to_date("ts").alias("stored_date"))
        .agg(*[expr.cast("long").alias(col) for col, (expr, _) in metrics.items()])
        .withColumn("until", coalesce(date_sub(next_stored_date, 1), "stored_date"))
    )
    has_rows = F.col("local_date") == F.col("stored_date")
    return with_date_spine(daily_metrics, "stored_date", "until", "local_date").select(
        *SITE_DAY,
        *[
            when(has_rows, F.col(col)).otherwise(default).alias(col)
            for col, (_, default) in metrics.items()
        ]
    )


def double_load_impact(hourly: DataFrame) -> DataFrame:
    """Find days where duplicate hourly readings change the rain total, and flag whether the category changes too."""
    rain_by_timestamp = (
        filter_trading_hours(hourly)
        .groupBy(*SITE_DAY, "ts")
        .agg(
            exact_sum("rain").alias("all_copies"),
            max_by("rain", struct("run_date", "reading_id")).alias("newest"),
        )
    )
    return (
        rain_by_timestamp.groupBy(SITE_DAY)
        .agg(
            rounded_sum("all_copies").alias("stored_rain"),
            rounded_sum("newest").alias("clean_rain"),
        )
        .filter(~F.col("stored_rain").eqNullSafe(F.col("clean_rain")))
        .withColumns(
            {
                "stored_category": rain_category("stored_rain"),
                "clean_category": rain_category("clean_rain"),
            }
        )
        .withColumn(
            "category_changed", F.col("stored_category") != F.col("clean_category")
        )
    )


def fill_temperature_gaps(hourly: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Build a continuous hourly temperature series from each site's first on-the-hour reading to its last.

    `origin` is `stored` for existing values, `filled` for values linearly interpolated between readings at most
    `max_span_hours` apart, and `missing` otherwise.
    """
    block_window = Window.partitionBy("site_id", "block").orderBy(
        "hour", asc_nulls_last("first")
    )
    intervals = _split_series_into_blocks(
        hourly.filter(is_on_the_hour("ts")), max_span_hours
    ).select(
        "site_id",
        F.max("first").over(block_window).alias("opened"),
        F.col("hour").alias("from_hour"),
        least(
            lead("hour").over(block_window) - 1, F.max("last").over(block_window)
        ).alias("to_hour"),
        last("known", ignorenulls=True).over(block_window).alias("before"),
        lead("known").over(block_window).alias("after"),
    )
    span = F.col("after.hour") - F.col("before.hour")
    offset = F.col("hour") - F.col("before.hour")
    start = F.col("before.temperature")
    delta = F.col("after.temperature") - F.col("before.temperature")
    return with_spine(
        intervals.filter(all_not_null("opened")), "from_hour", "to_hour", "hour"
    ).select(
        "site_id",
        from_epoch_hours("hour").alias("ts"),
        when(offset == 0, start)
        .when(span <= max_span_hours, start + delta * offset / span)
        .alias("temperature"),
        when(offset == 0, "stored")
        .when(span <= max_span_hours, "filled")
        .otherwise("missing")
        .alias("origin"),
    )


def _split_series_into_blocks(hourly: DataFrame, overlap_hours: int) -> DataFrame:
    """Split each site's series into blocks that can be interpolated independently.

    Each block contains one sentinel row with the `first` and `last` hour to output, plus the `known` temperatures
    within the block and up to `overlap_hours` on either side.
    """
    series = pinned(
        get_latest_readings(hourly).select(
            "site_id", to_epoch_hours("ts").alias("hour"), "temperature"
        )
    )

    def to_block_id(epoch_hour: Column) -> Column:
        return floor(epoch_hour / _HOURS_PER_BLOCK)

    block_ids = sequence(
        to_block_id(F.col("hour") - overlap_hours),
        to_block_id(F.col("hour") + overlap_hours),
    )
    readings = (
        series.filter(all_not_null("temperature"))
        .withColumn("block", explode(block_ids))
        .select(
            "site_id", "block", "hour", struct("hour", "temperature").alias("known")
        )
    )
    site_bounds = series.groupBy("site_id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    first_hour = greatest("first", F.col("block") * _HOURS_PER_BLOCK)
    last_hour = least("last", (F.col("block") + 1) * _HOURS_PER_BLOCK - 1)
    sentinels = with_spine(
        site_bounds, to_block_id(F.col("first")), to_block_id(F.col("last")), "block"
    )
    return readings.unionByName(
        sentinels.withColumns(
            {"hour": first_hour, "first": first_hour, "last": last_hour}
        ),
        True,
    )
