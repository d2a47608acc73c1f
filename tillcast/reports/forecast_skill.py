"""Forecast accuracy reports. Each report takes the output of `validate_payloads`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from tillcast import schemas
from tillcast.functions.clock import truncate_to_date
from tillcast.functions.columns import all_not_null
from tillcast.functions.labels import rain_category
from tillcast.operators.evaluation import pinned
from tillcast.transforms.forecasts import (
    flatten_hours,
    forecast_day_rain,
    join_final_forecasts,
)
from tillcast.transforms.weather import SITE_DAY


def unknown_weather_codes(
    validated_payloads: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Report the frequency and rainfall of forecast weather codes that are missing from the lookup table."""
    code_stats = pinned(
        flatten_hours(validated_payloads)
        .groupBy(col("weather_code").try_cast("long").alias("weather_code"))
        .agg(
            count("*").alias("hour_count"),
            count_distinct("site_id").alias("site_count"),
            count_if(col("rain") > 0).alias("wet_hours"),
            avg("rain").alias("avg_rain"),
        )
    )
    unmatched = code_stats.filter(col("weather_code").isNotNull()).join(
        weather_codes, "weather_code", "left_anti"
    )
    return unmatched.withColumn(
        "hour_share", col("hour_count") / code_stats.agg(F.sum("hour_count")).scalar()
    )


def error_by_lead(validated_payloads: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE against the same-day forecast, by lead time in days and measure."""

    def build_error_metrics(measure: str) -> Column:
        error = col(measure) - col(f"final_{measure}")
        return struct(
            lit(measure).alias("measure"),
            count(error).alias("pair_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )

    return (
        join_final_forecasts(validated_payloads)
        .groupBy("lead_days")
        .agg(array(*map(build_error_metrics, schemas.MEASURES)).alias("scores"))
        .select("lead_days", inline("scores"))
        .filter(col("pair_count") > 0)
    )


def day_ahead_rain_skill(validated_payloads: DataFrame) -> DataFrame:
    """Compare the rain category of the latest forecast received before each day with that of the same-day forecast."""
    day_ahead_sort_key = when(
        truncate_to_date("landed_at") < col("local_date"),
        struct("run_date", "fetch_id"),
    )
    same_day_sort_key = when(col("run_date") == col("local_date"), col("fetch_id"))
    expected_category_total = F.sum("site_days").over(
        Window.partitionBy("expected_category")
    )
    return (
        forecast_day_rain(validated_payloads)
        .filter(col("total_rain").isNotNull())
        .groupBy(SITE_DAY)
        .agg(
            rain_category(
                max_by("total_rain", day_ahead_sort_key), keep_nulls=True
            ).alias("expected_category"),
            rain_category(
                max_by("total_rain", same_day_sort_key), keep_nulls=True
            ).alias("final_category"),
        )
        .filter(all_not_null("expected_category", "final_category"))
        .groupBy("expected_category", "final_category")
        .agg(count("*").alias("site_days"))
        .withColumn("share_of_expected", col("site_days") / expected_category_total)
    )
