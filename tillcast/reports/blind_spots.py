"""Audits for silent errors in the analysis view: labels defaulted from missing data, and stale calendar flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tillcast import schemas
from tillcast.functions.clock import truncate_to_month
from tillcast.functions.columns import all_not_null
from tillcast.functions.labels import falls_on_weekend
from tillcast.transforms.analysis import filter_reported_days
from tillcast.transforms.calendar import build_calendar


def analysis_blind_spots(analysis_df: DataFrame) -> DataFrame:
    """Count reported days with default labels and sum their revenue, per site and month.

    The analysis view defaults missing rainfall to heavy, missing temperature to hot, and dates outside the
    calendar to weekday, so these days distort any dashboard that groups by those labels.
    """
    has_missing_data = ~all_not_null("total_rain", "avg_temp", "is_weekend")
    return (
        filter_reported_days(analysis_df)
        .groupBy("site_id", truncate_to_month("local_date").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            count_if(isnull("total_rain")).alias("heavy_by_default"),
            count_if(isnull("avg_temp")).alias("hot_by_default"),
            count_if(isnull("is_weekend")).alias("outside_calendar"),
            count_if(isnull("is_weekend") & falls_on_weekend("local_date")).alias(
                "weekends_missed"
            ),
            F.sum(when(has_missing_data, col("revenue")).otherwise(0)).alias(
                "blind_revenue"
            ),
        )
    )


def calendar_drift(
    calendar_df: DataFrame, holidays_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    """Return stored calendar flags that conflict with the holiday list, with the affected site-days and revenue.

    The calendar load is insert-only, so it misses holidays that are declared or moved after a date is stored.
    """
    flag_cols = list(schemas.CALENDAR_FLAGS)
    stored_df = calendar_df.unpivot("local_date", flag_cols, "flag", "stored_value")
    expected_df = build_calendar(holidays_df).unpivot(
        "local_date", flag_cols, "flag", "expected_value"
    )
    daily_totals_df = revenue_df.groupBy("local_date").agg(
        count("revenue").alias("site_days"), F.sum("revenue").alias("total_revenue")
    )
    return (
        stored_df.join(expected_df, ["local_date", "flag"])
        .filter(col("stored_value") != col("expected_value"))
        .join(daily_totals_df, "local_date", "left")
        .fillna(0)
    )
