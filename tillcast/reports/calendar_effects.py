"""Reports on the effect of weekdays, holidays and long weekends on revenue.

Revenue has one row per site and day, so every per-site window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillcast.functions.labels import falls_on_weekend
from tillcast.operators.series import find_runs, with_date_spine
from tillcast.transforms.analysis import filter_reported_days
from tillcast.transforms.weather import SITE_DAY

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_DAYS_PER_BLOCK = 4096


def _mean_revenue(condition: Column) -> Column:
    return avg(when(condition, col("revenue")))


def weekday_profile(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each site's mean revenue per weekday and weekend-to-weekday ratio, excluding public holidays."""
    weekday = F.weekday("local_date")
    is_weekend = falls_on_weekend("local_date")
    return (
        filter_reported_days(revenue)
        .join(calendar.filter("is_public_holiday"), "local_date", "left_anti")
        .groupBy("site_id")
        .agg(
            count("*").alias("day_count"),
            *[
                _mean_revenue(weekday == index).alias(f"avg_{name}")
                for index, name in enumerate(WEEKDAYS)
            ],
            try_divide(_mean_revenue(is_weekend), _mean_revenue(~is_weekend)).alias(
                "weekend_ratio"
            ),
        )
    )


def holiday_uplift(
    revenue: DataFrame, calendar: DataFrame, window_weeks: int = 4
) -> DataFrame:
    """Compare each holiday's revenue with the site's non-holiday mean for that weekday within `window_weeks` of it."""
    baseline_window = (
        Window.partitionBy("site_id", F.weekday("local_date"))
        .orderBy(unix_date("local_date"))
        .rangeBetween(-7 * window_weeks, 7 * window_weeks)
    )
    is_non_holiday = ~col("is_public_holiday")
    baseline_cols = {
        "baseline_days": count_if(is_non_holiday).over(baseline_window),
        "baseline_revenue": _mean_revenue(is_non_holiday).over(baseline_window),
    }
    uplift = try_divide("revenue", "baseline_revenue").alias("uplift_ratio")
    return (
        filter_reported_days(revenue)
        .join(calendar, "local_date")
        .withColumns(baseline_cols)
        .filter("is_public_holiday")
        .select(
            *SITE_DAY,
            "day_note",
            "is_collective_leave",
            "revenue",
            *baseline_cols,
            uplift,
        )
    )


def holiday_proximity(
    revenue: DataFrame, calendar: DataFrame, max_offset_days: int = 3
) -> DataFrame:
    """Compute revenue relative to the site's mean for that weekday, by day offset from the nearest public holiday.

    When two holidays are equally near, the upcoming one is used.
    """
    holiday_offsets = (
        calendar.filter("is_public_holiday")
        .select(
            "local_date",
            explode(sequence(lit(-max_offset_days), lit(max_offset_days))).alias(
                "offset"
            ),
        )
        .groupBy(date_add("local_date", "offset").alias("local_date"))
        .agg(min_by("offset", struct(F.abs("offset"), "offset")).alias("offset_days"))
    )
    weekday_mean = avg("revenue").over(
        Window.partitionBy("site_id", F.weekday("local_date"))
    )
    return (
        filter_reported_days(revenue)
        .withColumn("usual", weekday_mean)
        .filter(col("usual") > 0)
        .join(holiday_offsets, "local_date")
        .groupBy("offset_days")
        .agg(
            count("*").alias("site_days"),
            count_distinct(date_sub("local_date", "offset_days")).alias(
                "holiday_count"
            ),
            avg(col("revenue") / col("usual")).alias("avg_index"),
        )
    )


def day_off_runs(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each site's revenue per run of consecutive days off, to compare long weekends with regular ones."""
    days_off = calendar.filter("is_day_off").withColumn(
        "holiday_days", col("is_public_holiday").cast("long")
    )
    runs = find_runs(
        days_off,
        [],
        unix_date("local_date"),
        1,
        _DAYS_PER_BLOCK,
        {"holiday_days": F.sum},
    ).select(
        date_from_unix_date("run_start").alias("run_start"),
        date_from_unix_date("run_end").alias("run_end"),
        (col("run_end") - col("run_start") + 1).cast("long").alias("run_days"),
        "holiday_days",
    )
    return (
        filter_reported_days(revenue)
        .join(with_date_spine(runs, "run_start", "run_end", "local_date"), "local_date")
        .groupBy("site_id", "run_start", "run_days", "holiday_days")
        .agg(
            count("*").alias("open_days"),
            F.sum("revenue").alias("total_revenue"),
            avg("revenue").alias("avg_revenue"),
            max_by("local_date", struct("revenue", -unix_date("local_date"))).alias(
                "best_date"
            ),
        )
    )
