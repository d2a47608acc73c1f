"""Revenue time-series reports: rolling trends, gaps and monthly site rankings.

Revenue has one row per site and day, so every per-site window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    lag,
    month,
    try_divide,
    unix_date,
    year,
)

from tillcast.functions.clock import truncate_to_month
from tillcast.operators.evaluation import pinned
from tillcast.operators.ranking import with_exclusive_prefix_sum
from tillcast.operators.series import with_date_spine
from tillcast.transforms.analysis import filter_reported_days, with_area
from tillcast.transforms.weather import SITE_DAY


def rolling_trend(revenue: DataFrame) -> DataFrame:
    """Compute 7- and 28-day rolling averages, month-to-date revenue and the revenue one week earlier.

    Windows span calendar days. Missing days are ignored rather than treated as zero.
    """
    site_window = Window.partitionBy("site_id").orderBy("day")
    month_window = Window.partitionBy(
        "site_id", truncate_to_month("local_date")
    ).orderBy("day")
    return revenue.withColumn("day", unix_date("local_date")).select(
        *SITE_DAY,
        "revenue",
        avg("revenue").over(site_window.rangeBetween(-6, 0)).alias("avg_7d"),
        avg("revenue").over(site_window.rangeBetween(-27, 0)).alias("avg_28d"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
        F.max("revenue").over(site_window.rangeBetween(-7, -7)).alias("week_before"),
    )


def revenue_gaps(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find the date gaps between each site's reported days, which indicate closures or missed exports."""
    previous_date = lag("local_date").over(
        Window.partitionBy("site_id").orderBy("local_date")
    )
    candidate_gaps = filter_reported_days(revenue).select(
        "site_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("local_date", 1).alias("gap_end"),
    )
    return (
        with_date_spine(candidate_gaps, "gap_start", "gap_end", "local_date")
        .join(calendar, "local_date", "left")
        .groupBy("site_id", "gap_start", "gap_end")
        .agg(count("*").alias("day_count"), count_if("is_day_off").alias("days_off"))
    )


def monthly_site_ranking(revenue: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each site's monthly revenue, month-over-month growth, and rank and share within its area.

    An area can contain any number of sites, so ranking uses a distributed prefix sum instead of a window.
    """
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("site_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    monthly = (
        filter_reported_days(revenue)
        .groupBy("site_id", truncate_to_month("local_date").alias("month_start"))
        .agg(count("*").alias("open_days"), F.sum("revenue").alias("total_revenue"))
        .withColumn(
            "growth_ratio",
            try_divide("total_revenue", F.max("total_revenue").over(prev_month_window)),
        )
    )
    monthly = pinned(with_area(monthly, sites))

    group_keys = ["area", "month_start"]
    tie_counts = monthly.groupBy(*group_keys, "total_revenue").count()
    ranks = with_exclusive_prefix_sum(
        tie_counts, group_keys, [desc("total_revenue")], col("count"), "sites_ahead"
    )
    area_totals = monthly.groupBy(group_keys).agg(
        F.sum("total_revenue").alias("area_revenue")
    )
    return (
        monthly.join(ranks, [*group_keys, "total_revenue"])
        .join(area_totals, group_keys)
        .select(
            "site_id",
            "month_start",
            "area",
            "open_days",
            "total_revenue",
            "growth_ratio",
            (col("sites_ahead") + 1).cast("int").alias("area_rank"),
            try_divide("total_revenue", "area_revenue").alias("area_share"),
        )
    )
