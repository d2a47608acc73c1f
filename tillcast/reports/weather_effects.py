"""Reports on how weather affects revenue.

`analysis` is the revenue analysis view and `weather` is daily weather. Both have one row per site and day, so
every per-site window partition is bounded by the number of days, regardless of order or reading volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    inline,
    isnull,
    lit,
    median,
    rank,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.labels import DRY, FACTORS, fill_missing_label
from tillcast.operators.ranking import top_n_per_key
from tillcast.transforms.analysis import filter_reported_days
from tillcast.transforms.weather import SITE_DAY

DAILY_MEASURES = (
    "avg_temp",
    "avg_feels_like",
    "avg_humidity",
    "avg_wind",
    "total_rain",
    "avg_cloud",
)


def factor_cube(analysis: DataFrame) -> DataFrame:
    """Build a revenue cube over day type, rain category and temperature category, with subtotals labelled `ALL`."""
    site_totals = (
        filter_reported_days(analysis)
        .groupBy("site_id", *FACTORS)
        .agg(
            count("*").alias("days"),
            count_if(isnull("total_rain") | isnull("avg_temp")).alias("blind_days"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cube = site_totals.cube(*FACTORS).agg(
        F.sum("days").alias("site_days"),
        count_distinct("site_id").alias("site_count"),
        F.sum("blind_days").alias("days_without_weather"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") / F.sum("days")).alias("avg_revenue"),
    )
    return cube.fillna("ALL")


def revenue_by_condition(revenue: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate revenue by site and dominant weather condition, with an index relative to the site's overall mean."""
    site_window = Window.partitionBy("site_id")
    site_mean = F.sum("total").over(site_window) / F.sum("day_count").over(site_window)
    return (
        filter_reported_days(revenue)
        .join(weather, SITE_DAY, "left")
        .groupBy(
            "site_id",
            fill_missing_label("dominant_condition").alias("dominant_condition"),
        )
        .agg(
            count("*").alias("day_count"),
            avg("revenue").alias("avg_revenue"),
            median("revenue").alias("median_revenue"),
            F.sum("revenue").alias("total"),
        )
        .withColumn("revenue_index", try_divide("avg_revenue", site_mean))
        .drop("total")
    )


def rain_effect_by_site(analysis: DataFrame) -> DataFrame:
    """Estimate each site's lost revenue per rain category, using its dry days of the same day type as the baseline."""
    is_dry = col("rain_category") == DRY
    dry_mean = F.max(when(is_dry, col("avg_revenue"))).over(
        Window.partitionBy("site_id", "day_type")
    )
    return (
        analysis.filter(all_not_null("revenue", "total_rain"))
        .groupBy("site_id", "day_type", "rain_category")
        .agg(count("*").alias("day_count"), avg("revenue").alias("avg_revenue"))
        .withColumn("dry_avg_revenue", dry_mean)
        .filter(~is_dry)
        .withColumns(
            {
                "ratio_to_dry": try_divide("avg_revenue", "dry_avg_revenue"),
                "lost_revenue": (col("dry_avg_revenue") - col("avg_revenue"))
                * col("day_count"),
            }
        )
    )


def weather_revenue_correlation(revenue: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between revenue and each weather measure, per site."""
    measures = array(
        *[
            struct(lit(m).alias("measure"), col(m).alias("value"))
            for m in DAILY_MEASURES
        ]
    )
    return (
        filter_reported_days(revenue)
        .join(weather, SITE_DAY)
        # Shuffle before the unpivot multiplies the rows; both rankings and the aggregation reuse this partitioning.
        .repartition("site_id")
        .select("site_id", "revenue", inline(measures))
        .filter(all_not_null("value"))
        .withColumns(
            {"value_rank": _mean_rank("value"), "revenue_rank": _mean_rank("revenue")}
        )
        .groupBy("site_id", "measure")
        .agg(
            count("*").alias("day_count"),
            _correlation("value", "revenue").alias("pearson"),
            _correlation("value_rank", "revenue_rank").alias("spearman"),
        )
    )


def _mean_rank(col_name: str) -> Column:
    rank_window = Window.partitionBy("site_id", "measure").orderBy(col_name)
    return (rank().over(rank_window) + count("*").over(rank_window)) / 2


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if there are fewer than three days or either column is constant.

    Spark's `corr` raises an error on a constant column.
    """
    return when(
        count("*") >= 3, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def top_revenue_days(analysis: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each site's `best` and `worst` days with weather and calendar details, breaking ties by earliest date."""
    candidates = filter_reported_days(analysis).withColumn(
        "side", explode(lit(["best", "worst"]))
    )
    sort_order = [
        when(col("side") == "best", col("revenue")).desc(),
        "revenue",
        "local_date",
    ]
    detail_cols = (
        "local_date",
        "revenue",
        "day_type",
        "day_note",
        "total_rain",
        "rain_category",
        "temp_category",
    )
    ranked = top_n_per_key(
        candidates, ["site_id", "side"], sort_order, top_n, "day_rank"
    )
    return ranked.select("site_id", "side", "day_rank", *detail_cols)


def revenue_anomalies(
    analysis: DataFrame, threshold: float = 5, min_days: int = 10
) -> DataFrame:
    """Find days more than `threshold` median absolute deviations from the median for their site and day type."""
    day_type_window = Window.partitionBy("site_id", "day_type")
    deviation = col("revenue") - col("median_revenue")
    return (
        filter_reported_days(analysis)
        .withColumns(
            {
                "median_revenue": median("revenue").over(day_type_window),
                "days": count("*").over(day_type_window),
            }
        )
        .withColumn(
            "score",
            try_divide(deviation, median(F.abs(deviation)).over(day_type_window)),
        )
        .filter((col("days") >= min_days) & (F.abs("score") > threshold))
        .select(
            *SITE_DAY,
            "day_type",
            "revenue",
            "median_revenue",
            "score",
            "day_note",
            "total_rain"
        )
    )
