"""Outlook for upcoming days (those after the last revenue date), with the revenue of comparable past days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.labels import (
    day_type,
    falls_on_weekend,
    rain_category,
    temp_category,
)
from tillcast.operators.evaluation import pinned
from tillcast.operators.ranking import top_n_per_key
from tillcast.transforms.analysis import last_revenue_date
from tillcast.transforms.weather import SITE_DAY

# Weights for the Manhattan distance between two days, in thousandths per 0.01 of each measure. The signs do not
# affect the distance; they make the weighted sum a projection onto one axis from cool and wet to hot and dry.
_WEIGHTS = {"avg_temp": 10, "total_rain": -5, "avg_humidity": -1}
_BAND_WIDTH = 500
_MAX_BAND_INDEX = 128


def weather_outlook(
    weather: DataFrame, revenue: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each upcoming day's categories, holiday and the site's mean revenue for that day type and rain category."""
    category_window = Window.partitionBy("site_id", "day_type", "rain_category")
    comparable_revenue = when(col("rain_category").isNotNull(), col("revenue"))
    label_cols = {
        "day_type": day_type(falls_on_weekend("local_date")),
        "rain_category": rain_category("total_rain", keep_nulls=True),
        "temp_category": temp_category("avg_temp", keep_nulls=True),
    }
    history_cols = {
        "like_days": count(comparable_revenue).over(category_window),
        "typical_revenue": avg(comparable_revenue).over(category_window),
    }
    return (
        weather.join(revenue, SITE_DAY, "left")
        .withColumns(label_cols)
        .withColumns(history_cols)
        .filter(col("local_date") > last_revenue_date(revenue))
        .join(holidays, "local_date", "left")
        .select(
            *SITE_DAY,
            "day_type",
            "holiday_name",
            "avg_temp",
            "total_rain",
            "rain_category",
            "temp_category",
            *history_cols,
        )
    )


def similar_days(weather: DataFrame, revenue: DataFrame, k: int = 5) -> DataFrame:
    """For each upcoming day, find the site's `k` past days of the same type (weekday or weekend) nearest in weather.

    This is an exact k-nearest-neighbour search that avoids comparing all pairs. The gap between two days'
    projections onto the `_WEIGHTS` axis is a lower bound on their distance. A day's neighbours on that axis give
    an upper bound on the distance to its best matches, so only past days in bands within that bound are compared.
    """
    partition_keys = ["site_id", "is_weekend"]
    features = struct(
        *[
            (rint(col(name) * 100) * weight).alias(name)
            for name, weight in _WEIGHTS.items()
        ]
    )
    axis_window = Window.partitionBy(partition_keys).orderBy("axis", "local_date")
    days = pinned(
        weather.filter(all_not_null(*_WEIGHTS))
        .join(revenue, SITE_DAY, "left")
        .select(
            *SITE_DAY,
            "revenue",
            falls_on_weekend("local_date").alias("is_weekend"),
            features.alias("point"),
        )
        .withColumn("axis", sum(col("point")[name] for name in _WEIGHTS))
        .withColumn("place", count("revenue").over(axis_window))
        .withColumn("is_coming", col("local_date") > last_revenue_date(revenue))
    )
    upcoming_day_cols = [*partition_keys, "local_date", "point", "axis"]
    past_days = days.filter(col("revenue").isNotNull()).select(
        *partition_keys,
        "place",
        _band_index(col("axis")).alias("band"),
        col("local_date").alias("past_date"),
        col("revenue").alias("past_revenue"),
        col("point").alias("past_point"),
    )
    distance = sum(
        F.abs(col("point")[name] - col("past_point")[name]) for name in _WEIGHTS
    )

    neighbour_ranks = sequence(col("place") - (k - 1), col("place") + k)
    search_radius = array_max(F.slice(sort_array(collect_list(distance)), 1, k))
    search_bands = sequence(
        _band_index(col("axis") - col("reach")), _band_index(col("axis") + col("reach"))
    )
    candidates = (
        days.filter("is_coming")
        .select(*upcoming_day_cols, explode(neighbour_ranks).alias("place"))
        .join(past_days, [*partition_keys, "place"])
        .groupBy(upcoming_day_cols)
        .agg(search_radius.alias("reach"))
        .withColumn("band", explode(search_bands))
        .join(past_days, [*partition_keys, "band"])
        .filter(distance <= col("reach"))
        .withColumn("distance", distance / 1000)
    )
    top_matches = top_n_per_key(
        candidates, SITE_DAY, ["distance", desc("past_date")], k, "match_rank"
    )
    return top_matches.select(
        *SITE_DAY, "match_rank", "past_date", "distance", "past_revenue"
    )


def _band_index(projection: Column) -> Column:
    """Bucket a projection into a fixed-width band. Outliers are clamped to the two outermost bands."""
    return greatest(
        lit(-_MAX_BAND_INDEX),
        least(floor(projection / _BAND_WIDTH), lit(_MAX_BAND_INDEX)),
    )
