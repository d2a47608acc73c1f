"""Per-site revenue models: weather regression and exponential smoothing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.transforms.analysis import filter_reported_days

TYPICAL_TEMP_C = 27

_SLOPES = ("per_mm_rain", "per_degree", "day_off_lift")
# Below this, the determinant of the predictor correlation matrix is floating-point noise and treated as zero.
_COLLINEARITY_TOLERANCE = 1e-12


def site_weather_regression(analysis_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a per-site OLS regression of revenue on rainfall (mm), degrees above 27 C and a day-off flag.

    Covariances are computed in a single aggregation, and the three normal equations are solved with Cramer's
    rule. Sites with fewer than `min_days` days or with collinear predictors get null coefficients.
    """
    predictors = [
        col("total_rain"),
        col("avg_temp") - TYPICAL_TEMP_C,
        col("is_day_off").cast("double"),
    ]
    moments_df = (
        analysis_df.where(
            all_not_null("revenue", "total_rain", "avg_temp", "is_day_off")
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("day_count"),
            avg("revenue").alias("mean_y"),
            var_pop("revenue").alias("yy"),
            *[avg(x).alias(f"mean_{i}") for i, x in enumerate(predictors)],
            *[
                covar_pop(x, "revenue").alias(f"xy_{i}")
                for i, x in enumerate(predictors)
            ],
            *[
                covar_pop(predictors[i], predictors[j]).alias(f"xx_{i}{j}")
                for j in range(3)
                for i in range(j + 1)
            ],
        )
    )
    xx = [[col(f"xx_{min(i, j)}{max(i, j)}") for j in range(3)] for i in range(3)]
    xy = [col(f"xy_{i}") for i in range(3)]
    is_solvable = (col("day_count") >= min_days) & (
        _determinant(xx) > _COLLINEARITY_TOLERANCE * xx[0][0] * xx[1][1] * xx[2][2]
    )
    slopes = {
        name: _determinant([*xx[:i], xy, *xx[i + 1 :]]) / col("divisor")
        for i, name in enumerate(_SLOPES)
    }
    effect_at_means = sum(
        col(name) * col(f"mean_{i}") for i, name in enumerate(_SLOPES)
    )
    explained_variance = sum(col(name) * xy[i] for i, name in enumerate(_SLOPES))
    return (
        moments_df.withColumn("divisor", when(is_solvable, _determinant(xx)))
        .withColumns(slopes)
        .select(
            "site_id",
            "day_count",
            (col("mean_y") - effect_at_means).alias("intercept"),
            *_SLOPES,
            try_divide(explained_variance, "yy").alias("r_squared"),
        )
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def smooth_revenue(
    revenue_df: DataFrame, level_gain: float = 0.2, weekday_gain: float = 0.15
) -> DataFrame:
    """Estimate each site's revenue level and weekly seasonality with exponential smoothing.

    Each day depends on all earlier forecast errors, a recurrence that window functions cannot express. Each
    site's series is therefore collected into one row (its size is bounded by the calendar), and the UDF is
    vectorised across the sites in a batch, advancing one day per iteration.
    """

    @arrow_udf("array<struct<expected_revenue: double, smoothed_level: double>>")
    def smooth_series(revenues: pa.Array, weekdays: pa.Array) -> pa.Array:
        actual, weekday = (
            values.flatten().to_numpy() for values in (revenues, weekdays)
        )
        lengths = revenues.value_lengths().to_numpy()
        start_offsets = np.cumsum(lengths) - lengths
        expected = np.full(len(actual), np.nan)
        level = actual.astype(float)
        seasonal = np.zeros((len(lengths), 7))
        for step in range(1, lengths.max()):
            active_sites = np.flatnonzero(lengths > step)
            idx = start_offsets[active_sites] + step
            expected[idx] = level[idx - 1] + seasonal[active_sites, weekday[idx]]
            level[idx] = level[idx - 1] + level_gain * (actual[idx] - expected[idx])
            seasonal[active_sites, weekday[idx]] += weekday_gain * (
                actual[idx] - expected[idx]
            )
        batch = pa.record_batch(
            {
                "expected_revenue": pa.array(expected, from_pandas=True),
                "smoothed_level": level,
            }
        )
        return pa.ListArray.from_arrays(
            np.append(start_offsets, len(actual)), batch.to_struct_array()
        )

    day = struct("local_date", "revenue", F.weekday("local_date").alias("weekday"))
    series_df = (
        filter_reported_days(revenue_df)
        .groupBy("site_id")
        .agg(sort_array(collect_list(day)).alias("days"))
    )
    fitted_df = series_df.withColumn(
        "fit", smooth_series("days.revenue", "days.weekday")
    )
    return fitted_df.select("site_id", inline(arrays_zip("days", "fit"))).select(
        "site_id", "days.local_date", "days.revenue", "fit.*"
    )
