"""Distributed bootstrap confidence intervals for revenue by day type and rain category."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from tillcast.operators.evaluation import pinned
from tillcast.transforms.analysis import filter_trading_days

GROUP_KEYS = ["day_type", "rain_category"]


def rain_effect_interval(
    analysis: DataFrame,
    num_resamples: int = 1000,
    days_per_stratum: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return the mean ratio of revenue to its site mean by day type and rain category, with a 95% confidence interval.

    Each group's days are hash-partitioned into strata, and each stratum is resampled with replacement at its own
    size. The strata are identically distributed, so the variance matches a plain bootstrap while no task holds more
    than a few thousand days. Sampling depends only on the data and `seed`, so reruns and task retries are deterministic.
    """
    site_mean = avg("revenue").over(Window.partitionBy("site_id"))
    daily_ratios = pinned(
        filter_trading_days(analysis)
        .where(col("total_rain").isNotNull())
        .select(
            *GROUP_KEYS,
            xxhash64("site_id", "local_date").alias("lot"),
            (col("revenue") / site_mean).alias("ratio")
        )
    )
    group_stats = daily_ratios.groupBy(GROUP_KEYS).agg(
        count("*").alias("site_days"),
        (_deterministic_sum("ratio") / count("*")).alias("avg_index"),
        F.min("ratio").alias("least"),
        F.max("ratio").alias("greatest"),
    )
    # Small enough to broadcast: two day types by four rain categories.
    group_stats = broadcast(group_stats)

    def resample_stratum(stratum: pd.DataFrame) -> pd.DataFrame:
        first_row = stratum.iloc[0]
        ratios = np.sort(stratum["ratio"].to_numpy())
        sample_indices = np.random.default_rng(abs(int(first_row["stratum"]))).integers(
            len(ratios), size=(num_resamples, len(ratios))
        )
        return pd.DataFrame(
            {
                **first_row[GROUP_KEYS],
                "resample": np.arange(num_resamples),
                "total": ratios[sample_indices].sum(axis=1),
            }
        )

    def confidence_bound(quantile: float) -> Column:
        mean = percentile("total", quantile) / col("site_days")
        return greatest("least", least(mean, "greatest"))

    stratum_index = pmod("lot", ceil(col("site_days") / days_per_stratum))
    return (
        daily_ratios.join(group_stats, GROUP_KEYS)
        .select(
            *GROUP_KEYS,
            xxhash64(lit(seed), *GROUP_KEYS, stratum_index).alias("stratum"),
            "ratio"
        )
        .groupBy(*GROUP_KEYS, "stratum")
        .applyInPandas(
            resample_stratum,
            "day_type string, rain_category string, resample long, total double",
        )
        .groupBy(*GROUP_KEYS, "resample")
        .agg(_deterministic_sum("total").alias("total"))
        .join(group_stats, GROUP_KEYS)
        .groupBy(group_stats.columns)
        .agg(
            confidence_bound(0.025).alias("ci_low"),
            confidence_bound(0.975).alias("ci_high"),
        )
        .drop("least", "greatest")
    )


def _deterministic_sum(col_name: str) -> Column:
    return F.sum(col(col_name).cast("decimal(38,18)")).cast("double")
