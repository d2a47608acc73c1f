"""Forecast hourly orders per site for shift planning.

An hour's expected orders are its site's level at that hour of the day, times the site's weekend lift, times one
chain-wide multiplier each for weekday, holiday, rain and temperature. The multipliers come from a Poisson model whose
sufficient statistics are a small table of totals, so only that table is collected to the driver.
"""

from datetime import date, timedelta
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dayofmonth,
    floor,
    greatest,
    isnotnull,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillcast.functions.clock import truncate_to_date
from tillcast.functions.labels import (
    falls_on_weekend,
    fill_missing_label,
    rain_category,
    temp_category,
)
from tillcast.models.fit import FitResult, log_fit_result
from tillcast.models.revenue_model import FIRST_PAYDAY
from tillcast.operators.evaluation import pinned
from tillcast.transforms.weather import SITE_DAY

TEST_DAYS = 7
# Smoothing prior: a ratio based on this many expected orders is shrunk halfway towards 1.
_PRIOR_ORDERS = 50
_FIT_ITERATIONS = 20


def forecast_hourly_orders(
    hours: DataFrame, calendar: DataFrame, holidays: DataFrame, first_test_date: date
) -> FitResult:
    """Train on `hourly_orders_weather` rows before `first_test_date`; return a week of predictions with actuals.

    The prediction is the Poisson median for the expected order count, because the median minimises absolute error.
    """
    test_start = lit(first_test_date)
    test_end = lit(first_test_date + timedelta(days=TEST_DAYS))
    hourly_features = pinned(
        _with_factors(
            hours.where(truncate_to_date("hour_start") < test_end), calendar, holidays
        )
    )
    factors = [
        name
        for name in hourly_features.columns
        if name not in (*hours.columns, "local_date")
    ]
    train_orders = when(col("local_date") < test_start, col("order_count"))

    def observed_to_expected(
        expected: Column, prior: float, *partition_cols: Column
    ) -> Column:
        """Return the ratio of observed to expected training orders per site and `partition_cols`, smoothed by `prior`."""
        window = Window.partitionBy("site_id", *partition_cols)
        train_expected = when(train_orders.isNotNull(), expected)
        return try_divide(
            *[
                zeroifnull(F.sum(orders).over(window)) + prior
                for orders in (train_orders, train_expected)
            ]
        )

    hour = F.hour("hour_start")
    is_weekend = falls_on_weekend("local_date")
    with_baseline = hourly_features.repartition("site_id").withColumn(
        "baseline_orders", observed_to_expected(lit(1), 0, hour)
    )
    totals = F.sum(train_orders).alias("seen"), F.sum("baseline_orders").alias("usual")
    cells = with_baseline.where(train_orders.isNotNull()).groupBy(factors).agg(*totals)
    multipliers = _fit_multipliers(cells.toArrow().to_pandas(), factors)
    effect = prod(_lookup_multiplier(multipliers[name], col(name)) for name in factors)
    expected = col("expected")
    predictions = (
        with_baseline.withColumn(
            "expected", effect * observed_to_expected(effect, 0, hour)
        )
        .withColumn(
            "expected",
            expected * observed_to_expected(expected, _PRIOR_ORDERS, is_weekend),
        )
        .where(train_orders.isNull() & isnotnull("baseline_orders"))
        .withColumn("predicted_orders", _poisson_median(expected))
        .select(
            "site_id",
            "hour_start",
            "order_count",
            "baseline_orders",
            "predicted_orders",
        )
        .transform(pinned)
    )
    errors = {
        name: avg(F.abs(col(f"{name}_orders") - col("order_count")))
        for name in ("predicted", "baseline")
    }
    report = (
        predictions.agg(
            *[error.alias(f"{name}_error") for name, error in errors.items()]
        )
        .first()
        .asDict()
    )
    return log_fit_result("hourly orders", predictions, **report)


def _with_factors(
    hours: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add `local_date` and a non-null, low-cardinality string column for each factor."""
    holiday_dates = (
        calendar.where("is_public_holiday")
        .select("local_date")
        .union(holidays.select("local_date"))
        .distinct()
    )
    with_date = hours.withColumn("local_date", truncate_to_date("hour_start"))
    site_day_window = Window.partitionBy(SITE_DAY)
    factors = {
        "weekday": weekday("local_date"),
        "payday": dayofmonth("local_date") >= FIRST_PAYDAY,
        "holiday": col("holiday"),
        "rain_now": rain_category("rain", keep_nulls=True),
        "rain_today": rain_category(
            F.round(F.sum("rain").over(site_day_window), 2), keep_nulls=True
        ),
        "warmth_today": temp_category(
            F.round(avg("temperature").over(site_day_window), 2), keep_nulls=True
        ),
    }
    with_holiday = with_date.join(
        holiday_dates.withColumn("holiday", lit(True)), "local_date", "left"
    )
    return with_holiday.withColumns(
        {
            name: fill_missing_label(level.cast("string"))
            for name, level in factors.items()
        }
    )


def _fit_multipliers(
    cells: pd.DataFrame, factors: list[str]
) -> dict[str, dict[str, float]]:
    """Fit multipliers by iterative proportional fitting, matching expected to observed orders for each factor level."""
    effects = pd.DataFrame(1.0, cells.index, factors)
    for _ in range(_FIT_ITERATIONS):
        for name in factors:
            expected = cells["usual"] * effects.drop(columns=name).prod(axis=1)
            observed_total, expected_total = (
                orders.groupby(cells[name]).transform("sum")
                for orders in (cells["seen"], expected)
            )
            effects[name] = (observed_total + _PRIOR_ORDERS) / (
                expected_total + _PRIOR_ORDERS
            )
    return {
        name: dict(zip(cells[name], effects[name], strict=True)) for name in factors
    }


def _lookup_multiplier(multipliers: dict[str, float], level: Column) -> Column:
    return coalesce(
        *[when(level == name, value) for name, value in multipliers.items()], lit(1.0)
    )


def _poisson_median(mean: Column) -> Column:
    return greatest(floor(mean + 1 / 3 - try_divide(lit(0.02), mean)), lit(0)).cast(
        "double"
    )
