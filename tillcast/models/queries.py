"""Entry points that fit each model to the tables in a data directory. Artifacts are saved to a new work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import (
    bootstrap,
    clusters,
    factor_fit,
    hourly_orders,
    like_for_like,
    revenue_model,
    site_models,
    slow_days,
    weather_models,
)
from tillcast.operators.evaluation import new_work_dir
from tillcast.reports.order_patterns import hourly_orders_weather
from tillcast.sources.tables import read_table, read_tables
from tillcast.transforms.folder import (
    load_revenue_analysis,
    load_model_inputs,
    load_till_exports,
    load_daily_weather,
)

DEFAULT_FIRST_TEST_DATE = date(2026, 1, 11)


def rain_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for revenue by rain category and day type."""
    return bootstrap.rain_effect_interval(load_revenue_analysis(spark, data_dir))


def revenue_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit revenue multipliers for day type, rain and temperature, controlling for each other and for site size."""
    return factor_fit.fit_revenue_factors(load_revenue_analysis(spark, data_dir)).rows


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-wide daily revenue index that is robust to site openings and closures."""
    return like_for_like.like_for_like_index(
        read_table(spark, data_dir, "revenue_daily")
    ).rows


def revenue_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed revenue level and expected revenue for each site and day."""
    return site_models.smooth_revenue(read_table(spark, data_dir, "revenue_daily"))


def site_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's revenue change per millimetre of rain, per degree and on a day off."""
    return site_models.site_weather_regression(load_revenue_analysis(spark, data_dir))


def revenue_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue for the last two weeks, which are held out from training."""
    return revenue_model.backtest(
        *load_model_inputs(spark, data_dir), f"{new_work_dir(spark)}/model"
    ).rows


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's revenue for the next two weeks."""
    work_dir = new_work_dir(spark)
    return revenue_model.forecast_revenue(
        *load_model_inputs(spark, data_dir),
        f"{work_dir}/model",
        f"{work_dir}/predictions",
    )


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each day's deviation from usual revenue to rain, heat, weekday, holiday and payday."""
    return revenue_model.explain_revenue(*load_model_inputs(spark, data_dir))


def slow_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a slow day for the last two weeks, which are held out from training."""
    return slow_days.slow_day_risk(
        *load_model_inputs(spark, data_dir), f"{new_work_dir(spark)}/model"
    ).rows


def hourly_order_forecast(
    spark: SparkSession, data_dir: str, first_test_date: date = DEFAULT_FIRST_TEST_DATE
) -> DataFrame:
    """Forecast each site's hourly orders for the week starting `first_test_date`, training only on earlier orders."""
    hourly_weather, calendar, holidays = read_tables(
        spark, data_dir, "weather_hourly", "calendar_days", "holidays"
    )
    orders_with_weather = hourly_orders_weather(
        load_till_exports(spark, data_dir), hourly_weather
    )
    return hourly_orders.forecast_hourly_orders(
        orders_with_weather, calendar, holidays, first_test_date
    ).rows


def unknown_condition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the weather condition for unlabelled hours and for the hours held out for evaluation."""
    return weather_models.infer_conditions(
        read_table(spark, data_dir, "weather_hourly")
    ).rows


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the last three days' temperature forecasts for lead-time bias."""
    return weather_models.correct_temperature_bias(
        read_table(spark, data_dir, "forecast_payloads")
    ).rows


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster site-days into four weather regimes and return each one's regime and revenue."""
    return clusters.cluster_weather_regimes(
        load_daily_weather(spark, data_dir),
        read_table(spark, data_dir, "revenue_daily"),
    ).rows


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by their hourly order distribution."""
    return clusters.cluster_sites_by_sales_hours(
        load_till_exports(spark, data_dir)
    ).rows
