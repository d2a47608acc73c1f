"""Load common query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import read_table, read_tables
from tillcast.transforms.analysis import revenue_analysis
from tillcast.transforms.forecasts import validate_payloads
from tillcast.transforms.orders import TillExports
from tillcast.transforms.weather import aggregate_daily_weather


def load_till_exports(spark: SparkSession, data_dir: str) -> TillExports:
    return TillExports(*read_tables(spark, data_dir, "order_exports", "export_lines"))


def load_validated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_payloads(read_table(spark, data_dir, "forecast_payloads"))


def load_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_weather(read_table(spark, data_dir, "weather_hourly"))


def load_revenue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue_df, calendar_df = read_tables(
        spark, data_dir, "revenue_daily", "calendar_days"
    )
    return revenue_analysis(
        revenue_df, load_daily_weather(spark, data_dir), calendar_df
    )


def load_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return revenue, daily weather, calendar and holidays, in the order the revenue models expect."""
    revenue_df, calendar_df, holidays_df = read_tables(
        spark, data_dir, "revenue_daily", "calendar_days", "holidays"
    )
    return revenue_df, load_daily_weather(spark, data_dir), calendar_df, holidays_df
