"""Streaming jobs that update the daily tables. All of them handle late and out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillcast import schemas
from tillcast.functions.clock import in_trading_hours
from tillcast.operators.evaluation import pinned
from tillcast.operators.merges import upsert_latest, upsert
from tillcast.schemas import BOOLEAN, LONG, schema
from tillcast.sources import layouts
from tillcast.sources.stored import StoredTable
from tillcast.streaming.landing import Pace, maintain, watch
from tillcast.transforms.analysis import categorise_days
from tillcast.transforms.weather import (
    SITE_DAY,
    filter_trading_hours,
    build_daily_aggregations,
)

REVISED_DAILY_WEATHER_LAYOUT = layouts.site_partitioned_layout(
    schema(schemas.SITE_DAY, schema(readings=LONG), schemas.WEATHER_SUMMARY),
    "local_date",
    "week",
)
REVENUE_ANALYSIS_LAYOUT = layouts.site_partitioned_layout(
    schemas.REVENUE_ANALYSIS, "local_date", "month"
)
ARRIVALS_LAYOUT = layouts.site_partitioned_layout(
    schema(schemas.REVENUE_DAILY, schemas.READING, has_revenue=BOOLEAN),
    "local_date",
    "month",
)


def follow_daily_weather(
    spark: SparkSession, landing: str, table: str, pace: Pace = Pace()
) -> DataFrame:
    """Update daily weather from a stream of hourly rows that may include duplicates and revisions.

    A revised hour cannot be retracted from a stored mean or mode. The latest row for each trading hour is
    therefore kept in a companion table, and the days affected by a batch are re-aggregated from it.
    """

    def write_batch(daily_table: StoredTable, batch_df: DataFrame, _: int) -> None:
        hourly_table = daily_table.companion("trading_hours", layouts.WEATHER_HOURLY)
        latest_df = upsert_latest(
            hourly_table, batch_df, ["site_id", "ts"], ["run_date", "reading_id"]
        )
        by_site_day = _filter_to_batch_days(
            filter_trading_hours(batch_df), filter_trading_hours(latest_df)
        ).groupBy(SITE_DAY)
        upsert(
            daily_table,
            pinned(
                by_site_day.agg(
                    count("*").alias("readings"), *build_daily_aggregations()
                )
            ),
            SITE_DAY,
        )

    hourly_df = watch(spark, landing, schemas.WEATHER_HOURLY, pace).filter(
        in_trading_hours("ts")
    )
    return maintain(hourly_df, table, REVISED_DAILY_WEATHER_LAYOUT, write_batch, pace)


def follow_revenue_analysis(
    spark: SparkSession,
    revenue_landing: str,
    weather_landing: str,
    calendar: str,
    table: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the analysis table from independent streams of daily revenue and hourly weather.

    A stream-stream outer join would need a watermark and could not update emitted rows. Instead, both streams are
    appended to one companion table, once per batch, and the days affected by a batch are recomputed from it.
    """

    def write_batch(
        analysis_table: StoredTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        arrivals_table = analysis_table.companion("arrivals", ARRIVALS_LAYOUT)
        if arrivals_table.marks.get("batch_no") != batch_id:
            arrivals_table.append(batch_df, {"batch_no": batch_id})
        daily_df = (
            _filter_to_batch_days(
                batch_df, arrivals_table.read(arrivals_table.parts_of(batch_df))
            )
            .groupBy(SITE_DAY)
            .agg(
                F.max("revenue").alias("revenue"),
                F.max("has_revenue").alias("has_revenue"),
                *build_daily_aggregations()
            )
            .filter("has_revenue")
        )
        calendar_df = (
            StoredTable(spark, calendar, layouts.CALENDAR_DAYS).existing().read()
        )
        upsert(
            analysis_table,
            categorise_days(pinned(daily_df).join(calendar_df, "local_date", "left")),
            SITE_DAY,
        )

    revenue_df = watch(spark, revenue_landing, schemas.REVENUE_DAILY, pace).withColumn(
        "has_revenue", lit(True)
    )
    weather_df = filter_trading_hours(
        watch(spark, weather_landing, schemas.WEATHER_HOURLY, pace)
    )
    return maintain(
        weather_df.unionByName(revenue_df, allowMissingColumns=True),
        table,
        REVENUE_ANALYSIS_LAYOUT,
        write_batch,
        pace,
    )


def _filter_to_batch_days(batch_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(batch_df.select(SITE_DAY).distinct(), SITE_DAY, "left_semi")
