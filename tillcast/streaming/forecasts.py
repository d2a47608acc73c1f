"""Streaming jobs over incoming forecast responses. All of them handle late and out-of-order responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lag, sequence

from tillcast import schemas
from tillcast.functions.clock import from_epoch_hours, to_epoch_hours
from tillcast.functions.exact import exact_sum
from tillcast.functions.labels import MODERATE_UP_TO_MM, rain_category
from tillcast.operators.evaluation import pinned
from tillcast.operators.merges import insert_if_absent, upsert_latest, replace_days
from tillcast.plans.quarantine import Quarantine
from tillcast.plans.weather import load_payloads, open_archive
from tillcast.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from tillcast.sources import layouts
from tillcast.sources.lookups import read_weather_codes
from tillcast.sources.stored import StoredTable
from tillcast.streaming.landing import Pace, maintain, watch
from tillcast.transforms import forecasts
from tillcast.transforms.weather import SITE_DAY

RAIN_ALERTS_LAYOUT = layouts.site_partitioned_layout(
    schema(
        fetch_id=LONG,
        window_start=TIMESTAMP_NTZ,
        site_id=LONG,
        run_date=DATE,
        window_rain=DOUBLE,
    ),
    "run_date",
    "week",
)
FORECAST_CHANGES_LAYOUT = layouts.site_partitioned_layout(
    schema(
        schemas.SITE_DAY,
        run_date=DATE,
        previous_run_date=DATE,
        old_category=TEXT,
        new_category=TEXT,
    ),
    "local_date",
    "week",
)
RAIN_BY_RUN_LAYOUT = layouts.site_partitioned_layout(
    schema(schemas.SITE_DAY, run_date=DATE, fetch_id=LONG, total_rain=DOUBLE),
    "local_date",
    "week",
)


def follow_forecasts(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    codes: str | None = None,
    archive: str | None = None,
    payload_format: str = "parquet",
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge incoming forecasts into the hourly table. A late-arriving older forecast never overwrites a newer one."""

    def write_batch(hourly_table: StoredTable, batch_df: DataFrame, _: int) -> None:
        quarantine_sink = Quarantine(spark, quarantine)
        archive_table = (
            open_archive(spark, archive, quarantine_sink) if archive else None
        )
        load_payloads(
            hourly_table,
            forecasts.deduplicate_fetches(batch_df),
            read_weather_codes(spark, codes),
            archive_table,
            quarantine_sink,
        )

    payloads_df = watch(spark, landing, schemas.FORECAST_PAYLOADS, pace, payload_format)
    return maintain(payloads_df, table, layouts.WEATHER_HOURLY, write_batch, pace)


def rain_alerts(
    validated_df: DataFrame,
    window_hours: int = 3,
    threshold_mm: float = MODERATE_UP_TO_MM,
) -> DataFrame:
    """Return the hour-aligned sliding windows in which a single response's total rain exceeds `threshold_mm`."""
    epoch_hour = to_epoch_hours("ts")
    return (
        forecasts.flatten_hours(validated_df, keep_repeats=False)
        .filter(col("rain") != 0)
        .withColumn(
            "first_hour", explode(sequence(epoch_hour - (window_hours - 1), epoch_hour))
        )
        .groupBy(
            "fetch_id",
            from_epoch_hours("first_hour").alias("window_start"),
            "site_id",
            "run_date",
        )
        .agg(exact_sum("rain").alias("window_rain"))
        .filter(col("window_rain") > threshold_mm)
    )


def follow_rain_alerts(
    spark: SparkSession, landing: str, table: str, pace: Pace = Pace()
) -> DataFrame:
    """Append an alert, exactly once, whenever an incoming forecast predicts heavy rain in a three-hour window."""

    def write_batch(alerts_table: StoredTable, batch_df: DataFrame, _: int) -> None:
        alerts_df = rain_alerts(
            forecasts.validate_payloads(forecasts.deduplicate_fetches(batch_df))
        )
        insert_if_absent(alerts_table, pinned(alerts_df), ["fetch_id"])

    return maintain(
        watch(spark, landing, schemas.FORECAST_PAYLOADS, pace),
        table,
        RAIN_ALERTS_LAYOUT,
        write_batch,
        pace,
    )


def follow_forecast_changes(
    spark: SparkSession, landing: str, table: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of the forecast runs that changed a day's rain category.

    Rain totals from each run's latest fetch are kept in a companion table. At most fifteen runs cover a given day,
    and all changes for the days affected by a batch are recomputed from those runs.
    """

    def write_batch(changes_table: StoredTable, batch_df: DataFrame, _: int) -> None:
        daily_rain_df = pinned(
            forecasts.forecast_day_rain(forecasts.validate_payloads(batch_df))
        )
        runs_df = upsert_latest(
            changes_table.companion("rain_by_run", RAIN_BY_RUN_LAYOUT),
            daily_rain_df,
            [*SITE_DAY, "run_date"],
            ["fetch_id"],
        )
        affected_df = runs_df.join(
            daily_rain_df.select(SITE_DAY).distinct(), SITE_DAY, "left_semi"
        )
        replace_days(changes_table, _category_changes(affected_df), daily_rain_df)

    return maintain(
        watch(spark, landing, schemas.FORECAST_PAYLOADS, pace),
        table,
        FORECAST_CHANGES_LAYOUT,
        write_batch,
        pace,
    )


def _category_changes(runs_df: DataFrame) -> DataFrame:
    run_window = Window.partitionBy(SITE_DAY).orderBy("run_date")
    return (
        runs_df.filter(col("total_rain").isNotNull())
        .withColumn("new_category", rain_category("total_rain"))
        .withColumns(
            {
                "previous_run_date": lag("run_date").over(run_window),
                "old_category": lag("new_category").over(run_window),
            }
        )
        .filter(col("old_category") != col("new_category"))
    )
