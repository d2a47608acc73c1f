"""Join helpers: broadcast control, salted joins for skewed keys, and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    last,
    sequence,
    struct,
    unix_date,
    when,
)

from tillcast.functions.clock import truncate_to_date, seconds_interval

# One million rows with a few numeric columns is a broadcast of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
LINES_PER_SALT_BUCKET = 1 << 18


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if it is small enough. Pass an upper bound as `row_count` to skip the count.

    Larger DataFrames are shuffled as usual, leaving adaptive query execution to handle skewed join keys.
    """
    return (
        F.broadcast(df)
        if fits_broadcast(df.count() if row_count is None else row_count)
        else df
    )


def join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk, for two tables that both grow with the input.

    By default, Spark collects a whole side whenever its shuffle size is below the broadcast threshold, and builds
    a hash table several times that size. A single plan can hold many of these in memory at once.
    """
    return left.join(right.hint("merge"), on, how)


def join_lines_to_files(
    lines_df: DataFrame, files_df: DataFrame, key: str, broadcast: bool
) -> DataFrame:
    """Inner join numbered lines to their file's metadata row.

    Set `broadcast` only after checking that `files_df` is small enough. Otherwise the join is salted by
    `line_no` range, which spreads a very large file across many tasks. The lines are never sorted.
    """
    if broadcast:
        return lines_df.join(F.broadcast(files_df), key)
    lines_df = lines_df.withColumn(
        "_slice", floor(col("line_no") / LINES_PER_SALT_BUCKET)
    )
    files_df = files_df.join(lines_df.select(key, "_slice").distinct(), key)
    return lines_df.join(files_df.hint("shuffle_hash"), [key, "_slice"]).drop("_slice")


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    reading_time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """Join each event to its key's latest reading at or before the event time, if under `max_age_seconds` old.

    Both sides are unioned, sorted per key and day, and the readings forward-filled, which avoids a range join.
    Each reading is replicated to every day on which it is still valid. Readings must be unique by key and time.
    Unmatched events get nulls.
    """
    reading_cols = [name for name in readings.columns if name not in keys]
    max_age = seconds_interval(max_age_seconds)
    valid_days = sequence(
        unix_date(truncate_to_date(reading_time_col)),
        unix_date(truncate_to_date(col(reading_time_col) + max_age)),
    )
    reading_rows = readings.select(
        *keys,
        explode(valid_days).alias("_day"),
        col(reading_time_col).alias("_time"),
        struct(*reading_cols).alias("_reading"),
    )
    event_rows = events.withColumns(
        {
            "_day": unix_date(truncate_to_date(event_time_col)),
            "_time": col(event_time_col),
        }
    )
    fill_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_time", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_fresh = col("_time") < col("_reading")[reading_time_col] + max_age
    return (
        event_rows.unionByName(reading_rows, allowMissingColumns=True)
        .withColumn("_is_event", col("_reading").isNull())
        .withColumn("_reading", last("_reading", ignorenulls=True).over(fill_window))
        .filter("_is_event")
        .select(
            *events.columns,
            *[
                when(is_fresh, col("_reading")[name]).alias(name)
                for name in reading_cols
            ],
        )
    )
