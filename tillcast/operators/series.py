"""Integer and date spines, and run detection (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tillcast.functions.columns import ColumnOrName, column

SPINE_BLOCK_SIZE = 4096

# Maps column names to aggregate functions that can be reapplied to partial results: `F.sum`, `F.min` or `F.max`.
Aggregations = Mapping[str, Callable[[str], Column]]


def with_spine(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, dropping rows with empty ranges.

    The range is exploded in blocks, so an outlier bound never creates a single huge array.
    """
    start, end = column(start), column(end)
    block_starts = when(start <= end, sequence(start, end, lit(SPINE_BLOCK_SIZE)))
    positions = sequence("_start", least(col("_start") + (SPINE_BLOCK_SIZE - 1), end))
    blocks_df = df.withColumn("_start", explode(block_starts))
    return blocks_df.withColumn(output_col, explode(positions)).drop("_start")


def with_date_spine(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per date from `start` to `end` inclusive."""
    spine_df = with_spine(df, unix_date(start), unix_date(end), output_col)
    return spine_df.withColumn(output_col, date_from_unix_date(output_col))


def merge_runs(
    runs_df: DataFrame, keys: Sequence[str], max_gap: int, aggs: Aggregations
) -> DataFrame:
    """Merge each key's runs (`run_start`, `run_end`) that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("run_start", "run_end")
    prev_max_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = coalesce(col("run_start") - prev_max_end > max_gap, lit(True))
    return (
        runs_df.withColumn("_opening", when(is_new_run, col("run_start")))
        .withColumn("run_start", F.max("_opening").over(window))
        .groupBy(*keys, "run_start")
        .agg(
            F.max("run_end").alias("run_end"),
            *[agg_func(name).alias(name) for name, agg_func in aggs.items()]
        )
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_gap: int,
    block_size: int,
    aggs: Aggregations,
) -> DataFrame:
    """Find each key's maximal runs (`run_start`, `run_end`) of successive positions at most `max_gap` apart.

    Runs are first found within blocks of `block_size` positions. Only those near a block boundary (at most two
    per block) are then merged across the whole key.
    """
    block_keys = [*keys, "_block"]
    initial_runs_df = df.withColumns(
        {
            "run_start": position,
            "run_end": position,
            "_block": floor(position / block_size),
        }
    )
    block_start = col("_block") * block_size
    is_interior = (col("run_start") - max_gap >= block_start) & (
        col("run_end") + max_gap < block_start + block_size
    )
    block_runs_df = merge_runs(initial_runs_df, block_keys, max_gap, aggs).withColumn(
        "_block", when(is_interior, col("_block"))
    )
    return merge_runs(block_runs_df, block_keys, max_gap, aggs).drop("_block")
