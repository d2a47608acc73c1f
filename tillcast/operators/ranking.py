"""Top-N, row numbering and prefix sums that avoid shuffling all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tillcast.functions.columns import ColumnOrName
from tillcast.operators.evaluation import pinned


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit map-side (`WindowGroupLimit`), so a hot key shuffles at most `n`
    rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def keep_latest_row(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions rank lowest."""
    return top_n_per_key(
        df, keys, [desc(name) for name in version_cols], 1, "_rank"
    ).drop("_rank")


def keep_latest_version_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the highest version per key. The limit applies map-side, as in `top_n_per_key`."""
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in version_cols])
    return (
        df.withColumn("_rank", rank().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over preceding rows per key. Keys must be non-null and `order_by` unique per key.

    Range partitioning distributes rows evenly regardless of skew. Prefix sums are computed within each
    partition, then offset by the totals of preceding partitions. At most one key spans each partition boundary,
    so the offsets table has fewer rows than there are partitions.
    """
    partitioned_df = pinned(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(*keys, "_slice", F.sum("_total").over(offset_window).alias("_shift"))
        .filter(col("_shift").isNotNull())
    )
    local_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), [*keys, "_slice"], "left")
        .withColumn(
            output_col,
            zeroifnull("_shift") + zeroifnull(F.sum(value).over(local_window)),
        )
        .select(*df.columns, output_col)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    offset: int = 0,
) -> DataFrame:
    """Add consecutive row numbers per key, starting at `offset + 1`. With no keys, this assigns sequential ids."""
    numbered_df = with_exclusive_prefix_sum(df, keys, order_by, lit(1), output_col)
    return numbered_df.withColumn(output_col, col(output_col) + (offset + 1))
