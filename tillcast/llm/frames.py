"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    ifnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

from tillcast.functions.columns import ColumnOrName
from tillcast.operators.evaluation import pinned

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_FRACTION_BITS = 53
_SALTED_GROUPS = 2000
_ROWS_PER_SALT = 128
_MOST_SALTS = 4096


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def uniform(*keys: ColumnOrName) -> Column:
    """Hash `keys` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(*col_names: str) -> Column:
    """Build a non-null row key from `doc_id` and `col_names`, which disambiguate duplicate or null IDs."""
    content_hash = xxhash64(
        *[expr for name in col_names for expr in (isnull(name), col(name))]
    )
    return digest(
        concat_ws(":", col("doc_id").cast("string"), content_hash.cast("string"))
    )


def bounded_sample(df: DataFrame, key: ColumnOrName, size: int) -> DataFrame:
    """Sample the `size` rows with the smallest hash of `key`, regardless of partitioning.

    Rows are pre-filtered to about twice `size`, so the final task's input does not grow with the dataset.
    """
    sample_hash = uniform(lit("sample"), key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash).limit(size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which add up to hundreds of MB at the 64 MB default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint and let Spark delete its upstream shuffle files immediately.

    Otherwise, a multi-step operator retains the shuffle files of every step until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads this config when a DataFrame is created, so create a new one with select("*").
        return pinned(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_join_to_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Inner join `df` to `groups`, salting skewed keys. `groups` has one row per group, with its size in `count`.

    Rows in the largest groups are salted by a hash of `id_cols`, and the group's row is replicated for each salt.
    Only the bounded list of skewed keys is broadcast; any group that misses this cap has under 1/2000 of the rows.
    """
    salt_count = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MOST_SALTS))
    skewed = (
        groups.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(_SALTED_GROUPS)
    )
    salts_df = broadcast(skewed.select(*keys, salt_count.alias("_salts")))
    num_salts = ifnull("_salts", lit(1))
    left = df.join(salts_df, list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(*id_cols), num_salts)
    )
    right = groups.join(salts_df, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts", "count").hint("shuffle_hash"), [*keys, "_salt"])
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level `aggregates` to each row, like a window function but without shuffling a group to one task.

    If `having` is given, keep only the rows of groups that satisfy it. It may also reference the group's `count`.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = df.groupBy(*keys).agg(count("*").alias("count"), *agg_exprs)
    return salted_join_to_groups(
        df,
        checkpoint_and_free_shuffles(
            groups if having is None else groups.filter(having)
        ),
        keys,
        id_cols,
    )
