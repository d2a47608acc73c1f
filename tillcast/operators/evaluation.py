"""Helpers that control DataFrame evaluation: checkpointing, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default size estimate for a table without statistics.
_UNKNOWN_SIZE_BYTES = (1 << 63) - 1

Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillcast-")
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillcast-{uuid.uuid4().hex}"


def pinned(rows: DataFrame) -> DataFrame:
    """Eagerly materialise `rows` to a reliable checkpoint, for reuse or to truncate a long lineage."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return _with_bounded_size_estimate(rows.checkpoint())


def _with_bounded_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds `_UNKNOWN_SIZE_BYTES`.

    Spark estimates a join's size as the product of its inputs, and checkpoints inherit that estimate. In a loop,
    its digit count multiplies on every iteration until computing the estimate alone exhausts CPU and memory.
    """
    spark = checkpoint_df.sparkSession
    jdf = checkpoint_df._jdf
    # Python raises ValueError when parsing an integer with thousands of digits.
    with suppress(ValueError):
        if jdf.queryExecution().analyzed().stats().sizeInBytes() <= _UNKNOWN_SIZE_BYTES:
            return checkpoint_df
    # Equivalent to `createDataFrame(rdd, schema)`, but avoids serialising every row through Python.
    rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(rebuilt_jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, which would reparse the same text for every
    predicate. A generator prevents this, because filters on its output cannot be pushed below it.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    new_cols_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select(*passthrough_cols, inline(array(new_cols_struct)))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
