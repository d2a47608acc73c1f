"""Context managers for overriding Spark configuration and injecting failures into jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tillcast.sources import filesystem

STOP_MESSAGE = "stopped by the test"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_commit(table_name: str, after_commit: bool = False) -> Iterator[None]:
    """Fail the next write to `table_name` once its files are written, before or after `_swap.json` is committed."""
    original_move, should_fail = filesystem.move, True

    def fail_once(spark: SparkSession, source: str, target: str) -> None:
        nonlocal should_fail
        if should_fail and target.endswith(f"/{table_name}/_swap.json"):
            should_fail = False
            if after_commit:
                original_move(spark, source, target)
            raise RuntimeError(STOP_MESSAGE)
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "move", fail_once)
        yield
    assert not should_fail, f"nothing was committed to {table_name}"


@contextmanager
def stopped_at(table_name: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure into the next write to `table_name` and assert that the enclosed job raises it."""
    with failing_commit(table_name, after_commit), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield
