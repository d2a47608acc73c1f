"""Path helpers for trial runs, which execute a job without modifying the data directory."""

from functools import partial

from pyspark.sql import SparkSession

from tillcast.operators.evaluation import new_work_dir, run_concurrently
from tillcast.sources.tables import copy_table, table_path


class TrialRunPaths:
    """Paths for one trial run: inputs in the data directory, outputs in a new work directory (`folder`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_work_dir(spark)
        self.quarantine = self.new("quarantine")

    def given(self, table_name: str) -> str:
        """Return the path of a table in the data directory, which must be treated as read-only."""
        return table_path(self.spark, self.data_dir, table_name)

    def copy(self, table_name: str) -> str:
        """Copy a table to the work directory and return the path of the writable copy."""
        return copy_table(self.spark, self.data_dir, table_name, self.folder)

    def copies(self, *table_names: str) -> list[str]:
        return run_concurrently(
            self.spark, *[partial(self.copy, name) for name in table_names]
        )

    def new(self, name: str) -> str:
        return f"{self.folder}/{name}"
