"""Partitioned Parquet and CSV tables with crash-safe writes.

    <table>/period=2026-01-05/bucket=3/part-*.parquet

Any Spark reader can load a table. A partition holds one period (week or month) of one site bucket, and a write
rewrites only the affected partitions. Spark's built-in overwrite deletes before it renames, so a crash in between
loses rows. Here new partitions are written to a staging directory and then swapped in, and an interrupted swap is
completed the next time the table is opened.

Replaced files are moved to `<table>/_replaced`, which is never read and can be expired by a retention policy.
Unchanged partitions are not swapped, so repeating a load is a no-op. A table supports one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from tillcast.functions.columns import row_fingerprint
from tillcast.sources import filesystem
from tillcast.sources.layouts import Layout
from tillcast.sources.literals import create_empty_df
from tillcast.sources.swap import complete_pending_swap, swap_paths

# Number of site buckets for a new table. Aim for a few hundred megabytes per partition.
BUCKETS_SETTING = "spark.tillcast.siteBuckets"

_METADATA_FILE = "_table.json"
_SINGLE_PARTITION = "period=none/bucket=0"

Marks = Mapping[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one opened it. Detected by a version check, not a lock."""


class StoredTable:
    """A table stored in a directory. A missing table reads as empty; the next write partitions any unpartitioned Parquet.

    `marks` are small metadata values committed together with the data, such as the number of the last load.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, buckets: int | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        complete_pending_swap(spark, self.path)
        metadata = self._notes()
        self.version = metadata.get("version", 0)
        self.marks = metadata.get("marks", {})
        self.buckets = (
            metadata.get("buckets") or buckets or _default_bucket_count(spark)
        )
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{path} has {self.buckets} buckets, and the table that it belongs with has {buckets}."
            )

    @property
    def exists(self) -> bool:
        return self.version > 0 or filesystem.has_data(self.spark, self.path)

    def existing(self) -> "StoredTable":
        """Return this table, or raise FileNotFoundError if it does not exist."""
        if not self.exists:
            raise FileNotFoundError(self.path)
        return self

    def companion(self, name: str, layout: Layout) -> "StoredTable":
        """Open an auxiliary table inside this table's directory, with the same bucket count."""
        return StoredTable(self.spark, f"{self.path}/_{name}", layout, self.buckets)

    def parts_of(self, df: DataFrame, date_col: str | None = None) -> dict[str, int]:
        """Count the rows of `df` per partition. The result size is bounded by periods and buckets, not row count."""
        counts = (
            df.groupBy(self.layout.period(date_col), self._bucket()).count().collect()
        )
        return {
            partition_name(period, bucket): count for period, bucket, count in counts
        }

    def parts_of_sites(self, df: DataFrame) -> list[str]:
        """Return the partitions, across all stored periods, that may contain the sites in `df`."""
        buckets = [row[0] for row in df.select(self._bucket()).distinct().collect()]
        return [
            f"{period}/bucket={bucket}"
            for period in self._periods(self.path)
            for bucket in buckets
        ]

    def revisions(self) -> dict[str, str]:
        """Map each stored partition to a revision token that changes whenever the partition does."""
        partitions = self._entries(self.path)
        return {
            partition: ",".join(
                sorted(filesystem.visible_names(self.spark, f"{self.path}/{partition}"))
            )
            for partition in partitions
        }

    def loose_names(self) -> list[str]:
        """List the entries in the table directory that are outside its partitions."""
        names = (
            filesystem.visible_names(self.spark, self.path)
            if self.layout.period_by
            else []
        )
        return [name for name in names if not name.startswith("period=")]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions`, or the whole table by default. Read again after a write that replaces any of them."""
        if filesystem.is_file(self.spark, self.path):
            return self.spark.read.schema(self.layout.schema).parquet(self.path)
        if partitions is None:
            names = set(filesystem.visible_names(self.spark, self.path)).difference(
                self.loose_names()
            )
        else:
            names = [
                name
                for paths in self._entries(self.path, partitions).values()
                for name in paths
            ]
        df = self._load(self.path, names)
        unpartitioned_files = self._loose_parquet()
        if not unpartitioned_files:
            return df
        return df.union(
            self._load(self.path, unpartitioned_files).filter(
                lit(True) if partitions is None else self._is_in(partitions)
            )
        )

    def ensure(self) -> None:
        """Create the table if it does not exist, writing an empty file to record its schema."""
        if not self.exists:
            self.overwrite(create_empty_df(self.spark, self.layout.schema))

    def overwrite(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Replace all rows with `df` and all existing marks with `marks`."""
        self._write(df, None, self.loose_names(), dict(marks or {}))

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        self.replace_parts((), df, marks)

    def replace_parts(
        self,
        partitions: Collection[str],
        df: DataFrame,
        marks: Marks | None = None,
        merged_files: Sequence[str] = (),
    ) -> None:
        """Clear `partitions` and add `df` in one commit. `merged_files` lists unpartitioned files included in `df`."""
        df = df.select(self.layout.schema.names)
        if unpartitioned_files := self._loose_parquet():
            df = df.union(
                self._load(self.path, unpartitioned_files).filter(
                    ~self._is_in(partitions)
                )
            )
        self._write(
            df,
            partitions,
            [*unpartitioned_files, *merged_files],
            {**self.marks, **(marks or {})},
        )

    def _bucket(self) -> Column:
        bucket_key = col("site_id").cast("long") if self.layout.by_site else lit(0)
        return pmod(
            xxhash64(bucket_key), lit(self.buckets if self.layout.by_site else 1)
        )

    def _is_in(self, partitions: Collection[str]) -> Column:
        return concat(
            lit("period="), self.layout.period(), lit("/bucket="), self._bucket()
        ).isin(list(partitions))

    def _loose_parquet(self) -> list[str]:
        return self.loose_names() if self.layout.file_format == "parquet" else []

    def _periods(self, root: str) -> list[str]:
        return [
            name
            for name in filesystem.visible_names(self.spark, root)
            if name.startswith("period=")
        ]

    def _entries(
        self, root: str, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Map each partition under `root` to its relative paths, limited to `partitions` if given."""
        list_dir = partial(filesystem.visible_names, self.spark)
        if not self.layout.period_by:
            names = (
                list_dir(root)
                if partitions is None or _SINGLE_PARTITION in partitions
                else []
            )
            return {_SINGLE_PARTITION: names} if names else {}
        if partitions is None:
            found = [
                f"{period}/{bucket}"
                for period in self._periods(root)
                for bucket in list_dir(f"{root}/{period}")
            ]
        else:
            found = [
                partition
                for partition in partitions
                if filesystem.exists(self.spark, f"{root}/{partition}")
            ]
        return {partition: [partition] for partition in found}

    def _load(self, root: str, names: Collection[str]) -> DataFrame:
        layout = self.layout
        if not names:
            return create_empty_df(self.spark, layout.schema)
        paths = [f"{root}/{name}" for name in sorted(names)]
        df = self.spark.read.load(
            paths, layout.file_format, layout.schema, basePath=root, **layout.options
        )
        return df.select(layout.schema.names)

    def _write(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        unpartitioned_files: Sequence[str],
        marks: Marks,
    ) -> None:
        spark, layout = self.spark, self.layout
        with filesystem.scratch_folder(spark, f"{self.path}/_incoming") as staging_dir:
            (
                df.select(
                    *[col(field.name).cast(field.dataType) for field in layout.schema]
                )
                .withColumns({"period": layout.period(), "bucket": self._bucket()})
                # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
                .hint("rebalance", *(["period", "bucket"] if layout.by_site else []))
                .sortWithinPartitions(
                    "period", "bucket", *layout.order, F.hash(*layout.schema.names)
                )
                .write.save(
                    f"{staging_dir}/rows",
                    layout.file_format,
                    partitionBy=["period", "bucket"],
                    **layout.options,
                )
            )
            root = (
                f"{staging_dir}/rows"
                if layout.period_by
                else f"{staging_dir}/rows/{_SINGLE_PARTITION}"
            )
            if partitions is None and not filesystem.has_data(spark, root):
                self._load(root, ()).write.save(
                    f"{staging_dir}/rows/{_SINGLE_PARTITION}",
                    layout.file_format,
                    **layout.options,
                )
            current, added = self._entries(
                self.path, partitions
            ), filesystem.visible_names(spark, root)
            if unchanged := self._unchanged(current, root):
                current = {
                    partition: paths
                    for partition, paths in current.items()
                    if partition not in unchanged
                }
                added = [
                    path
                    for partition, paths in self._entries(root).items()
                    if partition not in unchanged
                    for path in paths
                ]
            removed = [
                *unpartitioned_files,
                *(path for paths in current.values() for path in paths),
            ]
            if removed or added or marks != self.marks or not self.version:
                self._swap(
                    staging_dir,
                    removed,
                    {f"{root}/{name}": name for name in added},
                    marks,
                )

    def _unchanged(self, current: Mapping[str, list[str]], root: str) -> set[str]:
        """Return the partitions under `root` whose rows match `current`. Only those of equal size are compared."""
        staged = self._entries(root, current)

        def get_total_size(directory: str, names: list[str]) -> int:
            return sum(
                filesystem.size(self.spark, f"{directory}/{name}") for name in names
            )

        candidates = {
            partition
            for partition in staged
            if get_total_size(self.path, current[partition])
            == get_total_size(root, staged[partition])
        }
        if not candidates:
            return candidates
        checksum = F.sum(row_fingerprint(*self.layout.schema.names))
        current_df, staged_df = (
            self._load(
                directory,
                [name for partition in candidates for name in entries[partition]],
            )
            .groupBy(self.layout.period(), self._bucket())
            .agg(checksum)
            for directory, entries in ((self.path, current), (root, staged))
        )
        return {
            partition_name(period, bucket)
            for period, bucket, _ in current_df.intersect(staged_df).collect()
        }

    def _swap(
        self,
        staging_dir: str,
        removed: list[str],
        added: Mapping[str, str],
        marks: Marks,
    ) -> None:
        if self._notes().get("version", 0) != self.version:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run this one again."
            )
        metadata = {
            "version": self.version + 1,
            "buckets": self.buckets,
            "marks": marks,
        }
        filesystem.write_text(
            self.spark, f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
        )
        removed = [*removed, _METADATA_FILE] if self.version else removed
        swap_paths(
            self.spark,
            self.path,
            staging_dir,
            removed,
            {**added, f"{staging_dir}/{_METADATA_FILE}": _METADATA_FILE},
        )
        self.version, self.marks = metadata["version"], marks

    def _notes(self) -> dict[str, Any]:
        metadata_path = f"{self.path}/{_METADATA_FILE}"
        return (
            json.loads(filesystem.read_text(self.spark, metadata_path))
            if filesystem.exists(self.spark, metadata_path)
            else {}
        )


def partition_name(period: object, bucket: int = 0) -> str:
    return f"period={period}/bucket={bucket}"


def _default_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or a default of at least eight that scales with shuffle partitions."""
    default_count = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")) // 32)
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))
