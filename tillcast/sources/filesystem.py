"""File operations for table storage, on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the entries directly inside `folder`, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names visible to Spark's readers, which skip names starting with `_` or `.`."""
    return [name for name in list_names(spark, folder) if name[0] not in "_."]


def has_data(spark: SparkSession, path: str) -> bool:
    return bool(visible_names(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. If `target` is an existing folder, move the contents of `source` into it."""
    (filesystem, target_path), source_path = _get_filesystem_and_path(
        spark, target
    ), _hadoop_path(spark, source)
    if not filesystem.exists(target_path):
        filesystem.mkdirs(target_path.getParent())
        if not filesystem.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")
    elif filesystem.isFile(target_path):
        raise FileExistsError(target)
    else:
        for name in list_names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path under `parent`. It is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.delete(hadoop_path, True)
