"""Read input text files that each have their own header line.

Spark preserves neither line order nor the link between a line and its file's header. These helpers restore both
without loading a large file into a single task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from tillcast.operators.evaluation import pinned
from tillcast.operators.joins import broadcast_if_small

WHOLE_FILE_BYTES = 1 << 24

# Enriches file-level rows (`path`, `written_at`, `header`, `content_hash`) with columns to propagate to each line.
FileMetadataTransform = Callable[[DataFrame], DataFrame]

_FILE_COLUMNS = ["path", "written_at", "header", "content_hash"]
_LINE_END = r"\r\n?|\n"
_UNBALANCED_QUOTES_PATTERN = r'(?dm)^[^"\n]*+(?:"[^"\n]*+"[^"\n]*+)*+"'


class FileScans(NamedTuple):
    """Scans of small files (one row per file) and large files (one row per line)."""

    small: DataFrame
    large: DataFrame


def scan_files(spark: SparkSession, paths: Sequence[str]) -> FileScans:
    """Eagerly list the files at `paths` and return scans that can be reused across passes."""
    return FileScans(_scan_small_files(spark, paths), _scan_large_files(spark, paths))


def summarize_files(scans: FileScans) -> DataFrame:
    """Summarize each file in one pass: `path`, `written_at`, `header`, `content_hash`, `size` and `has_open_quote`.

    `has_open_quote` indicates that a quoted field may span multiple lines.
    """
    has_open_quote = col("record").contains('"') & col("record").rlike(
        _UNBALANCED_QUOTES_PATTERN
    )
    small_files_df = scans.small.select(
        *_FILE_COLUMNS, "size", has_open_quote.alias("has_open_quote")
    )
    large_files_df = (
        _select_records_with_metadata(scans.large, col("value"))
        .groupBy("path", "written_at", "size")
        .agg(
            min_by("record", struct("block", "serial")).alias("header"),
            F.sum(crc32("record")).alias("content_hash"),
            bool_or(has_open_quote).alias("has_open_quote"),
        )
    )
    return pinned(small_files_df.unionByName(large_files_df))


def read_text_lines(
    scans: FileScans, files_df: DataFrame, add_metadata: FileMetadataTransform
) -> DataFrame:
    """Return each non-header line of the files summarized in `files_df` as `record`, with `line_no` and file metadata.

    Small files get their metadata before being split, so their lines are never copied, joined or shuffled.
    """
    small_files_df = add_metadata(scans.small.select(*_FILE_COLUMNS, "record"))
    metadata_cols = [name for name in small_files_df.columns if name != "record"]
    line_array = split(regexp_replace("record", rf"({_LINE_END})\z", ""), _LINE_END)
    lines_df = small_files_df.select(
        *metadata_cols, posexplode(line_array).alias("line_no", "record")
    ).filter(col("line_no") > 0)
    lines_df = lines_df.withColumn("line_no", col("line_no").cast("long"))
    large_files_df = files_df.filter(col("size") > WHOLE_FILE_BYTES)
    if large_files_df.isEmpty():
        return lines_df
    large_file_lines_df = with_line_numbers(
        scans.large, col("value"), add_metadata(large_files_df.select(_FILE_COLUMNS))
    )
    return lines_df.union(large_file_lines_df.select(lines_df.columns))


def with_line_numbers(
    scan_df: DataFrame, record: Column, files_df: DataFrame
) -> DataFrame:
    """Return each non-header `record` of a file scan with its `line_no` and its file's columns from `files_df`.

    Large files are read in multiple blocks. Records are numbered within each block, then offset by the record
    count of the preceding blocks.
    """
    records_df = pinned(
        _select_records_with_metadata(scan_df, record).drop("written_at", "size")
    )
    preceding_line_count = F.sum("count").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("count")
    block_offsets_df = pinned(
        records_df.groupBy("path", "block")
        .agg(count("*").alias("count"), F.min("serial").alias("first"))
        .select("path", "block", (preceding_line_count - col("first")).alias("shift"))
        .join(files_df, "path")
    )
    lines_df = records_df.join(broadcast_if_small(block_offsets_df), ["path", "block"])
    return lines_df.withColumn("line_no", col("shift") + col("serial")).filter(
        col("line_no") > 0
    )


def _scan_small_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file of at most `WHOLE_FILE_BYTES` as one row, with its full text in `record`."""
    scan_df = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    files_df = _select_records_with_metadata(
        scan_df.filter(col("_metadata.file_size") <= WHOLE_FILE_BYTES), col("value")
    )
    header = regexp_extract("record", r"\A\x{FEFF}?([^\r\n]*)", 1)
    return files_df.withColumns({"header": header, "content_hash": xxhash64("record")})


def _scan_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files larger than `WHOLE_FILE_BYTES` as one row per line."""
    scan_df = spark.read.text(list(paths), recursiveFileLookup=True)
    return scan_df.filter(col("_metadata.file_size") > WHOLE_FILE_BYTES)


def _select_records_with_metadata(scan_df: DataFrame, record: Column) -> DataFrame:
    return scan_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        record.alias("record"),
    )
