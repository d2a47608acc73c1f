"""Find every fixed-length word window that also occurs in another document, regardless of its size in bytes.

1. A window's *anchor* (minimizer) is the minimum hash over its n-grams of a third of its length. Equal windows have
   equal anchors, so a *run* of consecutive windows with one anchor is pruned if no other document has that anchor.
2. A run that occurs in full in another document is marked as shared, and one document is kept as its
   representative (`witness`).
3. Only the remaining runs, and the representatives that share their anchors, are compared window by window.

Words are split on any run of ASCII whitespace and are case-sensitive. Windows are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillcast.llm.arrays import (
    run_start_mask,
    make_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tillcast.llm.frames import checkpoint_and_free_shuffles, with_group_aggregates
from tillcast.llm.texts import iter_chunks, substring_hashes

# Sentinel row id for a representative. It stands for several rows, so it must differ even from its source row's id.
_MULTIPLE_ROWS = -1


def find_shared_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return word spans (`key`, `start`, `end`) covering windows found in multiple rows of `texts` (`key`, `data`).

    Spans may overlap, and rows with the same key must have the same data.
    """
    position_cols = ["row", "first"]
    is_shared = F.min("row") != F.max("row")

    def filter_shared(df: DataFrame, key: str) -> DataFrame:
        return with_group_aggregates(
            df, [key], position_cols, having=col("shared"), shared=is_shared
        ).drop("shared")

    schema = "key binary, anchor array<long>, content array<long>, first array<int>, windows array<int>"
    anchored = texts.mapInArrow(partial(_find_anchor_runs, length), schema)
    anchored = checkpoint_and_free_shuffles(
        anchored.withColumn("row", monotonically_increasing_id())
    )
    runs = anchored.select(
        "key", "row", inline(arrays_zip("anchor", "content", "first", "windows"))
    )
    runs = checkpoint_and_free_shuffles(filter_shared(runs, "anchor"))
    runs = checkpoint_and_free_shuffles(
        with_group_aggregates(
            runs, ["content"], position_cols, copied=is_shared, witness=F.min("row")
        ).drop("content")
    )

    representatives = runs.filter(col("row") == col("witness"))
    candidates = with_group_aggregates(
        representatives,
        ["anchor"],
        position_cols,
        having=~col("done"),
        done=bool_and("copied"),
    )
    row_id = when(col("copied"), _MULTIPLE_ROWS).otherwise(col("row")).alias("row")
    runs_by_key = candidates.groupBy("key").agg(
        collect_list(struct(row_id, "first", "windows")).alias("runs")
    )
    joined = texts.join(
        checkpoint_and_free_shuffles(runs_by_key).hint("shuffle_hash"), "key"
    )
    schema = "key binary, row array<long>, first array<int>, content array<long>"
    hashed = checkpoint_and_free_shuffles(
        joined.mapInArrow(partial(_hash_run_windows, length), schema)
    )
    windows = filter_shared(
        hashed.select("key", inline(arrays_zip("row", "first", "content"))), "content"
    )

    shared = (
        runs.filter("copied")
        .select("key", "first", "windows")
        .union(windows.select("key", "first", lit(1)))
    )
    start = col("first").cast("long")
    return shared.select(
        "key", start.alias("start"), (start + col("windows") + length - 1).alias("end")
    )


def _find_anchor_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs of consecutive windows with the same anchor, with a content hash per run."""
    max_offset = 2 * length // 3
    for chunk in iter_chunks(batches, "data"):
        word_hashes, offsets = _hash_words(chunk["data"].to_pylist())
        min_hashes = substring_hashes(word_hashes, length - max_offset)
        covered = 1
        while covered <= max_offset:
            step = min(covered, max_offset + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        text_ids = sizes_to_group_ids(window_counts)
        run_starts = np.flatnonzero(run_start_mask(text_ids, min_hashes[starts]))
        columns = {
            "anchor": min_hashes[starts[run_starts]].view(np.int64),
            "content": np.add.reduceat(
                mix64(substring_hashes(word_hashes, length)[starts]), run_starts
            ).view(np.int64),
            "first": (starts[run_starts] - offsets[text_ids[run_starts]]).astype(
                np.int32
            ),
            "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
        }
        sizes = np.bincount(text_ids[run_starts], minlength=len(chunk))
        yield pa.record_batch(
            {"key": chunk["key"]}
            | {name: make_list_array(values, sizes) for name, values in columns.items()}
        )


def _hash_run_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the row id, starting word offset and hash of every window in each text's `runs`."""
    for chunk in iter_chunks(batches, "data"):
        word_hashes, offsets = _hash_words(chunk["data"].to_pylist())
        row_ids, run_starts, run_lengths = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        window_starts = concat_ranges(run_starts, run_lengths)
        text_ids = np.repeat(
            sizes_to_group_ids(chunk["runs"].value_lengths().to_numpy()), run_lengths
        )
        hashes = substring_hashes(word_hashes, length)[
            offsets[text_ids] + window_starts
        ].view(np.int64)
        sizes = np.bincount(text_ids, minlength=len(chunk))
        columns = {
            "row": np.repeat(row_ids, run_lengths),
            "first": window_starts.astype(np.int32),
            "content": hashes,
        }
        yield pa.record_batch(
            {"key": chunk["key"]}
            | {name: make_list_array(values, sizes) for name, values in columns.items()}
        )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte blocks and return the hashes with each text's offset into them."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
    boundaries = np.flatnonzero(
        run_start_mask((data == 32) | (data >= 9) & (data <= 13))
    )[1:]
    starts, ends = boundaries[::2], boundaries[1::2]
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    # The shift discards bytes read past the end of the word.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[block_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining), sizes_to_offsets(block_counts)[:-1]
    )
    return hashes, starts.searchsorted(
        sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    )
