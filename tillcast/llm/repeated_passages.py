"""Exact substring deduplication: remove every byte in a fixed-length window that also occurs elsewhere in the corpus.

A window is repeated if its suffix shares a prefix of that length with a neighbour in a suffix array. A single array
over the whole corpus would run as one task, so the corpus is sharded such that identical windows are always co-located:

1. A window's *anchor* (minimiser) is the minimum hash of its substrings of a somewhat shorter length. Identical windows
   have identical anchors, so a window whose anchor occurs once is skipped. Hashes are only used for routing, so a
   collision cannot remove a byte.
2. Every other anchor gets a *route* (partition key) from one of its locations. Adjacent anchors in a duplicated passage
   pick the same location, so their windows are shuffled as one *piece*. A frequent anchor gets its own route.
3. Identical pieces are marked as repeated in full and deduplicated to one representative. A route that still has too
   many pieces is split by repeating from step 1 with longer anchors.
4. Routes are hash-partitioned into shards. Each shard trims windows whose own hash occurs once, which makes more pieces
   identical, then builds a suffix array over the representatives in external memory (`induced_sorting`).

Edge cases: a null text is treated as empty. Matches never cross text boundaries, but may overlap within a text. Every
row is a separate document, even if its `doc_id` is duplicated or null, so text is removed from both of two identical
rows. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    ifnull,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.arrays import (
    run_start_mask,
    factorize,
    make_list_array,
    column_to_numpy,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tillcast.llm.external_queue import ExternalPriorityQueue, Run, Workspace
from tillcast.llm.frames import (
    digest,
    salted_join_to_groups,
    row_key,
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    text_or_empty,
    use_small_batches,
    with_group_aggregates,
)
from tillcast.llm.induced_sorting import sort_suffixes, stored_text
from tillcast.llm.shared_passages import find_shared_spans
from tillcast.llm.texts import iter_chunks, substring_hashes
from tillcast.operators.evaluation import get_shared_dir

_PIECE_WINDOWS = 4096
# Keys that leave room for a row number in 64 bits sort much faster.
_SORT_KEY_BITS = 42


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affect the result.

    An anchor is frequent above `frequent_anchor` occurrences, and a route is split above `route_pieces` pieces.
    Shards hold about `shard_bytes` each, up to four shards per shuffle partition; beyond that they grow larger.
    Each shard's task keeps `memory_bytes` of queues in memory, processes `block_rows` rows at a time, and spills the
    rest to `spill_folder`, which defaults to the cluster's shared directory.
    """

    frequent_anchor: int = 256
    route_pieces: int = 8192
    shard_bytes: int = 1 << 21
    memory_bytes: int = 1 << 27
    block_rows: int = 1 << 16
    spill_folder: str | None = None


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated windows of `length` bytes from each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and the remaining bytes as
    `kept`. A span may end inside a character, so `kept` may not be valid UTF-8.

    A duplicated passage of short words can be under `length` bytes. If `passage_words` is set, the `shared` column
    lists the maximal spans, as word offsets into the input, of all passages of at least that many words that also occur
    in another row. This does not affect what is removed.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        row_key("text").alias("key"),
        text_or_empty().cast("binary").alias("data"),
    )
    annotated = _with_spans(
        texts,
        "spans",
        _find_repeated_spans(
            texts.select("key", "data"), length, length // 3, sharding
        ),
    )
    n_bytes = F.length("data").cast("long")
    remaining_bytes = _remove_spans(col("data"), col("spans"))
    columns = [
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    ]
    if passage_words is not None:
        annotated = _with_spans(
            annotated,
            "shared",
            find_shared_spans(texts.select("key", "data"), passage_words),
        )
        columns.append("shared")
    return annotated.select(columns)


def _with_spans(texts: DataFrame, name: str, spans: DataFrame) -> DataFrame:
    """Add column `name` with the merged `spans` for each text's key, or an empty array if there are none."""
    merged = checkpoint_and_free_shuffles(_merge_spans(spans)).withColumnRenamed(
        "spans", name
    )
    return texts.join(merged.hint("shuffle_hash"), "key", "left").withColumn(
        name, ifnull(name, array())
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, sharding: ShardingConfig
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) covering exactly the repeated windows. Anchors hash `length - slack` bytes."""
    all_pieces = checkpoint_and_free_shuffles(
        _pieces(texts, length, slack, sharding).withColumn("piece", digest(col("data")))
    )
    representative = any_value(struct("key", "start", "route", "data"))
    distinct_pieces = all_pieces.groupBy("piece").agg(
        count("*").alias("count"), representative.alias("witness")
    )
    distinct_pieces = checkpoint_and_free_shuffles(
        distinct_pieces.select("piece", "count", "witness.*")
    )
    piece_spans = all_pieces.select(
        "piece", "key", "start", (col("start") + F.length("data")).alias("end")
    )
    duplicates = distinct_pieces.filter(col("count") > 1).select("piece", "count")
    spans = salted_join_to_groups(
        piece_spans, duplicates, ["piece"], ["key", "start"]
    ).select("key", "start", "end")

    # A route in which every piece is a duplicate needs no further processing.
    routes = distinct_pieces.groupBy("route").agg(
        count("*").alias("count"),
        F.min("count").alias("fewest"),
        F.sum(F.length("data")).alias("bytes"),
    )
    is_oversized = (col("count") > sharding.route_pieces) & lit(slack > 0)
    routes = checkpoint_and_free_shuffles(
        routes.filter(col("fewest") == 1).withColumn("crowded", is_oversized)
    )
    bytes_by_oversized = dict(routes.groupBy("crowded").agg(F.sum("bytes")).collect())
    unresolved = salted_join_to_groups(
        distinct_pieces.drop("count"), routes, ["route"], ["piece"]
    )
    if False in bytes_by_oversized:
        n_shards = min(
            math.ceil(bytes_by_oversized[False] / sharding.shard_bytes),
            4 * get_shuffle_partitions(texts.sparkSession),
        )
        sharded = (
            unresolved.filter(~col("crowded"))
            .repartition(n_shards, "route")
            .sortWithinPartitions("route")
        )
        find_spans = partial(
            _find_shard_spans,
            length,
            sharding,
            sharding.spill_folder or get_shared_dir(texts.sparkSession),
        )
        spans = spans.union(
            sharded.select("key", "start", "data").mapInArrow(
                find_spans, "key binary, start long, end long"
            )
        )
    if True in bytes_by_oversized:
        skewed_pieces = checkpoint_and_free_shuffles(unresolved.filter("crowded"))
        relative_spans = _find_repeated_spans(
            skewed_pieces.select(col("piece").alias("key"), "data"),
            length,
            slack // 12,
            sharding,
        )
        with_offsets = relative_spans.toDF("piece", "low", "high").join(
            skewed_pieces, "piece"
        )
        spans = spans.union(
            with_offsets.select(
                "key", col("start") + col("low"), col("start") + col("high")
            )
        )
    return spans


def _pieces(
    texts: DataFrame, length: int, slack: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the pieces of text (`key`, `start`, `route`, `data`) that contain the windows with repeated anchors."""
    texts = texts.filter(F.length("data") >= length)
    schema = "key binary, anchor array<long>, first array<int>, windows array<short>, occurrences array<short>"
    anchors = checkpoint_and_free_shuffles(
        texts.mapInArrow(partial(_find_anchor_runs, length, slack), schema)
    )
    runs = anchors.select(
        "key", inline(arrays_zip("anchor", "first", "windows", "occurrences"))
    )
    location_hash = xxhash64("key", floor(col("first") / _PIECE_WINDOWS))
    routed_runs = with_group_aggregates(
        runs,
        ["anchor"],
        ["key", "first"],
        having=col("recurs"),
        recurs=F.sum("occurrences") > 1,
        route=when(count("*") > sharding.frequent_anchor, col("anchor")).otherwise(
            F.min(location_hash)
        ),
    )
    runs_by_key = routed_runs.groupBy("key").agg(
        sort_array(collect_set(struct("first", "windows", "route"))).alias("runs")
    )
    joined = texts.join(
        checkpoint_and_free_shuffles(runs_by_key).hint("shuffle_hash"), "key"
    )
    return joined.mapInArrow(
        partial(_extract_pieces, length),
        "key binary, start long, route long, data binary",
    )


def _find_anchor_runs(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's runs of consecutive windows that share an anchor, with the anchor's occurrence count per run."""
    for chunk in iter_chunks(batches, "data", 1 << 16):
        texts = chunk["data"].to_pylist()
        offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        hashes = substring_hashes(
            np.frombuffer(b"".join(texts), np.uint8), length - slack
        )
        min_hashes = hashes
        while (covered := len(hashes) - len(min_hashes) + 1) <= slack:
            step = min(covered, slack + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        # Count an occurrence when an anchor becomes the minimum and whenever it re-enters a window, as in periodic text.
        is_run_start = run_start_mask(min_hashes)
        is_run_start[offsets[:-1]] = True
        occurrence_positions = np.flatnonzero(
            is_run_start | (hashes[slack:] == min_hashes)
        )
        last_windows = offsets[1:] - length
        starts = np.flatnonzero(is_run_start)
        split_counts = -(-np.diff(starts, append=len(min_hashes)) // _PIECE_WINDOWS)
        starts = np.repeat(starts, split_counts) + _PIECE_WINDOWS * concat_ranges(
            np.zeros_like(split_counts), split_counts
        )
        text_indices = offsets.searchsorted(starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(min_hashes)), last_windows[text_indices] + 1
        )
        starts, ends, text_indices = (
            values[starts < ends] for values in (starts, ends, text_indices)
        )
        columns = {
            "anchor": min_hashes[starts].view(np.int64),
            "first": (starts - offsets[text_indices]).astype(np.int32),
            "windows": (ends - starts).astype(np.int16),
            "occurrences": np.maximum(
                occurrence_positions.searchsorted(ends)
                - occurrence_positions.searchsorted(starts),
                1,
            ).astype(np.int16),
        }
        run_counts = np.bincount(text_indices, minlength=len(texts))
        yield pa.record_batch(
            {"key": chunk["key"]}
            | {
                name: make_list_array(values, run_counts)
                for name, values in columns.items()
            }
        )


def _extract_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same route into pieces of bounded length, and extract them from their texts."""
    for chunk in iter_chunks(batches, "data", 1 << 20):
        run_starts, window_counts, routes = (
            field.to_numpy().astype(np.int64)
            for field in chunk["runs"].flatten().flatten()
        )
        text_indices = sizes_to_group_ids(chunk["runs"].value_lengths().to_numpy())
        is_group_start = run_start_mask(
            text_indices, routes, run_starts - sizes_to_offsets(window_counts)[:-1]
        )
        first_runs = np.flatnonzero(
            is_group_start
            | run_start_mask(
                (run_starts - run_starts[is_group_start][np.cumsum(is_group_start) - 1])
                // _PIECE_WINDOWS
            )
        )
        starts, text_indices, texts = (
            run_starts[first_runs],
            text_indices[first_runs],
            chunk["data"].to_pylist(),
        )
        ends = starts + np.add.reduceat(window_counts, first_runs) + length - 1
        data = [
            texts[index][start:end]
            for index, start, end in zip(
                text_indices.tolist(), starts.tolist(), ends.tolist()
            )
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_indices),
                "start": starts,
                "route": routes[first_runs],
                "data": data,
            }
        )


def _find_shard_spans(
    length: int,
    sharding: ShardingConfig,
    spill_folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's pieces, and yield the spans where suffixes share a prefix of `length` bytes."""
    with Workspace(
        spill_folder, sharding.memory_bytes, sharding.block_rows
    ) as workspace:
        blocks = []
        for pieces in _trim_to_candidate_windows(length, workspace, batches):
            unique_indices, codes = factorize(column_to_numpy(pieces, "data"))
            duplicates = pieces.filter(np.bincount(codes)[codes] > 1)
            yield _to_text_spans(duplicates, 0, column_to_numpy(duplicates, "size"))
            blocks += map(
                workspace.keep,
                iter_chunks([pieces.take(unique_indices)], "data", sharding.block_rows),
            )

        repeated_windows = ExternalPriorityQueue(workspace)
        for rows in sort_suffixes(
            stored_text(
                (block.read()["data"].to_pylist() for block in blocks), workspace
            ),
            workspace,
        ):
            max_lcp = np.maximum(
                column_to_numpy(rows, "lcp"), column_to_numpy(rows, "lcp_next")
            )
            repeated_windows.push(
                pa.record_batch(
                    {"key": column_to_numpy(rows, "position")[max_lcp >= length]}
                )
            )
        for pieces, rel_starts, rel_ends in _iter_covered_spans(
            length, repeated_windows, blocks
        ):
            yield _to_text_spans(pieces, rel_starts, rel_ends)


def _to_text_spans(
    pieces: pa.RecordBatch, rel_starts: np.ndarray | int, rel_ends: np.ndarray
) -> pa.RecordBatch:
    """Convert piece-relative offsets to spans in the source texts."""
    starts = column_to_numpy(pieces, "start")
    return pa.record_batch(
        {"key": pieces["key"], "start": starts + rel_starts, "end": starts + rel_ends}
    )


def _trim_to_candidate_windows(
    length: int, workspace: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Trim a shard's pieces to the windows with a duplicate hash. No others can repeat, and suffix sorting is costly."""
    hash_queue = ExternalPriorityQueue(workspace)
    candidate_windows = ExternalPriorityQueue(workspace)
    blocks = []
    offsets = np.zeros(1, np.int64)
    for chunk in iter_chunks(batches, "data", 4 * workspace.block_rows):
        sizes = pc.binary_length(chunk["data"])
        blocks.append(
            workspace.keep(
                chunk.take(np.arange(len(chunk))).append_column("size", sizes)
            )
        )
        offsets = offsets[-1] + sizes_to_offsets(sizes.to_numpy() + 1)
        windows = concat_ranges(offsets[:-1], sizes.to_numpy() - length + 1)
        hashes = substring_hashes(
            np.frombuffer(b"\0".join(chunk["data"].to_pylist()), np.uint8), length
        )
        keys = hashes[windows - offsets[0]].view(np.int64) >> (64 - _SORT_KEY_BITS)
        hash_queue.push(pa.record_batch({"key": keys, "window": windows}))

    keys = windows = np.zeros(0, np.int64)
    for rows in hash_queue.drain():
        keys = np.append(keys[-1:], column_to_numpy(rows, "key"))
        windows = np.append(windows[-1:], column_to_numpy(rows, "window"))
        is_duplicate = ~run_start_mask(keys)
        candidate_windows.push(
            pa.record_batch({"key": windows[is_duplicate | np.roll(is_duplicate, -1)]})
        )

    for pieces, rel_starts, rel_ends in _iter_covered_spans(
        length, candidate_windows, blocks
    ):
        data = [
            text[start:end]
            for text, start, end in zip(
                pieces["data"].to_pylist(), rel_starts.tolist(), rel_ends.tolist()
            )
        ]
        starts = column_to_numpy(pieces, "start") + rel_starts
        yield pa.record_batch(
            {
                "key": pieces["key"],
                "start": starts,
                "data": data,
                "size": rel_ends - rel_starts,
            }
        )


def _iter_covered_spans(
    length: int, queue: ExternalPriorityQueue, blocks: list[Run]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the spans covered by the queued windows, as pieces with piece-relative start and end offsets.

    Window positions are offsets into the concatenated pieces in `blocks`, each taking `size` bytes plus one separator.
    """
    offsets = np.zeros(1, np.int64)
    for pieces in (block.read() for block in blocks):
        offsets = offsets[-1] + sizes_to_offsets(column_to_numpy(pieces, "size") + 1)
        if window_batches := [
            column_to_numpy(rows, "key") for rows in queue.drain(offsets[-1])
        ]:
            windows = np.concatenate(window_batches)
            is_span_start = np.diff(windows, prepend=-length - 1) > length
            starts = windows[is_span_start]
            ends = windows[np.roll(is_span_start, -1)] + length
            piece_indices = offsets.searchsorted(starts, "right") - 1
            yield pieces.take(piece_indices), starts - offsets[
                piece_indices
            ], ends - offsets[piece_indices]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > ifnull(prev_max_end, lit(-1)))
        .withColumn("span_no", count_if("opens").over(window_spec))
        .groupBy("key", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. `array_join` requires strings, and the binary/string casts are lossless."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
