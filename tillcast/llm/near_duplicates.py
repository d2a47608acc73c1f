"""Group near-duplicate documents with LSH banding, verifying every match on the full shingle sets.

1. Compute a sketch for each document. Documents with identical shingle sets are deduplicated to one representative.
2. Hash each band of a sketch to a bucket. Documents that share a bucket are candidates.
3. Group candidates by `home`, the smallest id in any of their buckets, and compare them in *tiles* (comparison groups
   of bounded size). A tile emits a spanning forest of its matches, never all pairs. This connects nearly everything.
4. Where a bucket still spans multiple components, compare its documents in additional tiles until every pair in it
   is either connected or has been compared. No bucket is capped and no match between candidates is lost.

Cost is linear in the size of a duplicate group, however large. The same holds for pages that share a template: before
large comparisons, step 4 applies an exact filter that prunes documents with too many unique shingles. Only documents
that share buckets and nearly all their shingles without matching cost more, and that work is spread over as many tiles
as needed.

Edge cases: a null text or one without words has an empty shingle set and matches nothing. Rows that share a `doc_id`
are deduplicated to the text with the greatest hash. Rows with a null id are ignored. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    mix64,
    column_to_numpy,
    sizes_to_offsets,
    sizes_to_group_ids,
)
from tillcast.llm.frames import (
    salted_join_to_groups,
    checkpoint_and_free_shuffles,
    text_or_empty,
    use_small_batches,
    with_group_aggregates,
)
from tillcast.llm.similarity_sketch import build_shingle_sets, compute_sketches
from tillcast.llm.texts import iter_chunks, column_to_strings
from tillcast.operators.components import with_connected_components
from tillcast.operators.joins import join_without_broadcast
from tillcast.operators.ranking import keep_latest_row

_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, buckets array<long>"
# A slice is half a tile: from about 256 short documents down to four long ones.
_SLICE_SHINGLES = 1 << 16
_LIGHTEST = _SLICE_SHINGLES // 256
_HEAVIEST = _SLICE_SHINGLES // 4
_LARGE_COMPONENT_SIZE = 64
# Above this many tiles per document, it is cheaper to prune by shingle frequency first.
_CROWDED_SLICES = 16
_COLUMN_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.

    Each of the `bands` is as long as possible, provided that a pair exactly at the threshold shares no band with a
    probability of at most `miss_probability`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    miss_probability: float = 1e-6

    @property
    def band_length(self) -> int:
        min_collision_prob = 1 - self.miss_probability ** (1 / self.bands)
        return max(
            1, math.floor(math.log(min_collision_prob, min(self.threshold, 0.95)))
        )

    def is_reached(self, intersection, union):
        """Check whether set sizes (arrays or columns) meet the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document (`doc_id`, `text`).

    `component_id` is the smallest id in the connected component, and `kept` is true for that document. `text_hash`
    identifies which text was used for a duplicated id.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("text_hash", _text_hash())
    sketches = checkpoint_and_free_shuffles(
        keep_latest_row(
            texts.mapInArrow(partial(_sketch_documents, similarity), _SKETCH_SCHEMA),
            ["doc_id"],
            ["text_hash"],
        )
    )
    representative = min_by(
        struct("doc_id", "text_hash", "n_shingles", "buckets"), "doc_id"
    )
    distinct_sets = sketches.groupBy("fingerprint").agg(
        count("*").alias("count"), representative.alias("first")
    )
    distinct_sets = checkpoint_and_free_shuffles(
        distinct_sets.select("fingerprint", "count", "first.*")
    )
    labelled_sets = join_without_broadcast(
        distinct_sets,
        _find_candidate_components(distinct_sets, texts, similarity),
        "doc_id",
        "left",
    )
    set_components = checkpoint_and_free_shuffles(
        labelled_sets.select(
            "fingerprint",
            "count",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )
    component = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    grouped = salted_join_to_groups(
        sketches, set_components, ["fingerprint"], ["doc_id"]
    )
    is_kept = component == col("doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, plus all rows with a null id, preserving the columns of `docs`."""
    kept_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    keyed = docs.select(
        col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        struct("*").alias("row"),
    )
    deduplicated = keyed.join(
        kept_keys.hint("shuffle_hash"), ["doc_id", "text_hash"]
    ).dropDuplicates(["doc_id", "text_hash"])
    return deduplicated.select("row.*").union(docs.filter(isnull("doc_id")))


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _sketch_documents(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bands = similarity.bands
    n_bins = similarity.bands * similarity.band_length
    for chunk in iter_chunks(batches, "text"):
        shingles, sizes = build_shingle_sets(
            column_to_strings(chunk["text"]), similarity.shingle_words
        )
        bin_hashes = mix64(
            compute_sketches(shingles, sizes, n_bins)[sizes > 0]
            + np.arange(n_bins, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        buckets = (
            bin_hashes.reshape(-1, similarity.band_length).sum(axis=1).view(np.int64)
        )
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "buckets": make_list_array(buckets, n_bands * (sizes > 0)),
            }
        )


def _find_candidate_components(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id` and `component_id` of every candidate."""
    doc_buckets = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    bucket_members = checkpoint_and_free_shuffles(
        with_group_aggregates(
            doc_buckets,
            ["bucket"],
            ["doc_id"],
            col("count") > 1,
            leader=F.min("doc_id"),
        )
    )
    weight = least(greatest("n_shingles", lit(_LIGHTEST)), lit(_HEAVIEST))
    home_groups = bucket_members.groupBy("doc_id").agg(F.min("leader").alias("home"))
    doc_weights = distinct_sets.select(
        "doc_id", "text_hash", "n_shingles", weight.alias("weight")
    )
    home_groups = join_without_broadcast(home_groups, doc_weights, "doc_id")
    candidates = checkpoint_and_free_shuffles(
        with_group_aggregates(home_groups, ["home"], ["doc_id"], slices=_slice_count())
    )
    candidate_keys = candidates.select("doc_id", "text_hash").hint("shuffle_hash")
    texts = checkpoint_and_free_shuffles(
        texts.join(candidate_keys, ["doc_id", "text_hash"]).dropDuplicates(
            ["doc_id", "text_hash"]
        )
    )

    components = checkpoint_and_free_shuffles(
        with_connected_components(
            candidates,
            "doc_id",
            _find_similarity_edges(
                _assign_primary_tiles(candidates), texts, similarity
            ),
        )
    )
    labels = components.select("doc_id", col("component").alias("label"))
    comparisons = _with_slice_counts(
        _plan_remaining_comparisons(components, bucket_members)
    )
    large_comparisons = comparisons.filter(
        least("slices", "other_slices") > _CROWDED_SLICES
    )
    if not large_comparisons.isEmpty():
        texts_to_check = join_without_broadcast(
            texts, large_comparisons, "doc_id", "left_semi"
        )
        unmatchable = join_without_broadcast(
            large_comparisons,
            _find_unmatchable_texts(texts_to_check, components, similarity),
            "doc_id",
        )
        comparisons = _with_slice_counts(
            join_without_broadcast(
                comparisons, unmatchable, ["doc_id", "other"], "left_anti"
            )
        )
    remaining_edges = _find_similarity_edges(
        join_without_broadcast(_meeting_tiles(comparisons), labels, "doc_id"),
        texts,
        similarity,
    )
    merged = checkpoint_and_free_shuffles(
        with_connected_components(labels, "label", remaining_edges)
    )
    final_components = with_group_aggregates(
        merged, ["component"], ["doc_id"], component_id=F.min("doc_id")
    )
    return final_components.select("doc_id", "component_id")


def _slice_count() -> Column:
    return ceil(F.sum("weight") / _SLICE_SHINGLES)


def _slice(seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col("slices"))


def _assign_primary_tiles(candidates: DataFrame) -> DataFrame:
    """Assign one tile per `home` group. Large groups are sliced with two hash seeds so that edges connect their tiles."""
    first_tile, second_tile = (
        xxhash64("home", lit(seed), _slice(seed)) for seed in (0, 1)
    )
    tiles = when(col("slices") > 1, array(first_tile, second_tile)).otherwise(
        array(first_tile)
    )
    return candidates.select(
        "doc_id", col("doc_id").alias("label"), explode(tiles).alias("tile")
    )


def _plan_remaining_comparisons(
    components: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Plan the comparisons still needed for every pair in a bucket to be either connected or compared.

    Documents are grouped by `party`: each large component forms one group, as does the remainder of each `home` group.
    A document is compared with every `other` group in its buckets, and with its own `party` only if that is the
    remainder of a `home` group that was split into slices.
    """
    with_size_flag = with_group_aggregates(
        components, ["component"], ["doc_id"], large=count("*") > _LARGE_COMPONENT_SIZE
    )
    doc_groups = with_size_flag.select(
        "doc_id",
        "weight",
        "component",
        xxhash64(
            "large", when(col("large"), col("component")).otherwise(col("home"))
        ).alias("party"),
        (~col("large") & (col("slices") > 1)).alias("unmeasured"),
    )
    unresolved_members = with_group_aggregates(
        checkpoint_and_free_shuffles(
            join_without_broadcast(bucket_members, doc_groups, "doc_id")
        ),
        ["bucket"],
        ["doc_id"],
        having=col("divided"),
        divided=F.min("component") < F.max("component"),
        others=collect_set("party"),
    )
    return (
        unresolved_members.groupBy("doc_id", "weight", "party", "unmeasured")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
        .select(
            "doc_id", "weight", "party", "unmeasured", explode("others").alias("other")
        )
        .filter(col("unmeasured") | (col("other") != col("party")))
    )


def _find_unmatchable_texts(
    texts: DataFrame, sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ids of texts that would miss the threshold even if one other text contained all their shared shingles."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            shingles, set_sizes = build_shingle_sets(
                column_to_strings(chunk["text"]), similarity.shingle_words
            )
            distinct, first_indices, doc_counts = np.unique(
                shingles.view(np.int64), return_index=True, return_counts=True
            )
            first_doc_ids = chunk["doc_id"].take(
                sizes_to_group_ids(set_sizes)[first_indices]
            )
            yield pa.record_batch(
                {"shingle": distinct, "holders": doc_counts, "doc_id": first_doc_ids}
            )

    partial_counts = texts.select("doc_id", "text").mapInArrow(
        count_shingles, "shingle long, holders long, doc_id long"
    )
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = join_without_broadcast(
        doc_frequencies.filter(col("holders") == 1).groupBy("doc_id").count(),
        sizes,
        "doc_id",
    )
    size = col("n_shingles")
    return unique_counts.filter(
        ~similarity.is_reached(size - col("count"), size)
    ).select("doc_id")


def _with_slice_counts(meetings: DataFrame) -> DataFrame:
    """Add the slice counts for a document's side of each comparison (`slices`) and the other side (`other_slices`)."""
    meetings = checkpoint_and_free_shuffles(
        meetings.select("doc_id", "weight", "party", "other")
    )
    slice_counts = checkpoint_and_free_shuffles(
        meetings.groupBy("party", "other").agg(
            count("*").alias("count"), _slice_count().alias("slices")
        )
    )
    other_slice_counts = slice_counts.select("other", "party", "slices").toDF(
        "party", "other", "other_slices"
    )
    slice_counts = join_without_broadcast(
        slice_counts, other_slice_counts, ["party", "other"]
    )
    return checkpoint_and_free_shuffles(
        salted_join_to_groups(meetings, slice_counts, ["party", "other"], ["doc_id"])
    )


def _meeting_tiles(meetings: DataFrame) -> DataFrame:
    """Assign one tile to each pair of slices from the two groups being compared."""
    slice_pairs = meetings.withColumn(
        "other_slice", explode(sequence(lit(0), col("other_slices") - 1))
    )
    own_key = xxhash64("party", _slice())
    other_key = xxhash64("other", "other_slice")
    return slice_pairs.select(
        "doc_id",
        xxhash64(least(own_key, other_key), greatest(own_key, other_key)).alias("tile"),
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the `label`s of matching documents within each `tile`."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        labels = column_to_numpy(tile, "label")
        roots = _find_component_roots(
            _linked(
                *build_shingle_sets(
                    column_to_strings(tile["text"]), similarity.shingle_words
                ),
                similarity,
            )
        )
        return pa.table({"a": labels[roots], "b": labels}).filter(
            labels[roots] != labels
        )

    tile_texts = join_without_broadcast(tiles, texts, "doc_id").select(
        "tile", "label", "text"
    )
    return tile_texts.groupBy("tile").applyInArrow(
        lambda tile: build_spanning_forest(tile.sort_by("label")), "a long, b long"
    )


def _linked(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the adjacency matrix of sets that meet the threshold. Only shared shingles can add to an intersection."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    rows = sizes_to_group_ids(sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = np.count_nonzero(counts > 1)
    for start in range(0, n_shared, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(n_shared - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return similarity.is_reached(intersections, sizes[:, None] + sizes - intersections)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index reachable from each row of an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        roots
        != (
            min_roots := np.where(adjacency, roots, roots[:, None])
            .min(axis=1)
            .clip(max=roots)
        )
    ).any():
        roots = min_roots[min_roots]
    return roots
