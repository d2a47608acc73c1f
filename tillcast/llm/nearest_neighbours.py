"""Approximate nearest neighbour search by cosine similarity, using one small-world graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. The index is a table with
one row of flat arrays per shard and can be stored as Parquet. Each block of queries is run against every shard.
Candidates are rescored in double precision on the original vectors, then merged into a global top k.

Edge cases: rows with a null id are ignored, as are vectors that are null, zero or have a null or non-finite component.
Vectors are compared only with those of the same dimension. Identical vectors share a node, which lists all their ids.
Ties go to the smaller id. An id with several vectors is ranked by its best score. Empty input gives empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillcast.llm.arrays import (
    run_start_mask,
    column_to_numpy,
    sizes_to_offsets,
    concat_ranges,
)
from tillcast.llm.frames import checkpoint_and_free_shuffles
from tillcast.llm.small_world import Graph
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.ranking import top_n_per_key

_SHARD_SCHEMA = (
    "dimension int, shard long, degree long, layer_sizes array<long>, neighbours array<int>, "
    "vectors array<double>, id_offsets array<long>, ids array<long>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 19, degree: int = 16, beam: int = 100
) -> DataFrame:
    """Index every valid row of `vectors` (`vec_id`, `embedding`), in shards of about `shard_values` vector components.

    Every query searches every shard, so larger shards make searches cheaper, but need a wider beam for equal recall.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_scaled_matrix(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        node_id_pairs = np.unique(
            np.column_stack(
                [np.argsort(permutation)[inverse], column_to_numpy(rows, "vec_id")]
            ),
            axis=0,
        )
        graph = Graph.build(_l2_normalise(unique_vectors), degree, beam)
        arrays = {
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "vectors": unique_vectors.ravel(),
            "id_offsets": sizes_to_offsets(np.bincount(node_id_pairs[:, 0])),
            "ids": node_id_pairs[:, 1],
        }
        metadata = {
            "dimension": rows["dimension"][:1],
            "shard": rows["shard"][:1],
            "degree": [degree],
        }
        return pa.table(metadata | {name: [values] for name, values in arrays.items()})

    return (
        _partition_vectors(vectors, shard_values, "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 200,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query (`vec_id`, `embedding`), excluding the query itself.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the cosine similarity as `score`. `index` is read more than
    once, so pass a stored or checkpointed one. A wider `beam` improves recall but takes longer.
    """
    query_blocks = _partition_vectors(queries, block_values, "block")
    max_shard_ids = index.groupBy("dimension").agg(F.max("shard").alias("last"))
    max_block_ids = query_blocks.groupBy("dimension").agg(F.max("block").alias("last"))
    cogroup_inputs = [
        df.join(broadcast_if_small(max_ids), "dimension")
        .withColumn(partition_col, explode(sequence(lit(0), "last")))
        .groupBy("dimension", "shard", "block")
        for df, max_ids, partition_col in (
            (index, max_block_ids, "block"),
            (query_blocks, max_shard_ids, "shard"),
        )
    ]

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard, query_block, k, max(beam, k + 1))
            if len(shard) and len(query_block)
            else []
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    candidates = (
        cogroup_inputs[0]
        .cogroup(cogroup_inputs[1])
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_key(
        best_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    vectors: DataFrame, values_per_partition: int, partition_col: str
) -> DataFrame:
    """Return the valid vectors with their `dimension` and a per-dimension hash partition id in `partition_col`."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = typed.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    valid = valid.withColumn("dimension", size("embedding"))
    partition_counts = valid.groupBy("dimension").agg(
        ceil(F.sum("dimension") / values_per_partition).alias("parts")
    )
    joined = valid.join(
        broadcast_if_small(checkpoint_and_free_shuffles(partition_counts)), "dimension"
    )
    return joined.withColumn(
        partition_col, pmod(xxhash64("vec_id"), col("parts"))
    ).drop("parts")


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two. This preserves cosines and keeps the squares in range."""
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    layer_sizes, neighbours, vectors, id_offsets, ids = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "id_offsets", "ids")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(
        _l2_normalise(vectors), shard["degree"][0].as_py(), layer_sizes, neighbours
    )
    norms = _l2_norms(vectors)
    # Only a node's smallest ids can make the top k. Take k + 1, since one may be the query's own id.
    candidate_counts = np.minimum(np.diff(id_offsets), k + 1)
    for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
        batch = query_block.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_scaled_matrix(batch)
        results = graph.search(_l2_normalise(query_vectors), beam)
        query_indices = np.nonzero(results >= 0)[0]
        nodes = results[results >= 0]
        scores = (query_vectors[query_indices] * vectors[nodes]).sum(axis=1) / (
            _l2_norms(query_vectors)[query_indices] * norms[nodes]
        )
        query_ids = column_to_numpy(batch, "vec_id")[query_indices].repeat(
            candidate_counts[nodes]
        )
        scores = scores.repeat(candidate_counts[nodes])
        vec_ids = ids[concat_ranges(id_offsets[nodes], candidate_counts[nodes])]
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[vec_ids[order] != query_ids[order]]
        query_starts = np.flatnonzero(run_start_mask(query_ids[order]))
        top_k = order[
            concat_ranges(
                query_starts, np.minimum(np.diff(query_starts, append=len(order)), k)
            )
        ]
        yield pa.record_batch(
            [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
        )
