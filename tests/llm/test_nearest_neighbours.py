import numpy as np
import pytest

from tests.llm.corpus import make_df, with_conflicting_columns
from tillcast.llm import queries
from tillcast.llm.frames import checkpoint_and_free_shuffles
from tillcast.llm.nearest_neighbours import build_index, search_index

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list, ids: np.ndarray, vectors: np.ndarray, k: int = 5
) -> float:
    """Compute recall@k for query IDs divisible by 50. A hit must also have the exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = {(row.query_id, row.vec_id): row.score for row in results}
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        cosines = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        for neighbour_idx in [
            idx for idx in np.lexsort((ids, -cosines))[: k + 1] if idx != query_idx
        ][:k]:
            hits.append(
                scores.get((ids[query_idx], ids[neighbour_idx]))
                == pytest.approx(cosines[neighbour_idx], abs=1e-12)
            )
    assert len(results) == len(hits)
    return np.mean(hits)


def test_saved_index_finds_neighbours_among_noise_clusters_and_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    vectors[::3] = vectors[1]
    vectors[1::5] = vectors[2] + 0.02 * rng.normal(size=(1200, 32))
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    build_index(vectors_df, shard_values=1 << 16).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    shards = index.select("ids", "layer_sizes").collect()
    assert sorted(vec_id for shard in shards for vec_id in shard.ids) == list(
        range(6000)
    )
    assert len(shards) == 3 and all(len(shard.layer_sizes) > 1 for shard in shards)
    results = search_index(
        index, vectors_df.where("vec_id % 50 = 0"), k=5, beam=64, block_values=1500
    ).collect()
    assert compute_recall(results, np.arange(6000), vectors) >= 0.97


def test_query_meets_recall_target(spark, medium_data):
    embeddings = queries.read_corpus_table(spark, medium_data, "embeddings").toPandas()
    results = queries.nearest_vectors(spark, medium_data).collect()
    assert (
        compute_recall(
            results,
            embeddings.vec_id.to_numpy(),
            np.stack(embeddings.embedding).astype(float),
        )
        >= 0.99
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    results_df = search_index(
        checkpoint_and_free_shuffles(build_index(vectors_df)),
        vectors_df.where("vec_id = 0 or vec_id >= 10"),
        k=5,
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 0.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df, k=5).collect() == []
