"""Build a token store from raw documents: language filtering, near-deduplication, decontamination, mixing, encoding.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including any extra ones. Texts are never truncated, and empty input produces empty
output.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import decontamination, language_id, mixing, near_duplicates, queries
from tillcast.operators.evaluation import new_work_dir
from tillcast.session import build_session
from tillcast.sources import filesystem


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the documents' own labels and drop texts that match no known language.

    Texts that are null, empty or contain no letters are also dropped. A missing label does not cause a row to be
    dropped, and duplicate rows get the same result.
    """
    return language_id.drop_rejected(docs, language_id.train_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (linked by five-word shingle similarity >= 0.8).

    Rows that share an id are deduplicated to one. Rows with a null id or no words are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, verbatim or with different slot values.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Upsampled copies keep their `doc_id`.

    A null source is treated as its own source, null text counts as zero words, and duplicate rows count separately.
    """
    return mixing.mix_sources(docs, queries.MIX_CONFIG)


def write_token_store(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's position, checksum and store path.

    Every row is stored, including rows with a duplicate or null id. Null text is stored as just the end token id.
    """
    return queries.round_trip_token_store(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_store),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    Pass the `work_folder` of an interrupted run to resume it, skipping completed stages.
    """
    work_folder = work_folder or new_work_dir(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _get_or_compute_stage(
            spark, f"{work_folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(path)
    return docs


def _get_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a successful attempt in `folder`, computing and writing one if none exists."""
    attempts = filesystem.list_names(spark, folder)
    for attempt in attempts:
        if filesystem.exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return f"{folder}/{attempt}"
    path = f"{folder}/attempt-{len(attempts) + 1}"
    compute().write.parquet(path)
    return path


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).groupBy("store").sum("n_tokens").show(
        truncate=False
    )
