"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    exists,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tillcast.llm import (
    decontamination,
    html_extraction,
    html_labels,
    language_id,
    mixing,
    near_duplicates,
    nearest_neighbours,
    repeated_passages,
    secret_scan,
    token_store,
    toxicity,
)
from tillcast.llm.frames import checkpoint_and_free_shuffles
from tillcast.operators.evaluation import new_work_dir

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = checkpoint_and_free_shuffles(nearest_neighbours.build_index(vectors))
    return nearest_neighbours.search_index(
        index, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(0.85)
    ).drop("text_hash")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes.

    `n_shared_words` counts its words in passages of over 50 words shared with another document, removed or not.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = repeated_passages.remove_repeats(docs, length=400, passage_words=51)
    shared_words = aggregate(
        "shared", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        shared_words.alias("n_shared_words"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of rule findings, plus all rule and model spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.train_models(secret_scan.build_labelled_samples(docs))
    )
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ],
        sha2(format_findings(filter_findings(*rule_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`, with its source's size and target."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum item coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.covered")).alias("coverage"),
        exists("leaks", lambda leak: leak.reparameterised).alias("reparameterised"),
        array_join("leaks.item_id", ",").alias("items"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and grade, on the scale of the `toxic` label column."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_severity_model(
        docs, labels.select("doc_id", col("toxic").alias("grade"))
    )
    predictions = docs.select(
        "doc_id", toxicity.predict_severity(col("text"), model).alias("severity")
    )
    is_toxic = col("severity.grade") > 0
    return predictions.select(
        "doc_id",
        is_toxic.alias("toxic"),
        "severity.expected_severity",
        "severity.grade",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, marked `held_out`, are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    language = language_id.detect_language(
        col("text"), language_id.train_language_models(docs.filter(~is_held_out))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("found")
    )
    return (
        predictions.select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
        .drop("characters")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = html_extraction.train_extractor(html_labels.build_labelled_pages(pages))
    text = array_join(html_extraction.main_blocks(col("html"), model), " ")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    return round_trip_token_store(read_corpus_table(spark, data_dir, "documents"))


def round_trip_token_store(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (by default to a new shared directory) and return each document's offset, size and checksum."""
    path = path or new_work_dir(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_store.write_tokens(docs, path, tokenizer_path, END_ID, by_word=True)
    return token_store.read_tokens(docs.sparkSession, path, packed=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
        lit(path).alias("store"),
    )
