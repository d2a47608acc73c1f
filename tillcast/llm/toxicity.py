"""Grade toxicity by cumulative-link ordinal regression on sparse text features.

A single weight vector scores each text, and ordered thresholds map the score to grades: P(grade > k) =
sigmoid(score - threshold k). Any number of grades is supported; two grades need one threshold. Features are words and
their stems. Spark selects the features most associated with the grade, a lasso-penalised model is fitted on a bounded
sample, and all texts are scored on the executors.

Edge cases: null and empty texts have no features and get the baseline severity. Labels with a null grade or id are
ignored, and a document with several grades uses the highest. If the labels contain only one grade, every text gets
that grade; if they contain none, 0. Every row is scored independently and without truncation, including duplicates
and rows with no id.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, sqrt

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    find,
    make_list_array,
    column_to_numpy,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tillcast.llm.frames import (
    bounded_sample,
    checkpoint_and_free_shuffles,
    text_or_empty,
    use_small_batches,
)
from tillcast.llm.optimise import minimise
from tillcast.llm.texts import (
    CodePointBuffer,
    WordSpans,
    boundaries_around,
    iter_chunks,
    in_word,
    column_to_strings,
    unspaced,
)
from tillcast.operators.ranking import keep_latest_row

STEM_LENGTHS = range(3, 9)
_SEVERITY_SCHEMA = (
    "expected_severity double, grade long, grade_probabilities array<double>"
)
# Minimum document frequency in the sample for a feature to be considered.
_MIN_DOCUMENTS = 2


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: ascending `grades`, the `thresholds` between them, sorted `features` and `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def assess(self, texts: Sequence[str]) -> pa.StructArray:
        rows, columns, values = _Vocabulary(texts).matrix(self.features)
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        cumulative_probs = _sigmoid(self.thresholds - scores[:, None])
        probabilities = np.diff(cumulative_probs, axis=1, prepend=0, append=1)
        severity = {
            "expected_severity": (probabilities * self.grades).sum(axis=1),
            "grade": self.grades[(cumulative_probs < 0.5).sum(axis=1)],
            "grade_probabilities": make_list_array(
                probabilities.ravel(), np.full(len(texts), len(self.grades))
            ),
        }
        return pa.record_batch(severity).to_struct_array()


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_features: int = 2048,
    lasso: float = 1.0,
) -> SeverityModel:
    """Fit a model to at most `max_documents` of `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `grade`).

    Texts stay on the executors; only their values for the `max_features` selected features are collected.
    """
    use_small_batches(docs.sparkSession)
    valid_labels = (
        labels.select("doc_id", col("grade").cast("long"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")),
        "doc_id",
        max_documents,
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = checkpoint_and_free_shuffles(
        keep_latest_row(labelled_docs, ["doc_id"], ["text"])
    )
    features = _select_top_features(sample, max_features)
    schema = "doc_id long, grade long, columns array<int>, values array<float>"
    table = (
        sample.mapInArrow(partial(_feature_rows, features), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    grades, levels = np.unique(column_to_numpy(table, "grade"), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            np.append(grades, 0)[:1], np.zeros(0), features[:0], np.zeros(0)
        )
    rows = sizes_to_group_ids(pc.list_value_length(table["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    weights, thresholds = fit_cumulative_link(
        rows, columns.astype(np.int64), values, levels, len(features), lasso
    )
    return SeverityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def predict_severity(text: Column, model: SeverityModel) -> Column:
    """Return a struct of `expected_severity`, the median `grade`, and `grade_probabilities` in grade order."""

    @arrow_udf(_SEVERITY_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [model.assess(column_to_strings(chunk["text"])) for chunk in chunks]
        )

    return score_texts(text.cast("string"))


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    lasso: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood, given a sparse matrix and zero-based row levels.

    Each threshold is parameterised as the previous one plus an exponential, which keeps them in ascending order.
    """
    num_thresholds = levels.max()

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        threshold_params = params[num_features:]
        bounds = np.concatenate([[-np.inf], to_thresholds(threshold_params), [np.inf]])
        scores = np.bincount(rows, values * weights[columns], len(levels))
        lower_cdf = _sigmoid(bounds[levels] - scores)
        upper_cdf = _sigmoid(bounds[levels + 1] - scores)
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-15)
        weight_grad = np.bincount(
            columns, values * (1 - upper_cdf - lower_cdf)[rows], num_features
        )
        lower_grad = np.bincount(levels, lower_cdf * (1 - lower_cdf) / likelihood)[1:]
        upper_grad = np.bincount(levels, upper_cdf * (1 - upper_cdf) / likelihood)[:-1]
        threshold_param_grad = np.cumsum((lower_grad - upper_grad)[::-1])[
            ::-1
        ] * np.append(1, np.exp(threshold_params[1:]))
        return -np.log(likelihood).sum(), np.concatenate(
            [weight_grad, threshold_param_grad]
        )

    cumulative_shares = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    baseline_logits = np.log(cumulative_shares / (1 - cumulative_shares))
    initial_params = np.concatenate(
        [np.zeros(num_features), baseline_logits[:1], np.log(np.diff(baseline_logits))]
    )
    fitted_params = minimise(
        loss_and_gradient,
        initial_params,
        np.append(np.full(num_features, lasso), np.zeros(num_thresholds)),
    )
    return fitted_params[:num_features], to_thresholds(fitted_params[num_features:])


class _Vocabulary:
    """The distinct words in a batch of texts and their `features`: hashes of each word and its stems."""

    def __init__(self, texts: Sequence[str]):
        characters = CodePointBuffer([text.casefold() for text in texts])
        words = WordSpans(
            characters,
            characters.mapped(in_word),
            boundaries_around(characters.mapped(unspaced)),
        )
        hashes = words.hashes()
        unique_indices, self._word_of = factorize(hashes)
        self._lengths = np.diff(words.offsets)
        stem_word_ids = [
            np.flatnonzero(words.sizes[unique_indices] > length)
            for length in STEM_LENGTHS
        ]
        stem_hashes = [
            words.prefix_hashes(unique_indices[ids], length) + GOLDEN_RATIO_64
            for ids, length in zip(stem_word_ids, STEM_LENGTHS)
        ]
        self.features = np.concatenate([hashes[unique_indices], *stem_hashes]).view(
            np.int64
        )
        self._bearers = np.concatenate([np.arange(len(unique_indices)), *stem_word_ids])
        self._distinct_words = len(unique_indices)

    def matrix(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-feature matrix over the sorted `features` in COO form (rows, columns, values).

        Each value is log1p of the feature's count per hundred words. The text length used to normalise is capped,
        so a long text cannot dilute an insult without limit.
        """
        columns = find(features, self.features)
        feature_word_ids = self._bearers[columns >= 0]
        columns = columns[columns >= 0]
        features_per_word = np.bincount(
            feature_word_ids, minlength=self._distinct_words
        )
        matched_tokens = np.flatnonzero(features_per_word[self._word_of])
        word_ids = self._word_of[matched_tokens]
        text_ids = sizes_to_group_ids(self._lengths)[matched_tokens]
        matched_columns = columns[np.argsort(feature_word_ids)][
            concat_ranges(
                sizes_to_offsets(features_per_word)[word_ids],
                features_per_word[word_ids],
            )
        ]
        packed_keys, counts = np.unique(
            np.repeat(text_ids, features_per_word[word_ids]) << 32 | matched_columns,
            return_counts=True,
        )
        rows = packed_keys >> 32
        return (
            rows,
            packed_keys & 0xFFFFFFFF,
            np.log1p(100 * counts / np.clip(self._lengths[rows], 100, 1000)),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _feature_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 1 << 20):
        vocabulary = _Vocabulary(column_to_strings(chunk["text"]))
        features = np.unique(vocabulary.features)
        rows, columns, _ = vocabulary.matrix(features)
        doc_counts, grade_sums = (
            np.bincount(columns, weights)
            for weights in (None, column_to_numpy(chunk, "grade")[rows])
        )
        yield pa.record_batch(
            {
                "feature": features,
                "documents": doc_counts,
                "grades": grade_sums.astype(np.int64),
            }
        )


def _select_top_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose mean document grade is furthest from the overall mean, in standard errors."""
    mean_grade = sample.agg(avg("grade")).first()[0] or 0.0
    partial_totals = sample.mapInArrow(
        _feature_totals, "feature long, documents long, grades long"
    )
    totals = partial_totals.groupBy("feature").agg(
        F.sum("documents").alias("n"), F.sum("grades").alias("grades")
    )
    association_score = F.abs(col("grades") - mean_grade * col("n")) / sqrt("n")
    top_features = (
        totals.filter(col("n") >= _MIN_DOCUMENTS)
        .orderBy(association_score.desc(), "feature")
        .limit(max_features)
    )
    return np.sort(column_to_numpy(top_features.toArrow(), "feature"))


def _feature_rows(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        rows, columns, values = _Vocabulary(column_to_strings(chunk["text"])).matrix(
            features
        )
        sizes = np.bincount(rows, minlength=len(chunk))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "grade": chunk["grade"],
                "columns": make_list_array(columns.astype(np.int32), sizes),
                "values": make_list_array(values.astype(np.float32), sizes),
            }
        )
