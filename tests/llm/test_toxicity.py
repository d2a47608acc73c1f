"""Tests for the toxicity severity model. The insults in this file are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.toxicity import (
    fit_cumulative_link,
    predict_severity,
    train_severity_model,
)

LABEL_SCHEMA = "doc_id long, grade long"
INSULTS = ["", "grumble", "snarkwit", "blightmonger"]


def collect_severity_predictions(docs, model) -> list:
    return docs.select(
        "*", predict_severity(col("text"), model).alias("found")
    ).collect()


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(20_000, 3))
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    fitted = fit_cumulative_link(rows, columns, features.ravel(), labels, 3, lasso=0.0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.07)
    assert list(
        np.sign(
            fit_cumulative_link(
                rows, columns, features.ravel(), labels, 3, lasso=300.0
            )[0]
        )
    ) == [1, -1, 0]


def test_model_learns_four_grades_and_generalizes_to_unseen_suffixes(spark):
    def make_text(n: int, suffix: str) -> str:
        return " ".join(
            [
                generate_text(n, random.Random(n).randint(20, 90)),
                *[INSULTS[n % 4] + suffix] * 2 * (n % 4 > 0),
            ]
        )

    train_docs = make_documents(
        spark, [(n, make_text(n, ["s", "ing", "ed"][n % 3])) for n in range(400)]
    )
    model = train_severity_model(
        train_docs,
        make_df(spark, [(n, n % 4) for n in range(400)], LABEL_SCHEMA),
        max_documents=300,
    )
    for row in collect_severity_predictions(
        make_documents(spark, [(n, make_text(n, "ers")) for n in range(400, 500)]),
        model,
    ):
        assert row.found.grade == row.doc_id % 4
        assert row.found.expected_severity == pytest.approx(
            np.dot(row.found.grade_probabilities, range(4))
        )
        assert sum(row.found.grade_probabilities) == pytest.approx(1)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_severity_model(
        docs, labels.filter("doc_id % 4 > 0").withColumnRenamed("toxic", "grade")
    )
    rows = collect_severity_predictions(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    assert np.mean([row.found.grade for row in rows if row.toxic]) > 0.9
    assert np.mean([row.found.grade for row in rows if not row.toxic]) < 0.005


@pytest.mark.parametrize(
    ("labels", "grades"),
    [
        ([], {0}),
        ([(905, 2), (905, 1), (None, 0), (906, None), (77, 0)], {2}),
        ([(900, 0), (904, 0), (906, 3)], {0}),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels, grades):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = collect_severity_predictions(
        docs,
        train_severity_model(
            docs, with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA))
        ),
    )
    assert len(rows) == len(make_edge_case_rows())
    assert {row.found.grade for row in rows} == grades


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        collect_severity_predictions(
            empty_df,
            train_severity_model(empty_df, make_df(spark, [(1, 1)], LABEL_SCHEMA)),
        )
        == []
    )
