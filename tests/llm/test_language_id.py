import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.language_id import (
    drop_rejected,
    detect_language,
    train_language_models,
)

ALPHABETS = {"en": "aeioubdfgklmnprstv", "el": "αειουβδκλμ", "xx": "aeiqxzwy"}


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    counts = [
        Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_ngrams(train_text, order)
        )
    ]
    while len(counts) < order:
        counts.append(Counter(ngram[1:] for ngram in counts[-1]))

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65536
        ngram_counts = counts[order - len(ngram)]
        n1, n2 = (1 + list(ngram_counts.values()).count(count) for count in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n, 60, alphabet), lang)
        for n, (lang, alphabet) in enumerate([*ALPHABETS.items()] * 100)
    ]
    return train_language_models(
        with_conflicting_columns(
            make_documents(spark, [*rows, *make_edge_case_rows()])
        ),
        order=3,
    )


def collect_language_predictions(docs, model) -> list:
    return [
        row[0] for row in docs.select(detect_language(col("text"), model)).collect()
    ]


def test_cross_entropy_matches_reference_implementation(spark):
    train_texts = [generate_text(n, 30, "abcé") + ". Ab-12!" for n in range(6)]
    model = train_language_models(make_documents(spark, list(enumerate(train_texts))))
    texts = [generate_text(9, 12, "abcé"), "Unseen 7 letters", "a"]
    assert model.cross_entropies(texts)[0][:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, 5) for text in texts], 1e-5
    )


def test_language_retains_all_ngrams_despite_many_rare_labels(spark):
    train_texts = [generate_text(n, 400) for n in range(5)]
    rare_label_rows = [(100 + n, generate_text(n, 2), f"rare-{n}") for n in range(300)]
    model = train_language_models(
        make_documents(spark, [*enumerate(train_texts), *rare_label_rows])
    )
    text = generate_text(9, 4)
    assert model.cross_entropies([text])[0][0, 0] == pytest.approx(
        reference_cross_entropy(train_texts, text, 5), 1e-5
    )
    expected_ngrams = {
        ngram[start:]
        for train_text in train_texts
        for ngram in extract_ngrams(train_text, 5)
        for start in range(5)
    }
    assert sum(shard.ngrams for shard in model.models["en"].shards.values()) == len(
        expected_ngrams
    )


def test_shard_count_does_not_affect_scores(spark):
    train_texts = [generate_text(n, 30, "abcé") for n in range(6)]
    text = generate_text(9, 12, "abcéz")
    model = train_language_models(
        make_documents(spark, list(enumerate(train_texts))), shard_ngrams=8
    )
    assert 50 < len(model.models["en"].shards) < model.models["en"].shard_count
    [prediction] = collect_language_predictions(
        make_documents(spark, [(1, text)]), model
    )
    assert prediction.cross_entropy == pytest.approx(
        reference_cross_entropy(train_texts, text, 5), 1e-5
    )


def test_probabilities_sum_to_one(languages):
    for context in ("ae", " α", "??"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(65536)], np.uint64
        )
        assert languages.probabilities(ngrams).sum(axis=1) == pytest.approx(1, 1e-5)


def test_detects_known_languages_and_rejects_unknown(spark, languages):
    texts = [
        *(generate_text(999, 20, alphabet) for alphabet in ALPHABETS.values()),
        generate_text(1, 20, "абвгдеж"),
        "123 !",
        None,
    ]
    predictions = collect_language_predictions(
        make_documents(spark, list(enumerate(texts))), languages
    )
    assert [(pred.lang, pred.rejected) for pred in predictions[:3]] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert all(pred.score > 0.9 for pred in predictions[:3])
    assert predictions[3].rejected and predictions[3].lang in ALPHABETS
    assert [(pred.lang, pred.score, pred.rejected) for pred in predictions[4:]] == [
        ("und", 0, True)
    ] * 2


@pytest.mark.parametrize("common_documents", [100, 10])
def test_single_document_label_still_rejects_unknown_languages(spark, common_documents):
    # Synthetic test sentence.
    rare_text = "Il gatto dorme sul divano mentre fuori piove."
    rows = [
        *((n, generate_text(n, 60), "en") for n in range(common_documents)),
        (500, rare_text, "it"),
    ]
    model = train_language_models(make_documents(spark, rows))
    texts = [generate_text(1, 20, "абвгдеж"), rare_text, generate_text(999, 40)]
    predictions = collect_language_predictions(
        make_documents(spark, list(enumerate(texts))), model
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("it", True),
        ("it", False),
        ("en", False),
    ]


def test_drops_only_edge_case_rows_without_letters(spark, languages):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    filtered_df = drop_rejected(docs, languages)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        904,
        905,
        905,
        906,
        906,
        908,
    ]


def test_model_trained_on_empty_input_rejects_no_text(spark):
    empty_model = train_language_models(make_documents(spark, []))
    assert [
        (pred.lang, pred.rejected)
        for pred in collect_language_predictions(
            make_documents(spark, [(1, "words")]), empty_model
        )
    ] == [("und", False)]
    assert collect_language_predictions(make_documents(spark, []), empty_model) == []


def test_query_accuracy_on_held_out_documents(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data, "documents")
    rows = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows])
        >= 0.99
    )
