"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.secret_scan import build_labelled_samples, scan_secrets, train_models

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_rule_findings(text: str | None) -> list[tuple]:
    rule_findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(rule_findings, key=lambda finding: finding[1])


@pytest.fixture(scope="module")
def models(spark):
    return train_models(
        build_labelled_samples(
            make_documents(spark, [(n, generate_text(n, 50)) for n in range(20)])
        )
    )


def findings(spark, models, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        scan_secrets(make_documents(spark, list(enumerate(texts))), models).collect()
    )
    return [[tuple(finding) for finding in row.findings] for row in rows]


def test_rules_match_reference_regexes(spark, models):
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "X7" * 7,
        "ab12" * 3,
        "f",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        "token: secret: abcdefghijklmn",
        "0123456789abcdef " * 20_000,
        "a" * 300_000,
    ]
    for text, actual in zip(texts, findings(spark, models, texts), strict=True):
        assert [
            finding for finding in actual if finding[0] != "random"
        ] == reference_rule_findings(text)


def test_models_distinguish_unseen_keys_from_identifiers(spark, models):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        for _ in range(200)
    ]
    identifiers = [
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_ATTEMPTS_EXCEEDED",
        "calculate_monthly_revenue_2024",
        "getElementsByClassName",
        "/usr/local/share/applications",
        "state-of-the-art-technology",
    ]
    actual = findings(spark, models, [f"é {token} ." for token in keys + identifiers])
    assert (
        sum(spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual))
        >= 196
    )
    assert actual[len(keys) :] == [[]] * len(identifiers)


def test_token_matched_by_rule_is_reported_once(spark, models):
    assert findings(spark, models, ["9f86d081884c7d659a2feaa0c55ad015"]) == [
        [("hex", 0, 32)]
    ]


def test_edge_case_rows_produce_one_output_row_each(spark, models):
    rows = [
        *make_edge_case_rows(),
        (906, "token=abcdefghijkl"),
        (906, "token=abcdefghijkl"),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows)), models
    ).collect()
    assert len(scanned) == len(rows)
    assert [tuple(finding) for row in scanned for finding in row.findings] == [
        ("assign", 0, 18)
    ] * 2
    assert scan_secrets(make_documents(spark, []), models).collect() == []


def test_single_class_training_data_yields_zero_log_ratios(spark):
    samples = make_df(
        spark,
        [("name", False), (None, True), ("x9Qz", None)],
        "sample string, is_random boolean",
    )
    assert not any(train_models(samples).log_ratios)


def test_query_hashes_and_counts_rule_findings(spark, small_data):
    texts = dict(
        queries.read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.secret_findings(spark, small_data).collect():
        spans = [
            ":".join(map(str, finding))
            for finding in reference_rule_findings(texts.pop(row.doc_id))
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert not texts
