import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm.mixing import MixConfig, mix_sources, plan_mix

MIX_CONFIG = MixConfig((5, 2, 1), budget_share=1.5, max_epochs=2)
SOURCES = ["hot"] * 6 + ["Z", "a", "é", "\uffff", "😀", None]
ROWS = [
    (n, generate_text(n, 1 + n * 7 % 90), "en", SOURCES[n % len(SOURCES)])
    for n in range(600)
]


def reference_source_targets(sizes: dict) -> dict:
    """Compute per-source target sizes, redistributing excess budget until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: MIX_CONFIG.weights[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_one_document(spark):
    plan = plan_mix(make_documents(spark, ROWS), MIX_CONFIG).collect()
    by_source = defaultdict(list)
    for row in plan:
        assert row.size == len(ROWS[row.doc_id][1].split())
        by_source[row.source].append(row)
    targets = reference_source_targets(
        {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    )
    for name, rows in by_source.items():
        rate = targets[name] / rows[0].source_size
        assert rows[0].target == pytest.approx(targets[name])
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - targets[name]) < max(
            row.size for row in rows
        )
    assert sorted(
        plan_mix(make_documents(spark, ROWS[::-1]).repartition(5), MIX_CONFIG).collect()
    ) == sorted(plan)


def test_edge_case_row_counts_match_plan(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (1, "", "en", "wordless")])
    )
    plan = plan_mix(docs, MIX_CONFIG).collect()
    mixed_df = mix_sources(docs, MIX_CONFIG)
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert len(plan) == docs.count()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    assert (planned_counts[1], planned_counts[905], planned_counts[None]) == (0, 4, 2)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "one two", "en", ["a", "b", None][n % 3]) for n in range(60)]
    mixed_df = mix_sources(
        make_documents(spark, rows), MixConfig({"a": 2, None: 1}, max_epochs=5)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 40, None: 20}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), MIX_CONFIG).collect() == []
