import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, estimate_size_bytes
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import near_duplicates
from tillcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillcast.llm.similarity_sketch import compute_sketches


def brute_force_groups(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and roots[i] != roots[j]
            and 100 * overlap >= threshold_pct * len(shingles[i] | shingles[j])
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingles[n]), root, root == n) for n, root in enumerate(roots)]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def test_groups_match_brute_force_when_buckets_are_split_into_many_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_SLICE_SHINGLES", 4096)
    monkeypatch.setattr(near_duplicates, "_CROWDED_SLICES", 3)
    rng = random.Random(0)
    chain = [generate_text(1, 150)]
    while len(chain) < 60:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, generate_text(2, 150), rng.randint(0, 5))
        for _ in range(250)
    ]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, text, 1) for text in variants[:80]),
        *[generate_text(3, 40)] * 200,
    ]
    texts += [
        generate_text(4, 24),
        " ".join(generate_text(4, 24).split()[:21]),
        "A  b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        make_documents(spark, list(enumerate(texts))), SimilarityConfig(0.85)
    ).drop("text_hash")
    assert sorted(map(tuple, groups.collect())) == brute_force_groups(texts, 85)


def test_documents_sharing_only_a_template_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CROWDED_SLICES", 0)
    tiling_inputs = []
    original_tiling_fn = near_duplicates._meeting_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_meeting_tiles",
        lambda df: tiling_inputs.append(df) or original_tiling_fn(df),
    )
    texts = [f"{generate_text(0, 160)} {generate_text(n, 40)}" for n in range(1, 1501)]
    rows = list(enumerate([*texts, *(text + " again" for text in texts[:20])]))
    dropped = (
        find_near_duplicate_groups(make_documents(spark, rows), SimilarityConfig(0.85))
        .filter("NOT kept")
        .collect()
    )
    assert sorted((row.doc_id, row.component_id) for row in dropped) == [
        (1500 + n, n) for n in range(20)
    ]
    assert tiling_inputs[0].select("doc_id").distinct().count() <= 40


def test_long_chain_forms_one_component_without_inflating_size_estimate(spark):
    words = generate_text(4, 700).split()
    ids = random.Random(0).sample(range(60), 60)
    chain = [
        (doc_id, " ".join(words[8 * n : 8 * n + 150])) for n, doc_id in enumerate(ids)
    ]
    groups = find_near_duplicate_groups(
        make_documents(spark, chain), SimilarityConfig(0.85)
    )
    assert estimate_size_bytes(groups) < 10**100
    assert_same_rows(groups.drop("text_hash"), [(n, 146, 0, n == 0) for n in range(60)])


def test_only_bounded_salt_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CROWDED_SLICES", 0)
    texts = [f"{generate_text(0, 160)} {generate_text(n, 40)}" for n in range(1, 41)]
    docs = make_documents(spark, list(enumerate([*texts, texts[0] + " again"])))
    checkpoint_inputs = []
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or original_checkpoint(df),
    )
    groups = find_near_duplicate_groups(docs, SimilarityConfig(0.85))
    assert [
        (row.doc_id, row.component_id) for row in groups.collect() if not row.kept
    ] == [(40, 0)]
    plans = "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*checkpoint_inputs, groups]
    )
    broadcast_sources = re.findall(
        r"- BroadcastExchange .*\n(?:.* Filter .*\n)?(.*)", plans
    )
    assert broadcast_sources and "held_shingles" in plans
    assert [source for source in broadcast_sources if "_salts" not in source] == []


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (950, apply_random_edits(random.Random(0), generate_text(904, 60_000), 500)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        900,
        901,
        902,
        904,
        905,
        906,
        908,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 4, 2000])
def test_sketches_fill_every_bin_with_variance_comparable_to_independent_hashes(size):
    elements = np.random.default_rng(0).integers(0, 2**64, (300, 3 * size), np.uint64)
    sizes = np.full(len(elements), 2 * size)
    left, right = (
        compute_sketches(subset.ravel(), sizes, 128)
        for subset in (elements[:, : 2 * size], elements[:, size:])
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert (left < 2**64 - 1).all()
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.var() < 1.2 * (1 / 3 * 2 / 3) / 128
