import hashlib
import random
import re
from collections import Counter

import pyarrow as pa

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries, repeated_passages
from tillcast.llm.induced_sorting import stored_text
from tillcast.llm.repeated_passages import ShardingConfig, remove_repeats


def reference_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + min_bytes]
        for data in encoded
        for n in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for n in range(len(data) - min_bytes + 1):
            if counts[data[n : n + min_bytes]] > 1:
                removed_mask[n : n + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def reference_shared_spans(
    texts: list[str | None], min_words: int
) -> list[list[tuple[int, int]]]:
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    ngrams = [
        [words[n : n + min_words] for n in range(len(words) - min_words + 1)]
        for words in tokenized
    ]
    doc_frequency = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    results = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        shared_mask = bytearray(len(words))
        for n, ngram in enumerate(doc_ngrams):
            if doc_frequency[ngram] > 1:
                shared_mask[n : n + min_words] = b"\1" * min_words
        results.append([match.span() for match in re.finditer(b"\1+", shared_mask)])
    return results


def assert_matches_reference(
    spark,
    rows: list[tuple],
    min_bytes: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> None:
    actual = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows)), min_bytes, sharding
    ).collect()
    expected = reference_remove_repeats([row[1] for row in rows], min_bytes)
    assert sorted(
        (row.doc_id or 0, [tuple(span) for span in row.spans], row.kept)
        for row in actual
    ) == sorted((row[0] or 0, *result) for row, result in zip(rows, expected))


def test_small_shards_with_spills_and_split_routes_match_reference(spark, tmp_path):
    rng = random.Random(0)
    passages = [generate_text(n, 40, "abcdé😀") for n in range(5)]

    def sample_fragment() -> str:
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(200) :][: rng.randrange(150)],
                generate_text(rng.random(), 6),
            ]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 5))) for _ in range(120)
    ]
    sharding = ShardingConfig(
        8,
        4,
        shard_bytes=20_000,
        memory_bytes=50_000,
        block_rows=4096,
        spill_folder=str(tmp_path),
    )
    assert_matches_reference(spark, list(enumerate(texts)), 60, sharding)
    assert not list(tmp_path.iterdir())


def test_handles_edge_case_rows_overlaps_and_length_boundary(spark):
    shared = generate_text(1, 200)[:400]
    short = generate_text(2, 200)[:399]
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"<{short}>",
        f"[{short}]",
        "a" * 400,
        "b" * 401,
        "x" + "cd" * 9000 + "y",
    ]
    texts += [
        generate_text(3, 100) + "!" + generate_text(3, 100),
        short[:200],
        short[200:] + ">",
        "é" + "-" * 30_000,
    ]
    assert_matches_reference(spark, [*make_edge_case_rows(), *enumerate(texts, 1)], 400)


def test_shard_drops_unique_windows_and_deduplicates_passages_before_sorting(
    tmp_path, monkeypatch
):
    passage = generate_text(1, 200)[:600]
    stored_blocks = []

    def stored_text_spy(blocks, workspace):
        stored_blocks.extend(blocks)
        return stored_text(stored_blocks, workspace)

    monkeypatch.setattr(repeated_passages, "stored_text", stored_text_spy)
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[50:500]})",
        f"{passage[:399]}!{generate_text(2, 90)}",
    ]
    input_batch = pa.record_batch(
        {"key": range(4), "start": [10] * 4, "data": [text.encode() for text in texts]}
    )
    output_batches = repeated_passages._find_shard_spans(
        400, ShardingConfig(), str(tmp_path), iter([input_batch])
    )
    spans = {
        tuple(span.values()) for batch in output_batches for span in batch.to_pylist()
    }
    assert spans == {(0, 11, 611), (1, 11, 611), (1, 61, 511), (2, 11, 461)}
    assert stored_blocks == [[passage.encode(), passage[50:500].encode()]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_blank_texts_have_no_shared_spans(spark):
    assert remove_repeats(make_documents(spark, []), passage_words=51).collect() == []
    blank_docs = make_documents(spark, [(1, None), (2, " "), (3, " ")])
    assert [
        row.shared for row in remove_repeats(blank_docs, passage_words=51).collect()
    ] == [[], [], []]


def test_shared_spans_match_brute_force_ngram_count(spark):
    rng = random.Random(1)
    passages = [generate_text(n, 60, "abcdé😀").split() for n in range(30)]

    def sample_fragment() -> str:
        excerpt = rng.choice(passages)[rng.randrange(40) :][: rng.randrange(40)]
        return rng.choice([" ", "\n", " \t"]).join(
            [*excerpt, generate_text(rng.random(), 2)]
        )

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randint(1, 3)))
        for _ in range(120)
    ]
    texts += [
        "to " * 12,
        "to " * 500,
        "so " * 11,
        "so " * 500,
        "up down " * 90,
        "down up " * 6,
    ]
    texts += [f"{generate_text(n, 3)} {generate_text(-1, 30)}" for n in range(300)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1)]
    actual = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows)), passage_words=12
    ).collect()
    expected = reference_shared_spans([row[1] for row in rows], 12)
    assert sorted(
        (row.doc_id or 0, [tuple(span) for span in row.shared]) for row in actual
    ) == sorted((row[0] or 0, spans) for row, spans in zip(rows, expected))


def test_excerpts_of_shared_passage_are_also_marked_shared(spark):
    words = generate_text(1, 40).split()
    excerpts = [word for n in range(20) for word in (str(n), *words[n : n + 12])]
    texts = [" ".join(words + excerpts), " ".join(words)]
    actual = (
        remove_repeats(make_documents(spark, list(enumerate(texts))), passage_words=12)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.shared for row in actual] == [
        [(0, 40), *[(41 + 13 * n, 53 + 13 * n) for n in range(20)]],
        [(0, 40)],
    ]


def test_query_reports_shared_passage_too_short_to_remove(spark, tmp_path):
    long_passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    single_doc_passage = generate_text(3, 51)
    texts = [
        f"a {long_passage} b",
        f"c {long_passage} d",
        f"e {short_passage} f",
        f"g {short_passage} h",
        f"{single_doc_passage} i {single_doc_passage}",
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts_df = (
        queries.repeated_bytes(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_removed", "n_shared_words")
    )
    assert counts_df.collect() == [(0, 51), (0, 51), (0, 0), (0, 0), (0, 0)]


def test_query_counts_and_cleaned_text_hash_match_reference(spark, small_data):
    ids, texts = zip(
        *queries.read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, text, (spans, cleaned) in zip(
            ids, texts, reference_remove_repeats(texts, 400)
        )
    ]
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_shared_spans(texts, 51)
    ]
    expected = [(*row, count) for row, count in zip(expected, shared_word_counts)]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, small_data).collect())
    ) == sorted(expected)
