import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(-1, 25, "aeioubdfgk")


def write_corpus_folder(spark, corpus_dir, rows) -> str:
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, generate_text(n, 200), "en", ["web", "news"][n % 2]) for n in range(100)
    ]
    bad_rows = [
        (200, generate_text(0, 200, "абвгд"), None),
        (201, generate_text(5, 200) + " end"),
        (202, f"{generate_text(202, 99)} {BENCHMARK_ITEM}"),
    ]
    corpus_dir = write_corpus_folder(
        spark, tmp_path, [*clean_rows, *bad_rows, *make_edge_case_rows()]
    )
    work_dir = str(tmp_path / "work")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:3], ("source_mixing", lambda *_: 1 / 0)],
        )
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    receipts = corpus_pipeline.run(spark, corpus_dir, work_dir).collect()

    outputs = [
        spark.read.parquet(f"{work_dir}/{name}/*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.columns == spark.read.parquet(f"{corpus_dir}/documents.parquet").columns
        for output in outputs
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row.doc_id or 0 for row in output.collect()) for output in outputs
    )
    assert filtered_ids == [0, *range(100), 201, 202, 904, 905, 905, 906, 906, 908]
    assert deduplicated_ids == [0, *range(100), 202, 904, 905, 906, 908]
    assert decontaminated_ids == [0, *range(100), 904, 905, 906, 908]
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        decontaminated_ids
    )
    assert sorted(row.doc_id or 0 for row in receipts) == mixed_ids


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [])).collect()
        == []
    )
