"""Tests for benchmark decontamination. The benchmark items in this file are synthetic."""

import pytest

from tests.llm.corpus import (
    make_documents,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillcast.llm import queries
from tillcast.llm.decontamination import drop_contaminated, flag_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the market and then gives {} a basket with {} apples. How many does {} have left over?"
ITEM = QUESTION_TEMPLATE.format("Ann", 3, "miles", "Bob", "twelve", "Ann")
SHORT_ITEM = "Wie groß ist der größte See?"
CASES = {
    "as written": (ITEM, [(1, False)]),
    "in other case and punctuation": (ITEM.upper().replace(" ", " | "), [(1, False)]),
    "with other values": (
        QUESTION_TEMPLATE.format("Eva", "4.5", "km", "Tom", "1,200", "Eva"),
        [(1, True)],
    ),
    "renumbered in lower case": (
        QUESTION_TEMPLATE.format("ann", 7, "yards", "bob", 9, "ann"),
        [(1, True)],
    ),
    "in part": (ITEM[:80], [(1, False)]),
    "short and in capitals": (SHORT_ITEM.upper(), [(2, False)]),
    "with inconsistent names": (
        QUESTION_TEMPLATE.format("Eva", 4, "km", "Tom", 9, "Tom"),
        [],
    ),
    "with one name for two": (
        QUESTION_TEMPLATE.format("Eva", 4, "km", "Eva", 9, "Eva"),
        [],
    ),
    "with a word for a slot": (
        QUESTION_TEMPLATE.format("she", "far", "away", "them", "red", "she"),
        [],
    ),
    "only a phrase": ("to the market and then gives Bob a basket", []),
    "too short an item": ("What is it?", []),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return make_df(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (2, SHORT_ITEM),
            (3, "What is it?"),
            (4, None),
            (None, ""),
        ],
        BENCHMARK_SCHEMA,
    )


def test_flags_items_only_when_substitutions_are_consistent(spark, benchmark_items):
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 9)}")
        for n, (text, _) in enumerate(CASES.values())
    ]
    flagged = sorted(
        flag_contaminated(make_documents(spark, rows), benchmark_items).collect()
    )
    actual = [
        [(leak.item_id, leak.reparameterised) for leak in row.leaks] for row in flagged
    ]
    assert dict(zip(CASES, actual, strict=True)) == {
        name: leaks for name, (_, leaks) in CASES.items()
    }


def collect_leaks(spark, texts, items) -> list[list[tuple]]:
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 9)}")
        for n, text in enumerate(texts)
    ]
    flagged = sorted(
        flag_contaminated(
            make_documents(spark, rows),
            make_df(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        ).collect()
    )
    return [[tuple(leak) for leak in row.leaks] for row in flagged]


def test_flags_reparameterised_items_that_are_mostly_slots(spark):
    def number_sequence(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    items = [
        "Tom has 3 kg and Ann has 5 kg. How much in total?",
        "What is 12 + 7 + 3 + 9?",
        f"Find {number_sequence(1, 14)} summed",
        f"Find the mean of {number_sequence(1, 20)} and round it down",
        number_sequence(1, 6),
    ]
    cases = {
        "Eva has 4 lb and Bob has 9 lb. How much in total?": [(0, 1, True)],
        "Eva has 4 lb and Eva has 9 oz. How much in total?": [],
        "Eva has 4 lb and Bob has 9 lb of flour in stock.": [],
        "What is 5 + 8 + 21 + 6?": [(1, 1, True)],
        "What was 5 + 8 + 21 + 6?": [],
        f"Find {number_sequence(50, 14)} summed": [(2, 1, True)],
        f"Find the mean of {number_sequence(50, 20)} and round it down": [(3, 1, True)],
        f"Find the mean of {number_sequence(50, 10)}": [(3, 0.5, True)],
        f"{number_sequence(50, 10)} and round it down": [(3, 0.5, True)],
        number_sequence(50, 40): [],
        number_sequence(1, 6): [(4, 1, False)],
    }
    assert dict(zip(cases, collect_leaks(spark, cases, items), strict=True)) == cases


def test_slot_conflict_does_not_mask_verbatim_overlap(spark):
    late_conflict = QUESTION_TEMPLATE.format("Ann", 3, "miles", "Bob", "twelve", "Bob")
    early_conflict = QUESTION_TEMPLATE.format("Bob", 3, "miles", "Bob", "twelve", "Ann")
    insufficient_overlap = QUESTION_TEMPLATE.format("Ann", 3, "miles", "Tom", 9, "Tom")
    actual = collect_leaks(
        spark, [late_conflict, early_conflict, insufficient_overlap], [ITEM]
    )
    assert actual == [[(0, 19 / 23, False)], [(0, 22 / 23, False)], []]


def test_keeps_edge_case_rows_unless_contaminated(spark, benchmark_items):
    contaminated_rows = [
        (906, ITEM),
        (None, ITEM),
        (1, f"{generate_text(1, 60_000)} {ITEM}"),
        (2, f"{ITEM} " * 500),
    ]
    split_item_rows = [(3, ITEM[:50]), (4, ITEM[50:])]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*make_edge_case_rows(), *contaminated_rows, *split_item_rows]
        )
    )
    clean_df = drop_contaminated(docs, with_conflicting_columns(benchmark_items))
    assert clean_df.columns == docs.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == sorted(
        row[1] or "" for row in [*make_edge_case_rows(), *split_item_rows]
    )
    assert flag_contaminated(docs, benchmark_items).count() == docs.count()


def test_empty_tables_flag_nothing(spark, benchmark_items):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, ITEM)]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert flag_contaminated(make_documents(spark, []), benchmark_items).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    docs, items = (
        queries.read_corpus_table(spark, medium_data, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: any(item.text.casefold() in doc.text.casefold() for item in items)
        for doc in docs
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, medium_data)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
