"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillcast.sources.literals import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key key size copies rank start kept score rejected contaminated component_id count file".split()


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def make_documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return make_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, num_words: int, alphabet: str = "aeioubdfgklmnprstv"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\n", "en", None),
        (None, generate_text(903, 30), "en", "web"),
        (904, generate_text(904, 60_000), None, "books"),
        (905, generate_text(905, 90), "en", "web"),
        (905, generate_text(905, 90), "en", "web"),
        (906, generate_text(906, 20), "en", "web"),
        (906, generate_text(907, 25), "en", "news"),
        (908, "😀 \x00 naïve 中文 " + generate_text(908, 12), "en", "news"),
    ]
