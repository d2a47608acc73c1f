"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

A word budget is allocated across sources by weight. Each document's expected number of copies is its source's
target / size. These values are cumulatively summed within the source and shifted by one random offset, and a document
is sampled once for each integer in its interval of the sum. Documents are ordered by size, so a source's sampled word
count differs from its target by less than its longest document. All running sums are range-partitioned, so a very
large source does not become a hot key.

Edge cases: null text has zero words. A null source is treated like any other. Sources with no words or no positive
weight are not sampled. Rows are counted individually, even with a duplicate or null `doc_id`. Empty input produces
empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillcast.llm.frames import row_key, text_or_empty, uniform
from tillcast.operators.evaluation import pinned
from tillcast.operators.joins import broadcast_if_small
from tillcast.operators.ranking import (
    top_n_per_key,
    with_row_numbers,
    with_exclusive_prefix_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so partitioning cannot shift a document across an integer boundary.
_COPIES_TYPE = "decimal(20,12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and word budget for a data mix.

    `weights` maps sources to weights, or is a sequence assigned round-robin to the sources in code point order,
    nulls last. The budget is `budget_share` times the total word count. Each source is capped at `max_epochs` times
    its own word count, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row of `docs` (`doc_id`, `source`, `text`) is sampled.

    Returns `row_key`, `doc_id`, `source`, the word counts `size`, `source_size` and `target`, and `copies`.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = pinned(
        docs.select(
            row_key("source", "text").alias("row_key"),
            "doc_id",
            "source",
            word_count.alias("size"),
        )
    )
    targets = pinned(
        compute_source_targets(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
        )
    )
    target_lookup = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    joined = doc_sizes.join(
        target_lookup, col("source").eqNullSafe(col("name"))
    ).withColumn("expected", expected_copies)
    cumulative = with_exclusive_prefix_sum(
        joined, ["source_no"], ["size", "row_key"], col("expected"), "before"
    )
    start = col("before") + uniform(lit(config.seed), "source").cast(_COPIES_TYPE)
    copies = (floor(start + col("expected")) - floor(start)).cast("long")
    return cumulative.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows of `docs` with all their columns, repeated once per copy.

    Rows with the same `doc_id`, `source` and `text` are deduplicated to one row, and their copy counts are summed.
    """
    copy_counts = (
        plan_mix(docs, config)
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    keyed = docs.select(
        row_key("source", "text").alias("row_key"), struct("*").alias("row")
    )
    sampled = top_n_per_key(keyed, ["row_key"], ["row_key"], 1, "rank").join(
        copy_counts.hint("shuffle_hash"), "row_key"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_no` and a `target` word count to each source (`source`, `source_size`).

    Uses water-filling: each target is min(cap, weight * scale), with one scale shared by all sources. Sources reach
    their caps in order of cap / weight. Assuming that exactly the sources before a given one are capped yields a lower
    bound on the scale, which is exact for the first uncapped source. The scale is therefore the maximum of these bounds.
    """
    numbered = with_row_numbers(sources, [], [asc_nulls_last("source")], "source_no")
    weighted = pinned(
        _with_weights(numbered, config).withColumn(
            "cap", col("source_size") * config.max_epochs
        )
    )
    total_words, total_weight = weighted.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    breakpoints = (
        weighted.filter(col("weight") > 0)
        .groupBy((col("cap") / col("weight")).alias("capped_at"))
        .agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight"))
    )
    for name in ("cap", "weight"):
        breakpoints = with_exclusive_prefix_sum(
            breakpoints, [], ["capped_at"], col(name), f"{name}_before"
        )
    remaining_budget = config.budget_share * total_words - col("cap_before")
    scale = (
        breakpoints.agg(
            F.max(try_divide(remaining_budget, total_weight - col("weight_before")))
        ).first()[0]
        or 0.0
    )
    target = least("cap", col("weight") * scale).cast("double")
    return weighted.select("source", "source_no", "source_size", target.alias("target"))


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    weights = config.weights
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        values = lit([float(weights[name]) for name in names]).cast("array<double>")
        weight_map = map_from_arrays(lit(names).cast("array<string>"), values)
        weight = when(isnull("source"), weights.get(None)).otherwise(
            try_element_at(weight_map, col("source"))
        )
    else:
        weight_index = (col("source_no") - 1) % len(weights)
        weight = get(lit([float(value) for value in weights]), weight_index.cast("int"))
    return sources.withColumn("weight", greatest(weight, lit(0.0)))
