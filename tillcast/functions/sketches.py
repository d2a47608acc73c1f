"""Approximate aggregates whose state stays small regardless of group size."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

from tillcast.functions.columns import ColumnOrName

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def approx_quantiles(col: ColumnOrName, *percentiles: int) -> list[Column]:
    """Return percentile aggregates named like `p50`, computed from one sketch. Each result occurs in the group."""
    estimates = percentile_approx(
        col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch for distinct counts."""
    return hll_sketch_agg(col, SKETCH_BITS)
