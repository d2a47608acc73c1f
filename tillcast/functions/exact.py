"""Fixed-point sums and means with the accuracy of decimals and the speed of doubles.

In floating point, 1.005 is stored just below the midpoint and would round to 1.00, and a sum depends on the order of
its terms. Either error can push a day across a category threshold. Scaling measures to whole millionths makes sums
exact and order-independent, provided values have at most six decimals and a group's total stays below two billion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, rint, try_divide

from tillcast.functions.columns import ColumnOrName, column

MILLION = 1e6


def to_millionths(measure: ColumnOrName) -> Column:
    return rint(column(measure) * MILLION)


def from_millionths(millionths: ColumnOrName) -> Column:
    return column(millionths) / MILLION


def exact_sum(measure: ColumnOrName) -> Column:
    """Return the exact, unrounded sum of a group."""
    return from_millionths(F.sum(to_millionths(measure)))


def rounded_sum(measure: ColumnOrName) -> Column:
    """Return the sum of a group to two decimal places, rounding half away from zero."""
    return _divide_and_round(F.sum(to_millionths(measure)), lit(1))


def rounded_mean(measure: ColumnOrName) -> Column:
    """Return the mean of a group to two decimal places, rounding half away from zero."""
    return _divide_and_round(F.sum(to_millionths(measure)), count(measure))


def _divide_and_round(total: Column, divisor: Column) -> Column:
    return F.round(try_divide(total, divisor * (MILLION / 100))) / 100
