"""Small helpers for working with columns by name."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*cols: str) -> Column:
    """Return true where no column is null. Unlike `dropna`, this is pushed down through joins and into scans."""
    return reduce(and_, [F.col(name).isNotNull() for name in cols])


def row_fingerprint(*cols: str) -> Column:
    """Return a null-aware hash of the columns, cast to decimal so it can be summed across rows without overflow."""
    return xxhash64(
        *[expr for name in cols for expr in (isnull(name), F.col(name))]
    ).cast("decimal(28,0)")
