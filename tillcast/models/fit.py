"""The result of fitting a model: its output rows and evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    rows: DataFrame = field(repr=False)
    report: Mapping[str, Any]


def log_fit_result(name: str, rows: DataFrame, **report: Any) -> FitResult:
    """Log each metric, row by row if it is a DataFrame, and return the rows and metrics as a `FitResult`."""
    for metric_name, metric in report.items() if log.isEnabledFor(logging.INFO) else ():
        for value in (
            metric.toLocalIterator() if isinstance(metric, DataFrame) else [metric]
        ):
            log.info("%s, %s: %s", name, metric_name, value)
    return FitResult(rows, report)
