"""Estimate the effects of day type, rain and temperature, controlling for each other and for site size.

A day's fitted revenue is the product of one multiplier for its site and one for each of its three labels, chosen
so that fitted and actual revenue totals match for every site and label. This is a Poisson regression. Given the label
multipliers, the site multipliers have a closed form, so Newton's method has at most ten unknowns regardless of the
number of sites.

A cell is one combination of the three labels. Each iteration makes one pass over the sites and collects one row per
cell, 32 at most.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from tillcast.functions.columns import all_not_null
from tillcast.functions.labels import FACTORS
from tillcast.models.fit import FitResult, log_fit_result
from tillcast.operators.evaluation import cached
from tillcast.schemas import DOUBLE, LONG, TEXT, schema
from tillcast.sources.literals import create_small_df
from tillcast.transforms.analysis import filter_trading_days

MULTIPLIERS_SCHEMA = schema(factor=TEXT, label=TEXT, site_days=LONG, multiplier=DOUBLE)

_CELL_KEYS = list(FACTORS)
_FACTOR_LABELS = [
    (factor, label) for factor, labels in FACTORS.items() for label in labels
]
_MAX_STEP_SIZE = 2.0
_CURVATURE_TOLERANCE = 1e-12


def fit_revenue_factors(
    analysis: DataFrame, tolerance: float = 1e-10, max_iterations: int = 100
) -> FitResult:
    """Fit each label's revenue multiplier, relative to the most frequent label of its factor."""
    site_cell_totals = (
        filter_trading_days(analysis)
        .where(all_not_null("is_weekend", "total_rain", "avg_temp"))
        .groupBy("site_id", *_CELL_KEYS)
        .agg(
            count("*").alias("days"),
            F.sum(col("revenue").cast("double")).alias("revenue"),
        )
    )
    with cached(
        site_cell_totals.repartition("site_id").sortWithinPartitions("site_id")
    ) as site_cells:
        cells = _aggregate_by_cell(site_cells.drop("site_id"))
        design = (
            np.column_stack(
                [
                    cells.index.get_level_values(factor) == label
                    for factor, label in _FACTOR_LABELS
                ]
            )
            * 1.0
        )
        actual = cells["revenue"].to_numpy() @ design

        best_effects = step = np.zeros(len(_FACTOR_LABELS))
        best_error, iterations = (0.0 if cells.empty else np.inf), 0
        while best_error > tolerance and iterations < max_iterations:
            effects, iterations = best_effects + step, iterations + 1
            fitted, share_weighted = _fitted_by_cell(
                site_cells, pd.Series(np.exp(design @ effects), cells.index)
            )
            residual = actual - fitted @ design
            error = np.linalg.norm(residual / np.maximum(actual, 1))
            if error < best_error:
                hessian = design.T @ (fitted[:, None] * design - share_weighted)
                best_effects, best_error, step = (
                    effects,
                    error,
                    _newton_step(hessian, residual, actual),
                )
            else:
                step = step / 2

    multipliers = _relative_multipliers(best_effects, cells["days"].to_numpy() @ design)
    result = create_small_df(analysis.sparkSession, multipliers, MULTIPLIERS_SCHEMA)
    return log_fit_result(
        "revenue factors",
        result,
        iterations=iterations,
        converged=bool(best_error <= tolerance),
    )


def _aggregate_by_cell(df: DataFrame) -> pd.DataFrame:
    sums = [F.sum(name).alias(name) for name in df.columns if name not in _CELL_KEYS]
    return (
        df.groupBy(_CELL_KEYS).agg(*sums).toPandas().set_index(_CELL_KEYS).sort_index()
    )


def _fitted_by_cell(
    site_cells: DataFrame, multipliers: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted revenue per cell, both unweighted and weighted by each label's share of the site's fitted total."""
    lookup = create_small_df(
        site_cells.sparkSession,
        [(*cell, multiplier) for cell, multiplier in multipliers.items()],
        schema(**dict.fromkeys(_CELL_KEYS, TEXT), multiplier=DOUBLE),
    )
    site_window = Window.partitionBy("site_id")
    weight = col("days") * col("multiplier")
    site_weight = F.sum(weight).over(site_window)
    fitted = F.sum("revenue").over(site_window) * weight / site_weight
    share_weighted = [
        (
            fitted
            * F.sum(when(col(factor) == label, weight).otherwise(0)).over(site_window)
            / site_weight
        ).alias(label)
        for factor, label in _FACTOR_LABELS
    ]
    cell_totals = _aggregate_by_cell(
        site_cells.join(broadcast(lookup), _CELL_KEYS).select(
            *_CELL_KEYS, fitted.alias("fitted"), *share_weighted
        )
    )
    return (
        cell_totals["fitted"].to_numpy(),
        cell_totals.drop(columns="fitted").to_numpy(),
    )


def _newton_step(
    hessian: np.ndarray, residual: np.ndarray, actual: np.ndarray
) -> np.ndarray:
    """Compute a Newton step along identifiable directions only, scaled so no component exceeds `_MAX_STEP_SIZE`."""
    scale = 1 / np.sqrt(np.maximum(actual, 1))
    eigvals, eigvecs = np.linalg.eigh(hessian * np.outer(scale, scale))
    eigvals, eigvecs = (
        eigvals[eigvals > _CURVATURE_TOLERANCE],
        eigvecs[:, eigvals > _CURVATURE_TOLERANCE],
    )
    step = scale * (eigvecs @ (eigvecs.T @ (scale * residual) / eigvals))
    return step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)


def _relative_multipliers(effects: np.ndarray, site_days: np.ndarray) -> list[tuple]:
    labels = pd.DataFrame(_FACTOR_LABELS, columns=["factor", "label"]).assign(
        site_days=site_days.astype(int), effect=effects
    )
    labels = labels[labels.site_days > 0].sort_values(
        ["site_days", "label"], ascending=[False, True]
    )
    labels["multiplier"] = np.exp(
        labels.effect - labels.groupby("factor").effect.transform("first")
    )
    return list(labels[MULTIPLIERS_SCHEMA.names].itertuples(index=False))
