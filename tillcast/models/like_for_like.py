"""A chain-wide revenue index that is robust to site openings, closures and missing days.

Log revenue is fitted by least squares with site and date fixed effects. Demeaning by site eliminates the site
effects and leaves a linear system over the dates, which is solved by conjugate gradients with one pass over the rows
per iteration. Only vectors with one value per date are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, ln

from tillcast.models.fit import FitResult, log_fit_result
from tillcast.operators.components import with_connected_components
from tillcast.operators.evaluation import cached, run_concurrently
from tillcast.schemas import DATE, DOUBLE, LONG, schema
from tillcast.sources.literals import create_small_df
from tillcast.transforms.analysis import filter_trading_days

INDEX_SCHEMA = schema(local_date=DATE, site_count=LONG, revenue_index=DOUBLE)


def like_for_like_index(
    revenue: DataFrame, tolerance: float = 1e-11, max_iterations: int = 2000
) -> FitResult:
    """Index daily revenue to 100 on the date with the most sites; dates not linked to it by shared sites get null."""
    spark = revenue.sparkSession
    site_window = Window.partitionBy("site_id")
    log_revenue = filter_trading_days(revenue).select(
        "site_id", "local_date", ln("revenue").alias("log_revenue")
    )

    def demean_by_site(col_name: str) -> Column:
        return (col(col_name) - avg(col_name).over(site_window)).alias("off")

    def collect_date_totals(df: DataFrame, col_name: str) -> list:
        demeaned = df.select("local_date", demean_by_site(col_name))
        return sorted(
            demeaned.groupBy("local_date").agg(F.count("*"), F.sum("off")).collect()
        )

    with cached(
        log_revenue.repartition("site_id").sortWithinPartitions("site_id")
    ) as panel:
        date_totals = collect_date_totals(panel, "log_revenue")
        if not date_totals:
            return log_fit_result(
                "like for like",
                create_small_df(spark, [], INDEX_SCHEMA),
                iterations=0,
                converged=True,
            )
        dates, counts, rhs = zip(*date_totals, strict=True)

        def matvec(effects: np.ndarray) -> np.ndarray:
            lookup = create_small_df(
                spark,
                list(zip(dates, effects, strict=True)),
                schema(local_date=DATE, effect=DOUBLE),
            )
            return np.array(
                [
                    row[2]
                    for row in collect_date_totals(
                        panel.join(broadcast(lookup), "local_date"), "effect"
                    )
                ]
            )

        (effects, iterations, converged), component_by_date = run_concurrently(
            spark,
            lambda: _conjugate_gradients(
                matvec, np.array(rhs), np.array(counts), tolerance, max_iterations
            ),
            lambda: _find_date_components(panel),
        )

    base_idx = int(np.argmax(counts))
    revenue_index = 100 * np.exp(effects - effects[base_idx])
    rows = [
        (
            day,
            count,
            (
                value
                if component_by_date[day] == component_by_date[dates[base_idx]]
                else None
            ),
        )
        for day, count, value in zip(dates, counts, revenue_index, strict=True)
    ]
    return log_fit_result(
        "like for like",
        create_small_df(spark, rows, INDEX_SCHEMA),
        iterations=iterations,
        converged=converged,
    )


def _find_date_components(panel: DataFrame) -> dict:
    """Map each date to its connected component, where dates that share a site are connected."""
    first_date = F.min("local_date").over(Window.partitionBy("site_id"))
    edges = panel.select(first_date.alias("a"), col("local_date").alias("b"))
    components = with_connected_components(
        panel.select("local_date").distinct(), "local_date", edges
    )
    return dict(components.select("local_date", "component").collect())


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    counts: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int, bool]:
    """Iterate until no date's mean residual exceeds `tolerance`, using per-date row counts as the preconditioner."""
    effects = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / counts
    for iteration in range(max_iterations):
        if np.abs(residual / counts).max() <= tolerance:
            return effects, iteration, True
        matvec_result = matvec(direction)
        residual_norm_sq = residual @ (residual / counts)
        step_size = residual_norm_sq / (direction @ matvec_result)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec_result
        direction = (
            residual / counts
            + (residual @ (residual / counts)) / residual_norm_sq * direction
        )
    return effects, max_iterations, False
