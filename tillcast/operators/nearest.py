"""Exact geospatial nearest-neighbour search that avoids all-pairs comparisons in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence, struct

from tillcast.functions.geo import AXES, grid_cell, great_circle_metres
from tillcast.operators.evaluation import pinned

POINTS_PER_CELL = 64
# Each level divides the cell size by four; this many levels reduce 50 km to under a millimetre.
MAX_LEVELS = 14


def find_nearest_within_radius(
    query_points_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    spots_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """For each `seeker_id` and `keys`, return the nearest `target_id` with the same keys and its `distance_m`.

    Both inputs need coordinate columns (`x`, `y`, `z`). Distances are compared in whole metres, with ties broken
    by lowest id. Query points with no target within `radius_m` are dropped.

    Targets are deduplicated by position. Each query point starts with the grid cells its radius overlaps (at
    most eight). While any cell has more than `spots_per_cell` targets, the grid is refined and subcells that
    cannot contain the nearest target are pruned. Only targets in the remaining cells are compared.
    """
    target_points_df = pinned(
        targets_df.groupBy(*keys, *AXES).agg(F.min("target_id").alias("target_id"))
    )
    cell_size = 2.0 * (radius_m + 1)
    candidates_df = _find_candidate_cells(
        query_points_df.select(*keys, "seeker_id", *AXES), radius_m + 1, cell_size
    )
    for _ in range(MAX_LEVELS):
        if (
            target_points_df.groupBy(*keys, grid_cell(cell_size))
            .count()
            .filter(col("count") > spots_per_cell)
            .isEmpty()
        ):
            break
        candidates_df = _refine_candidate_cells(
            candidates_df, target_points_df, keys, radius_m, cell_size
        )
        cell_size /= 4

    indexed_df = target_points_df.select(
        *keys,
        "target_id",
        grid_cell(cell_size).alias("cell"),
        struct(*AXES).alias("spot"),
    )
    distance = great_circle_metres([col(axis) - col("spot")[axis] for axis in AXES])
    return (
        candidates_df.join(indexed_df, [*keys, "cell"])
        .withColumn("distance_m", distance)
        .filter(col("distance_m") <= radius_m)
        .groupBy(*keys, "seeker_id")
        .agg(F.min(struct("distance_m", "target_id")).alias("best"))
        .select(*keys, "seeker_id", "best.*")
    )


def _find_candidate_cells(
    query_points_df: DataFrame, radius_m: int, cell_size: float
) -> DataFrame:
    cells_df = query_points_df
    for axis in AXES:
        low = floor((col(axis) - radius_m) / cell_size)
        high = floor((col(axis) + radius_m) / cell_size)
        cells_df = cells_df.withColumn(f"cell_{axis}", explode(sequence(low, high)))
    cell = struct(*[col(f"cell_{axis}").alias(axis) for axis in AXES])
    return cells_df.select(*query_points_df.columns, cell.alias("cell"))


def _refine_candidate_cells(
    candidates_df: DataFrame,
    target_points_df: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    cell_size: float,
) -> DataFrame:
    """Subdivide candidate cells, pruning subcells whose distance lower bound is worse than a known target."""
    subcells_df = target_points_df.groupBy(
        *keys,
        grid_cell(cell_size).alias("cell"),
        grid_cell(cell_size / 4).alias("part"),
    ).agg(
        F.min(struct("target_id", *AXES)).alias("lowest"),
        struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
    )
    bbox_deltas = [
        greatest(col("low")[a] - col(a), col(a) - col("high")[a], lit(0.0))
        for a in AXES
    ]
    target_deltas = [col(axis) - col("lowest")[axis] for axis in AXES]
    lower_bound = struct(
        great_circle_metres(bbox_deltas).alias("distance_m"), "lowest.target_id"
    )
    upper_bound = struct(
        great_circle_metres(target_deltas).alias("distance_m"), "lowest.target_id"
    )
    return (
        candidates_df.join(subcells_df, [*keys, "cell"])
        .filter(lower_bound["distance_m"] <= radius_m)
        .withColumn(
            "to_beat", F.min(upper_bound).over(Window.partitionBy(*keys, "seeker_id"))
        )
        .filter(lower_bound <= col("to_beat"))
        .select(*keys, "seeker_id", *AXES, col("part").alias("cell"))
    )
