"""Location-based weather reports: area statistics, nearest-site imputation and forecast zones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hour,
    lit,
    month,
    sequence,
    stddev_samp,
    struct,
    when,
)

from tillcast.functions.clock import HOURS_PER_DAY
from tillcast.functions.columns import all_not_null
from tillcast.functions.geo import AXES, grid_cell, position
from tillcast.functions.labels import fill_missing_label
from tillcast.functions.sketches import approx_quantiles
from tillcast.operators.components import with_connected_components
from tillcast.operators.evaluation import pinned
from tillcast.operators.nearest import find_nearest_within_radius
from tillcast.transforms.analysis import with_area
from tillcast.transforms.forecasts import filter_sites_with_coordinates
from tillcast.transforms.weather import SITE_DAY, get_latest_readings


def weather_normals(hourly_weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each area's temperature statistics and probability of rain by month and hour of day."""
    # Replicate each site for every month and hour to reduce join skew: a large site is spread over 288 join keys.
    site_slots = sites.select(
        "site_id", "area", explode(sequence(lit(1), lit(12))).alias("month_no")
    )
    site_slots = site_slots.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    )
    return (
        get_latest_readings(hourly_weather)
        .withColumns({"month_no": month("ts"), "hour_of_day": hour("ts")})
        .join(
            site_slots.hint("shuffle_hash"),
            ["site_id", "month_no", "hour_of_day"],
            "left",
        )
        .groupBy(fill_missing_label("area").alias("area"), "month_no", "hour_of_day")
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("avg_temp"),
            stddev_samp("temperature").alias("sd_temp"),
            avg((col("rain") > 0).cast("int")).alias("wet_share"),
        )
    )


def weather_quartiles(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each area's approximate quartiles of daily temperature and wet-day rain, to assess category thresholds."""
    days = weather.withColumn(
        "total_rain", when(col("total_rain") > 0, col("total_rain"))
    )
    return (
        with_area(days, sites)
        .unpivot("area", ["avg_temp", "total_rain"], "measure", "value")
        .filter(all_not_null("value"))
        .groupBy("area", "measure")
        .agg(count("*").alias("day_count"), *approx_quantiles("value", 25, 50, 75))
    )


def impute_weather_from_nearest_site(
    revenue: DataFrame, weather: DataFrame, sites: DataFrame, radius_m: int = 25_000
) -> DataFrame:
    """Impute missing weather on revenue days from the nearest site within `radius_m` that has data for that day."""
    site_positions = (
        filter_sites_with_coordinates(sites)
        .withColumns(position())
        .select("site_id", *AXES)
    )
    known_weather = pinned(
        weather.filter(all_not_null("avg_temp", "total_rain")).select(
            *SITE_DAY, "avg_temp", "total_rain"
        )
    )
    missing_days = revenue.select(SITE_DAY).join(known_weather, SITE_DAY, "left_anti")
    donors = find_nearest_within_radius(
        missing_days.join(site_positions, "site_id").withColumnRenamed(
            "site_id", "seeker_id"
        ),
        known_weather.join(site_positions, "site_id").withColumnRenamed(
            "site_id", "target_id"
        ),
        ["local_date"],
        radius_m,
    ).withColumnsRenamed({"seeker_id": "site_id", "target_id": "donor_site_id"})
    imputed = donors.join(
        known_weather.withColumnRenamed("site_id", "donor_site_id"),
        ["donor_site_id", "local_date"],
    )
    return missing_days.join(imputed, SITE_DAY, "left").select(
        *SITE_DAY, "donor_site_id", "distance_m", "avg_temp", "total_rain"
    )


def forecast_zones(sites: DataFrame, radius_m: int = 5_000) -> DataFrame:
    """Cluster sites into connected components of neighbours within `radius_m`, so each can share a forecast request.

    Grid cells are small enough that all sites in a cell are neighbours. This reduces a town to a few cells
    regardless of its site count, so only the edges between cells need to be computed.
    """
    # Keep the cell diagonal just under the radius. A neighbour is then at most two cells away on any axis.
    cell_size = 0.995 * radius_m / math.sqrt(3)
    site_cells = (
        filter_sites_with_coordinates(sites)
        .withColumns(position())
        .withColumn("cell", grid_cell(cell_size))
    )
    cells = site_cells.groupBy("cell").agg(
        F.min("site_id").alias("node"),
        count("*").alias("sites"),
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
    )
    cells = pinned(cells)
    cells = pinned(
        with_connected_components(
            cells, "node", _build_cell_edges(site_cells, cells, radius_m)
        )
    )
    zones = cells.groupBy("component").agg(
        F.min("node").alias("zone_id"),
        F.sum("sites").alias("zone_size"),
        (F.sum("latitudes") / F.sum("sites")).alias("zone_latitude"),
        (F.sum("longitudes") / F.sum("sites")).alias("zone_longitude"),
    )
    cell_zones = (
        cells.select("cell", "component").join(zones, "component").drop("component")
    )
    return site_cells.select("site_id", "cell").join(cell_zones, "cell").drop("cell")


def _build_cell_edges(
    site_cells: DataFrame, cells: DataFrame, radius_m: int
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) where a site in one cell is within `radius_m` of a site in the other."""
    nodes = cells.select("cell", "node")
    neighbour_cells = nodes.select(col("node").alias("a"), "cell.*")
    for axis in AXES:
        neighbour_cells = neighbour_cells.withColumn(
            axis, explode(sequence(col(axis) - 2, col(axis) + 2))
        )
    # Hint a shuffle hash join: Spark's size estimate ignores the 125x explode, so it could broadcast that side.
    candidate_edges = (
        neighbour_cells.select("a", struct(*AXES).alias("cell"))
        .join(nodes.withColumnRenamed("node", "b").hint("shuffle_hash"), "cell")
        .filter(col("a") < col("b"))
        .select("a", "b")
    )
    points = (
        site_cells.groupBy("cell", *AXES)
        .agg(F.min("site_id").alias("id"))
        .join(nodes, "cell")
    )
    query_points = (
        points.withColumnRenamed("node", "a")
        .join(candidate_edges, "a")
        .withColumn("seeker_id", struct("a", "id"))
    )
    matches = find_nearest_within_radius(
        query_points,
        points.withColumnsRenamed({"node": "b", "id": "target_id"}),
        ["b"],
        radius_m,
    )
    return matches.select("seeker_id.a", "b")
