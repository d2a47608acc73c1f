"""Test each operator against a brute-force implementation, using input skewed towards one key."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.building import make_df, iso_datetime, table, write_data_folder
from tests.comparing import assert_matches_sql, assert_same_rows, estimate_size_bytes
from tests.conditions import settings
from tillcast.functions.geo import position
from tillcast.operators import evaluation, joins
from tillcast.operators.components import with_connected_components
from tillcast.operators.nearest import find_nearest_within_radius
from tillcast.operators.ranking import keep_latest_row, with_exclusive_prefix_sum
from tillcast.operators.series import SPINE_BLOCK_SIZE, find_runs, with_spine
from tillcast.reports.places import forecast_zones


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_keep_latest_row_returns_whole_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, version int, value double",
        [(1, 1, 5.0), (1, 2, None), (1, None, 7.0)],
    )
    assert_same_rows(keep_latest_row(df, ["key"], ["version"]), [(1, 2, None)])


def test_prefix_sum_accumulates_hot_key_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaaabc"), index, rng.randrange(9)) for index in range(600)]
    running_totals, expected = Counter(), []
    for key, index, weight in reversed(rows):
        expected.append((key, index, weight, running_totals[key]))
        running_totals[key] += weight
    input_df = make_df(spark, "key string, place int, weight int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_exclusive_prefix_sum(
                input_df, ["key"], [desc("place")], col("weight"), "before"
            ),
            expected,
        )


def test_spine_crosses_blocks_and_skips_empty_ranges(spark):
    ranges_df = make_df(
        spark, "first long, last long", [(-3, 2 * SPINE_BLOCK_SIZE), (5, 4), (None, 1)]
    )
    assert_same_rows(
        with_spine(ranges_df, "first", "last", "n").select("n"),
        zip(range(-3, 2 * SPINE_BLOCK_SIZE + 1)),
    )


@pytest.mark.parametrize(("max_gap", "block"), [(1, 16), (3, 16), (5, 2)])
def test_find_runs_is_independent_of_block_size(spark, max_gap, block):
    rng = random.Random(max_gap)
    points = sorted(
        {(rng.choice("aaab"), rng.randrange(-300, 300)) for _ in range(500)}
    )
    runs = []
    for key, index in points:
        if runs and runs[-1][0] == key and index - runs[-1][2] <= max_gap:
            runs[-1] = (key, runs[-1][1], index, runs[-1][3] + 1)
        else:
            runs.append((key, index, index, 1))
    input_df = make_df(spark, "key string, at long", points).withColumn("size", lit(1))
    assert_same_rows(
        find_runs(input_df, ["key"], col("at"), max_gap, block, {"size": F.sum}), runs
    )


def test_join_lines_to_files_without_broadcast(spark):
    line_numbers = [
        1,
        2,
        joins.LINES_PER_SALT_BUCKET,
        100 * joins.LINES_PER_SALT_BUCKET,
    ]
    lines_df = make_df(
        spark,
        "file int, line_no long",
        [*[(1, n) for n in line_numbers], (2, 1), (3, 1)],
    )
    files_df = make_df(
        spark, "file int, name string", [(1, "long"), (2, "short"), (4, "empty")]
    )
    joined_df = joins.join_lines_to_files(lines_df, files_df, "file", broadcast=False)
    assert_same_rows(
        joined_df, [*[(1, n, "long") for n in line_numbers], (2, 1, "short")]
    )


def test_as_of_join_matches_across_midnight_within_tolerance(spark):
    rng = random.Random(2)
    start = iso_datetime("2025-10-03T00:00")

    def make_random_events(count):
        return [
            (rng.choice("aaab"), start + timedelta(minutes=30 * rng.randrange(200)))
            for _ in range(count)
        ]

    events = make_random_events(400)
    readings = [(*reading, n) for n, reading in enumerate(set(make_random_events(90)))]
    expected = []
    for key, event_ts in events:
        candidates = [
            (ts, n)
            for k, ts, n in readings
            if k == key and timedelta() <= event_ts - ts < timedelta(hours=2)
        ]
        expected.append((key, event_ts, *max(candidates, default=(None, None))))
    left_df = make_df(spark, "key string, at timestamp_ntz", events)
    right_df = make_df(spark, "key string, ts timestamp_ntz, n int", readings)
    assert_same_rows(
        joins.as_of_join(left_df, right_df, ["key"], "at", "ts", 7200), expected
    )


def test_nearest_neighbour_is_exact_in_dense_clusters(spark):
    rng = random.Random(3)
    clusters = [
        (-7.0, 110.0, 0.1),
        (-7.0, 110.2, 0.0003),
        (0.0, 180.0, 0.2),
        (89.95, 0.0, 0.04),
        (5.0, 5.0, 0.0),
    ]

    def make_random_points(count):
        sampled_clusters = rng.choices(clusters, k=count)
        return [
            (
                n,
                rng.randrange(2),
                lat + rng.uniform(-spread, spread),
                lon + rng.uniform(-spread, spread),
            )
            for n, (lat, lon, spread) in enumerate(sampled_clusters)
        ]

    query_points = [*make_random_points(150), (999, 0, 40.0, 40.0)]
    targets = make_random_points(500)
    expected = []
    for query_id, key, *query_coords in query_points:
        metres, target_id = min(
            (haversine_metres(query_coords, target_coords), n)
            for n, k, *target_coords in targets
            if k == key
        )
        expected += [(key, query_id, metres, target_id)] if metres <= 25_000 else []
    left_df, right_df = (
        make_df(
            spark, f"{id_column} long, key int, latitude double, longitude double", rows
        ).withColumns(position())
        for id_column, rows in (("seeker_id", query_points), ("target_id", targets))
    )
    assert_same_rows(
        find_nearest_within_radius(
            left_df, right_df, ["key"], 25_000, spots_per_cell=12
        ),
        expected,
    )


def test_connected_components_of_long_chains(spark):
    nodes_df = make_df(spark, "node long", [(n,) for n in range(130)])
    edges_df = make_df(
        spark,
        "a long, b long",
        [(n, n + 1) for n in range(127) if n != 99] + [(5, 5), (1, 0)],
    )
    components_df = (
        with_connected_components(nodes_df, "node", edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_same_rows(
        components_df.drop("component"),
        [(0, 99, 100), (100, 127, 28), (128, 128, 1), (129, 129, 1)],
    )


def test_checkpointing_bounds_size_estimate_in_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(6):
        df = evaluation.pinned(df.join(df, "id").join(df, "id"))
    assert estimate_size_bytes(df) < 2**63
    assert_same_rows(df, spark.range(5))


def test_checkpointing_preserves_size_estimate_of_small_table(spark):
    assert estimate_size_bytes(
        evaluation.pinned(spark.range(5))
    ) == estimate_size_bytes(spark.range(5))


def test_forecast_zones_with_sparse_sites_and_dense_cluster(spark, tmp_path):
    rng = random.Random(4)
    degrees_per_metre = 180 / math.pi / 6_371_000
    coords = [(rng.uniform(0, 0.6), rng.uniform(0, 0.6)) for _ in range(170)]
    coords += [(rng.gauss(0.3, 0.002), rng.gauss(0.3, 0.002)) for _ in range(130)]
    coords += [(20 + metres * degrees_per_metre, 0.0) for metres in (0, 5000.4, 10_001)]
    sites = [
        {"site_id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coords)
    ]
    zones_df = forecast_zones(table(spark, "sites", sites))
    assert_matches_sql(
        zones_df, write_data_folder(tmp_path, sites=sites), "forecast_zones"
    )


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(
        spark, allow_core_confs | {evaluation.CHECKPOINT_SETTING: "hdfs://shared/"}
    ):
        assert evaluation.new_work_dir(spark).startswith("hdfs://shared/tillcast-")


def test_run_concurrently_completes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        evaluation.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
