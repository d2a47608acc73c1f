"""Test the physical plan properties required to run at scale."""

import re

import pytest

from tests.building import write_text
from tests.conditions import settings
from tillcast.cli import QUERIES
from tillcast.operators import joins
from tillcast.reports import export_audits
from tillcast.sources.files import read_exports
from tillcast.sources.tables import read_table
from tillcast.transforms.folder import load_till_exports
from tillcast.transforms.weather import get_latest_readings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


@pytest.mark.parametrize(
    "name",
    [
        "revenue_analysis",
        "weather_gap_fill",
        "order_type_by_rain",
        "rain_spell_orders",
        "holiday_proximity",
        "day_off_runs",
    ],
)
def test_execution_stays_distributed_and_in_the_jvm(spark, small_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def test_report_prunes_weather_columns_and_pushes_down_filters(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["rain_effect_by_site"](spark, small_data))
    assert "ReadSchema: struct<site_id:bigint,ts:timestamp_ntz,rain:double>" in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(revenue\)", plan)


def test_hourly_readings_are_partially_deduplicated_before_shuffle(
    spark, small_data, plan_of
):
    pre_shuffle_plan = plan_of(
        get_latest_readings(read_table(spark, small_data, "weather_hourly"))
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_filters_do_not_duplicate_parsing(spark, small_data, plan_of):
    assert (
        plan_of(QUERIES["forecast_hours"](spark, small_data)).count("parseJson(") == 1
    )
    assert (
        plan_of(load_till_exports(spark, small_data).daily_revenue()).count(
            "as timestamp_ntz"
        )
        == 1
    )


def test_exports_above_broadcast_limit_use_salted_join(
    spark, small_data, plan_of, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(load_till_exports(spark, small_data).orders())
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    plan = plan_of(load_till_exports(spark, small_data).orders())
    assert "Broadcast" not in plan
    assert re.search(r"ShuffledHashJoin \[export_id#\w+, _slice", plan)


def test_snapshot_comparison_bounds_orders_per_task(
    spark, small_data, plan_of, monkeypatch
):
    exports = load_till_exports(spark, small_data)
    order_count = sum(row.order_count for row in exports.snapshot_summary().collect())
    monkeypatch.setattr(
        export_audits, "ORDERS_PER_TASK", order_count // 50, raising=False
    )
    original_checkpoint = type(exports.lines).checkpoint
    steps = []

    def record_and_checkpoint(df):
        steps.append(
            (plan_of(df), int(spark.conf.get("spark.sql.files.minPartitionNum", "1")))
        )
        return original_checkpoint(df)

    monkeypatch.setattr(type(exports.lines), "checkpoint", record_and_checkpoint)
    record_and_checkpoint(export_audits.snapshot_changes(exports))
    plan, scan_tasks = next(step for step in steps if "max_by" in step[0])
    _, shuffle, pre_shuffle_plan = re.split(r"(Exchange .*)", plan, maxsplit=1)
    assert not re.search(r"Aggregate\(key.*order_no", pre_shuffle_plan)
    assert int(re.search(r"order_no#\d+, (\d+)\)", shuffle)[1]) >= 50
    assert scan_tasks >= 50


def test_till_exports_are_partially_aggregated_before_shuffle(spark, tmp_path, plan_of):
    write_text(
        tmp_path / "site_id=1/may.csv", "order date;total amount", "2026-05-01;5"
    )
    plan = plan_of(read_exports(spark, str(tmp_path)).daily_revenue())
    assert not re.search("Join|ExistingRDD", plan)
    assert "partial_try_sum" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("order_type_by_rain", "export_lines"),
        ("feed_freshness", "weather_hourly"),
        ("feed_freshness", "revenue_daily"),
        ("weather_gap_fill", "weather_hourly"),
    ],
)
def test_large_table_is_scanned_once(
    spark, small_data, plan_of, monkeypatch, name, table
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(QUERIES[name](spark, small_data)))
    assert "".join(plans).count(f"{table}.parquet") == 1
