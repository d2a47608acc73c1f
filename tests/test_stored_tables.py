import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    iso_date,
    make_df,
    make_weather_reading,
    table,
    make_revenue_record,
    write_parquet_file,
)
from tests.comparing import assert_same_rows, list_data_files
from tests.conditions import stopped_at
from tillcast.operators.merges import (
    insert_if_absent,
    replace_days,
    replace_months,
    upsert,
)
from tillcast.sources import filesystem, layouts
from tillcast.sources.layouts import CSV_OPTIONS, Layout
from tillcast.sources.stored import ConcurrentWriteError, StoredTable

EXISTING_REVENUE = [
    make_revenue_record("2026-04-30", 1),
    make_revenue_record("2026-05-01", 2),
    make_revenue_record("2026-05-17", 3),
    make_revenue_record("2026-05-17", 4, site_id=2),
]


@pytest.fixture(params=["written", "plain parquet"])
def revenue(request, spark, tmp_path):
    """Return a function that opens a revenue table seeded with `EXISTING_REVENUE`."""

    def open_table():
        return StoredTable(spark, str(tmp_path / "revenue"), layouts.REVENUE_DAILY)

    if request.param == "written":
        open_table().overwrite(make_revenue_df(spark, *EXISTING_REVENUE))
    else:
        write_parquet_file(
            tmp_path / "revenue/part.parquet", "revenue_daily", EXISTING_REVENUE
        )
    return open_table


def make_revenue_df(spark, *records):
    return table(spark, "revenue_daily", records)


def read_revenue_values(stored_table, partitions=None):
    return sorted(row.revenue for row in stored_table.read(partitions).collect())


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "absent"), layouts.REVENUE_DAILY)
    assert not stored_table.exists
    assert stored_table.read().collect() == []
    assert stored_table.read().dtypes == [
        ("site_id", "bigint"),
        ("local_date", "date"),
        ("revenue", "bigint"),
    ]


def test_ensure_exposes_schema_to_plain_parquet_readers(spark, tmp_path):
    for name, layout in {
        "calendar": layouts.CALENDAR_DAYS,
        "revenue": layouts.REVENUE_DAILY,
    }.items():
        StoredTable(spark, str(tmp_path / name), layout).ensure()
        assert (
            spark.read.parquet(str(tmp_path / name)).drop("period", "bucket").schema
            == layout.schema
        )


def test_replace_months_preserves_other_months_and_sites(spark, revenue):
    replace_months(
        revenue(), make_revenue_df(spark, make_revenue_record("2026-05-10", 9))
    )
    assert read_revenue_values(revenue()) == [1, 4, 9]
    assert read_revenue_values(
        revenue(), revenue().parts_of(make_revenue_df(spark, EXISTING_REVENUE[0]))
    ) == [1]
    assert_same_rows(
        spark.read.parquet(revenue().path).drop("period", "bucket"), revenue().read()
    )


def test_batch_rewrites_only_affected_bucket_and_is_idempotent(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), layouts.REVENUE_DAILY)
    stored_table.overwrite(
        make_revenue_df(
            spark,
            *[
                make_revenue_record(date, 1, site)
                for date in ("2026-04-01", "2026-05-01")
                for site in range(40)
            ]
        )
    )
    initial_revisions = stored_table.revisions()
    batch_df = make_revenue_df(spark, make_revenue_record("2026-05-10", 9))
    replace_months(stored_table, batch_df)
    assert len(initial_revisions) == 16
    assert [
        partition
        for partition, revision in stored_table.revisions().items()
        if revision != initial_revisions[partition]
    ] == [*stored_table.parts_of(batch_df)]
    files = list_data_files(tmp_path)
    for _ in range(10):
        replace_months(stored_table, batch_df)
    assert list_data_files(tmp_path) == files


def test_empty_batch_is_noop(spark, revenue):
    replace_months(revenue(), make_revenue_df(spark))
    assert read_revenue_values(revenue()) == [1, 2, 3, 4]


def test_replace_days_can_empty_a_partition(spark, revenue):
    replace_days(
        revenue(),
        make_revenue_df(spark),
        make_revenue_df(spark, make_revenue_record("2026-04-30", None)),
    )
    assert read_revenue_values(revenue()) == [2, 3, 4]


def test_existing_row_is_kept_on_insert_and_replaced_on_upsert(spark, revenue):
    incoming_df = make_revenue_df(
        spark,
        make_revenue_record("2026-05-01", 20),
        make_revenue_record("2026-06-01", 30),
    )
    insert_if_absent(revenue(), incoming_df, ["site_id", "local_date"])
    assert read_revenue_values(revenue()) == [1, 2, 3, 4, 30]
    upsert(revenue(), incoming_df, ["site_id", "local_date"])
    assert read_revenue_values(revenue()) == [1, 3, 4, 20, 30]


def test_uncommitted_write_is_invisible_and_old_data_files_are_retained(
    spark, revenue, tmp_path
):
    original_contents = {file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    with stopped_at("revenue"):
        replace_months(
            revenue(), make_revenue_df(spark, make_revenue_record("2026-05-10", 9))
        )
    assert read_revenue_values(revenue()) == [1, 2, 3, 4]

    revenue().overwrite(make_revenue_df(spark, make_revenue_record("2026-05-10", 9)))
    assert [row.revenue for row in spark.read.parquet(revenue().path).collect()] == [9]
    assert original_contents <= {
        file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_interrupted_swap_is_completed_on_next_open(spark, revenue, monkeypatch, moves):
    original_move = filesystem.move
    allowed_moves = iter(range(moves))

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", move_or_interrupt)
        replace_months(
            revenue(), make_revenue_df(spark, make_revenue_record("2026-05-10", 9))
        )
    assert read_revenue_values(revenue()) == [1, 4, 9]


def test_stale_writer_raises_concurrent_write_error(spark, revenue):
    first_writer, stale_writer = revenue(), revenue()
    first_writer.append(
        make_revenue_df(spark, make_revenue_record("2026-06-01", 5)), {"by": "fast"}
    )
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(
            make_revenue_df(spark, make_revenue_record("2026-06-02", 6)), {"by": "slow"}
        )
    assert (read_revenue_values(revenue()), revenue().marks) == (
        [1, 2, 3, 4, 5],
        {"by": "fast"},
    )


def test_read_scans_only_requested_partitions(spark, tmp_path):
    hourly_table = StoredTable(spark, str(tmp_path), layouts.WEATHER_HOURLY)
    readings = [
        make_weather_reading(1, "2026-01-04T23:00"),
        make_weather_reading(2, "2026-01-05T00:00"),
        make_weather_reading(3, None),
    ]
    hourly_table.overwrite(table(spark, "weather_hourly", readings))
    week_df = hourly_table.read(
        hourly_table.parts_of(
            make_df(spark, "site_id long, on date", [(1, iso_date("2026-01-11"))]), "on"
        )
    )
    assert [row.reading_id for row in week_df.collect()] == [2]
    assert all("period=2026-01-05" in path for path in week_df.inputFiles())
    assert hourly_table.read().count() == 3


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text(alphabet=" \t\r\n,;\"'\\#aé", min_size=1), min_size=60, max_size=100
    )
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path_factory, texts):
    df = make_df(
        spark,
        "id int, first string, last string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    stored_table = StoredTable(
        spark, str(tmp_path_factory.mktemp("csv")), Layout(df.schema, file_format="csv")
    )
    stored_table.overwrite(df)
    assert_same_rows(stored_table.read(), df)
    assert_same_rows(spark.read.csv(stored_table.path, df.schema, **CSV_OPTIONS), df)
