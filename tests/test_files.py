"""Tests for the source file readers. All inputs are synthetic, and some are deliberately malformed."""

import json
import os
from functools import partial

import pytest

from tests.building import make_forecast_body, iso_date, iso_datetime, table, write_text
from tests.comparing import assert_same_rows
from tests.conditions import settings
from tillcast import schemas
from tillcast.sources import text_files
from tillcast.sources.files import read_csv, read_exports, read_payloads

SHOPS = [{"site_id": 1, "site_name": " Harbour"}, {"site_id": 2, "site_name": "Hill"}]


@pytest.mark.parametrize("whole_file_bytes", [text_files.WHOLE_FILE_BYTES, 30])
def test_each_export_is_parsed_with_its_own_header(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    total_and_net_lines = [
        "Order Date;Total Amount;Net Amount",
        "2026-01-05;9;",
        "",
        "2026-01-06;9;8",
    ]
    write_text(tmp_path / "site_id=7/export_id=1.csv", *total_and_net_lines)
    bom_crlf_lines = [
        '\N{BYTE ORDER MARK}"TOTAL AMOUNT";order date\r',
        '"1,5";2026-01-07\r',
    ]
    write_text(tmp_path / "site_id=8/export_id=2.csv", *bom_crlf_lines)
    write_text(tmp_path / "site_id=8/export_id=3.csv", "order date;total amount")
    os.utime(tmp_path / "site_id=8/export_id=3.csv", (0, 86_400))
    pos_data = read_exports(spark, str(tmp_path))
    orders = pos_data.orders().select("site_id", "export_id", "line_no", "amount")
    assert_same_rows(orders, [(7, 1, 1, 0), (7, 1, 3, 8), (8, 2, 1, 15)])
    assert pos_data.exports.filter("export_id = 3").first().exported_at == iso_datetime(
        "1970-01-02T07:00"
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    write_text(
        tmp_path / "batch_id=4.csv",
        "revenue_text,date_text",
        *[f"{n},2026-01-01" for n in range(1, 501)],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_csv(spark, str(tmp_path), schemas.REVENUE_STAGED, default_site=1)
    assert_same_rows(df, [(4, n, 1, "2026-01-01", str(n)) for n in range(1, 501)])


def test_archive_files_may_differ_in_columns_and_language(spark, tmp_path):
    older_file = write_text(
        tmp_path / "a.csv",
        "waktu,kota,suhu,deskripsi",
        '2026-04-01T14:00,Somewhere,31.0,"a, ""b"""',
    )
    write_text(tmp_path / "b.csv", " RAIN ,site_id,ts_text", "0.2,5,2026-04-01T15:00")
    os.utime(older_file, (0, 86_400))
    df = read_csv(
        spark, str(tmp_path), schemas.WEATHER_ARCHIVE, default_site=1
    ).orderBy("file_id")
    assert df.select(
        "site_id", "ts_text", "temperature", "rain", "weather_description"
    ).collect() == [
        (1, "2026-04-01T14:00", "31.0", None, 'a, "b"'),
        (5, "2026-04-01T15:00", None, "0.2", None),
    ]


def test_wide_csv_is_not_truncated(spark, tmp_path):
    extra_columns = [f"other {n}" for n in range(38)]
    write_text(
        tmp_path / "wide.csv",
        ",".join(["date_text", *extra_columns, "revenue_text"]),
        '2026-01-01,"a\nb"' + "," * 38 + "7",
    )
    df = read_csv(spark, str(tmp_path), schemas.REVENUE_STAGED, default_site=3).drop(
        "batch_id"
    )
    assert_same_rows(df, [(1, 3, "2026-01-01", "7")])


def test_unresolved_sites_raise_instead_of_merging(spark, tmp_path):
    write_text(
        tmp_path / "archive/all.csv",
        "waktu,kota",
        "2026-04-01T14:00,harbour",
        "2026-04-01T14:00,HILL ",
    )
    read_archive = partial(
        read_csv, spark, str(tmp_path / "archive"), schemas.WEATHER_ARCHIVE
    )
    assert_same_rows(
        read_archive(sites=table(spark, "sites", SHOPS)).select("line_no", "site_id"),
        [(1, 1), (2, 2)],
    )
    for site_kwargs in (
        {},
        {"sites": table(spark, "sites", SHOPS[:1]), "default_site": 1},
    ):
        with pytest.raises(ValueError, match="all.csv"):
            read_archive(**site_kwargs)
    write_text(tmp_path / "tills/shop_a/jan.csv", "order date;total amount")
    with pytest.raises(ValueError, match="jan.csv"):
        read_exports(spark, str(tmp_path / "tills"))


def test_duplicate_export_ids_are_rejected(spark, tmp_path):
    for site_id in (1, 2):
        write_text(
            tmp_path / f"site_id={site_id}/export_id=1.csv", "order date;total amount"
        )
    with pytest.raises(ValueError, match="export_id 1"):
        read_exports(spark, str(tmp_path))


def test_reads_payloads_from_json_lines(spark, tmp_path):
    payload = make_forecast_body(["2026-01-05T14:00"])
    time_fields = {"run_date": "2026-01-05", "landed_at": "2025-10-05T02:30:00"}
    record = {"fetch_id": 1, "site_id": 2, **time_fields, "payload": payload}
    write_text(tmp_path / "part.json", json.dumps(record))
    payloads_df = read_payloads(spark, str(tmp_path), "json")
    assert payloads_df.collect() == [
        (1, 2, iso_date("2026-01-05"), iso_datetime("2025-10-05T02:30"), None, payload)
    ]


@pytest.mark.parametrize(
    "read",
    [read_payloads, read_exports, partial(read_csv, schema=schemas.REVENUE_STAGED)],
)
def test_missing_input_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))
