"""Readers, writers and the batch jobs, on files each test writes itself."""

import csv
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ticklens.plans.jobs import read_summary_csv, run_hourly_job, store_by_trade_date, write_normalized
from ticklens.sources.layouts import SchemaConflictError, schema_drift
from ticklens.sources.ticks import read_ticks

NS = 1723629600000000000  # 2024-08-14 10:00:00 UTC


def write_legacy(path, rows):
    table = pa.table(
        {
            "SaleDateTime": pa.array([r[0] for r in rows], pa.int64()),
            "Price": pa.array([r[1] for r in rows], pa.float64()),
            "Quantity": pa.array([r[2] for r in rows], pa.float64()),
            "SaleValue": pa.array([r[3] for r in rows], pa.float64()),
        }
    )
    pq.write_table(table, path)


def write_current(path, rows):
    table = pa.table(
        {
            "SaleDateTime": pa.array([r[0] for r in rows], pa.int64()),
            "Price": pa.array([r[1] for r in rows], pa.float64()),
            "Quantity": pa.array([r[2] for r in rows], pa.float64()),
            "SaleValue": pa.array([r[3] for r in rows], pa.float64()),
            "Symbol": pa.array([r[4] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, path)


def test_merged_schema_fills_missing_columns(spark, scratch):
    write_legacy(f"{scratch}/old.parquet", [(NS, 17.65, 476.0, 8401.0), (None, 1.0, 1.0, 1.0)])
    write_current(f"{scratch}/new.parquet", [(-1, 2.0, 3.0, 4.0, "ABC")])
    df = read_ticks(spark, f"{scratch}/old.parquet", f"{scratch}/new.parquet")
    assert df.columns == ["SaleDateTime", "Price", "Quantity", "SaleValue", "Symbol"]
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([(NS, 17.65, 476.0, 8401.0, None), (None, 1.0, 1.0, 1.0, None), (-1, 2.0, 3.0, 4.0, "ABC")], key=repr)


def test_nanosecond_timestamps_read_as_exact_longs(spark, scratch):
    value = 1723633199999999999
    table = pa.table({"SaleDateTime": pa.array([value, None], pa.timestamp("ns")), "Price": [1.0, 2.0]})
    pq.write_table(table, f"{scratch}/nanos.parquet")
    df = read_ticks(spark, f"{scratch}/nanos.parquet")
    assert df.schema["SaleDateTime"].dataType.simpleString() == "bigint"
    assert sorted(df.collect(), key=repr)[0].SaleDateTime == value


def test_schema_drift_reports_and_fails_on_conflict(spark, scratch):
    write_legacy(f"{scratch}/old.parquet", [(NS, 1.0, 1.0, 1.0)])
    write_current(f"{scratch}/new.parquet", [(NS, 1.0, 1.0, 1.0, "A")])
    rows = {r.ColumnName: r for r in schema_drift(spark, f"{scratch}/new.parquet", f"{scratch}/old.parquet").collect()}
    assert rows["Symbol"].LegacyType is None and rows["Symbol"].CurrentType == "string"
    assert rows["Price"].CurrentType == rows["Price"].LegacyType == "double" and not rows["Price"].Conflict
    pq.write_table(pa.table({"SaleDateTime": ["2024-08-14 10:00:00"]}), f"{scratch}/text.parquet")
    with pytest.raises(SchemaConflictError):
        schema_drift(spark, f"{scratch}/new.parquet", f"{scratch}/text.parquet", fail_on_conflict=True)


def read_csv_rows(path):
    with open(path, newline="") as f:
        return list(csv.reader(f))


def test_single_csv_file_behaviour(spark, scratch, monkeypatch):
    write_legacy(f"{scratch}/ticks.parquet", [(NS + 3600 * 10**9, 2.0, 1.0, 2.0), (NS, 1.0, 2.0, 3.0), (None, 5.0, 1.0, 1.0)])
    target = f"{scratch}/nested/missing/out.csv"
    rows = run_hourly_job(spark, [f"{scratch}/ticks.parquet"], target)
    assert os.path.isfile(target)
    lines = read_csv_rows(target)
    assert lines[0] == ["HourOfDay", "TotalSaleValue", "TotalQuantity", "MaxPrice", "MinPrice"]
    assert [line[0] for line in lines[1:]] == ["10", "11", ""]
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        map(tuple, read_summary_csv(spark, target).collect()), key=repr
    )
    # A rerun replaces the file; no staging folder is left behind.
    write_legacy(f"{scratch}/ticks.parquet", [(NS, 1.0, 2.0, 3.0)])
    run_hourly_job(spark, [f"{scratch}/ticks.parquet"], target)
    assert len(read_csv_rows(target)) == 2
    assert os.listdir(f"{scratch}/nested/missing") == ["out.csv"] or sorted(os.listdir(f"{scratch}/nested/missing")) == [
        ".out.csv.crc",
        "out.csv",
    ]
    # A bare file name lands in the working folder.
    monkeypatch.chdir(scratch)
    run_hourly_job(spark, [f"{scratch}/ticks.parquet"], "bare.csv")
    assert os.path.isfile(f"{scratch}/bare.csv")


def test_empty_input_writes_header_only(spark, scratch):
    write_legacy(f"{scratch}/empty.parquet", [])
    rows = run_hourly_job(spark, [f"{scratch}/empty.parquet"], f"{scratch}/empty.csv")
    assert rows.count() == 0
    assert read_csv_rows(f"{scratch}/empty.csv") == [["HourOfDay", "TotalSaleValue", "TotalQuantity", "MaxPrice", "MinPrice"]]


def test_csv_folder_has_one_part_file(spark, scratch):
    write_legacy(f"{scratch}/ticks.parquet", [(NS, 1.0, 2.0, 3.0)])
    out = f"{scratch}/folder"
    os.makedirs(out)
    with open(f"{out}/stale.csv", "w") as f:
        f.write("old\n")
    rows = run_hourly_job(spark, [f"{scratch}/ticks.parquet"], out, as_folder=True)
    parts = [n for n in os.listdir(out) if n.endswith(".csv")]
    assert len(parts) == 1 and parts[0].startswith("part-")
    assert rows.count() == 1


def test_normalized_round_trip_is_exact(spark, scratch):
    write_legacy(f"{scratch}/ticks.parquet", [(1723633199999999999, 1.0, 2.0, 3.0), (-1, 1.0, 1.0, 1.0), (None, None, None, None)])
    ticks = read_ticks(spark, f"{scratch}/ticks.parquet")
    stored = write_normalized(ticks, f"{scratch}/normalized")
    import datetime as dt

    times = {r.SaleDateTime: r.SaleTime for r in stored.collect()}
    assert times[1723633199999999999] == dt.datetime(2024, 8, 14, 10, 59, 59, 999999)
    assert times[-1] == dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert times[None] is None
    schema = pq.read_schema(next(
        os.path.join(f"{scratch}/normalized", n) for n in os.listdir(f"{scratch}/normalized") if n.endswith(".parquet")
    ))
    assert str(schema.field("SaleTime").type).startswith("timestamp[us")


def test_store_by_date_replaces_only_given_dates(spark, scratch):
    day = 86400 * 10**9
    write_legacy(f"{scratch}/a.parquet", [(NS, 1.0, 1.0, 1.0), (NS + day, 2.0, 1.0, 1.0), (None, 3.0, 1.0, 1.0)])
    store = f"{scratch}/store"
    first = store_by_trade_date(read_ticks(spark, f"{scratch}/a.parquet"), store)
    assert first.count() == 3
    write_legacy(f"{scratch}/b.parquet", [(NS + 60 * 10**9, 9.0, 1.0, 1.0), (NS + 2 * day, 7.0, 1.0, 1.0)])
    second = store_by_trade_date(read_ticks(spark, f"{scratch}/b.parquet"), store, dates=["2024-08-14"])
    prices = sorted((str(r.TradeDate), r.Price) for r in second.collect())
    assert prices == [("2024-08-14", 9.0), ("2024-08-15", 2.0), ("None", 3.0)]


def test_text_times_in_parquet_give_their_hours(spark, scratch):
    # Ticks whose times were already converted to text before being stored.
    table = pa.table(
        {
            "SaleDateTime": [
                "2024-08-14 09:15:00",
                "2024-08-14 09:45:00",
                "2024-08-14 10:20:00",
                "2024-08-14 10:45:00",
                "2024-08-15 09:30:00",
            ],
            "Price": [25.5, 26.0, 26.5, 27.0, 27.5],
            "Quantity": [100.0, 200.0, 150.0, 300.0, 250.0],
            "SaleValue": [2550.0, 5200.0, 3975.0, 8100.0, 6875.0],
        }
    )
    pq.write_table(table, f"{scratch}/text.parquet")
    rows = run_hourly_job(spark, [f"{scratch}/text.parquet"], f"{scratch}/out.csv").collect()
    assert sorted(tuple(r) for r in rows) == [(9, 14625.0, 550.0, 27.5, 25.5), (10, 12075.0, 450.0, 27.0, 26.5)]


def test_session_settings(spark):
    from ticklens.session import create_session

    session = create_session()
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert session.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "true"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_declared_schema_reads_missing_columns_as_null(spark, scratch):
    from ticklens.sources.ticks import TICK_SCHEMA

    write_legacy(f"{scratch}/old.parquet", [(NS, 1.0, 2.0, 3.0)])
    df = read_ticks(spark, f"{scratch}/old.parquet", schema=TICK_SCHEMA)
    assert df.columns == [f.name for f in TICK_SCHEMA.fields]
    row = df.first()
    assert row.SaleDateTime == NS and row.Symbol is None and row.Conditions is None


def test_date_range_from_the_store_reads_only_its_partitions(spark, sf001, scratch):
    from ticklens.plans.hourly import hourly_summary_date_range
    from ticklens.plans.jobs import hourly_summary_from_store, partitioned_tick_store

    store = f"{scratch}/store"
    partitioned_tick_store(spark, sf001, store)
    got = hourly_summary_from_store(spark, store, "2024-06-24", "2024-07-05", "Australia/Sydney")
    want = hourly_summary_date_range(spark, sf001, "2024-06-24", "2024-07-05", "Australia/Sydney")
    g = {r.HourOfDay: tuple(r)[1:] for r in got.collect()}
    w = {r.HourOfDay: tuple(r)[1:] for r in want.collect()}
    assert g.keys() == w.keys()
    for h in w:
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(g[h], w[h]) if b is not None)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(TradeDate" in plan, plan
