"""Reruns of the date store, folders with several layouts, and inputs without good or bad rows."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ticklens.operators.profiles import forecast_hourly_value
from ticklens.plans.jobs import store_by_trade_date
from ticklens.plans.quality import read_clean_ticks, read_quarantined_ticks, validate_and_store
from ticklens.plans.scans import schema_drift_report
from ticklens.sources import fs
from ticklens.sources.ticks import LEGACY_TICK_SCHEMA, TICK_SCHEMA, read_trades

DAY = 86_400 * 10**9
START = 1_720_051_200 * 10**9  # 2024-07-04


def ticks(spark, *times):
    rows = [(t, 10.0, 5.0, 50.0, "A", i, "X", None, None, [], None, None) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def stored_days(df):
    return sorted(str(r[0]) for r in df.select("TradeDate").collect())


def test_reruns_of_the_date_store_leave_no_old_rows(spark, scratch):
    store = f"{scratch}/store"
    many = ticks(spark, *[START + i for i in range(50)], START + DAY, None).repartition(6)
    assert len(stored_days(store_by_trade_date(many, store))) == 52
    assert len([f for f in os.listdir(f"{store}/TradeDate=2024-07-04") if f.endswith(".parquet")]) == 1
    # A run over some dates replaces those, also where nothing is left, and the null date if asked.
    rerun = store_by_trade_date(ticks(spark, START), store, dates=["2024-07-04", "2024-07-05"])
    assert stored_days(rerun) == ["2024-07-04", "None"]
    assert stored_days(store_by_trade_date(ticks(spark, START), store, dates=[None])) == ["2024-07-04"]
    # A full run replaces the whole table.
    assert stored_days(store_by_trade_date(ticks(spark, START + 2 * DAY), store)) == ["2024-07-06"]


def test_a_folder_with_both_layouts_has_all_columns(spark, scratch):
    old = spark.createDataFrame([(START, 1.0, 1.0, 1.0)], LEGACY_TICK_SCHEMA)
    for table in ("tick_sales", "tick_sales_legacy"):
        old.write.parquet(f"{scratch}/{table}.parquet")
    ticks(spark, START).write.mode("append").parquet(f"{scratch}/tick_sales.parquet")
    assert read_trades(spark, scratch).columns == TICK_SCHEMA.names
    assert read_trades(spark, scratch).count() == 2
    assert schema_drift_report(spark, scratch).count() == 12


def test_validation_without_good_or_bad_rows(spark, scratch):
    assert validate_and_store(ticks(spark, START).limit(0), f"{scratch}/none").count() == 0
    validate_and_store(ticks(spark, START), f"{scratch}/good")
    assert read_clean_ticks(spark, f"{scratch}/good").count() == 1
    assert read_quarantined_ticks(spark, f"{scratch}/good").count() == 0


def test_placeholder_times_are_no_trading_dates(spark):
    forecast = forecast_hourly_value(ticks(spark, 0, -1, START, START + DAY))
    assert {r.HistoryDays for r in forecast.select(F.col("HistoryDays")).collect()} == {2}


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        fs.work_root(session)
