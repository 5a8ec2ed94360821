"""Streaming jobs over tick files delivered in two parts, with a restart between."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.hourly import group_by_hour
from ticklens.operators.quality import late_ticks, latest_per_trade
from ticklens.sources.ticks import QUOTE_SCHEMA, TICK_SCHEMA, read_trades
from ticklens.streaming import alerts, bars, hourly, matches, upsert


@pytest.fixture(scope="module")
def deliveries(spark, sf001, tmp_path_factory):
    """The trade table cut into four files by TradeId range, delivered two at a time."""
    root = tmp_path_factory.mktemp("arrivals")
    trades = read_trades(spark, sf001).withColumn("_part", F.pmod(F.col("TradeId"), F.lit(4)))
    staged = str(root / "staged")
    trades.repartition(4, "_part").write.partitionBy("_part").parquet(staged)
    files = []
    for d in sorted(os.listdir(staged)):
        if d.startswith("_part="):
            files += [os.path.join(staged, d, f) for f in os.listdir(os.path.join(staged, d)) if f.endswith(".parquet")]
    return trades.drop("_part"), [files[:2], files[2:]]


def run_twice(spark, work, deliveries, start):
    source = f"{work}/source"
    os.makedirs(source, exist_ok=True)
    for i, files in enumerate(deliveries):
        for j, f in enumerate(files):
            os.link(f, f"{source}/d{i}-{j}.parquet")
        start(source).awaitTermination()


def test_streaming_summary_equals_batch(spark, deliveries, scratch):
    trades, parts = deliveries
    run_twice(
        spark,
        scratch,
        parts,
        lambda src: hourly.hourly_summary_stream(spark, src, f"{scratch}/summary", f"{scratch}/ck", state_partitions=2),
    )
    got = {r.HourOfDay: tuple(r)[1:] for r in hourly.read_streamed_summary(spark, f"{scratch}/summary").collect()}
    want = {r.HourOfDay: tuple(r)[1:] for r in group_by_hour(trades).collect()}
    assert got.keys() == want.keys()
    for h in want:
        for a, b in zip(got[h], want[h]):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_streaming_alerts_equal_batch(spark, deliveries, scratch):
    trades, parts = deliveries
    run_twice(
        spark,
        scratch,
        parts,
        lambda src: alerts.late_tick_alert_stream(spark, src, f"{scratch}/alerts", f"{scratch}/ck", max_files_per_trigger=1),
    )
    got = alerts.read_alerts(spark, f"{scratch}/alerts")
    want = late_ticks(trades)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_streaming_upsert_equals_batch(spark, deliveries, scratch):
    trades, parts = deliveries
    run_twice(
        spark,
        scratch,
        parts,
        lambda src: upsert.trade_upsert_stream(spark, src, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1),
    )
    got = upsert.read_upserted(spark, f"{scratch}/store")
    want = latest_per_trade(trades).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_new_checkpoints_on_existing_stores_lose_nothing(spark, deliveries, scratch):
    trades, parts = deliveries
    for run, files in enumerate(parts):
        source = f"{scratch}/source/day-{run}"  # files in subfolders are found too
        os.makedirs(source)
        for i, f in enumerate(files):
            os.link(f, f"{source}/{i}.parquet")
        upsert.trade_upsert_stream(spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/a{run}").awaitTermination()
        hourly.hourly_summary_stream(
            spark, f"{scratch}/source", f"{scratch}/summary", f"{scratch}/b{run}", state_partitions=2
        ).awaitTermination()
    assert upsert.read_upserted(spark, f"{scratch}/store").count() == trades.select("TradeId").distinct().count()
    got = hourly.read_streamed_summary(spark, f"{scratch}/summary").agg(F.sum("TotalQuantity")).first()[0]
    assert abs(got - trades.agg(F.sum("Quantity")).first()[0]) < 1e-6 * abs(got)


def test_streaming_bars_are_emitted_closed_and_consistent(spark, deliveries, scratch):
    trades, parts = deliveries
    run_twice(
        spark,
        scratch,
        parts,
        lambda src: bars.hourly_bars_stream(
            spark, src, f"{scratch}/bars", f"{scratch}/ck", lateness="30 minutes", max_files_per_trigger=1, state_partitions=2
        ),
    )
    got = bars.read_bars(spark, f"{scratch}/bars")
    assert got.count() > 0
    assert got.groupBy("Symbol", "BarStart").count().where("count > 1").count() == 0
    bad = got.where((F.col("Low") > F.col("Open")) | (F.col("Open") > F.col("High")) | (F.col("Low") > F.col("Close")))
    assert bad.count() == 0


def test_bars_stream_equals_batch_bars_when_nothing_is_late(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from ticklens.operators.bars import ohlc_bars
    from ticklens.sources.ticks import TICK_SCHEMA

    start = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()) * 10**9
    minute = 60 * 10**9
    # Made-up trades for two symbols, one every 7 minutes for five hours, in time order.
    rows = []
    for i, t in enumerate(range(start, start + 5 * 60 * minute, 7 * minute)):
        for j, sym in enumerate(("AAA", "BBB")):
            rows.append((t + j, 10.0 + (i * 7 + j) % 13, 100.0 + i, 1000.0, sym, 2 * i + j, "X", None, None, [], None, None))
    source = f"{scratch}/source"
    os.makedirs(source)
    arrow_schema = pa.schema(
        [
            ("SaleDateTime", pa.int64()), ("Price", pa.float64()), ("Quantity", pa.float64()), ("SaleValue", pa.float64()),
            ("Symbol", pa.string()), ("TradeId", pa.int64()), ("Venue", pa.string()), ("BidPrice", pa.float64()),
            ("AskPrice", pa.float64()), ("Conditions", pa.list_(pa.string())), ("ReceivedAt", pa.timestamp("us", tz="UTC")),
            ("Remarks", pa.string()),
        ]
    )
    for k, (lo, hi) in enumerate([(0, 2), (2, 4), (4, 5)]):
        part = [r for r in rows if start + lo * 60 * minute <= r[0] < start + hi * 60 * minute]
        table = pa.Table.from_pylist([dict(zip(arrow_schema.names, r)) for r in part], schema=arrow_schema)
        pq.write_table(table, f"{source}/part-{k}.parquet")
        os.utime(f"{source}/part-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    query = bars.hourly_bars_stream(
        spark, source, f"{scratch}/bars", f"{scratch}/ck", lateness="10 minutes", max_files_per_trigger=1, state_partitions=2
    )
    query.awaitTermination()
    assert bars.rows_dropped_by_watermark(query) == 0
    got = sorted(tuple(r) for r in bars.read_bars(spark, f"{scratch}/bars").drop("BarEnd").collect())
    latest = max(r[0] for r in rows)
    watermark = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest // 1000 - 10 * 60 * 10**6)
    batch = ohlc_bars(spark.createDataFrame(rows, TICK_SCHEMA)).collect()
    want = sorted(tuple(r) for r in batch if r.BarStart + dt.timedelta(hours=1) <= watermark)
    assert len(want) == 8
    assert got == want


def test_bars_stream_counts_trades_too_late_for_their_bar(spark, scratch):
    import datetime as dt

    from ticklens.sources.ticks import TICK_SCHEMA

    start = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()) * 10**9
    minute = 60 * 10**9

    def trade(i, t, received=None):  # made-up trades
        received = dt.datetime.fromtimestamp((received or t) // 10**9, dt.timezone.utc)
        return (t, 10.0, 1.0, 10.0, "AAA", i, "X", None, None, [], received, None)

    source = f"{scratch}/source"
    on_time = [trade(i, start + i * 10 * minute) for i in range(30)]  # five hours
    late = [trade(100 + i, start + i * minute, start + 300 * minute) for i in range(5)]  # first hour, long closed
    spark.createDataFrame(on_time, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    args = (spark, source, f"{scratch}/bars", f"{scratch}/ck")
    bars.hourly_bars_stream(*args, lateness="10 minutes", state_partitions=2).awaitTermination()
    spark.createDataFrame(late, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = bars.hourly_bars_stream(*args, lateness="10 minutes", state_partitions=2)
    query.awaitTermination()
    # The five late trades share one bar, so they reach the state operator as one combined row.
    assert bars.rows_dropped_by_watermark(query) == 1
    first_bar = bars.read_bars(spark, f"{scratch}/bars").where("TradeCount > 0").orderBy("BarStart").first()
    assert first_bar.TradeCount == 6  # the late trades did not change the emitted bar
    beside = (spark, source, f"{scratch}/late", f"{scratch}/late-ck")
    bars.too_late_trades_stream(*beside, lateness="10 minutes").awaitTermination()
    assert sorted(r.TradeId for r in spark.read.parquet(f"{scratch}/late").collect()) == [100, 101, 102, 103, 104]


def test_matches_of_two_feeds_equal_the_join_of_whole_tables(spark, scratch):
    """Made-up trades and quotes arrive in turns; the stream stops and starts again between them."""
    second, start = 10**9, 1_720_000_000_000_000_000
    rng = random.Random(6)
    trades = [(start + rng.randrange(200) * second // 2, 1.0, 1.0, 1.0, rng.choice("AB"), i) for i in range(300)]
    trades += [trades[0], (None, 1.0, 1.0, 1.0, "A", 900), (0, 1.0, 1.0, 1.0, "A", 901), (start, 1.0, 1.0, 1.0, None, 902)]
    quotes = [(start + rng.randrange(200) * second // 2, rng.choice("AB"), "V", None, 1.0, 2.0, 1.0) for _ in range(150)]
    quotes += [quotes[0], (start, None, "V", 1.0, 1.0, 2.0, 1.0), (None, "A", "V", 1.0, 1.0, 2.0, 1.0), (0, "A", "V", 1.0, 1.0, 2.0, 1.0)]
    trade_type = T.StructType(TICK_SCHEMA.fields[:6])
    for part in range(2):
        spark.createDataFrame(trades[part::2], trade_type).write.mode("append").parquet(f"{scratch}/trades")
        spark.createDataFrame(quotes[part::2], QUOTE_SCHEMA).write.mode("append").parquet(f"{scratch}/quotes")
        folders = [f"{scratch}/{name}" for name in ("trades", "quotes", "matches", "checkpoint")]
        matches.trade_quote_stream(spark, *folders, state_partitions=2).awaitTermination()
    want = sorted(
        (t[5], t[0], q[0])
        for t in trades for q in quotes
        if t[0] and q[0] and t[4] and t[4] == q[1] and 0 <= t[0] - q[0] <= 10 * second
    )
    found = matches.read_matches(spark, f"{scratch}/matches").select("TradeId", "SaleDateTime", "QuoteDateTime")
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500


def test_matching_keeps_every_trade_once_and_every_quote_twice(spark, scratch):
    """Made-up feeds with more trades than quotes, none of them old enough to be forgotten."""
    start = 1_720_000_000_000_000_000
    trades = [(start + i * 10**9, 1.0, 1.0, 1.0, "A", i) for i in range(60)]
    quotes = [(start + i * 10**10, "A", "V", 1.0, 1.0, 2.0, 1.0) for i in range(6)]
    spark.createDataFrame(trades, T.StructType(TICK_SCHEMA.fields[:6])).write.parquet(f"{scratch}/trades")
    spark.createDataFrame(quotes, QUOTE_SCHEMA).write.parquet(f"{scratch}/quotes")
    folders = [f"{scratch}/{name}" for name in ("trades", "quotes", "matches", "checkpoint")]
    query = matches.trade_quote_stream(spark, *folders, state_partitions=2)
    query.awaitTermination()
    assert query.recentProgress[0]["stateOperators"][0]["numRowsTotal"] == 60 + 2 * 6
    assert matches.read_matches(spark, f"{scratch}/matches").count() == 60 + 5  # a trade exactly 10 seconds later counts too
