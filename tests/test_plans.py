"""Physical plan shapes that keep the queries cheap at scale."""

from ticklens.plans import hourly, quotes


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_summary_is_one_pruned_scan_and_one_exchange(spark, sf0001):
    plan = executed(hourly.hourly_summary(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert plan.count("FileScan parquet") == 1, plan
    assert "ReadSchema: struct<SaleDateTime:bigint,Price:double,Quantity:double,SaleValue:double>" in plan
    assert "partial_sum" in plan and "SortAggregate" not in plan


def test_instrument_join_is_broadcast(spark, sf0001):
    plan = executed(hourly.hourly_summary_exchange_local(spark, sf0001))
    assert "BroadcastHashJoin" in plan, plan


def test_asof_carry_in_is_hash_aggregated(spark, sf0001):
    plan = executed(quotes.trade_quote_asof(spark, sf0001))
    assert "SortAggregate" not in plan, plan
    assert plan.count("FileScan parquet") <= 4


def test_latest_message_is_limited_before_the_shuffle(spark, sf0001):
    from ticklens.operators.quality import latest_per_trade
    from ticklens.sources.ticks import read_trades

    plan = executed(latest_per_trade(read_trades(spark, sf0001)))
    # Each task keeps one row per trade id before the exchange, so a hot id cannot skew it.
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan
