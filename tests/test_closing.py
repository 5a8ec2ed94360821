"""Price lists, restated totals and replayed orders on a few made-up trades, with results worked out by hand."""

import datetime as dt

import pytest

from ticklens.operators.closing import replayed_orders, restated_totals
from ticklens.plans.closing import publish_closing_prices

SCHEMA = "TradeId long, Symbol string, SaleDateTime long, Price double, Quantity double, SaleValue double, ReceivedAt timestamp"


def message(trade, symbol, day, clock, price, quantity=10.0, received=None):
    """A message of a trade at ``clock`` (hours) on a day of July 2024, received then unless told otherwise."""
    at = dt.datetime(2024, 7, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=clock)
    got = at if received is None else dt.datetime(2024, 7, received, 12, tzinfo=dt.timezone.utc)
    return (trade, symbol, int(at.timestamp()) * 10**9, price, quantity, (price or 0) * quantity, got)


@pytest.fixture(scope="module")
def lists(spark):
    instruments = spark.createDataFrame([(s, "X", "UTC") for s in "ABC"], "Symbol string, Exchange string, TimeZone string")
    hours = [("X", "UTC", 9 * 3600, 16 * 3600, 16 * 3600, 17 * 3600)]
    names = "Exchange string, TimeZone string, SessionOpen int, SessionClose int, AuctionOpen int, AuctionClose int"
    return instruments, spark.createDataFrame(hours, names)


def test_a_correction_reaches_carried_prices_and_dates_without_trades_go(spark, lists, scratch):
    rows = [
        message(1, "A", 1, 16.5, 5.0), message(2, "A", 1, 15, 4.0), message(3, "A", 1, 17, 9.0),  # the last is after hours
        message(4, "B", 2, 10, 7.0), message(5, "B", 3, 11, 8.0), message(6, "B", 4, 10, None),
    ]

    def publish(messages):
        table = publish_closing_prices(spark.createDataFrame(messages, SCHEMA), *lists, scratch)
        return {(r.Symbol, r.TradeDate.day): (r.ClosePrice, r.CloseSource, r.TradeCount) for r in table.collect()}

    want = {
        ("A", 1): (5.0, "auction", 2), ("A", 2): (5.0, "carried", 0), ("A", 3): (5.0, "carried", 0),
        ("B", 1): (None, "none", 0), ("B", 2): (7.0, "session", 1), ("B", 3): (8.0, "session", 1),
        ("C", 1): (None, "none", 0), ("C", 2): (None, "none", 0), ("C", 3): (None, "none", 0),
    }
    assert publish(rows) == want
    assert publish(rows) == want  # running again doubles nothing
    assert [r.Reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["missing_price"]
    # The auction's price is corrected, and the only trade of the 3rd turns out to be from the 2nd.
    later = [message(1, "A", 1, 16.5, 6.0, received=9), message(5, "B", 2, 11, 8.0, received=9)]
    assert publish(rows + later) == {
        ("A", 1): (6.0, "auction", 2), ("A", 2): (6.0, "carried", 0),
        ("B", 1): (None, "none", 0), ("B", 2): (8.0, "session", 2),
        ("C", 1): (None, "none", 0), ("C", 2): (None, "none", 0),
    }


def test_totals_change_when_corrections_come_in(spark, lists):
    rows = [
        message(1, "A", 1, 10, 1.0, 10.0), message(1, "A", 1, 10, 1.0, 30.0, received=3), message(1, "A", 1, 10, 1.0, 30.0, received=3),
        message(2, "B", 1, 10, 1.0, 5.0, received=5), message(3, "B", 1, 10, 1.0, 5.0, received=20), message(9, "Z", 1, 10, 1.0),
    ]
    found = restated_totals(spark.createDataFrame(rows, SCHEMA), lists[0]).collect()
    got = {r.DaysAfter: (r.TradeCount, r.TotalQuantity) for r in found}
    assert got == {0: (1, 10.0), 1: (1, 10.0), 2: (1, 30.0), 3: (1, 30.0), 4: (2, 35.0), 5: (2, 35.0)}


def test_orders_take_a_share_of_later_trades_until_filled(spark, lists):
    rows = [
        message(1, "A", 1, 10, 1.0, 400.0),  # orders 20 for the next date
        message(2, "A", 2, 10, 10.0, 500.0), message(3, "A", 2, 10.001, 11.0, 150.0), message(4, "A", 2, 12, 12.0, 100.0),
        message(5, "A", 2, 16.5, 99.0, 900.0),  # an auction trade doesn't count
        message(6, "A", 3, 10, 10.0, 1.0),  # no later trade to fill the order
    ]
    found = replayed_orders(spark.createDataFrame(rows, SCHEMA), *lists).orderBy("TradeDate").collect()
    assert [tuple(r)[2:] for r in found] == [
        pytest.approx((20.0, 10.0, 20.0, (15 * 11 + 5 * 12) / 20, 1250.0)),
        (37.5, 10.0, 0.0, None, None),
    ]
