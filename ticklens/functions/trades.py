"""Trade-level expressions: where a trade printed against the bid and ask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a trade's position against the prevailing quote, in test order.
POSITIONS = ["unknown", "above_ask", "at_ask", "below_bid", "at_bid", "inside"]


def bidask_position(price: str = "Price", bid: str = "BidPrice", ask: str = "AskPrice") -> Column:
    """Where a trade printed against the bid and ask, tested in order.

    'unknown' when a price is missing or the quote is crossed (bid above ask);
    then 'above_ask', 'at_ask', 'below_bid', 'at_bid', else 'inside'.  The
    comparisons are exact on the stored doubles, so a locked quote
    (bid = ask = price) gives 'at_ask'.
    """
    p, b, a = F.col(price), F.col(bid), F.col(ask)
    return (
        F.when(p.isNull() | b.isNull() | a.isNull() | (b > a), F.lit("unknown"))
        .when(p > a, F.lit("above_ask"))
        .when(p == a, F.lit("at_ask"))
        .when(p < b, F.lit("below_bid"))
        .when(p == b, F.lit("at_bid"))
        .otherwise(F.lit("inside"))
    )
