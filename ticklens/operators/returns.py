"""Studies of daily returns: a momentum strategy and correlations between instruments.

Both take the rows of :func:`ticklens.operators.bars.daily_returns`, one per
instrument and trade date, so no raw trade is ordered here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def momentum_returns(returns: DataFrame, instruments: DataFrame, look_back: int = 20) -> DataFrame:
    """Daily returns of holding each exchange's recent best performers, against all its instruments.

    An instrument's signal on a date is its growth over the ``look_back`` trading
    rows that end the day before, so no price of the date itself is used.  The
    best tenth by signal, rounded up, is held with equal weights; ties go to the
    first symbol.  Growth is what one unit of money held this way has become.
    """
    listed = returns.join(instruments.select("Symbol", "Exchange"), "Symbol")
    past = Window.partitionBy("Symbol").orderBy("TradeDate")
    signal = F.lag("ClosePrice", 1).over(past) / F.lag("ClosePrice", 1 + look_back).over(past)
    candidates = listed.withColumn("_signal", signal).where(F.col("_signal").isNotNull())
    market = Window.partitionBy("Exchange", "TradeDate")
    place = F.row_number().over(market.orderBy(F.desc("_signal"), "Symbol"))
    ranked = candidates.withColumns({"_place": place, "_n": F.count(F.lit(1)).over(market)})
    held = F.col("_place") <= F.ceil(F.col("_n") / 10)
    days = ranked.groupBy("Exchange", "TradeDate").agg(
        F.count(F.lit(1)).alias("Candidates"),
        F.count_if(held).alias("Held"),
        F.avg(F.when(held, F.col("DailyReturn"))).alias("StrategyReturn"),
        F.avg("DailyReturn").alias("MarketReturn"),
    )
    so_far = Window.partitionBy("Exchange").orderBy("TradeDate")
    return days.withColumn("Growth", F.product(1 + F.col("StrategyReturn")).over(so_far))


def return_correlations(returns: DataFrame, least_dates: int = 20, blocks: int = 32) -> DataFrame:
    """Pearson correlation of the daily returns of every two instruments with enough common dates.

    Only dates on which both have a return count.  A correlation is null if one
    of the two never changes on them.  The result has a row per pair, so the work
    is split by pairs: instruments fall into ``blocks`` by hash, and each task
    compares the return series of two blocks.
    """
    day = F.unix_date("TradeDate")
    known = returns.where(F.col("DailyReturn").isNotNull())
    series = known.groupBy("Symbol").agg(F.collect_list(F.struct(day.alias("day"), "DailyReturn")).alias("_series"))
    series = series.where(F.size("_series") >= least_dates).select(
        "Symbol",
        F.pmod(F.xxhash64("Symbol"), F.lit(blocks)).cast("int").alias("own"),
        F.col("_series.day").alias("days"),
        F.col("_series.DailyReturn").alias("returns"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = series.withColumn("_other", other).withColumns(
        {"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}
    )

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Symbol", ignore_index=True)
        days = np.unique(np.concatenate(rows["days"].to_list()))
        table = np.full((len(rows), len(days)), np.nan)
        for i, (own_days, values) in enumerate(zip(rows["days"], rows["returns"], strict=True)):
            table[i, np.searchsorted(days, own_days)] = values
        symbols, own = rows["Symbol"].to_numpy(), rows["own"].to_numpy()
        within = rows["low"].iat[0] == rows["high"].iat[0]
        found = []
        for i in range(len(rows) - 1):
            later = i + 1 + np.flatnonzero(within | (own[i + 1 :] != own[i]))
            common = ~np.isnan(table[later]) & ~np.isnan(table[i])
            counts = common.sum(axis=1)
            later, common, counts = (part[counts >= least_dates] for part in (later, common, counts))
            sides = [np.broadcast_to(table[i], common.shape), table[later]]
            steady = np.zeros(len(later), bool)
            for side in sides:
                highest, lowest = np.where(common, side, -np.inf), np.where(common, side, np.inf)
                steady |= highest.max(axis=1) == lowest.min(axis=1)
            a, b = (np.where(common, s - (np.where(common, s, 0).sum(axis=1) / counts)[:, None], 0) for s in sides)
            scale = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            values = np.clip((a * b).sum(axis=1) / np.where(steady, 1, scale), -1, 1)
            found += zip([symbols[i]] * len(later), symbols[later], counts, np.where(steady, None, values), strict=True)
        return pd.DataFrame(found, columns=["SymbolA", "SymbolB", "CommonDates", "Correlation"])

    return met.groupBy("low", "high").applyInPandas(
        correlate, "SymbolA string, SymbolB string, CommonDates long, Correlation double"
    )
