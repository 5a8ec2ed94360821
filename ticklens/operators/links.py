"""Links between instruments: which of two moves first, and the strongest correlations that hold groups together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import NANOS_PER_SECOND, floor_div, local_date
from ticklens.operators.activity import final_trades
from ticklens.operators.bars import instrument_zones

#: Seconds by which one instrument's moves are compared with later moves of the other.
LAGS = (60, 120, 300)


def price_steps(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Log returns between an instrument's consecutive times of trade within one local date, if it has a sector.

    The greatest TradeId gives the price where trades share a time.  Windows are
    per instrument and date and hold a time and a price for each trade.
    """
    listed = instruments.where("Sector IS NOT NULL").select("Symbol", "Sector", "TimeZone")
    date = local_date("SaleDateTime", F.col("TimeZone"), instrument_zones(instruments))
    times = final_trades(trades).join(listed, "Symbol").groupBy("Sector", "Symbol", date.alias("_date"), "SaleDateTime").agg(
        F.max_by("Price", "TradeId").alias("Price")
    )
    order = Window.partitionBy("Sector", "Symbol", "_date").orderBy("SaleDateTime")
    steps = times.select(
        "Sector",
        "Symbol",
        F.lag("SaleDateTime").over(order).alias("begin"),
        F.col("SaleDateTime").alias("end"),
        F.log(F.col("Price") / F.lag("Price").over(order)).alias("change"),
    )
    return steps.where("begin IS NOT NULL")


def common_moves(steps: pd.DataFrame, start: int, stop: int, lags: tuple[int, ...]) -> pd.DataFrame:
    """Products of the overlapping steps of every two instruments, where the overlap begins in [start, stop).

    Two steps overlap if one of them covers the time at which the other begins.
    So each beginning looks up the step that covers it, once per other
    instrument, and no pairs are tried that don't overlap.
    """
    steps = steps.sort_values(["Symbol", "begin"], ignore_index=True)
    symbols, who = np.unique(steps["Symbol"].to_numpy(str), return_inverse=True)
    begin, end, change = (steps[c].to_numpy() for c in ("begin", "end", "change"))
    n, reach = len(symbols), max(lags)
    bounds = np.searchsorted(who, np.arange(n))
    # Each instrument has a stretch of its own on one line, so one search covers them all.
    place = begin - begin.min() + reach + 1
    stretch = int(place.max()) + reach + 1
    line = who * stretch + place
    sums, overlaps = np.zeros((len(lags), n * n)), np.zeros(n * n, np.int64)
    for k, lag in enumerate(lags):
        # SymbolB's steps are moved earlier by the lag; first its steps are looked up, then those of SymbolA.
        for find_b, shift in ((True, lag), (False, -lag)):
            overlap = begin if find_b else begin + shift
            own = np.flatnonzero((overlap >= start) & (overlap < stop))
            some = max(1, 1_000_000 // max(1, len(own)))
            for low in range(0, n, some):
                other = np.arange(low, min(low + some, n))[:, None]
                side = "right" if find_b else "left"
                met = np.searchsorted(line, other * stretch + place[own] + shift, side) - 1
                found = (met >= bounds[other]) & (end[met] > begin[own] + shift)
                found &= who[own] < other if find_b else who[own] > other
                row, column = np.nonzero(found)
                mine, theirs = own[column], row + low
                pair = who[mine] * n + theirs if find_b else theirs * n + who[mine]
                sums[k] += np.bincount(pair, change[mine] * change[met[found]], n * n)
                if lag == 0:
                    overlaps += np.bincount(pair, minlength=n * n)
    seen = np.flatnonzero((sums != 0).any(axis=0) | (overlaps > 0))
    rows = {"SymbolA": symbols[seen // n], "SymbolB": symbols[seen % n], "Overlaps": overlaps[seen]}
    return pd.DataFrame(rows | {f"c{k}": sums[k, seen] for k in range(len(lags))})


def lead_lag(trades: DataFrame, instruments: DataFrame, least_overlaps: int = 20, block_seconds: int = 21_600) -> DataFrame:
    """How the moves of two instruments of a sector correlate, at once and with either one moving first.

    This is the Hayashi-Yoshida estimate: every two price steps that overlap in
    time count, so trades needn't be put on a common clock.  Time is cut into
    blocks, and a task compares one sector's steps of one block; a step goes to
    each block that it touches.  Shorter blocks hold less, but copy more steps
    and return more rows per pair.
    """
    lags = tuple(s * NANOS_PER_SECOND for s in (0, *LAGS, *(-s for s in LAGS)))
    block, reach = block_seconds * NANOS_PER_SECOND, max(lags)
    steps = price_steps(trades, instruments)
    touched = F.sequence(floor_div(F.col("begin") - reach, block), floor_div(F.col("end") + reach, block))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = common_moves(rows, key[1] * block, (key[1] + 1) * block, lags)
        found.insert(0, "Sector", key[0])
        return found

    columns = ", ".join(f"c{k} double" for k in range(len(lags)))
    # A fixed number of tasks: the work grows with pairs, so Spark shouldn't merge tasks for having little data.
    tasks = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = steps.withColumn("_block", F.explode(touched)).repartition(tasks, "Sector", "_block")
    parts = placed.groupBy("Sector", "_block").applyInPandas(
        compare, f"Sector string, SymbolA string, SymbolB string, Overlaps long, {columns}"
    )
    pairs = parts.groupBy("SymbolA", "SymbolB", "Sector").agg(
        F.sum("Overlaps").alias("Overlaps"), *[F.sum(f"c{k}").alias(f"c{k}") for k in range(len(lags))]
    )
    size = steps.groupBy("Symbol").agg(F.sum(F.col("change") * F.col("change")).alias("s")).where("s > 0")
    for side in "AB":
        pairs = pairs.join(size.select(F.col("Symbol").alias(f"Symbol{side}"), F.col("s").alias(f"s{side}")), f"Symbol{side}")
    strength = [F.col(f"c{k}") / F.sqrt(F.col("sA") * F.col("sB")) for k in range(len(lags))]
    half = len(LAGS) + 1
    return pairs.where(F.col("Overlaps") >= least_overlaps).select(
        "SymbolA",
        "SymbolB",
        "Sector",
        "Overlaps",
        F.round(strength[0], 12).alias("Correlation"),
        sum(c * c for c in strength[1:half]).alias("AFirst"),
        sum(c * c for c in strength[half:]).alias("BFirst"),
    )


def strongest_links(links: pd.DataFrame) -> pd.DataFrame:
    """The links that join two groups not yet joined by stronger ones, each with its group's first symbol."""
    links = links.sort_values(["Correlation", "SymbolA", "SymbolB"], ascending=[False, True, True])
    above: dict[str, str] = {}

    def group(symbol: str) -> str:
        while (up := above.get(symbol, symbol)) != symbol:
            above[symbol] = above.get(up, up)
            symbol = up
        return symbol

    kept = []
    for a, b in zip(links["SymbolA"], links["SymbolB"], strict=True):
        first, second = sorted((group(a), group(b)))
        above[second] = first
        kept.append(first != second)
    forest = links.loc[kept, ["SymbolA", "SymbolB", "Correlation"]]
    return forest.assign(GroupSymbol=[group(a) for a in forest["SymbolA"]])


def correlation_forest(pairs: DataFrame, parts: tuple[int, ...] = (256, 16, 1)) -> DataFrame:
    """The strongest correlations that hold each group of instruments together, without a cycle.

    A link that is the weakest of a cycle among some of the links is so among all
    of them.  So each part of the links drops those first, and the parts' forests
    are merged in steps.  A forest has fewer links than there are instruments,
    which bounds what the later steps hold.
    """
    schema = "SymbolA string, SymbolB string, Correlation double, GroupSymbol string"
    links = pairs.where("Correlation IS NOT NULL")
    for n in parts:
        part = F.pmod(F.xxhash64("SymbolA", "SymbolB"), F.lit(n))
        links = links.select("SymbolA", "SymbolB", "Correlation").groupBy(part).applyInPandas(strongest_links, schema)
    return links
