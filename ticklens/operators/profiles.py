"""Intraday shape models: instrument clusters and next-day hourly value forecasts.

Both start from aggregated rows (per instrument and hour, or per date and
hour), so the heavy work is an ordinary map-side-combined aggregation; the
model steps then run on tables whose size is set by the number of
instruments or trading dates, not by the number of trades.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.timeconv import VALID_TIME_FLOOR_NANOS, ZoneArg, hour_of_day, local_date
from ticklens.sources.fs import new_work_folder

HOURS = list(range(24))


def valid_time() -> F.Column:
    """True for real trade times; placeholders such as 0 or -1 lie before 2000."""
    return F.col("SaleDateTime") >= F.lit(VALID_TIME_FLOOR_NANOS)


def hourly_value_shares(trades: DataFrame, zone: ZoneArg = "UTC", zones: list[str] | None = None) -> DataFrame:
    """Per instrument: total traded value and its share in each hour of day (24 columns).

    Shares are computed on the (at most 24) hour rows of each instrument and
    then pivoted into columns h00..h23 (0 for hours without trades).
    Instruments whose total value is null or 0 have no shape and are left out.
    """
    ok = F.col("Symbol").isNotNull() & valid_time() & F.col("SaleValue").isNotNull()
    hours = (
        trades.where(ok)
        .withColumn("HourOfDay", hour_of_day("SaleDateTime", zone, zones))
        .groupBy("Symbol", "HourOfDay")
        .agg(F.sum("SaleValue").alias("_value"))
    )
    shares = (
        hours.withColumn("TotalSaleValue", F.sum("_value").over(Window.partitionBy("Symbol")))
        .where(F.col("TotalSaleValue") != 0)
        .withColumn("_share", F.col("_value") / F.col("TotalSaleValue"))
    )
    wide = shares.groupBy("Symbol", "TotalSaleValue").pivot("HourOfDay", HOURS).agg(F.first("_share"))
    return wide.select(
        "Symbol", "TotalSaleValue", *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h:02d}") for h in HOURS]
    )


def cluster_value_profiles(shares: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Group instruments into ``k`` clusters by their 24-hour value-share vector (k-means).

    Output: Symbol, Cluster, TotalSaleValue, PeakHour (the hour with the
    largest share) and PeakShare.  Uses Spark MLlib's distributed k-means.
    k-means passes over its input once per iteration, so the small
    per-instrument table is first written to a folder under the session's
    shared checkpoint folder and read back: the passes read that table
    instead of re-running the aggregation over all trades.
    """
    spark = shares.sparkSession
    folder = new_work_folder(spark, "value_profiles")
    shares.write.parquet(folder)
    stored = spark.read.parquet(folder)
    cols = [f"h{h:02d}" for h in HOURS]
    features = VectorAssembler(inputCols=cols, outputCol="_features").transform(stored)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="Cluster").fit(features)
    labelled = model.transform(features)
    peak = F.greatest(*[F.col(c) for c in cols])
    peak_hour = F.coalesce(*[F.when(F.col(c) == peak, F.lit(h)) for h, c in zip(HOURS, cols)])
    return labelled.select(
        "Symbol",
        F.col("Cluster").cast("int").alias("Cluster"),
        "TotalSaleValue",
        peak_hour.cast("int").alias("PeakHour"),
        peak.alias("PeakShare"),
    )


def next_trading_day(d: F.Column) -> F.Column:
    """The weekday following a date (Friday and Saturday roll to Monday)."""
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 6, F.date_add(d, 3)).when(dow == 7, F.date_add(d, 2)).otherwise(F.date_add(d, 1))


def forecast_hourly_value(ticks: DataFrame, zone: ZoneArg = "UTC", alpha: float = 0.2) -> DataFrame:
    """Forecast next-trading-day traded value per hour of day by exponential smoothing.

    The history is the value traded in each (local date, hour) on every
    trading date (a date with any trade); an hour without trades on a trading
    date counts as 0.  Weights fall by ``1 - alpha`` per trading date of age,
    so the forecast is sum(w * value) / sum(w) over all trading dates.
    Output: HourOfDay, ForecastDate, ForecastSaleValue, HistoryDays, LastDayValue.
    """
    cells = (
        ticks.where(valid_time())
        .select(
            local_date("SaleDateTime", zone).alias("TradeDate"),
            hour_of_day("SaleDateTime", zone).alias("HourOfDay"),
            "SaleValue",
        )
        .groupBy("TradeDate", "HourOfDay")
        .agg(F.coalesce(F.sum("SaleValue"), F.lit(0.0)).alias("Value"))
    )
    # One row per trading date: its age, weight and the weight total (a table of calendar size).
    every = Window.partitionBy()
    days = (
        cells.select("TradeDate")
        .distinct()
        .withColumn("_age", F.row_number().over(Window.orderBy(F.col("TradeDate").desc())) - 1)
        .withColumn("_w", F.pow(F.lit(1.0 - alpha), F.col("_age")))
        .withColumn("_wsum", F.sum("_w").over(every))
        .withColumn("_days", F.count(F.lit(1)).over(every))
        .withColumn("_last", F.max("TradeDate").over(every))
    )
    joined = cells.join(days, "TradeDate")
    return joined.groupBy("HourOfDay").agg(
        next_trading_day(F.first("_last")).alias("ForecastDate"),
        (F.sum(F.col("_w") * F.col("Value")) / F.first("_wsum")).alias("ForecastSaleValue"),
        F.first("_days").cast("long").alias("HistoryDays"),
        F.coalesce(F.sum(F.when(F.col("_age") == 0, F.col("Value"))), F.lit(0.0)).alias("LastDayValue"),
    )
