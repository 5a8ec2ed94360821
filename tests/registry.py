"""Queries that carry a DuckDB statement, with the columns that key their rows."""

from ticklens.plans import activity, bars, closing, hourly, jobs, links, markets, quality, quotes, scans

CASES = [
    ("hourly_summary", hourly.hourly_summary, hourly.HOURLY_SUMMARY_SQL, ["HourOfDay"]),
    ("hourly_summary_by_symbol", hourly.hourly_summary_by_symbol, hourly.HOURLY_SUMMARY_BY_SYMBOL_SQL, ["Symbol", "HourOfDay"]),
    ("hourly_summary_by_venue", hourly.hourly_summary_by_venue, hourly.HOURLY_SUMMARY_BY_VENUE_SQL, ["Venue", "HourOfDay"]),
    ("hourly_summary_by_trade_date", hourly.hourly_summary_by_trade_date, hourly.HOURLY_SUMMARY_BY_TRADE_DATE_SQL, ["TradeDate", "HourOfDay"]),
    ("hourly_summary_date_range", hourly.hourly_summary_date_range, hourly.HOURLY_SUMMARY_DATE_RANGE_SQL, ["HourOfDay"]),
    ("hourly_summary_with_total", hourly.hourly_summary_with_total, hourly.HOURLY_SUMMARY_WITH_TOTAL_SQL, ["HourOfDay", "IsTotal"]),
    ("hourly_summary_exchange_local", hourly.hourly_summary_exchange_local, hourly.HOURLY_SUMMARY_EXCHANGE_LOCAL_SQL, ["Exchange", "HourOfDay"]),
    ("hourly_summary_latest_trades", hourly.hourly_summary_latest_trades, hourly.HOURLY_SUMMARY_LATEST_TRADES_SQL, ["HourOfDay"]),
    ("merged_tick_scan", scans.merged_tick_scan, scans.MERGED_TICK_SCAN_SQL, None),
    ("nanos_to_local_datetime", scans.nanos_to_local_datetime, scans.NANOS_TO_LOCAL_DATETIME_SQL, None),
    ("tick_hour_of_day", scans.tick_hour_of_day, scans.TICK_HOUR_OF_DAY_SQL, None),
    ("tick_dedup_exact", quality.tick_dedup_exact, quality.TICK_DEDUP_EXACT_SQL, None),
    ("tick_validation_quarantine", quality.tick_validation_quarantine, quality.TICK_VALIDATION_QUARANTINE_SQL, None),
    ("tick_quality_profile", quality.tick_quality_profile, quality.TICK_QUALITY_PROFILE_SQL, ["TableName"]),
    ("late_tick_report", quality.late_tick_report, quality.LATE_TICK_REPORT_SQL, None),
    ("unlisted_symbol_report", quality.unlisted_symbol_report, quality.UNLISTED_SYMBOL_REPORT_SQL, ["Symbol"]),
    ("condition_code_summary", quality.condition_code_summary, quality.CONDITION_CODE_SUMMARY_SQL, ["Code"]),
    ("sale_vs_bidask_classification", quotes.sale_vs_bidask_classification, quotes.SALE_VS_BIDASK_CLASSIFICATION_SQL, None),
    ("sale_vs_bidask_hourly", quotes.sale_vs_bidask_hourly, quotes.SALE_VS_BIDASK_HOURLY_SQL, ["HourOfDay", "Position"]),
    ("trade_quote_asof", quotes.trade_quote_asof, quotes.TRADE_QUOTE_ASOF_SQL, None),
    ("quoted_spread_by_hour", quotes.quoted_spread, quotes.QUOTED_SPREAD_BY_HOUR_SQL, ["HourOfDay"]),
    ("effective_spread_by_symbol", quotes.effective_spread, quotes.EFFECTIVE_SPREAD_BY_SYMBOL_SQL, ["Symbol"]),
    ("hourly_ohlc_bars_by_symbol", bars.hourly_ohlc_bars_by_symbol, bars.HOURLY_OHLC_BARS_BY_SYMBOL_SQL, ["Symbol", "BarStart"]),
    ("hourly_vwap_by_symbol", bars.hourly_vwap_by_symbol, bars.HOURLY_VWAP_BY_SYMBOL_SQL, ["Symbol", "HourOfDay"]),
    ("daily_summary_by_symbol", bars.daily_summary_by_symbol, bars.DAILY_SUMMARY_BY_SYMBOL_SQL, ["Symbol", "TradeDate"]),
    ("daily_returns_by_symbol", bars.daily_returns_by_symbol, bars.DAILY_RETURNS_BY_SYMBOL_SQL, ["Symbol", "TradeDate"]),
    ("trading_gap_report", bars.trading_gap_report, bars.TRADING_GAP_REPORT_SQL, ["Symbol", "GapStart"]),
    ("intraday_value_profile", bars.intraday_value_profile_by_symbol, bars.INTRADAY_VALUE_PROFILE_SQL, ["Symbol", "HourOfDay"]),
    ("top_symbols_by_value", bars.top_symbols, bars.TOP_SYMBOLS_BY_VALUE_SQL, ["Rank"]),
    ("hourly_tick_summary_csv_file", jobs.hourly_tick_summary_csv_file, jobs.HOURLY_TICK_SUMMARY_SQL, ["HourOfDay"]),
    ("hourly_tick_summary_csv_folder", jobs.hourly_tick_summary_csv_folder, jobs.HOURLY_TICK_SUMMARY_SQL, ["HourOfDay"]),
    ("tick_normalize_parquet", jobs.tick_normalize_parquet, jobs.TICK_NORMALIZE_PARQUET_SQL, None),
    ("partitioned_tick_store", jobs.partitioned_tick_store, jobs.PARTITIONED_TICK_STORE_SQL, None),
    ("hourly_summary_by_sector", hourly.hourly_summary_by_sector, hourly.HOURLY_SUMMARY_BY_SECTOR_SQL, ["Sector", "HourOfDay"]),
    ("venue_value_share", bars.venue_value_share, bars.VENUE_VALUE_SHARE_SQL, ["Symbol", "Venue"]),
    ("realized_volatility_by_symbol", bars.realized_volatility_by_symbol, bars.REALIZED_VOLATILITY_BY_SYMBOL_SQL, ["Symbol", "TradeDate"]),
    ("trade_size_distribution", bars.trade_size_distribution, bars.TRADE_SIZE_DISTRIBUTION_SQL, ["Symbol", "HourOfDay", "SizeBucket"]),
    ("auction_burst_report", markets.auction_burst_report, markets.AUCTION_BURST_REPORT_SQL, ["Exchange", "TradeDate"]),
    ("consolidated_best_quotes", markets.consolidated_best_quotes, markets.CONSOLIDATED_BEST_QUOTES_SQL, ["Symbol", "QuoteDateTime"]),
    ("price_impact_by_symbol", markets.price_impact_by_symbol, markets.PRICE_IMPACT_BY_SYMBOL_SQL, ["Symbol"]),
    ("momentum_backtest", markets.momentum_backtest, markets.MOMENTUM_BACKTEST_SQL, ["Exchange", "TradeDate"]),
    ("dollar_bars", activity.dollar_bars, activity.DOLLAR_BARS_SQL, ["Symbol", "BarNo"]),
    ("trading_bursts", activity.trading_bursts, activity.TRADING_BURSTS_SQL, ["Symbol", "BurstStart"]),
    ("outlier_trades", activity.outlier_trades, activity.OUTLIER_TRADES_SQL, ["TradeId"]),
    ("return_correlation_pairs", markets.return_correlation_pairs, markets.RETURN_CORRELATION_PAIRS_SQL, ["SymbolA", "SymbolB"]),
    ("end_of_day_prices", closing.end_of_day_prices, closing.END_OF_DAY_PRICES_SQL, ["Symbol", "TradeDate"]),
    ("restated_daily_totals", closing.restated_daily_totals, closing.RESTATED_DAILY_TOTALS_SQL, ["Exchange", "TradeDate", "DaysAfter"]),
    ("order_execution_backtest", closing.order_execution_backtest, closing.ORDER_EXECUTION_BACKTEST_SQL, ["Symbol", "TradeDate"]),
    ("lead_lag_pairs", links.lead_lag_pairs, links.LEAD_LAG_PAIRS_SQL, ["SymbolA", "SymbolB"]),
]

# Results left open by ties in the data: several rows of one trade id share the
# latest receive time, or several quotes share one nanosecond.  The odd tables
# contain such ties, so these are checked there by their invariants instead.
OPEN_ON_TIES = {"hourly_summary_latest_trades", "trade_quote_asof", "effective_spread_by_symbol", "consolidated_best_quotes", "price_impact_by_symbol"}
