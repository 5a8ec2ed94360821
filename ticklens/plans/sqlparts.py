"""Pieces of the DuckDB statements the queries are tested against, kept in one place.

Trade times are floored to whole seconds in exact integer arithmetic:
``t - pmod(t, 1e9)`` is a multiple of 1e9, so integer division is exact.
"""

# Whole epoch seconds of SaleDateTime, floored.
SECONDS_EXPR = "((SaleDateTime - ((SaleDateTime % 1000000000) + 1000000000) % 1000000000) // 1000000000)"

# UTC wall time of SaleDateTime as a DuckDB TIMESTAMP.
UTC_WALL_EXPR = f"make_timestamp({SECONDS_EXPR} * 1000000)"

# Hour of day of SaleDateTime in UTC.
UTC_HOUR_EXPR = f"CAST(hour({UTC_WALL_EXPR}) AS INTEGER)"

# Both tick layouts as one bag of the four original columns.
ALL_TICKS_SQL = """
    SELECT SaleDateTime, Price, Quantity, SaleValue FROM tick_sales
    UNION ALL
    SELECT SaleDateTime, Price, Quantity, SaleValue FROM tick_sales_legacy
"""

SUMMARY_SELECT = """
    sum(SaleValue) AS TotalSaleValue, sum(Quantity) AS TotalQuantity,
    max(Price) AS MaxPrice, min(Price) AS MinPrice
"""
