"""Whole queries and jobs over a data folder of Parquet tables.

Every function here takes ``(spark, folder)`` plus optional parameters, reads
the tables it needs from the folder and returns a DataFrame.  Queries that
write (CSV exports, Parquet stores) put their output in a fresh folder under
the session's checkpoint folder unless a path is given, and return what they
stored, read back.

Several queries carry an equivalent SQL statement for DuckDB (module constants
ending in ``_SQL``) over views named after the tables; the test suite checks
the Spark plans against them.
"""
