"""ticklens: trade and quote tick analytics on Spark DataFrames.

The package reads raw exchange tick files (epoch-nanosecond times, evolving
Parquet layouts), converts their times with explicit zone handling and builds
hourly, daily and per-instrument summaries, quality reports, quote joins and
incremental or streaming stores, all as Spark DataFrame plans.

Layout:
    functions/  column expressions (time conversion, trade classification)
    sources/    readers and writers (Parquet, CSV, versioned snapshot tables)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole queries and batch jobs over a folder of tables
    streaming/  Structured Streaming jobs

``python -m ticklens`` runs the hour-of-day job from the command line.
"""

__version__ = "0.1.0"
