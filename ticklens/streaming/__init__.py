"""Structured Streaming jobs over a folder where tick files keep arriving.

Every job declares the tick schema (times as exact epoch-nanosecond longs),
keeps its progress in a checkpoint folder so that a restart neither loses nor
doubles rows, and publishes through an exactly-once sink: Spark's file sink
log, or a snapshot table keyed by micro-batch id.
"""
