"""Applying the trade message stream to a table keyed by trade id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklens.plans.incremental import add_trades, read_trades_stored
from ticklens.streaming.common import read_tick_stream, start


def trade_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add every micro-batch of trade messages to the table of trades.

    Per trade id the message received last wins, whatever the order of arrival.
    A micro-batch is stored under the stream's id, which its checkpoint keeps,
    and its own number: after a restart it replaces itself, and a new checkpoint
    on an existing table only adds messages that change nothing.
    """
    messages = read_tick_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def add(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_trades(store, f"{stream}-{number}", batch)

    return start(messages.writeStream.foreachBatch(add), spark, checkpoint_dir, available_now)


def read_upserted(spark: SparkSession, store: str) -> DataFrame:
    return read_trades_stored(spark, store)
