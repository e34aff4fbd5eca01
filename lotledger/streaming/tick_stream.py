"""First trade of each pair and minute, kept current as trades stream in.

A streaming aggregation keeps the earliest trade (time, then id) per (pair,
minute) in its state, without a time bound because late trades may arrive.
Each micro-batch writes the groups it changed into ``out/batch_id=N`` through
``foreachBatch``; a replayed batch overwrites its own folder, so writes are
idempotent. The minute table is the earliest version per key across batches,
which is the latest one because a group only changes to an earlier trade.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger import schemas
from lotledger.operators.pricing import tick_minute

MINUTE_COLUMNS = ["pair", "minute", "time", "id", "price"]


def minute_firsts_stream(ticks: DataFrame) -> DataFrame:
    return (
        ticks.groupBy("pair", tick_minute(F.col("time")).alias("minute"))
        .agg(F.min(F.struct("time", "id", "price")).alias("f"))
        .select("pair", "minute", F.col("f.time").alias("time"), F.col("f.id").alias("id"), F.col("f.price").alias("price"))
    )


def _upsert_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return write


def start_minute_firsts(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    ticks = spark.readStream.schema(schemas.TRADE_TICKS).parquet(source)
    w = (
        minute_firsts_stream(ticks)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_writer(out))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def minute_table(spark: SparkSession, out: str) -> DataFrame:
    """The current first trade per (pair, minute) from all written batches."""
    versions = spark.read.parquet(out)
    return (
        versions.groupBy("pair", "minute")
        .agg(F.min(F.struct("time", "id", "price")).alias("f"))
        .select("pair", "minute", F.col("f.time").alias("time"), F.col("f.id").alias("id"), F.col("f.price").alias("price"))
    )


def publish_minute_table(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write the current minute table to ``target`` (a new folder), compacting all batch versions."""
    from lotledger.sources.sinks import write_table

    return write_table(minute_table(spark, out), target)
