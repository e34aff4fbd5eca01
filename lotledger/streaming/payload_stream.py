"""Decode trade-endpoint responses as they are stored, appending ticks and rejects.

Decoding is stateless, so each response is decoded once per micro-batch and
the file sinks' commit logs make the output exactly-once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotledger import schemas
from lotledger.sources import ticks_json


def start_payload_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the tick and reject queries; outputs go to ``out/ticks`` and ``out/tick_rejects``."""
    stream = spark.readStream.schema(schemas.TICK_PAYLOADS).parquet(source)
    queries = []
    for name, df in (
        ("ticks", ticks_json.decode_ticks(stream)),
        ("tick_rejects", ticks_json.payload_rejects(stream)),
    ):
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .option("path", os.path.join(out, name))
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def decoded_ticks(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "ticks"))
