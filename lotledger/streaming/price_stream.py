"""Forward prices for ledger legs as legs and market trades stream in.

Legs and trades are read as two file streams and unioned into one query, so
each micro-batch sees both kinds in a single ``foreachBatch`` call and no
update can slip between two concurrent queries. Per batch, keyed by batch id
so that a replayed batch rewrites only its own folders:

1. the batch's trades are reduced to the first trade per (pair, minute) and
   added to the minute table (``minutes/batch_id=N``);
2. the batch's new price requests (distinct (refid, asset, time) with their
   minute key) are added to ``requests/batch_id=N``;
3. new requests, and earlier requests of the same pairs that the new trades
   can make earlier (still unpriced, or priced by a trade after a new minute),
   are priced against the whole minute table and appended to
   ``prices/batch_id=N`` with the chosen trade.

A request's forward trade can only move to an earlier one as data arrives, so
the price table is, per request, the version with the earliest chosen trade;
requests with no trade at or after their minute keep a null price.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger import schemas
from lotledger.functions import minute_key
from lotledger.operators import pricing
from lotledger.sources.sinks import path_exists
from lotledger.streaming.tick_stream import minute_table

_REQUEST_KEYS = ["refid", "asset", "time"]


def _events(legs: DataFrame, ticks: DataFrame) -> DataFrame:
    leg_rows = legs.where(F.col("amount").isNotNull() & F.col("fee").isNotNull()).select(
        F.lit("leg").alias("kind"), "refid", "asset", "time",
        F.lit(None).cast("string").alias("pair"), F.lit(None).cast("double").alias("t_time"),
        F.lit(None).cast("long").alias("t_id"), F.lit(None).cast("double").alias("t_price"),
    )
    tick_rows = ticks.select(
        F.lit("tick").alias("kind"), F.lit(None).cast("string").alias("refid"),
        F.lit(None).cast("string").alias("asset"), F.lit(None).cast("timestamp_ntz").alias("time"),
        "pair", F.col("time").alias("t_time"), F.col("id").alias("t_id"), F.col("price").alias("t_price"),
    )
    return leg_rows.unionByName(tick_rows)


def _earlier_versions(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") != batch_id).drop("batch_id")


class ForwardPricer:
    """The ``foreachBatch`` step; holds the output folder and the pair map."""

    def __init__(self, out: str, pair_map: DataFrame, blocks: int | None = None):
        self.out = out
        self.pair_map = pair_map
        self.blocks = blocks

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.out, name)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks = batch.where(F.col("kind") == "tick").select(
            "pair", F.col("t_time").alias("time"), F.col("t_id").alias("id"), F.col("t_price").alias("price")
        )
        firsts = pricing.earliest_tick_per_minute(ticks)
        firsts.write.mode("overwrite").parquet(self._path("minutes", batch_id))
        new_minutes = spark.read.parquet(self._path("minutes", batch_id))

        legs = batch.where(F.col("kind") == "leg").select(*_REQUEST_KEYS).distinct()
        earlier_requests = _earlier_versions(spark, self._path("requests"), batch_id)
        if earlier_requests is not None:
            legs = legs.join(earlier_requests.select(*_REQUEST_KEYS), on=_REQUEST_KEYS, how="left_anti")
        legs.withColumn("timestamp", minute_key(F.col("time"))).write.mode("overwrite").parquet(
            self._path("requests", batch_id)
        )
        fresh = spark.read.parquet(self._path("requests", batch_id))

        # A first batch that stopped before writing prices has requests but no prices yet.
        affected = fresh
        if earlier_requests is not None and path_exists(spark, self._path("prices")):
            span = new_minutes.groupBy("pair").agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
            current = resolved_prices(spark, self.out, exclude_batch=batch_id)
            old = (
                earlier_requests.join(self.pair_map.select("asset", "pair"), on="asset", how="inner")
                .join(span, on="pair", how="inner")
                .join(current.select(*_REQUEST_KEYS, "tick"), on=_REQUEST_KEYS, how="left")
                .where(
                    (F.col("timestamp") <= F.col("hi"))
                    & (F.col("tick").isNull() | (F.col("tick.minute") >= F.col("lo")))
                )
                .select(*_REQUEST_KEYS, "timestamp")
            )
            affected = fresh.unionByName(old)
        looked_up = pricing.forward_lookup(affected, self.pair_map, minute_table(spark, self._path("minutes")), self.blocks)
        looked_up.select(*_REQUEST_KEYS, pricing.lookup_price().alias("price"), "tick").write.mode(
            "overwrite"
        ).parquet(self._path("prices", batch_id))


def resolved_prices(spark: SparkSession, out: str, exclude_batch: int | None = None) -> DataFrame:
    """Per request, the priced version with the earliest chosen trade (or the constant price)."""
    versions = spark.read.parquet(os.path.join(out, "prices"))
    if exclude_batch is not None:
        versions = versions.where(F.col("batch_id") != exclude_batch)
    return versions.groupBy(*_REQUEST_KEYS).agg(
        F.min("tick").alias("tick"), F.max("price").alias("const_price")
    ).select(*_REQUEST_KEYS, "tick", F.coalesce(F.col("tick.price"), F.col("const_price")).alias("price"))


def start_forward_pricing(
    spark: SparkSession,
    ledger_source: str,
    tick_source: str,
    pair_map: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    legs = spark.readStream.schema(schemas.LEDGER).parquet(ledger_source)
    ticks = spark.readStream.schema(schemas.TRADE_TICKS).parquet(tick_source)
    w = (
        _events(legs, ticks)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ForwardPricer(out, pair_map))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def price_table(spark: SparkSession, out: str) -> DataFrame:
    """The streamed forward price table in the price-table shape."""
    return resolved_prices(spark, out).select(
        *["refid", "time", "asset"], "price",
        F.lit(None).cast("long").alias("time_delta"), F.col("time").alias("time_nearest"),
    )


def publish_price_table(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write the resolved streamed price table to ``target`` (a new folder) and return the saved rows."""
    from lotledger.sources.sinks import write_table

    return write_table(price_table(spark, out), target)
