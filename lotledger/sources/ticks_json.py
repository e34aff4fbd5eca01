"""Decode stored responses of the public trades endpoint into tick rows.

A good body looks like ``{"error":[],"result":{"<KEY>":[[price, volume, time,
side, order type, misc, id], ...],"last":"<cursor>"}}``. ``<KEY>`` is the
exchange's own pair name, so the trades are under the first key of ``result``
other than ``last`` (in document order), whatever it is called; rows keep the
pair that was requested. Prices and volumes are strings and times numbers;
fields that do not convert become null. Everything is parsed by Spark's JSON
functions inside the scan stage, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_COLUMNS = [
    "request_id", "pair", "position", "price", "volume", "time", "buy_sell", "market_limit", "misc", "id",
]
REJECT_COLUMNS = ["request_id", "pair", "reason"]
CURSOR_KEY = "last"
#: Spark also reads single quotes and NaN, which are not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(payloads: DataFrame) -> DataFrame:
    # Read as the only element of a list, so that text after the object makes the body unparseable.
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<map<string,string>>", _STRICT)
    top = F.when(F.size("_whole") == 1, F.col("_whole")[0])
    result = F.from_json(F.try_element_at(F.col("_top"), F.lit("result")), "map<string,string>", _STRICT)
    first_key = F.try_element_at(F.filter(F.map_keys(F.col("_res")), lambda k: k != CURSOR_KEY), F.lit(1))
    trades = F.from_json(F.try_element_at(F.col("_res"), F.col("_key")), "array<array<string>>", _STRICT)
    reason = (
        F.when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), "empty")
        .when(F.col("_top").isNull(), "unparseable")
        .when(F.col("_res").isNull(), "no_result")
        .when(F.col("_key").isNull(), "no_key")
        .when(F.col("_trades").isNull(), "unparseable")
    )
    return (
        payloads.select("request_id", "pair", "body")
        .withColumn("_whole", whole)
        .withColumn("_top", top)
        .withColumn("_res", result)
        .withColumn("_key", first_key)
        .withColumn("_trades", trades)
        .withColumn("reason", reason)
    )


def decode_ticks(payloads: DataFrame) -> DataFrame:
    """One row per trade of each usable body, numbered from 0 in document order."""
    # Filtering on the position, not the reason, keeps Spark from parsing each body again for the filter.
    p = _parsed(payloads).select("request_id", "pair", F.posexplode_outer("_trades").alias("position", "t"))
    e = p.where(F.col("position").isNotNull())

    def field(i: int):
        return F.try_element_at(F.col("t"), F.lit(i + 1))

    return e.select(
        "request_id",
        "pair",
        F.col("position").cast("int").alias("position"),
        field(0).try_cast("double").alias("price"),
        field(1).try_cast("double").alias("volume"),
        field(2).try_cast("double").alias("time"),
        field(3).alias("buy_sell"),
        field(4).alias("market_limit"),
        field(5).alias("misc"),
        field(6).try_cast("bigint").alias("id"),
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Bodies that carry no trade list: empty, unparseable, without 'result', or without a key."""
    return _parsed(payloads).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def answered_requests(payloads: DataFrame) -> DataFrame:
    """The distinct (pair, since) whose responses hold at least one price."""
    asked = payloads.select("request_id", F.struct("pair", "since").alias("pair"), "body")
    return decode_ticks(asked).where("price is not null").select("pair.pair", "pair.since").distinct()
