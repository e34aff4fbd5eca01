"""Forward and nearest as-of pricing on a few hand-placed trades and bars."""

from __future__ import annotations

import datetime as dt

import pytest

from lotledger.functions import minute_key
from lotledger.operators import pricing

DAY = dt.datetime(2024, 3, 1)


def _epoch(t: dt.datetime) -> float:
    return (t - dt.datetime(1970, 1, 1)).total_seconds()


@pytest.fixture(scope="module")
def requests(spark):
    rows = [("R1", "XETH", DAY.replace(hour=10, second=30)), ("R2", "XETH", DAY.replace(hour=10, minute=1, second=10)),
            ("R3", "ZEUR", DAY.replace(hour=10)), ("R4", "DOT", DAY.replace(hour=10)), ("R5", "EUR.HOLD", DAY)]
    df = spark.createDataFrame(rows, "refid string, asset string, time timestamp_ntz")
    return df.withColumn("timestamp", minute_key(df.time)).withColumn("account_id", df.refid.substr(2, 1).cast("long"))


@pytest.fixture(scope="module")
def pair_map(spark):
    return spark.createDataFrame([("XETH", "etheur"), ("ZEUR", None), ("EUR.HOLD", None)], "asset string, pair string")


def test_forward_prices(spark, requests, pair_map):
    def tick(h, m, s, price, i):
        return ("etheur", i, price, 1.0, _epoch(DAY.replace(hour=h, minute=m, second=s)), "b", "m", "")

    ticks = spark.createDataFrame(
        [tick(9, 59, 59, 999.0, 1), tick(10, 0, 5, 1000.0, 2), tick(10, 0, 5, 1001.0, 3), tick(10, 0, 40, 1002.0, 4),
         tick(10, 0, 5, 1000.0, 2)],
        "pair string, id bigint, price double, volume double, time double, buy_sell string, market_limit string, misc string",
    )
    got = {r.refid: r for r in pricing.forward_prices(requests, pair_map, ticks, blocks=2).collect()}
    assert got["R1"].price == 1000.0 and got["R1"].time_delta is None and got["R1"].time_nearest == got["R1"].time
    assert got["R2"].price is None
    assert got["R3"].price == 1.0 and got["R5"].price == 1.0
    assert got["R4"].price is None


def test_nearest_prices(spark, requests):
    def bar(asset, h, m, close):
        return (asset, int(_epoch(DAY.replace(hour=h, minute=m))), close, close, close, close, 1.0, 1)

    bars = spark.createDataFrame(
        [bar("XETH", 9, 58, 990.0), bar("XETH", 10, 2, 1010.0), ("ZEUR", 1000, 1.0, 1.0, 1.0, 1.0, 1.0, 1)],
        "asset string, timestamp bigint, open double, high double, low double, close double, volume double, trades bigint",
    )
    got = {r.refid: r for r in pricing.nearest_prices(requests, bars, blocks=2).collect()}
    assert (got["R1"].price, got["R1"].time_delta) == (990.0, 150)
    assert got["R1"].time_nearest == DAY.replace(hour=9, minute=58)
    assert (got["R2"].price, got["R2"].time_delta) == (1010.0, -50)
    assert (got["R3"].price, got["R3"].time_delta, got["R3"].time_nearest) == (1.0, 0, got["R3"].time)
    assert got["R4"].price is None and got["R4"].time_nearest is None


def test_time_keys_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from lotledger.functions import epoch_to_time, seconds_between

    times = ["2024-03-31 01:30:00", "2024-03-31 02:38:53.8986", "2024-10-27 02:30:00", "2021-01-01 00:00:00.5"]
    expected = [int((dt.datetime.fromisoformat(t) - dt.datetime(1970, 1, 1)).total_seconds()) // 60 * 60 for t in times]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Europe/Paris", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(t,) for t in times], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
            rows = df.select(
                minute_key(F.col("t")).alias("k"),
                epoch_to_time(minute_key(F.col("t"))).alias("back"),
                seconds_between(epoch_to_time(minute_key(F.col("t"))), F.col("t")).alias("gap"),
            ).collect()
            assert [r.k for r in rows] == expected, zone
            assert [r.back for r in rows] == [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=k) for k in expected], zone
            assert [r.gap for r in rows] == [0, 53, 0, 0], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trades_of_one_time_are_taken_in_the_order_of_their_ties(spark):
    rows = [("etheur", 60.0, 5, 2, 0, 7.0), ("etheur", 60.0, 5, 1, 3, 9.0), ("etheur", 60.0, 6, 0, 0, 1.0)]
    ticks = spark.createDataFrame(rows, "pair string, time double, id long, request_id long, position int, price double")
    assert pricing.earliest_tick_per_minute(ticks, ("id", "request_id", "position")).first().price == 9.0


def test_gaps_are_filled_from_the_nearer_market_record(spark, requests, pair_map):
    start = int(_epoch(DAY.replace(hour=10)))
    bars = spark.createDataFrame([("XETH", start - 60, 5.0), ("XETH", start + 120, 6.0), ("DOT", start + 600, 7.0)], "asset string, timestamp long, close double")
    ticks = spark.createDataFrame([("etheur", start + 60.0, 1, 8.0)], "pair string, time double, id long, price double")
    saved = spark.createDataFrame([("EUR.HOLD", DAY, 3.0)], "asset string, time timestamp_ntz, price double")
    rows = pricing.completed_prices(requests, saved, pair_map, ticks, bars, blocks=2).collect()
    got = {r.refid: (r.source, r.price, r.time_delta) for r in rows}
    assert got == {"R1": ("trade", 8.0, None), "R2": ("trade", 8.0, None), "R3": ("fiat", 1.0, None), "R4": ("bar", 7.0, -600), "R5": ("fiat", 1.0, None)}
    late = ticks.withColumn("time", ticks.time + 60)
    got = {r.refid: (r.source, r.price, r.time_delta) for r in pricing.completed_prices(requests, saved.limit(0), pair_map, late, bars).collect()}
    assert got["R1"] == ("bar", 5.0, 90) and got["R2"] == ("trade", 8.0, None)
