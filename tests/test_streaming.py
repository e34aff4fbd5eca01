"""Streaming jobs: chunks land over time, the job stops and restarts, and the result equals the batch one."""

from __future__ import annotations

import os
import tempfile

from lotledger import schemas
from lotledger.operators import pricing
from lotledger.streaming import tick_stream


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_minute_firsts_take_late_earlier_trades(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("landing", "out", "chk"))
    rows = [("xbteur", 3, 100.0, 1.0, 120.5, "b", "m", ""), ("xbteur", 4, 101.0, 1.0, 150.0, "s", "m", ""),
            ("etheur", 9, 10.0, 1.0, 60.0, "b", "l", "")]
    late = [("xbteur", 2, 99.0, 1.0, 120.5, "b", "m", ""),   # same time, smaller id: replaces trade 3
            ("xbteur", 3, 100.0, 1.0, 120.5, "b", "m", ""),  # a repeat of trade 3
            ("etheur", 8, 11.0, 1.0, 61.0, "b", "l", "")]     # later in the minute: does not replace
    first = spark.createDataFrame(rows, schemas.TRADE_TICKS)
    second = spark.createDataFrame(late, schemas.TRADE_TICKS)
    _land(first, landing, "batch_0")
    _run(tick_stream.start_minute_firsts(spark, os.path.join(landing, "batch_*"), out, ckpt))
    _land(second, landing, "batch_1")
    _run(tick_stream.start_minute_firsts(spark, os.path.join(landing, "batch_*"), out, ckpt))
    got = _rows(tick_stream.minute_table(spark, out))
    assert got == _rows(pricing.earliest_tick_per_minute(first.unionByName(second)))
    assert ("xbteur", 120, 120.5, 2, 99.0) in got
