"""As-of pricing against brute-force lookups on random trades, bars and requests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.functions import minute_key
from lotledger.operators import pricing

BASE = dt.datetime(2024, 5, 1)
EPOCH = dt.datetime(1970, 1, 1)


def _secs(t: dt.datetime) -> float:
    return (t - EPOCH).total_seconds()


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 3000), st.integers(1, 50)), max_size=40),
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 3000)), min_size=1, max_size=30),
    st.sampled_from([1, 4]),
)
def test_forward_and_nearest_match_brute_force(spark, trades, asks, blocks):
    pairs = ["aaaeur", "bbbeur"]
    assets = ["AAA", "BBB"]
    ticks = [(pairs[p], i, float(price), 1.0, _secs(BASE) + t + 0.25, "b", "m", "")
             for i, (p, t, price) in enumerate(trades)]
    tick_df = spark.createDataFrame(
        ticks, "pair string, id bigint, price double, volume double, time double, buy_sell string, market_limit string, misc string")
    reqs = [(f"R{i}", assets[a], BASE + dt.timedelta(seconds=t)) for i, (a, t) in enumerate(asks)]
    req_df = spark.createDataFrame(reqs, "refid string, asset string, time timestamp_ntz")
    req_df = req_df.withColumn("timestamp", minute_key(req_df.time)).withColumn("account_id", req_df.refid.substr(2, 3).cast("long"))
    pair_map = spark.createDataFrame(list(zip(assets, pairs)), "asset string, pair string")
    got = {r.refid: r.price for r in pricing.forward_prices(req_df, pair_map, tick_df, blocks=blocks).collect()}
    for refid, asset, time in reqs:
        start = int(_secs(time)) // 60 * 60
        pair = pairs[assets.index(asset)]
        later = sorted((tt, tid, price) for pair_, tid, price, _, tt, *_ in ticks if pair_ == pair and tt >= start)
        assert got[refid] == (later[0][2] if later else None)

    # Bars: one per distinct (asset, minute) of the trades, closing at the trade price.
    bar_rows = {}
    for p, t, price in trades:
        ts = int(_secs(BASE) + t) // 60 * 60
        bar_rows[(assets[p], ts)] = float(price)
    bars = spark.createDataFrame(
        [(a, ts, c, c, c, c, 1.0, 1) for (a, ts), c in bar_rows.items()],
        "asset string, timestamp bigint, open double, high double, low double, close double, volume double, trades bigint")
    near = {r.refid: r for r in pricing.nearest_prices(req_df, bars, blocks=blocks).collect()}
    for refid, asset, time in reqs:
        start = int(_secs(time)) // 60 * 60
        cands = sorted((abs(ts - start), ts, c) for (a, ts), c in bar_rows.items() if a == asset)
        if not cands:
            assert near[refid].price is None
            continue
        _, ts, close = cands[0]
        assert near[refid].price == close
        assert near[refid].time_delta == int(_secs(time) - ts)
