"""First-in-first-out matching against a plain queue model on random ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger import schemas
from lotledger.operators import fifo


def queue_model(events):
    """Allocations by the rule itself: sales in (time, refid) order take the oldest earlier lots."""
    out = {}
    by_asset = {}
    for e in events:
        by_asset.setdefault(e["asset"], []).append(e)
    for asset, evs in by_asset.items():
        lots = sorted([e for e in evs if e["kind"] == "lot"], key=lambda e: (e["time"], e["refid"]))
        left = {e["refid"]: e["qty"] for e in lots}
        for s in sorted([e for e in evs if e["kind"] == "sale"], key=lambda e: (e["time"], e["refid"])):
            need = s["qty"]
            for lot in lots:
                if need <= 0:
                    break
                if lot["time"] >= s["time"] or left[lot["refid"]] <= 0:
                    continue
                take = min(left[lot["refid"]], need)
                left[lot["refid"]] -= take
                need -= take
                out[(asset, s["refid"], lot["refid"])] = take
    return out


event = st.tuples(
    st.sampled_from(["lot", "sale"]),
    st.integers(min_value=0, max_value=6),
    st.integers(min_value=1, max_value=40),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(event, min_size=1, max_size=25), min_size=1, max_size=8), st.sampled_from([1, 3, 7]))
def test_matches_queue_model(spark, ledgers, blocks):
    base = dt.datetime(2024, 1, 1)
    events, rows = [], []
    for g, evs in enumerate(ledgers):
        asset = f"A{g}"
        for i, (kind, t, q) in enumerate(evs):
            refid = f"R{g:02d}-{i:03d}"
            qty = Decimal(q) / Decimal(8)
            time = base + dt.timedelta(minutes=t)
            events.append({"asset": asset, "kind": kind, "refid": refid, "time": time, "qty": qty})
            if kind == "lot":
                rows.append((1, refid, time, asset, qty, None, None, asset, Decimal(0), 0.0))
            else:
                rows.append((1, refid, time, "ZEUR", Decimal(1), asset, -qty, asset, Decimal(0), 0.0))
    tx = spark.createDataFrame(
        rows,
        "account_id bigint, refid string, time timestamp_ntz, asset_buy string, amount_buy decimal(28,10), "
        "asset_sell string, amount_sell decimal(28,10), fee_on string, fee decimal(28,10), fee_pct double",
    )
    got = {(r.asset, r.refid, r.refid_foundings): r.quantity for r in fifo.fifo_allocations(tx, blocks).collect()}
    expected = queue_model(events)
    assert {k: Decimal(v) for k, v in got.items()} == {k: v for k, v in expected.items() if v > 0}
    assert schemas.QTY.precision == 28


def _trades(spark):
    """Made-up trades: three accounts buy and sell one asset, the first of them far more often."""
    base, rows = dt.datetime(2024, 1, 1), []
    for account, trades in ((1, 40), (2, 6), (3, 5)):
        for i in range(trades):
            buys, time, refid = i % 3 != 2, base + dt.timedelta(minutes=i), f"R{account}-{i:02d}"
            sold = (None, None) if buys else ("XXBT", Decimal(-3))
            rows.append((account, refid, time, "XXBT" if buys else "ZEUR", Decimal(2), *sold))
    return spark.createDataFrame(
        rows, "account_id long, refid string, time timestamp_ntz, asset_buy string, amount_buy decimal(28,10), asset_sell string, amount_sell decimal(28,10)"
    )


def test_large_pools_are_cut_and_others_move_once(spark, monkeypatch):
    tx = _trades(spark)
    expected = sorted(map(tuple, fifo.fifo_allocations(tx, 3).collect()))
    whole = fifo.fifo_allocations(tx)
    assert len(expected) > 20 and sorted(map(tuple, whole.collect())) == expected
    assert whole._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 0
    planned = whole._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert planned.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in planned

    monkeypatch.setattr(fifo, "POOL_ROWS", 10)
    assert sorted(map(tuple, fifo.fifo_allocations(tx).collect())) == expected
