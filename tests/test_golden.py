"""The hand-made ledger in tests/golden.py against hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotledger.operators import fifo, gains, ledger, pricing, staking, valuation
from lotledger.plans.model import LedgerModel
from lotledger.sources.tables import saved_price_table
from tests.golden import golden_ledger, golden_prices


@pytest.fixture(scope="module")
def model(spark):
    return LedgerModel(golden_ledger(spark), blocks=3)


@pytest.fixture(scope="module")
def prices(spark):
    return saved_price_table(golden_prices(spark))


@pytest.fixture(scope="module")
def report(model, prices):
    return model.report_detail(prices).cache()


def test_transactions_and_fees(model):
    tx = {r.refid: r for r in model.transactions.collect()}
    assert len(tx) == 11 and "W1" not in tx
    expected_pct = {"T1": 0.200401, "T2": 0.166945, "T3": 0.166389, "T4": 0.502513}
    for refid, row in tx.items():
        assert row.fee_pct == pytest.approx(expected_pct.get(refid, 0.0), abs=1e-6)
    assert tx["T4"].fee_on == "XETH" and tx["T4"].fee == Decimal("0.01")
    assert tx["D1"].asset_sell is None


def test_allocations(model):
    got = {(r.refid, r.refid_foundings): r.quantity for r in model.allocations.collect()}
    assert got == {
        ("T1", "D1"): Decimal("2000"),
        ("T2", "D1"): Decimal("3600"),
        ("T3", "T1"): Decimal("2"),
        ("T3", "T2"): Decimal("2"),
        ("T4", "T2"): Decimal("1"),
        ("T5", "D1"): Decimal("1700"),
        ("T7", "T5"): Decimal("0.5"),
        ("T8", "T5"): Decimal("0.5"),
    }


def test_report_rows(report):
    rows = report.collect()
    assert len(rows) == 12
    by_key = {(r.refid, r.refid_foundings): r for r in rows}
    t3b = by_key[("T3", "T2")]
    assert (t3b.quantity_pct, t3b.buy_cost, t3b.buy_fee_cost, t3b.sell_cost, t3b.sell_fee_cost) == pytest.approx(
        (50.0, 6000.0, 10.0, 2400.0, 3.0)
    )
    t4 = by_key[("T4", "T2")]
    assert (t4.buy_cost, t4.buy_fee_cost, t4.sell_cost, t4.sell_fee_cost) == pytest.approx((3200.0, 16.0, 1200.0, 3.0))
    t6 = by_key[("T6", None)]
    assert t6.buy_cost == pytest.approx(1700.0) and t6.sell_cost_agg == 0.0 and t6.sell_cost is None
    assert by_key[("T3", "T1")].sell_cost_agg == pytest.approx(4400.0)
    assert by_key[("T3", "T1")].sell_fee_cost_agg == pytest.approx(5.0)
    assert by_key[("S1", None)].buy_cost == pytest.approx(6.0)


def test_declarables_default_and_corrected(report):
    (d,) = gains.declarables(report).collect()
    assert d.asset_sell == "XETH"
    assert (d.buy_cost, d.buy_fee_cost, d.sell_cost, d.sell_fee_cost, d.gain) == pytest.approx(
        (11826.0, 26.0, 6458.0, 8.0, 5368.0)
    )
    assert str(d.buy_time) == "2024-01-02 10:00:30" and str(d.sell_time) == "2024-01-07 10:00:00"
    (c,) = gains.declarables_corrected(report).collect()
    assert (c.buy_cost, c.buy_fee_cost, c.sell_cost, c.sell_fee_cost, c.gain) == pytest.approx(
        (12674.0, 26.0, 7310.0, 10.0, 5364.0)
    )


def test_staking(model, prices):
    rows = staking.staking_rewards(model.usable, prices).collect()
    assert sorted(r.reward_price for r in rows) == pytest.approx([6.0, 11.0])
    assert all(r.reward_price_total == pytest.approx(17.0) for r in rows)


def test_audits(model):
    assert fifo.audit_lot_usage(model.transactions, model.allocations).count() == 0
    assert fifo.audit_lot_timing(model.inventory).count() == 0
    assert pricing.audit_timestamps(model.requests).count() == 0
    short = {r.refid: r.shortfall for r in fifo.audit_shortfalls(model.transactions, model.allocations).collect()}
    assert short == {"T4": Decimal("1"), "T6": Decimal("1")}


def test_audits_flag_altered_allocations(model):
    alloc = model.allocations
    overdrawn = alloc.withColumn(
        "quantity", F.when(F.col("refid") == "T4", F.col("quantity") + 5).otherwise(F.col("quantity"))
    )
    flagged = fifo.audit_lot_usage(model.transactions, overdrawn).collect()
    assert [r.refid_foundings for r in flagged] == ["T2"]
    ghost = alloc.withColumn(
        "refid_foundings", F.when(F.col("refid") == "T7", F.lit("NOPE")).otherwise(F.col("refid_foundings"))
    )
    flagged = fifo.audit_lot_usage(model.transactions, ghost).collect()
    assert [(r.refid_foundings, r.amount_buy) for r in flagged] == [("NOPE", None)]
    inv = model.inventory.withColumn(
        "time_founding", F.when(F.col("refid") == "T3", F.col("time")).otherwise(F.col("time_founding"))
    )
    assert fifo.audit_lot_timing(inv).select("refid").distinct().collect()[0].refid == "T3"
    altered = model.requests.withColumn("timestamp", F.col("timestamp") + 60)
    assert pricing.audit_timestamps(altered).count() == model.requests.count()


def test_deposits_only_ledger(spark):
    rows = [("L1", "D", "2024-01-01 00:00:00", "deposit", "ZEUR", "100", "0", 1.0)]
    m = LedgerModel(golden_ledger(spark, rows))
    inv = m.inventory.collect()
    assert len(inv) == 1 and inv[0].refid_foundings is None
    report = m.report_detail(saved_price_table(golden_prices(spark, rows)))
    assert gains.declarables(report).count() == 0


def test_edge_lots_and_ties(spark):
    # Lots of 0.1 and 0.2, a sale of 0.3 and a later sale: no dust, the second sale is unmatched.
    rows = [
        ("a1", "A", "2024-01-01 00:00:00", "trade", "ZEUR", "-1", "0", 1.0),
        ("a2", "A", "2024-01-01 00:00:00", "trade", "XETH", "0.1", "0", 1.0),
        ("b1", "B", "2024-01-01 00:00:01", "trade", "ZEUR", "-2", "0", 1.0),
        ("b2", "B", "2024-01-01 00:00:01", "trade", "XETH", "0.2", "0", 1.0),
        ("c1", "C", "2024-01-02 00:00:00", "trade", "XETH", "-0.3", "0", 1.0),
        ("c2", "C", "2024-01-02 00:00:00", "trade", "ZEUR", "3", "0", 1.0),
        ("d1", "E", "2024-01-03 00:00:00", "trade", "XETH", "-0.1", "0", 1.0),
        ("d2", "E", "2024-01-03 00:00:00", "trade", "ZEUR", "1", "0", 1.0),
        # Two lots at the same time: the lower refid is used first.
        ("e1", "G2", "2024-02-01 00:00:00", "deposit", "ADA", "5", "0", 1.0),
        ("f1", "G1", "2024-02-01 00:00:00", "deposit", "ADA", "5", "0", 1.0),
        ("g1", "H", "2024-02-02 00:00:00", "trade", "ADA", "-5", "0", 1.0),
        ("g2", "H", "2024-02-02 00:00:00", "trade", "ZEUR", "5", "0", 1.0),
        # Zero amount and zero fee: a buy with a null fee_pct, never allocated.
        ("z1", "Z", "2024-03-01 00:00:00", "adjustment", "ADA", "0", "0", 1.0),
    ]
    m = LedgerModel(golden_ledger(spark, rows), blocks=2)
    got = {(r.refid, r.refid_foundings): r.quantity for r in m.allocations.collect()}
    assert got == {("C", "A"): Decimal("0.1"), ("C", "B"): Decimal("0.2"), ("H", "G1"): Decimal("5")}
    z = m.transactions.where(F.col("refid") == "Z").collect()[0]
    assert z.fee_pct is None
    unmatched = [r.refid for r in fifo.unmatched_sales(m.transactions, m.allocations).collect()]
    assert sorted(unmatched) == ["A", "B", "E"]  # A and B spend ZEUR that was never deposited


def test_conflicting_prices_are_rejected(spark):
    rows = [
        ("x1", "P", "2024-01-01 00:00:00", "trade", "ZEUR", "-1", "0", 1.0),
        ("x2", "P", "2024-01-01 00:00:00", "trade", "XETH", "1", "0", 1.0),
    ]
    p = golden_prices(spark, rows)
    extra = p.where(F.col("asset") == "XETH").withColumn("price", F.lit(2.0)).withColumn("refid", F.lit("Q"))
    table = saved_price_table(p.unionByName(extra))
    assert pricing.distinct_prices(table).where(F.col("asset") == "XETH").count() == 0
    (c,) = pricing.conflicting_prices(table).collect()
    assert (c.prices, c.min_price, c.max_price, c.refids) == (2, 1.0, 2.0, 2)
    m = LedgerModel(golden_ledger(spark, rows))
    (u,) = valuation.unpriced_legs(m.priced_transactions(table)).collect()
    assert u.missing == "asset"


def test_multi_leg_refids_are_left_out(spark):
    rows = [
        ("m1", "M", "2024-01-01 00:00:00", "trade", "ZEUR", "-1", "0", 1.0),
        ("m2", "M", "2024-01-01 00:00:00", "trade", "XETH", "1", "0", 1.0),
        ("m3", "M", "2024-01-01 00:00:00", "trade", "ADA", "1", "0", 1.0),
    ]
    settled = ledger.settled_legs(golden_ledger(spark, rows))
    assert ledger.transactions(settled).count() == 0
    (r,) = ledger.multi_leg_refids(settled).collect()
    assert (r.refid, r.operation, r.legs) == ("M", "buy", 2)


@pytest.mark.parametrize(
    "options,expected",
    [
        # Each correction alone: (buy_cost, buy_fee_cost, sell_cost, sell_fee_cost, gain).
        ({"lot_fee": "lot_share"}, (11826.0, 26.0, 6460.0, 10.0, 5366.0)),
        ({"disposal_fee": "subtract"}, (11774.0, 26.0, 6458.0, 8.0, 5316.0)),
        ({"dedupe": "refid"}, (12726.0, 26.0, 7308.0, 8.0, 5418.0)),
    ],
)
def test_declarable_gain_options(report, options, expected):
    (d,) = gains.declarable_gains(report, **options).collect()
    assert (d.buy_cost, d.buy_fee_cost, d.sell_cost, d.sell_fee_cost, d.gain) == pytest.approx(expected)
