"""Missing movements, holding terms and unrealised gains on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lotledger import schemas
from lotledger.operators import fifo, gains, ledger, valuation
from lotledger.operators.ledger import TRANSACTION_COLUMNS

DAY = dt.datetime(2024, 2, 29)


def _leg(number, minute, amount, balance, fee=0, asset="XETH"):
    quantities = [None if v is None else Decimal(v) for v in (amount, fee, balance)]
    return (f"T{number}", f"R{number}", DAY + dt.timedelta(minutes=minute), "trade", "", "currency", asset, *quantities, 1)


COMPLETE = [
    _leg(1, 0, 5, 5), _leg(2, 1, -2, 3), _leg(3, 2, 1, 4), _leg(4, 2, -3, 1), _leg(5, 2, 1, 2), _leg(6, 3, 0, 2),
    _leg(7, 4, -1, 0, fee=1), _leg(8, 0, 7, 7, asset="ADA"), _leg(9, 9, 3, 10, asset="ADA"),
]


def _missing(spark, rows, blocks=None):
    found = ledger.missing_history(spark.createDataFrame(rows, schemas.LEDGER), blocks).collect()
    return sorted((r.txid, int(r.opening), r["first"]) for r in found)


@pytest.mark.parametrize("blocks", [1, 4])
def test_a_removed_movement_shows_in_the_leg_after_it(spark, blocks):
    assert _missing(spark, COMPLETE + COMPLETE[:3], blocks) == []
    assert _missing(spark, [r for r in COMPLETE if r[0] != "T2"], blocks) == [("T3", 3, False)]
    assert _missing(spark, [r for r in COMPLETE if r[0] != "T1"], blocks) == [("T2", 5, True)]
    # A leg without a balance says nothing; one without an amount still explains the next.
    assert _missing(spark, [r if r[0] != "T2" else _leg(2, 1, None, 3) for r in COMPLETE], blocks) == []
    assert _missing(spark, [_leg(1, 0, 0, 4)]) == [("T1", 4, True)]


def _transactions(spark, rows):
    """(refid, time, bought, quantity, sold, quantity) as transactions of account 1 without fees."""
    full = [(1, r, t, b, Decimal(q), s, None if s is None else -Decimal(x), b, Decimal(0), 0.0) for r, t, b, q, s, x in rows]
    kinds = "long string timestamp_ntz string decimal(28,10) string decimal(28,10) string decimal(28,10) double".split()
    return spark.createDataFrame(full, ", ".join(f"{c} {k}" for c, k in zip(TRANSACTION_COLUMNS, kinds)))


@pytest.fixture(scope="module")
def trades(spark):
    rows = [
        ("A", DAY, "XETH", 4, None, None),
        ("B", dt.datetime(2024, 6, 1), "XETH", 2, None, None),
        ("C", dt.datetime(2025, 2, 28), "ZEUR", 30, "XETH", 1),
        ("D", dt.datetime(2025, 2, 28, 0, 0, 1), "ZEUR", 60, "XETH", 4),
        ("E", dt.datetime(2027, 1, 5), "ZEUR", 100, "XETH", 4),
    ]
    prices = [("XETH", DAY, 10.0), ("XETH", rows[1][1], 20.0)] + [("ZEUR", r[1], 1.0) for r in rows[2:]]
    return _transactions(spark, rows), spark.createDataFrame(prices, "asset string, time timestamp_ntz, price double")


def test_terms_split_sales_by_lots(trades):
    tx, prices = trades
    report = valuation.report_detail(tx, fifo.allocations_detail(tx), prices)
    got = {(r.year, r.term): (int(r.quantity), r.proceeds, r.basis) for r in gains.gains_by_holding_period(report).collect()}
    # A lot of 29 February is held for a year until the end of its last instant on 28 February.
    assert got == {
        (2025, "short"): (2, 30.0 + 15.0, 10.0 + 20.0), (2025, "long"): (3, 45.0, 30.0),
        (2027, "long"): (1, 25.0, 20.0), (2027, "unmatched"): (3, 75.0, 0.0),
    }


def test_holdings_are_valued_in_years_without_trades(spark, trades):
    tx, prices = trades
    at = lambda year: int((dt.datetime(year, 12, 31, 23, 59) - dt.datetime(1970, 1, 1)).total_seconds())
    bars = spark.createDataFrame([("XETH", at(2024), 30.0), ("XETH", at(2026), 50.0), ("XETH", at(2026) + 60, 99.0)], "asset string, timestamp long, close double")
    detail = fifo.allocations_detail(tx)
    yearly = gains.gains_by_sale_year(valuation.report_detail(tx, detail, prices))
    rows = valuation.realised_vs_unrealised(tx, detail, prices, bars, yearly).orderBy("year").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (2024, 0.0, 80.0, 180.0, 100.0, 100.0, 0), (2025, 90.0 - 60.0, 20.0, 30.0, 10.0, -90.0, 0),
        (2026, 0.0, 20.0, 50.0, 30.0, 20.0, 0), (2027, 80.0, 0.0, 0.0, 0.0, -30.0, 0),
    ]
    unpriced = valuation.realised_vs_unrealised(tx, detail, prices.where("price <> 10"), bars.where("close > 40"), yearly).orderBy("year").collect()
    assert [r.unpriced_lots for r in unpriced] == [2, 1, 0, 0]


def test_losses_count_as_replaced_within_thirty_days(spark):
    def trade(refid, day, price):
        """One ether bought, or sold if the price is negative, for euros."""
        at = DAY + dt.timedelta(days=day)
        return (refid, at, "XETH", 1, "ZEUR", price) if price > 0 else (refid, at, "ZEUR", -price, "XETH", 1)

    days = {"A": (0, 20), "A2": (1, 20), "B": (40, 10), "C": (50, -10), "D": (75, 12), "E": (110, -5), "F": (112, -4), "G": (142, 3), "H": (143, -90)}
    rows = [trade(refid, *x) for refid, x in days.items()]
    tx = _transactions(spark, rows)
    prices = spark.createDataFrame([(r[2], r[1], float(abs(days[r[0]][1])) if r[2] == "XETH" else 1.0) for r in rows], "asset string, time timestamp_ntz, price double")
    report = valuation.report_detail(tx, fifo.allocations_detail(tx), prices)
    got = {r.refid: tuple(t and (t - DAY).days for t in (r.bought_before, r.bought_after)) for r in gains.wash_sales(report, tx).collect()}
    # C is replaced on both sides. E's neighbours are 35 and 32 days away, F's next one exactly 30; H is a gain.
    assert got == {"C": (40, 75), "F": (None, 142)}
