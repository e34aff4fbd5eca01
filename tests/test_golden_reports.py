"""Reports over the hand-made ledger, against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lotledger.operators import fifo, gains, ledger, pricing, valuation
from lotledger.plans.model import LedgerModel
from lotledger.sources.tables import saved_price_table
from tests.golden import ACCOUNT, golden_ledger, golden_prices


@pytest.fixture(scope="module")
def model(spark):
    return LedgerModel(golden_ledger(spark), blocks=3)


@pytest.fixture(scope="module")
def prices(spark):
    return pricing.distinct_prices(saved_price_table(golden_prices(spark)))


@pytest.fixture(scope="module")
def report(spark, model):
    return model.report_detail(saved_price_table(golden_prices(spark))).cache()


def test_assets_count_pending_rows_too(model):
    rows = {r.asset: (r.account_id, r.staked, r.rows) for r in ledger.assets(model.usable).collect()}
    assert rows == {
        "ZEUR": (ACCOUNT, False, 9), "XETH": (ACCOUNT, False, 8), "ADA": (ACCOUNT, False, 2), "ADA.S": (ACCOUNT, True, 2),
    }


def test_net_positions_subtract_fees(model):
    rows = {r.asset: (r.legs, r.net) for r in ledger.net_positions(model.settled).collect()}
    assert rows == {
        "ZEUR": (8, Decimal("12180")), "XETH": (8, Decimal("-2.01")), "ADA": (2, Decimal("6291")), "ADA.S": (2, Decimal("30")),
    }


def test_pending_copy_names_its_settled_row(model):
    (row,) = ledger.pending_entries(model.usable).collect()
    assert (row.refid, row.asset, row.amount, row.settled) == ("D1", "ZEUR", Decimal("10000"), True)
    assert str(row.time) == "2024-01-01 08:59:00" and str(row.settled_time) == "2024-01-01 09:00:00"


def test_open_lots_keep_what_sales_left(model):
    # The withdrawal of 100 ADA is no disposal: withdrawals take nothing from lots.
    rows = {r.refid: (r.asset, r.remaining) for r in fifo.open_lots(model.transactions, model.allocations).collect()}
    assert rows == {
        "D1": ("ZEUR", Decimal("2700")), "T3": ("ZEUR", Decimal("6000")), "T6": ("ZEUR", Decimal("1700")),
        "T7": ("ZEUR", Decimal("900")), "T8": ("ZEUR", Decimal("900")), "T4": ("ADA", Decimal("6400")),
        "S1": ("ADA.S", Decimal("10")), "S2": ("ADA.S", Decimal("20")),
    }


def test_disposal_gains_per_sale(report):
    rows = {r.refid: r.gain for r in gains.disposal_gains(report).collect()}
    assert rows == pytest.approx({"T3": 1600.0, "T4": 2000.0, "T6": 1700.0, "T7": 50.0, "T8": 50.0})


def test_corrected_gains_count_equal_sales_apart(report):
    (row,) = gains.corrected_gains_by_year(report).collect()
    assert (row.year, row.sales) == (2024, 5)
    assert (row.proceeds, row.disposal_fees, row.basis, row.lot_fees, row.gain) == pytest.approx((12700.0, 26.0, 7300.0, 10.0, 5364.0))


def test_dropped_fee_of_a_trade_with_two_fees(model, prices):
    (row,) = valuation.dropped_fees(model.settled, prices).collect()
    assert (row.asset, row.transactions, row.fee_dropped, row.unpriced) == ("ADA", 1, Decimal("8"), 0)
    assert row.fee_dropped_eur == pytest.approx(4.0)


def test_year_end_holdings_follow_sales_over_years(spark):
    rows = [
        ("Y1", "B1", "2022-05-01 10:00:00", "trade", "ZEUR", "-300", "0", 1.0),
        ("Y2", "B1", "2022-05-01 10:00:00", "trade", "XETH", "3", "0", 100.0),
        ("Y3", "B2", "2023-06-01 10:00:00", "trade", "XETH", "-1", "0", 150.0),
        ("Y4", "B2", "2023-06-01 10:00:00", "trade", "ZEUR", "150", "0", 1.0),
        ("Y5", "R1", "2024-02-01 10:00:00", "staking", "ADA.S", "10", "0", 0.6),
    ]
    m = LedgerModel(golden_ledger(spark, rows), blocks=3)
    found = valuation.year_end_holdings(m.transactions, m.allocations, pricing.distinct_prices(saved_price_table(golden_prices(spark, rows))))
    held = {(r.asset, r.year): (float(r.quantity), r.cost_basis) for r in found.collect()}
    assert held == {
        ("XETH", 2022): (3.0, pytest.approx(300.0)), ("XETH", 2023): (2.0, pytest.approx(200.0)), ("XETH", 2024): (2.0, pytest.approx(200.0)),
        ("ZEUR", 2023): (150.0, pytest.approx(150.0)), ("ZEUR", 2024): (150.0, pytest.approx(150.0)),
        ("ADA.S", 2024): (10.0, pytest.approx(6.0)),
    }
