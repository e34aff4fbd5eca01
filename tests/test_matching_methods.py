"""Last-in-first-out matching and average cost against plain loops over made-up ledgers with ties and shortfalls."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from lotledger.operators import average_cost, fifo, lifo

START = dt.datetime(2024, 1, 1)
TX = (
    "account_id long, refid string, time timestamp_ntz, asset_buy string, amount_buy decimal(28,10), "
    "asset_sell string, amount_sell decimal(28,10), fee_on string, fee decimal(28,10), fee_pct double"
)


def _ledger(seed, events, asset, upward=False):
    """(time, kind, refid, quantity) with many equal times; with ``upward``, lots come first and sales follow."""
    rng, rows = random.Random(seed), []
    for i in range(events):
        lot = rng.random() < 0.55 if not upward else i < events // 2
        minute = i if upward else rng.randrange(events // 2 + 1)
        rows.append((START + dt.timedelta(minutes=minute), 1 if lot else 0, f"{asset}-{i:04d}", Decimal(rng.randint(1, 60)) / 8))
    return sorted(rows)


@pytest.fixture(scope="module")
def ledgers():
    many = {f"A{i}": _ledger(i, 3 + i, f"A{i}") for i in range(12)}
    return {**many, "HOT": _ledger(99, 900, "HOT"), "PILE": _ledger(5, 300, "PILE", upward=True), "ONLY": _ledger(1, 1, "ONLY")}


@pytest.fixture(scope="module")
def transactions(spark, ledgers):
    rows = []
    for asset, events in ledgers.items():
        for time, kind, refid, quantity in events:
            bought = (asset, quantity, None, None) if kind else ("ZEUR", Decimal(3), asset, -quantity)
            rows.append((1, refid, time, *bought, "ZEUR", Decimal(0), 0.0))
    return spark.createDataFrame(rows, TX).repartition(5)


def _newest_first(events):
    lots, out = [], {}
    for time, kind, refid, quantity in events:
        if kind:
            lots.append([time, refid, quantity])
            continue
        for lot in sorted((x for x in lots if x[0] < time and x[2]), reverse=True):
            take = min(lot[2], quantity)
            if take:
                out[refid, lot[1]] = take
                lot[2], quantity = lot[2] - take, quantity - take
    return out


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_newest_lots_go_first(transactions, ledgers, blocks):
    found = lifo.lifo_allocations(transactions, blocks).collect()
    expected = {pair: q for events in ledgers.values() for pair, q in _newest_first(events).items()}
    assert len(found) == len(expected) + sum(r["asset"] == "ZEUR" for r in found)
    assert {(r["refid"], r["refid_foundings"]): r["quantity"] for r in found if r["asset"] != "ZEUR"} == expected


def test_both_methods_match_the_same_quantity_for_every_sale(transactions):
    def totals(rows):
        return sorted(map(tuple, rows.groupBy("account_id", "refid").agg({"quantity": "sum"}).collect()))

    assert totals(lifo.lifo_allocations(transactions, 6)) == totals(fifo.fifo_allocations(transactions, 6))


@pytest.mark.parametrize("blocks", [1, 9])
def test_average_cost_equals_a_plain_loop(spark, transactions, ledgers, blocks):
    prices = {(asset, e[0]): 1.5 + i % 7 for asset, events in ledgers.items() for i, e in enumerate(events) if i % 5}
    table = spark.createDataFrame([(a, t, float(p)) for (a, t), p in prices.items()], "asset string, time timestamp_ntz, price double")
    found = {r["refid"]: r for r in average_cost.average_cost_gains(transactions, table, blocks=blocks).collect()}
    sales = 0
    for asset, events in ledgers.items():
        held, cost = Decimal(0), 0.0
        for time, kind, refid, quantity in events:
            if kind:
                held, cost = held + quantity, cost + float(quantity) * prices.get((asset, time), 0.0)
                continue
            taken = min(quantity, held)
            basis = cost * float(taken / held) if held else 0.0
            held, cost, sales = held - taken, cost - basis, sales + 1
            assert found[refid]["quantity"] == taken and found[refid]["proceeds"] is None and found[refid]["gain"] is None
            assert found[refid]["basis"] == pytest.approx(basis, rel=1e-9, abs=1e-6)
    assert len(found) == sales
