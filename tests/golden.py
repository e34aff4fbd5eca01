"""A small hand-made ledger with known results (all rows invented for the tests).

Columns: txid, refid, time, type, asset, amount, fee, price. The price column is
not part of the ledger: it gives the saved price of each leg at its own time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from lotledger import schemas

GOLDEN_ROWS = [
    (None, "D1", "2024-01-01 08:59:00", "deposit", "ZEUR", "10000", "0", 1.0),
    ("L01", "D1", "2024-01-01 09:00:00", "deposit", "ZEUR", "10000", "0", 1.0),
    ("L02", "T1", "2024-01-02 10:00:30", "trade", "ZEUR", "-2000", "4", 1.0),
    ("L03", "T1", "2024-01-02 10:00:30", "trade", "XETH", "2", "0", 1000.0),
    ("L04", "T2", "2024-01-03 10:00:00", "trade", "ZEUR", "-3600", "6", 1.0),
    ("L05", "T2", "2024-01-03 10:00:00", "trade", "XETH", "3", "0", 1200.0),
    ("L06", "T3", "2024-01-04 10:00:00", "trade", "XETH", "-4", "0", 1500.0),
    ("L07", "T3", "2024-01-04 10:00:00", "trade", "ZEUR", "6000", "10", 1.0),
    ("L08", "T4", "2024-01-05 10:00:00", "trade", "XETH", "-2", "0.01", 1600.0),
    ("L09", "T4", "2024-01-05 10:00:00", "trade", "ADA", "6400", "8", 0.5),
    ("L10", "T5", "2024-01-06 10:00:00", "trade", "ZEUR", "-1700", "0", 1.0),
    ("L11", "T5", "2024-01-06 10:00:00", "trade", "XETH", "1", "0", 1700.0),
    ("L12", "T6", "2024-01-06 10:00:00", "trade", "XETH", "-1", "0", 1700.0),
    ("L13", "T6", "2024-01-06 10:00:00", "trade", "ZEUR", "1700", "0", 1.0),
    ("L14", "T7", "2024-01-07 10:00:00", "trade", "XETH", "-0.5", "0", 1800.0),
    ("L15", "T7", "2024-01-07 10:00:00", "trade", "ZEUR", "900", "0", 1.0),
    ("L16", "T8", "2024-01-07 10:00:00", "trade", "XETH", "-0.5", "0", 1800.0),
    ("L17", "T8", "2024-01-07 10:00:00", "trade", "ZEUR", "900", "0", 1.0),
    ("L18", "W1", "2024-01-08 10:00:00", "withdrawal", "ADA", "-100", "1", 0.5),
    ("L19", "S1", "2024-01-09 10:00:00", "staking", "ADA.S", "10", "0", 0.6),
    ("L20", "S2", "2024-01-10 10:00:00", "staking", "ADA.S", "20", "0", 0.55),
]

ACCOUNT = 7


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def ledger_rows(rows, account=ACCOUNT):
    out = []
    for txid, refid, time, typ, asset, amount, fee, _price in rows:
        out.append(
            (
                txid, refid, ts(time), typ, "", "currency", asset,
                None if amount is None else Decimal(amount),
                None if fee is None else Decimal(fee),
                None if txid is None else Decimal("0"),
                account,
            )
        )
    return out


def golden_ledger(spark: SparkSession, rows=GOLDEN_ROWS, account=ACCOUNT):
    return spark.createDataFrame(ledger_rows(rows, account), schemas.LEDGER)


def golden_prices(spark: SparkSession, rows=GOLDEN_ROWS):
    out = []
    for i, (_txid, refid, time, _typ, asset, _amount, _fee, price) in enumerate(rows):
        out.append((i, refid, ts(time), asset, price, None, ts(time)))
    return spark.createDataFrame(out, schemas.SAVED_PRICES)
