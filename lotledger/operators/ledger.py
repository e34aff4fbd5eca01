"""Ledger cleaning and pairing of legs into transactions.

The ledger rule used throughout: exact repeated ledger rows count once, rows
with a null amount or fee are quarantined, a settled leg has a transaction id,
and a leg is a sell when its amount is negative (zero is a buy). Every key
includes ``account_id`` so that many accounts' ledgers run in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import epoch_micros, pct, side_of
from lotledger.functions.money import BUY, SELL
from lotledger.operators.scan import RunningAgg, ordered_scan
from lotledger.session import checkpoint_root

LEG_COLUMNS = ["account_id", "txid", "refid", "time", "type", "asset", "amount", "fee"]


def ledger_sides(raw: DataFrame) -> DataFrame:
    """Every raw row, without subtype, aclass and balance, marked 'buy' or 'sell'."""
    return raw.select(*LEG_COLUMNS, side_of(F.col("amount")).alias("operation"))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated rows once. Duplicates are removed map-side before the shuffle."""
    return raw.dropDuplicates()


# Key columns that the ledger export always fills. Stating them as filters keeps
# every branch of a plan reading the ledger identically (join-inferred null
# filters otherwise differ per branch), so Spark can reuse one exchange.
_FILLED_KEYS = ("account_id", "refid", "asset", "time")


def usable_ledger(raw: DataFrame) -> DataFrame:
    """Distinct ledger rows with a non-null amount and fee, settled or not, with their side."""
    return usable_rows(distinct_rows(raw))


def usable_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """``usable_ledger`` with repeated rows left in, for steps that they don't change; other ``columns`` on request."""
    filled = F.col("amount").isNotNull() & F.col("fee").isNotNull()
    for c in _FILLED_KEYS:
        filled = filled & F.col(c).isNotNull()
    return raw.where(filled).select(*(columns or LEG_COLUMNS), side_of(F.col("amount")).alias("operation"))


def rows_without_keys(raw: DataFrame) -> DataFrame:
    """Distinct rows that no job can use because account, refid, asset or time is missing, each named in ``missing``."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in _FILLED_KEYS])
    return distinct_rows(raw).select(*LEG_COLUMNS, missing.alias("missing")).where(F.col("missing") != "")


def ledger_rejects(raw: DataFrame) -> DataFrame:
    """Distinct rows that cannot be used, with the reason: 'amount', 'fee' or 'both'."""
    rows = distinct_rows(raw).where(F.col("amount").isNull() | F.col("fee").isNull())
    reason = (
        F.when(F.col("amount").isNull() & F.col("fee").isNull(), "both")
        .when(F.col("amount").isNull(), "amount")
        .otherwise("fee")
    )
    return rows.select(*LEG_COLUMNS, reason.alias("reason"))


def settled_legs(raw: DataFrame) -> DataFrame:
    """Distinct usable legs that carry a transaction id."""
    return usable_ledger(raw).where(F.col("txid").isNotNull()).select(
        "account_id", "txid", "refid", "time", "asset", "amount", "fee", "operation"
    )


def legs_by_refid(settled: DataFrame) -> DataFrame:
    """One row per (account_id, refid) with leg counts per side and the single legs.

    A plain aggregate (no self-join): counts and the per-side leg are partial
    aggregates, so a refid with many legs never gathers in one task.
    """
    leg = F.struct("time", "asset", "amount", "fee")
    is_buy = F.col("operation") == BUY
    is_sell = F.col("operation") == SELL
    return settled.groupBy("account_id", "refid").agg(
        F.count_if(is_buy).alias("buy_legs"),
        F.count_if(is_sell).alias("sell_legs"),
        F.max(F.when(is_buy, leg)).alias("b"),
        F.max(F.when(is_sell, leg)).alias("s"),
    )


def single_legs(raw: DataFrame) -> DataFrame:
    """The columns of ``legs_by_refid`` from raw ledger rows, with exact repeats counted once; 2 stands for two or more legs.

    A side has one leg exactly if its least and greatest rows are equal, so repeats
    need no pass of their own. A hash stands for the columns that transactions don't use.
    """
    rows = usable_rows(raw, *raw.columns).where("txid is not null")
    leg = ["time", "asset", "amount", "fee"]
    others = [F.col(c) for c in raw.columns if c not in ("account_id", "refid", *leg)]
    # Hashes pass over nulls, so their places are hashed too.
    row = F.struct(*leg, F.xxhash64(*others, *[c.isNull() for c in others]).alias("others"))
    sides = {"b": F.col("operation") == BUY, "s": F.col("operation") == SELL}
    ends = [f(F.when(side, row)).alias(f"{name}_{end}") for name, side in sides.items() for end, f in (("min", F.min), ("max", F.max))]

    def legs(name: str) -> Column:
        low, high = F.col(f"{name}_min"), F.col(f"{name}_max")
        return F.when(low.isNull(), 0).when(low.eqNullSafe(high), 1).otherwise(2).cast("long")

    return rows.groupBy("account_id", "refid").agg(*ends).select(
        "account_id", "refid", legs("b").alias("buy_legs"), legs("s").alias("sell_legs"),
        *[F.when(F.col(f"{n}_max").isNotNull(), F.col(f"{n}_max").dropFields("others")).alias(n) for n in sides],
    )


def multi_leg_refids(settled: DataFrame) -> DataFrame:
    """(account_id, refid, operation) groups with two or more settled legs."""
    return multi_legs_from_counts(legs_by_refid(settled))


def multi_legs_from_counts(by_ref: DataFrame) -> DataFrame:
    """Multi-leg groups from the per-refid leg counts of ``legs_by_refid``."""
    sides = F.array(
        F.struct(F.lit(BUY).alias("operation"), F.col("buy_legs").alias("legs")),
        F.struct(F.lit(SELL).alias("operation"), F.col("sell_legs").alias("legs")),
    )
    return (
        by_ref.where((F.col("buy_legs") >= 2) | (F.col("sell_legs") >= 2))
        .select("account_id", "refid", F.explode(sides).alias("side"))
        .select("account_id", "refid", "side.operation", "side.legs")
        .where(F.col("legs") >= 2)
    )


def _paired(settled: DataFrame) -> DataFrame:
    return _paired_from_counts(legs_by_refid(settled))


def _paired_from_counts(by_ref: DataFrame) -> DataFrame:
    by_ref = by_ref.where((F.col("buy_legs") == 1) & (F.col("sell_legs") <= 1))
    fee_buy = F.col("b.fee")
    fee_sell = F.col("s.fee")
    sell_fee_charged = F.coalesce(fee_sell > 0, F.lit(False))
    return by_ref.select(
        "account_id",
        "refid",
        F.col("b.time").alias("time"),
        F.col("b.asset").alias("asset_buy"),
        F.col("b.amount").alias("amount_buy"),
        F.col("s.asset").alias("asset_sell"),
        F.col("s.amount").alias("amount_sell"),
        F.when(sell_fee_charged, F.col("s.asset")).otherwise(F.col("b.asset")).alias("fee_on"),
        F.when(sell_fee_charged, fee_sell).otherwise(fee_buy).alias("fee"),
        F.when(sell_fee_charged, pct(-fee_sell, fee_sell + F.col("s.amount")))
        .otherwise(pct(fee_buy, fee_buy + F.col("b.amount")))
        .alias("fee_pct"),
        fee_buy.alias("fee_buy"),
        fee_sell.alias("fee_sell"),
        F.col("s.time").alias("sell_time"),
    )


TRANSACTION_COLUMNS = [
    "account_id",
    "refid",
    "time",
    "asset_buy",
    "amount_buy",
    "asset_sell",
    "amount_sell",
    "fee_on",
    "fee",
    "fee_pct",
]


def transactions(settled: DataFrame) -> DataFrame:
    """One row per settled buy leg, paired with the sell leg of its refid if any.

    The charged fee is the sell leg's when it is above zero, else the buy leg's;
    a zero divisor gives a null ``fee_pct``. Refids with two settled legs on one
    side are left out; sell-only refids (withdrawals) give no row.
    """
    return _paired(settled).select(*TRANSACTION_COLUMNS)


def transactions_from_counts(by_ref: DataFrame) -> DataFrame:
    """Transactions from the per-refid rows of ``legs_by_refid`` or ``single_legs``."""
    return _paired_from_counts(by_ref).select(*TRANSACTION_COLUMNS)


def fee_selection(settled: DataFrame) -> DataFrame:
    """Both legs' fees per transaction, the charged one, and the fee that is lost."""
    p = _paired(settled)
    dropped = F.when(
        F.coalesce(F.col("fee_sell") > 0, F.lit(False)) & (F.col("fee_buy") > 0), F.col("fee_buy")
    ).otherwise(F.lit(0).cast("decimal(28,10)"))
    return p.select(
        "account_id", "refid", "fee_buy", "fee_sell", "fee_on", "fee", "fee_pct",
        dropped.cast("decimal(28,10)").alias("fee_dropped"),
    )


def audit_leg_times(settled: DataFrame) -> DataFrame:
    """Trades with one leg per side whose two leg times differ, with the gap in microseconds."""
    both = legs_by_refid(settled).where((F.col("buy_legs") == 1) & (F.col("sell_legs") == 1))
    return both.where(F.col("b.time") != F.col("s.time")).select(
        "account_id",
        "refid",
        F.col("b.time").alias("buy_time"),
        F.col("s.time").alias("sell_time"),
        (epoch_micros(F.col("s.time")) - epoch_micros(F.col("b.time"))).alias("gap_us"),
    )


def assets(usable: DataFrame) -> DataFrame:
    """Distinct assets per account among usable rows, flagged when staked (code ends in '.S')."""
    return usable.groupBy("account_id", "asset").agg(F.count(F.lit(1)).alias("rows")).select(
        "account_id", "asset", F.col("asset").endswith(".S").alias("staked"), "rows"
    )


def net_positions(settled: DataFrame) -> DataFrame:
    """Net quantity per account and asset: the sum of amount minus fee over settled legs."""
    return settled.groupBy("account_id", "asset").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.col("amount") - F.col("fee")).cast("decimal(38,10)").alias("net"),
    )


def pending_entries(usable: DataFrame) -> DataFrame:
    """Rows without a transaction id, and whether a settled row of the same refid and asset exists."""
    keys = ["account_id", "refid", "asset"]
    settled_at = (
        usable.where(F.col("txid").isNotNull())
        .groupBy(*keys)
        .agg(F.min("time").alias("settled_time"))
    )
    pending = usable.where(F.col("txid").isNull())
    return pending.join(settled_at, on=keys, how="left").select(
        "account_id", "refid", "time", "type", "asset", "amount",
        F.col("settled_time").isNotNull().alias("settled"), "settled_time",
    )


def missing_history(raw: DataFrame, blocks: int | None = None) -> DataFrame:
    """Legs whose opening balance no earlier or simultaneous leg of the account and asset leaves behind.

    A leg opens with ``balance - amount + fee``. It is explained when another leg at
    the same time, or one at the latest earlier time, has that balance; several legs
    may share a time, and any of them will do. What is left shows where an export
    lacks a movement, or, with ``first``, holdings from before its start. Openings
    of 0 at the start are complete and left out.
    """
    checkpoint_root(raw.sparkSession)
    keys = ["account_id", "asset"]
    legs = distinct_rows(raw).where("txid is not null and balance is not null")
    opening = (F.col("balance") - F.col("amount") + F.col("fee")).cast("decimal(38,10)")
    legs = legs.select(*keys, "txid", "refid", "time", F.col("balance").cast("decimal(38,10)").alias("balance"), opening.alias("opening"))
    legs = legs.checkpoint(eager=True)

    times = legs.select(*keys, "time").distinct()
    times = ordered_scan(times, keys, ["time"], [RunningAgg("before", "last", F.col("time"), inclusive=False)], blocks)
    left = legs.groupBy(*keys, "time", "balance").agg(F.count("*").alias("legs"))
    tested = legs.where("opening is not null").join(times, [*keys, "time"])
    at_once = left.select(*keys, "time", F.col("balance").alias("opening"), F.col("legs").alias("at_once"))
    earlier = left.select(*keys, F.col("time").alias("before"), F.col("balance").alias("opening"), F.lit(True).alias("earlier"))
    checked = tested.join(at_once, [*keys, "time", "opening"], "left").join(earlier, [*keys, "before", "opening"], "left")
    itself = F.when(F.col("balance") == F.col("opening"), 1).otherwise(0)
    unexplained = F.col("earlier").isNull() & (F.coalesce("at_once", F.lit(0)) - itself <= 0)
    first = F.col("before").isNull()
    rows = checked.where(unexplained & ~(first & (F.col("opening") == 0)))
    return rows.select("account_id", "asset", "txid", "refid", "time", "opening", first.alias("first"))


def stock_reconciliation(settled: DataFrame, tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Per account and asset, what sets the unsold lots apart from the ledger's own balance of its legs.

    ``lots - net = fees + unpaired_out - unpaired_in + shortfall`` holds exactly in
    every row. Lots ignore fees, and legs outside any transaction (withdrawals, and
    refids that cannot be paired); sales beyond the lots at hand take nothing. All
    parts are plain sums, so legs, transactions and allocations are stacked and
    added up in one aggregate.
    """
    buy, amount = F.col("operation") == BUY, F.col("amount")
    legs = settled.select(
        "account_id", "asset", (amount - F.col("fee")).alias("net"), F.col("fee").alias("fees"),
        F.when(~buy, -amount).alias("out"), F.when(buy, amount).alias("in"),
    )
    bought = tx.select("account_id", F.col("asset_buy").alias("asset"), F.col("amount_buy").alias("bought"))
    sold = tx.where("asset_sell is not null").select("account_id", F.col("asset_sell").alias("asset"), (-F.col("amount_sell")).alias("sold"))
    rows = legs
    for part in (bought, sold, alloc.select("account_id", "asset", F.col("quantity").alias("matched"))):
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = ("net", "fees", "out", "in", "bought", "sold", "matched")
    sums = rows.groupBy("account_id", "asset").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,10)").alias(c) for c in names])
    results = {
        "lots": F.col("bought") - F.col("matched"), "net": F.col("net"), "fees": F.col("fees"), "unpaired_out": F.col("out") - F.col("sold"),
        "unpaired_in": F.col("in") - F.col("bought"), "shortfall": F.col("sold") - F.col("matched"),
    }
    return sums.select("account_id", "asset", *[c.cast("decimal(38,10)").alias(n) for n, c in results.items()])
