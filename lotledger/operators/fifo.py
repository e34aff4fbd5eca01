"""First-in-first-out matching of disposals to acquisition lots, without a loop.

Per (account_id, asset), lots are transactions that bought the asset
(``amount_buy > 0``) and sales are transactions that sold it. Sales are served
in order of (time, refid); each takes, oldest lot first, the lesser of a lot's
remainder and what it still needs, from lots strictly earlier than the sale.
A shortfall stays unfilled: later lots never fill an earlier sale.

Closed form. Put lots and sales on one order (time, sales before lots at the
same time, then refid). With A = lot supply so far and D = demand so far
including the sale, total consumption after sale j obeys
C(j) = min(C(j-1) + d(j), A(j)), which unrolls to

    C(j) = D(j) + min(0, min over k <= j of (A(k) - D(k)))

a running sum plus a running minimum of a running sum. Sale j consumes the
interval [C(j-1), C(j)) of the cumulative lot axis and lot i covers
[B(i-1), B(i)). Allocations are the overlaps, found by sorting the lot ends and
sale ends together and looking up, for every end point, the next lot and sale
end at or above it. Both passes are running aggregates: plain windows for
ordinary accounts, and ``ordered_scan`` where an account holds so many rows of an
asset that one task should not take them all. Quantities stay exact decimals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.scan import RunningAgg, grouped_scan, ordered_scan

# Running quantities: 22 integer digits, 10 decimals; sums of these never lose scale.
RUN_QTY = "decimal(32,10)"
QTY = "decimal(28,10)"
SALE, LOT = 0, 1
POOL = ["account_id", "asset"]
POOL_ROWS = 500_000

ALLOCATION_COLUMNS = ["account_id", "asset", "refid", "refid_foundings", "quantity", "time", "time_founding"]


def lot_events(tx: DataFrame) -> DataFrame:
    """Lots and sales of every account and asset as rows with a quantity; ``kind`` sorts sales before lots."""
    lots = tx.where(F.col("amount_buy") > 0).select(
        "account_id",
        F.col("asset_buy").alias("asset"),
        "time",
        F.lit(LOT).alias("kind"),
        "refid",
        F.col("amount_buy").alias("qty"),
        F.lit(None).cast(QTY).alias("amount_sell"),
    )
    sales = tx.where(F.col("asset_sell").isNotNull()).select(
        "account_id",
        F.col("asset_sell").alias("asset"),
        "time",
        F.lit(SALE).alias("kind"),
        "refid",
        (-F.col("amount_sell")).cast(QTY).alias("qty"),
        "amount_sell",
    )
    return lots.unionByName(sales)


def allocations_detail(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """Allocation rows with the sale's ``amount_sell`` kept for share computations."""
    return match_events(lot_events(tx), blocks)


def match_events(ev: DataFrame, blocks: int | None = None) -> DataFrame:
    """Allocation rows of lots and sales given as ``lot_events``.

    A pool is what an account holds of an asset. Pools of up to ``POOL_ROWS`` events
    are matched whole, so their rows move once; larger ones are cut into ``blocks``.
    With ``blocks`` given, all are. ``ev`` is read twice, so save it if it is costly.
    """
    in_blocks = partial(ordered_scan, blocks=blocks)
    if blocks:
        return _match(ev, in_blocks)
    # Each of these has more than POOL_ROWS events, so they are few at any size.
    large = ev.groupBy(*POOL).agg(F.count("*").alias("events")).where(F.col("events") > POOL_ROWS).select(*POOL)
    found = large.collect()
    if not found:
        return _match(ev, grouped_scan)
    large = F.broadcast(ev.sparkSession.createDataFrame(found, large.schema))
    small = _match(ev.join(large, POOL, "left_anti"), grouped_scan)
    return small.unionByName(_match(ev.join(large, POOL, "left_semi"), in_blocks))


def _match(ev: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    is_lot = F.col("kind") == LOT
    supply = F.when(is_lot, F.col("qty")).otherwise(F.lit(0)).cast(QTY)
    demand = F.when(is_lot, F.lit(0)).otherwise(F.col("qty")).cast(QTY)
    net = (supply - demand).cast(RUN_QTY)
    scanned = scan(
        ev,
        POOL,
        ["time", "kind", "refid"],
        [
            RunningAgg("supplied", "sum", supply, cast=RUN_QTY),
            RunningAgg("demanded", "sum", demand, cast=RUN_QTY),
            RunningAgg("low", "minsum", net, cast=RUN_QTY),
            RunningAgg("low_before", "minsum", net, inclusive=False, cast=RUN_QTY),
        ],
    )
    zero = F.lit(0).cast(RUN_QTY)
    consumed_to = (F.col("demanded") + F.least(zero, F.col("low"))).cast(RUN_QTY)
    consumed_from = (
        F.col("demanded") - F.col("qty") + F.least(zero, F.coalesce(F.col("low_before"), zero))
    ).cast(RUN_QTY)
    # Every lot is an end point, and every sale that takes anything.
    points = scanned.where(is_lot | (consumed_to > consumed_from)).select(
        *POOL,
        F.when(is_lot, F.col("supplied")).otherwise(consumed_to).alias("pos"),
        "kind",
        F.when(is_lot, F.struct("refid", "time")).alias("lot"),
        F.when(~is_lot, F.struct("refid", "time", "amount_sell")).alias("sale"),
    )
    swept = scan(
        points,
        POOL,
        ["pos", "kind"],
        [
            RunningAgg("below", "last", F.col("pos"), inclusive=False),
            RunningAgg("at_lot", "last", F.col("lot"), reverse=True),
            RunningAgg("at_sale", "last", F.col("sale"), reverse=True),
        ],
    )
    quantity = (F.col("pos") - F.coalesce(F.col("below"), F.lit(0).cast(RUN_QTY))).cast(QTY)
    return (
        swept.select(
            "account_id",
            "asset",
            F.col("at_sale.refid").alias("refid"),
            F.col("at_lot.refid").alias("refid_foundings"),
            quantity.alias("quantity"),
            F.col("at_sale.time").alias("time"),
            F.col("at_lot.time").alias("time_founding"),
            F.col("at_sale.amount_sell").alias("amount_sell"),
        )
        .where(F.col("refid").isNotNull() & (F.col("quantity") > 0))
    )


def fifo_allocations(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per (sale, lot) with a positive quantity taken first in, first out."""
    return allocations_detail(tx, blocks).select(*ALLOCATION_COLUMNS)


def share_of_sale(quantity, amount_sell):
    """Percentage of the sale that a lot covers: -100 * quantity / amount_sell."""
    return F.try_divide(F.lit(-100.0) * quantity.cast("double"), amount_sell.cast("double"))


def inventory(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Every transaction with its lot allocations; one row with null lot columns when it has none."""
    keys = ["account_id", "refid"]
    a = alloc.select("account_id", "refid", "refid_foundings", "quantity", "time_founding")
    # Inner join for transactions with lots (AQE can split a sale with very many
    # lots), anti join against the distinct sale keys for the rest.
    with_lots = tx.join(a, on=keys, how="inner")
    without_lots = tx.join(a.select(*keys).distinct(), on=keys, how="left_anti")
    inv = with_lots.unionByName(without_lots, allowMissingColumns=True)
    return inv.select(
        "account_id", "refid", "time", "asset_buy", "amount_buy", "asset_sell", "amount_sell",
        "fee_on", "fee", "fee_pct", "refid_foundings", "quantity", "time_founding",
        share_of_sale(F.col("quantity"), F.col("amount_sell")).alias("quantity_pct"),
    )


def _allocated_per_sale(alloc: DataFrame) -> DataFrame:
    return alloc.groupBy("account_id", "refid").agg(
        F.sum("quantity").cast("decimal(38,10)").alias("allocated"),
        F.count(F.lit(1)).alias("allocations"),
    )


def open_lots(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Lots with quantity left after all disposals are matched: the unsold stock."""
    used = alloc.groupBy("account_id", F.col("refid_foundings").alias("refid")).agg(
        F.sum("quantity").alias("used")
    )
    lots = tx.where(F.col("amount_buy") > 0).select(
        "account_id", "refid", F.col("asset_buy").alias("asset"), "time", "amount_buy"
    )
    remaining = (F.col("amount_buy") - F.coalesce(F.col("used"), F.lit(0))).cast(QTY)
    return (
        lots.join(used, on=["account_id", "refid"], how="left")
        .select("account_id", "refid", "asset", "time", "amount_buy", remaining.alias("remaining"))
        .where(F.col("remaining") > 0)
    )


def unmatched_sales(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Sales that found no earlier lot at all."""
    sales = tx.where(F.col("asset_sell").isNotNull())
    matched = alloc.select("account_id", "refid").distinct()
    return sales.join(matched, on=["account_id", "refid"], how="left_anti").select(
        "account_id", "refid", "asset_sell", "time", "amount_sell"
    )


def sale_coverage_summary(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Per sold asset: sales fully, partly or not at all covered by lots."""
    sales = tx.where(F.col("asset_sell").isNotNull()).select("account_id", "refid", "asset_sell", "amount_sell")
    per_sale = sales.join(_allocated_per_sale(alloc), on=["account_id", "refid"], how="left")
    n = F.coalesce(F.col("allocations"), F.lit(0))
    full = (n > 0) & (F.col("allocated") == -F.col("amount_sell"))
    return per_sale.groupBy("asset_sell").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(n).cast("long").alias("allocations"),
        F.count_if(full).alias("full"),
        F.count_if((n > 0) & ~full).alias("partly"),
        F.count_if(n == 0).alias("unmatched"),
    )


def audit_lot_usage(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Lots that give away more than they acquired, or that no transaction defines."""
    used = alloc.groupBy("account_id", "refid_foundings").agg(
        F.sum("quantity").cast("decimal(38,10)").alias("used")
    )
    lots = tx.select("account_id", F.col("refid").alias("refid_foundings"), "amount_buy")
    return (
        used.join(lots, on=["account_id", "refid_foundings"], how="left")
        .where(F.col("amount_buy").isNull() | (F.col("used") > F.col("amount_buy")))
        .select("account_id", "refid_foundings", "used", "amount_buy")
    )


def audit_lot_timing(inv: DataFrame) -> DataFrame:
    """Inventory rows whose lot was not acquired strictly before the sale it funds."""
    return inv.where(
        F.col("refid_foundings").isNotNull() & (F.col("time") <= F.col("time_founding"))
    ).select("account_id", "refid", "refid_foundings", "time", "time_founding")


def audit_shortfalls(tx: DataFrame, alloc: DataFrame) -> DataFrame:
    """Sales whose allocated lots fall short of the quantity sold, and by how much."""
    sales = tx.where(F.col("asset_sell").isNotNull()).select(
        "account_id", "refid", "asset_sell", "time", "amount_sell"
    )
    allocated = F.coalesce(F.col("allocated"), F.lit(0)).cast("decimal(38,10)")
    return (
        sales.join(_allocated_per_sale(alloc), on=["account_id", "refid"], how="left")
        .select(
            "account_id", "refid", "asset_sell", "time", "amount_sell",
            allocated.alias("allocated"),
            (-F.col("amount_sell") - allocated).cast("decimal(38,10)").alias("shortfall"),
        )
        .where(F.col("shortfall") > 0)
    )
