"""Declarable disposals and realised gains per account and sold asset.

A declarable sale is a report row whose sold asset is set and not exempt;
only the fiat code ``ZEUR`` is exempt by default, so sales of ``EUR.HOLD`` and
crypto-to-crypto swaps are declared.

``declarables`` reproduces the established ledger-report rules: the disposal
fee is added to proceeds, a lot's fee share is weighted by the share of the
sale, and per-sale values are deduplicated by value (rounded to 6 decimals),
so two different sales with equal values count once. ``declarables_corrected``
applies the three accounting corrections instead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions import to_micro_units
from lotledger.operators.scan import RunningAgg, ordered_scan

EXEMPT = ("ZEUR",)
_VALUES = ["buy_cost", "buy_fee_cost", "sell_cost_agg", "sell_fee_cost_agg"]


def declarable(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Report rows of declarable sales."""
    return report.where(F.col("asset_sell").isNotNull() & ~F.col("asset_sell").isin(list(exempt)))


def _zero_if_null(col):
    return F.coalesce(col, F.lit(0.0))


def per_sale(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """One row per declarable sale; per-sale values are equal on all of its report rows."""
    extra = [F.max(c).alias(c) for c in ("lot_fee_share_agg",) if c in report.columns]
    return declarable(report, exempt).groupBy("account_id", "refid").agg(
        F.max("asset_sell").alias("asset_sell"),
        F.max("asset_buy").alias("asset_buy"),
        F.max("amount_sell").alias("amount_sell"),
        F.max("amount_buy").alias("amount_buy"),
        F.max("time").alias("time"),
        F.min("time_founding").alias("first_lot_time"),
        *[F.max(c).alias(c) for c in _VALUES],
        *extra,
    )


def disposal_gains(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Each declarable sale with proceeds, costs and the fee-free gain."""
    return per_sale(report, exempt).select(
        "account_id", "refid", "asset_sell", "time", *_VALUES,
        (F.col("buy_cost") - F.col("sell_cost_agg")).alias("gain"),
    )


def holding_dates(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Per account and sold asset: last disposal time and earliest lot time used."""
    return declarable(report, exempt).groupBy("account_id", "asset_sell").agg(
        F.max("time").alias("sell_time"), F.min("time_founding").alias("buy_time")
    )


def _value_tuples(report: DataFrame, fee_col: str, exempt: Sequence[str]) -> DataFrame:
    """Per account and sold asset, sums over the distinct value tuples rounded to 6 decimals.

    Two grouped aggregates: the first collapses equal tuples (nulls equal) and
    carries the dates, the second sums; both aggregate partially before
    shuffling. Two different sales with equal values therefore count once.
    """
    values = ["buy_cost", "buy_fee_cost", "sell_cost_agg", fee_col]
    rows = declarable(report, exempt).select(
        "account_id", "asset_sell", "time", "time_founding",
        *[to_micro_units(F.col(c)).alias(c) for c in values],
    )
    tuples = rows.groupBy("account_id", "asset_sell", *values).agg(
        F.max("time").alias("sell_time"), F.min("time_founding").alias("buy_time")
    )
    return tuples.groupBy("account_id", "asset_sell").agg(
        _zero_if_null(F.sum("buy_cost")).alias("proceeds"),
        _zero_if_null(F.sum("buy_fee_cost")).alias("disposal_fee"),
        _zero_if_null(F.sum("sell_cost_agg")).alias("basis"),
        _zero_if_null(F.sum(fee_col)).alias("lot_fees"),
        F.max("sell_time").alias("sell_time"),
        F.min("buy_time").alias("buy_time"),
    )


def _sale_sums(report: DataFrame, fee_col: str, exempt: Sequence[str]) -> DataFrame:
    """Per account and sold asset, sums over declarable sales, each sale once."""
    return per_sale(report, exempt).groupBy("account_id", "asset_sell").agg(
        _zero_if_null(F.sum("buy_cost")).alias("proceeds"),
        _zero_if_null(F.sum("buy_fee_cost")).alias("disposal_fee"),
        _zero_if_null(F.sum("sell_cost_agg")).alias("basis"),
        _zero_if_null(F.sum(fee_col)).alias("lot_fees"),
        F.max("time").alias("sell_time"),
        F.min("first_lot_time").alias("buy_time"),
    )


def asset_totals(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Deduplicated proceeds, fees and costs of declarable sales per account and sold asset."""
    t = _value_tuples(report, "sell_fee_cost_agg", exempt)
    return t.select(
        "account_id", "asset_sell", F.col("proceeds").alias("buy_cost"),
        F.col("disposal_fee").alias("buy_fee_cost"), F.col("basis").alias("sell_cost_agg"),
        F.col("lot_fees").alias("sell_fee_cost_agg"),
    )


DECLARABLE_COLUMNS = [
    "account_id", "asset_sell", "buy_cost", "buy_fee_cost", "sell_cost", "sell_fee_cost",
    "sell_time", "buy_time", "gain",
]

# Options of declarable_gains: the established rule first, the correction second.
LOT_FEE = ("sale_share", "lot_share")
DISPOSAL_FEE = ("add", "subtract")
DEDUPE = ("values", "refid")


def declarable_gains(
    report: DataFrame,
    lot_fee: str = "sale_share",
    disposal_fee: str = "add",
    dedupe: str = "values",
    exempt: Sequence[str] = EXEMPT,
) -> DataFrame:
    """Declarable gain per account and sold asset, with each accounting rule as an option.

    ``lot_fee``: a lot's acquisition fee is weighted by the share of the sale it
    covers (``sale_share``, so it can be charged in full several times) or by the
    share of the lot consumed (``lot_share``; needs ``report_detail`` rows).
    ``disposal_fee``: the fee on the disposal is added to proceeds (``add``) or
    subtracted from them (``subtract``). ``dedupe``: per-sale values are summed
    over distinct rounded value tuples (``values``, so equal sales count once)
    or over sales by refid (``refid``).
    """
    if lot_fee not in LOT_FEE or disposal_fee not in DISPOSAL_FEE or dedupe not in DEDUPE:
        raise ValueError("unknown declarable_gains option")
    fee_col = "sell_fee_cost_agg" if lot_fee == "sale_share" else "lot_fee_share_agg"
    t = _value_tuples(report, fee_col, exempt) if dedupe == "values" else _sale_sums(report, fee_col, exempt)
    sign = F.lit(1.0) if disposal_fee == "add" else F.lit(-1.0)
    buy_cost = F.col("proceeds") + sign * F.col("disposal_fee")
    sell_cost = F.col("basis") + F.col("lot_fees")
    return t.select(
        "account_id", "asset_sell",
        buy_cost.alias("buy_cost"),
        F.col("disposal_fee").alias("buy_fee_cost"),
        sell_cost.alias("sell_cost"),
        F.col("lot_fees").alias("sell_fee_cost"),
        "sell_time", "buy_time",
        (buy_cost - sell_cost).alias("gain"),
    )


def declarables(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Declarable gain per account and sold asset under the established report rules."""
    return declarable_gains(report, exempt=exempt)


def declarables_corrected(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Declarable gain with lot-share fees, the disposal fee subtracted, and each sale once."""
    return declarable_gains(report, lot_fee="lot_share", disposal_fee="subtract", dedupe="refid", exempt=exempt)


def gains_by_sale_year(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Realised gains per account, sold asset and UTC calendar year of the sale, each sale once."""
    sales = per_sale(report, exempt).withColumn("year", F.year("time"))
    t = sales.groupBy("account_id", "asset_sell", "year").agg(
        F.count(F.lit(1)).alias("sales"),
        _zero_if_null(F.sum("buy_cost")).alias("proceeds"),
        _zero_if_null(F.sum("buy_fee_cost")).alias("disposal_fees"),
        _zero_if_null(F.sum("sell_cost_agg")).alias("basis"),
        _zero_if_null(F.sum("sell_fee_cost_agg")).alias("lot_fees"),
    )
    return t.select(
        "account_id", "asset_sell", F.col("year").cast("int").alias("year"), "sales", "proceeds",
        "disposal_fees", "basis", "lot_fees",
        (F.col("proceeds") + F.col("disposal_fees") - F.col("basis") - F.col("lot_fees")).alias("gain"),
    )


def swap_disposals(report: DataFrame, pair_map: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Declarable crypto-to-crypto swaps: neither side is fiat (a pair-map code with a null pair)."""
    fiat = pair_map.where(F.col("pair").isNull()).select("asset")
    sales = per_sale(report, exempt)
    sales = sales.join(fiat.withColumnRenamed("asset", "asset_sell"), on="asset_sell", how="left_anti")
    sales = sales.join(fiat.withColumnRenamed("asset", "asset_buy"), on="asset_buy", how="left_anti")
    return sales.select(
        "account_id", "refid", "time", "asset_sell", "asset_buy", "amount_sell", "amount_buy",
        "buy_cost", "sell_cost_agg", (F.col("buy_cost") - F.col("sell_cost_agg")).alias("gain"),
    )


def corrected_gains_by_year(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Per account and UTC year of the sale, gains under the corrected rules.

    Each declarable sale counts once; lot fees are weighted by the share of the
    lot consumed and the disposal fee is subtracted from proceeds.
    """
    sales = per_sale(report, exempt).withColumn("year", F.year("time"))
    t = sales.groupBy("account_id", "year").agg(
        F.count(F.lit(1)).alias("sales"),
        _zero_if_null(F.sum("buy_cost")).alias("proceeds"),
        _zero_if_null(F.sum("buy_fee_cost")).alias("disposal_fees"),
        _zero_if_null(F.sum("sell_cost_agg")).alias("basis"),
        _zero_if_null(F.sum("lot_fee_share_agg")).alias("lot_fees"),
    )
    return t.select(
        "account_id", F.col("year").cast("int").alias("year"), "sales", "proceeds", "disposal_fees", "basis",
        "lot_fees",
        (F.col("proceeds") - F.col("disposal_fees") - F.col("basis") - F.col("lot_fees")).alias("gain"),
    )


def gains_by_holding_period(report: DataFrame, exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Proceeds, basis and gain per account, sold asset, year of the sale and holding term, without fees.

    Every sale is split into one part per lot and, if its lots fall short, a part
    for the rest. ``term`` is 'long' for lots held for more than one calendar year,
    'short' for other lots and 'unmatched' for the rest, which has no basis. A year
    from 29 February ends on 28 February. Sales without a value only add quantity.
    """
    rows = declarable(report, exempt)
    long = F.col("time") > F.col("time_founding") + F.expr("interval 1 year")
    keys = ["account_id", "refid", "asset_sell", "time", "amount_sell", "buy_cost"]
    lots = rows.where("refid_foundings is not null").select(*keys, "quantity", F.when(long, "long").otherwise("short").alias("term"), "sell_cost")
    short = F.col("amount_sell") + F.coalesce(F.sum("quantity"), F.lit(0))
    rest = rows.groupBy(*keys).agg((-short).cast("decimal(28,10)").alias("quantity")).where("quantity > 0")
    parts = lots.unionByName(rest.withColumns({"term": F.lit("unmatched"), "sell_cost": F.lit(None).cast("double")}))

    share = F.try_divide(F.col("quantity").cast("double"), -F.col("amount_sell").cast("double"))
    valued = F.col("buy_cost").isNotNull()
    totals = parts.groupBy("account_id", "asset_sell", F.year("time").alias("year"), "term").agg(
        F.sum("quantity").cast("decimal(38,10)").alias("quantity"),
        _zero_if_null(F.sum(F.col("buy_cost") * share)).alias("proceeds"),
        _zero_if_null(F.sum(F.when(valued, F.col("sell_cost")))).alias("basis"),
    )
    return totals.withColumn("gain", F.col("proceeds") - F.col("basis"))


def compare_methods(reports: dict[str, DataFrame], exempt: Sequence[str] = EXEMPT) -> DataFrame:
    """Declarable sales and their gain under each lot-matching method, per account, sold asset and year of the sale.

    ``reports`` has the cost report of the same sales for each method's name; the
    gains are in columns ``<name>_gain``, 0 where no sale has a gain.
    """
    named = [disposal_gains(r, exempt).select("account_id", "asset_sell", "time", "gain", F.lit(n).alias("method")) for n, r in reports.items()]
    sales = named[0]
    for more in named[1:]:
        sales = sales.unionByName(more)
    of = {n: F.col("method") == n for n in reports}
    return sales.groupBy("account_id", "asset_sell", F.year("time").alias("year")).agg(
        F.count_if(next(iter(of.values()))).alias("sales"),
        *[_zero_if_null(F.sum(F.when(is_method, F.col("gain")))).alias(f"{n}_gain") for n, is_method in of.items()],
    )


def wash_sales(report: DataFrame, tx: DataFrame, days: int = 30, exempt: Sequence[str] = EXEMPT, blocks: int | None = None) -> DataFrame:
    """Declarable sales at a loss whose asset the account also bought within ``days`` before or after.

    Some tax rules disallow such a loss, because the holding was only replaced.
    ``bought_before`` is the latest purchase before the sale, if it is newer than every
    lot that the sale used, so that it replaces them. ``bought_after`` is the next
    purchase from the time of the sale on. A purchase is a trade that pays with another
    asset. Differences below half a cent are no loss. ``tx`` has the transactions of the report.
    """
    sales = declarable(report, exempt).groupBy("account_id", "refid").agg(
        F.max("asset_sell").alias("asset"), F.max("time").alias("time"), F.max("time_founding").alias("newest_lot"),
        (F.max("buy_cost") - F.max("sell_cost_agg")).alias("gain"),
    )
    purchases = tx.where(F.col("asset_buy") != F.col("asset_sell")).select("account_id", "refid", F.col("asset_buy").alias("asset"), "time")
    events = sales.where("gain <= -0.005").withColumn("bought", F.lit(0)).unionByName(
        purchases.withColumn("bought", F.lit(1)), allowMissingColumns=True
    )
    bought = F.when(F.col("bought") == 1, F.col("time"))
    scans = [RunningAgg("before", "last", bought), RunningAgg("after", "last", bought, reverse=True)]
    found = ordered_scan(events, ["account_id", "asset"], ["time", "bought", "refid"], scans, blocks).where("bought = 0")
    near = F.make_dt_interval(F.lit(days))
    return found.select(
        "account_id", "refid", F.col("asset").alias("asset_sell"), "time", "gain",
        F.when((F.col("before") > F.col("newest_lot")) & (F.col("before") >= F.col("time") - near), F.col("before")).alias("bought_before"),
        F.when(F.col("after") <= F.col("time") + near, F.col("after")).alias("bought_after"),
    ).where("bought_before is not null or bought_after is not null")
