"""EUR valuation of transactions and lot allocations (the cost report).

Column names follow the ledger report convention: ``buy_cost`` is the
proceeds of a sale (the EUR value of what it received), ``sell_cost`` the cost
basis of the lot it consumed, ``buy_fee_cost`` the fee on the disposal and
``sell_fee_cost`` the share of the lot's acquisition fee. ``price_sell`` on a
report row is the lot's acquisition price, not the price at the sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import epoch_to_time
from lotledger.operators.fifo import share_of_sale
from lotledger.operators.ledger import TRANSACTION_COLUMNS

REPORT_COLUMNS = [
    "account_id", "refid", "time", "asset_buy", "amount_buy", "asset_sell", "amount_sell",
    "refid_foundings", "quantity", "time_founding", "quantity_pct", "price_buy", "fee_price_buy",
    "fee_buy", "price_sell", "fee_price_sell", "fee_sell", "buy_cost", "buy_fee_cost", "sell_cost",
    "sell_fee_cost", "sell_cost_agg", "sell_fee_cost_agg",
]


def prices_by_time(prices: DataFrame) -> DataFrame:
    """One row per exact time with a map asset -> price.

    ``prices`` must hold one price per (asset, time) (see ``distinct_prices``).
    A map entry per priced asset keeps each row bounded by the number of asset
    codes, and lets one join price the bought, sold and fee assets together
    instead of three joins of the transactions.
    """
    return prices.groupBy("time").agg(
        F.map_from_entries(F.collect_list(F.struct("asset", "price"))).alias("prices_at")
    )


def priced_transactions(tx: DataFrame, prices: DataFrame) -> DataFrame:
    """Transactions with the prices of their bought, sold and fee assets at their exact time."""
    joined = tx.join(prices_by_time(prices), on="time", how="left")
    at = F.col("prices_at")
    return joined.select(
        *TRANSACTION_COLUMNS,
        F.try_element_at(at, F.col("asset_buy")).alias("price_buy"),
        F.try_element_at(at, F.col("asset_sell")).alias("price_sell"),
        F.try_element_at(at, F.col("fee_on")).alias("fee_price"),
    )


def _times(a, b):
    return a.cast("double") * b.cast("double")


def row_costs() -> dict[str, Column]:
    """The columns of a report row that follow from its others."""
    share = share_of_sale(F.col("quantity"), F.col("amount_sell"))
    return {
        "quantity_pct": share,
        "buy_cost": _times(F.col("amount_buy"), F.col("price_buy")),
        "buy_fee_cost": _times(F.col("fee_buy"), F.col("fee_price_buy")),
        "sell_cost": _times(F.col("quantity"), F.col("price_sell")),
        "sell_fee_cost": (share / F.lit(100.0)) * F.col("fee_sell").cast("double") * F.col("fee_price_sell"),
    }


def report_detail(tx: DataFrame, alloc_detail: DataFrame, prices: DataFrame) -> DataFrame:
    """The cost report plus the lot amount and the lot-share fee used by corrected gains.

    ``alloc_detail`` is ``fifo.allocations_detail``: allocations with the sale's
    amount. Per-sale totals are a grouped aggregate joined back (partial
    aggregation keeps a sale with very many lots from gathering in one task).
    """
    pt = priced_transactions(tx, prices).drop("price_sell")
    lot_values = pt.select(
        "account_id",
        F.col("refid").alias("refid_foundings"),
        F.col("price_buy").alias("price_sell"),
        F.col("fee_price").alias("fee_price_sell"),
        F.col("fee").alias("fee_sell"),
        F.col("amount_buy").alias("lot_amount"),
    )
    alloc = alloc_detail.select("account_id", "refid", "refid_foundings", "quantity", "time_founding", "amount_sell")
    valued = alloc.join(lot_values, on=["account_id", "refid_foundings"], how="left")
    quantity_pct = share_of_sale(F.col("quantity"), F.col("amount_sell"))
    fee_cost = _times(F.col("fee_sell"), F.col("fee_price_sell"))
    valued = valued.select(
        "account_id", "refid", "refid_foundings", "quantity", "time_founding",
        "price_sell", "fee_price_sell", "fee_sell", "lot_amount",
        quantity_pct.alias("quantity_pct"),
        _times(F.col("quantity"), F.col("price_sell")).alias("sell_cost"),
        ((quantity_pct / F.lit(100.0)) * F.col("fee_sell").cast("double") * F.col("fee_price_sell")).alias("sell_fee_cost"),
        (F.try_divide(F.col("quantity").cast("double"), F.col("lot_amount").cast("double"))
         * F.col("fee_sell").cast("double") * F.col("fee_price_sell")).alias("lot_fee_share"),
    )
    keys = ["account_id", "refid"]
    per_sale = valued.groupBy(*keys).agg(
        F.sum("sell_cost").alias("_sc"),
        F.sum("sell_fee_cost").alias("_sfc"),
        F.sum("lot_fee_share").alias("_lfs"),
    )
    # Sales with lots: inner joins, so AQE can split a sale with very many lots
    # on either side. Transactions without lots come from an anti join against
    # the per-sale keys (one row each) and keep null lot columns.
    with_lots = valued.join(per_sale, on=keys, how="inner").join(pt, on=keys, how="inner")
    without_lots = pt.join(per_sale.select(*keys), on=keys, how="left_anti")
    rep = (
        with_lots.unionByName(without_lots, allowMissingColumns=True)
        .withColumn("buy_cost", _times(F.col("amount_buy"), F.col("price_buy")))
        .withColumn("buy_fee_cost", _times(F.col("fee"), F.col("fee_price")))
    )
    unvalued = F.col("buy_cost").isNull() | F.col("buy_fee_cost").isNull()

    def per_sale_total(col):
        return F.when(unvalued, F.lit(None).cast("double")).otherwise(F.coalesce(F.col(col), F.lit(0.0)))

    return rep.select(
        "account_id", "refid", "time", "asset_buy", "amount_buy", "asset_sell", "amount_sell",
        "refid_foundings", "quantity", "time_founding", "quantity_pct", "price_buy",
        F.col("fee_price").alias("fee_price_buy"), F.col("fee").alias("fee_buy"),
        "price_sell", "fee_price_sell", "fee_sell", "buy_cost", "buy_fee_cost", "sell_cost",
        "sell_fee_cost",
        per_sale_total("_sc").alias("sell_cost_agg"),
        per_sale_total("_sfc").alias("sell_fee_cost_agg"),
        "fee_on", "lot_amount", "lot_fee_share",
        per_sale_total("_lfs").alias("lot_fee_share_agg"),
    )


def cost_report(detail: DataFrame) -> DataFrame:
    """The cost report columns of ``report_detail``."""
    return detail.select(*REPORT_COLUMNS)


def sale_cost_totals(detail: DataFrame) -> DataFrame:
    """One row per transaction: proceeds, disposal fee, summed basis and lot fees, and lot count."""
    return detail.groupBy("account_id", "refid").agg(
        F.max("asset_sell").alias("asset_sell"),
        F.max("buy_cost").alias("buy_cost"),
        F.max("buy_fee_cost").alias("buy_fee_cost"),
        F.max("sell_cost_agg").alias("sell_cost_agg"),
        F.max("sell_fee_cost_agg").alias("sell_fee_cost_agg"),
        F.count("refid_foundings").alias("lots"),
    )


def fee_costs_by_asset(priced: DataFrame) -> DataFrame:
    """Trading fees per account and fee asset, in units and in EUR at the trade's price."""
    charged = priced.where(F.col("fee") > 0)
    return charged.groupBy("account_id", "fee_on").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("fee").cast("decimal(38,10)").alias("fee_total"),
        F.sum(_times(F.col("fee"), F.col("fee_price"))).alias("fee_cost"),
        F.count_if(F.col("fee_price").isNull()).alias("unpriced"),
    )


def unpriced_legs(priced: DataFrame) -> DataFrame:
    """Transactions whose bought asset, or charged fee, has no usable price at their time."""
    no_asset = F.col("price_buy").isNull()
    no_fee = (F.col("fee") > 0) & F.col("fee_price").isNull()
    missing = F.when(no_asset & no_fee, "both").when(no_asset, "asset").when(no_fee, "fee")
    return priced.select(
        "account_id", "refid", "time", "asset_buy", "fee_on", missing.alias("missing")
    ).where(F.col("missing").isNotNull())


def dropped_fees(settled: DataFrame, prices: DataFrame) -> DataFrame:
    """Fees lost when both legs of a trade carry one, per account and bought asset.

    Only the sell leg's fee is charged then; the buy leg's fee (in the bought
    asset) is dropped. It is valued at the bought asset's price at the trade's
    exact time; ``unpriced`` counts the trades without that price.
    """
    from lotledger.operators.ledger import fee_selection, transactions

    lost = fee_selection(settled).where(F.col("fee_dropped") > 0).select("account_id", "refid", "fee_dropped")
    tx = transactions(settled).select("account_id", "refid", "time", "asset_buy")
    priced = (
        lost.join(tx, on=["account_id", "refid"], how="inner")
        .join(prices.withColumnRenamed("asset", "asset_buy"), on=["asset_buy", "time"], how="left")
    )
    return priced.groupBy("account_id", F.col("asset_buy").alias("asset")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("fee_dropped").cast("decimal(38,10)").alias("fee_dropped"),
        F.sum(_times(F.col("fee_dropped"), F.col("price"))).alias("fee_dropped_eur"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )


def year_end_holdings(tx: DataFrame, alloc: DataFrame, prices: DataFrame) -> DataFrame:
    """Unsold lots at each UTC year end, per account and asset, with their acquisition cost.

    A lot counts from the year it was acquired to the last year of the ledger;
    at the end of year Y its remainder is its amount minus what sales up to Y
    took from it. Each allocation is expanded to the years from its sale to the
    last year (a bounded number of calendar years, not pairs of rows), summed
    per lot and year, and subtracted. ``cost_basis`` values remainders at the
    lot's own price; ``unpriced`` counts lots without one.
    """
    lots = tx.where(F.col("amount_buy") > 0).select(
        "account_id", "refid", F.col("asset_buy").alias("asset"), "time", "amount_buy", F.year("time").alias("y0")
    )
    # The last year of the ledger, as a scalar subquery evaluated once.
    last_year = tx.agg(F.max(F.year("time"))).scalar()
    lot_years = lots.select(
        "account_id", "refid", "asset", "time", "amount_buy",
        F.explode(F.sequence(F.col("y0"), last_year)).alias("year"),
    )
    used = (
        alloc.select("account_id", F.col("refid_foundings").alias("refid"), "quantity", F.year("time").alias("y0"))
        .select("account_id", "refid", "quantity", F.explode(F.sequence(F.col("y0"), last_year)).alias("year"))
        .groupBy("account_id", "refid", "year")
        .agg(F.sum("quantity").alias("used"))
    )
    lot_price = priced_transactions(tx, prices).select("account_id", "refid", F.col("price_buy").alias("price"))
    held = (
        lot_years.join(used, on=["account_id", "refid", "year"], how="left")
        .withColumn("remaining", (F.col("amount_buy") - F.coalesce(F.col("used"), F.lit(0))).cast("decimal(28,10)"))
        .where(F.col("remaining") > 0)
        .join(lot_price, on=["account_id", "refid"], how="left")
    )
    return held.groupBy("account_id", "asset", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("remaining").cast("decimal(38,10)").alias("quantity"),
        F.sum(_times(F.col("remaining"), F.col("price"))).alias("cost_basis"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )


def year_end_closes(bars: DataFrame) -> DataFrame:
    """(asset, year, close) of the latest bar up to the end of each UTC year that has a bar of the asset."""
    year = F.year(epoch_to_time(F.col("timestamp")))
    return bars.groupBy("asset", year.alias("year")).agg(F.max_by("close", "timestamp").alias("close"))


def realised_vs_unrealised(tx: DataFrame, alloc: DataFrame, prices: DataFrame, bars: DataFrame, yearly_gains: DataFrame, fiat: str = "ZEUR") -> DataFrame:
    """Per account and year: the realised gain, and the unrealised gain of what is held at the year's end.

    Holdings are kept as changes in the years in which lots are bought and used up,
    and summed along the calendar, so a lot costs a few rows however long it is
    held. Lots are valued at their own price at acquisition and at the asset's
    latest bar close of the year's end; lots without either count in
    ``unpriced_lots`` alone. Years without trades are included, from an account's
    first to the ledger's last.
    """
    keys = ["account_id", "asset"]
    tx = tx.select("account_id", "refid", "time", "asset_buy", "amount_buy")
    lots = tx.where((F.col("amount_buy") > 0) & (F.col("asset_buy") != fiat)).withColumnRenamed("asset_buy", "asset")
    lots = lots.join(prices, ["asset", "time"], "left").select("account_id", "refid", "asset", "time", "amount_buy", "price")
    used = alloc.where(F.col("asset") != fiat).groupBy("account_id", F.col("refid_foundings").alias("refid"), F.year("time").alias("year"))
    used = used.agg(F.sum("quantity").alias("used"))
    totals = used.groupBy("account_id", "refid").agg(F.sum("used").alias("all_used"), F.max("year").alias("last_used"))

    # A lot is held from the year it was bought to the year before its last part is sold.
    gone = F.col("all_used") == F.col("amount_buy")
    bought = lots.join(totals, ["account_id", "refid"], "left").select(
        *keys, "price",
        F.explode(F.array_compact(F.array(
            F.struct(F.year("time").alias("year"), F.col("amount_buy").alias("quantity"), F.lit(1).alias("lots")),
            F.when(gone, F.struct(F.col("last_used").alias("year"), F.lit(0).cast("decimal(28,10)").alias("quantity"), F.lit(-1).alias("lots"))),
        ))).alias("change"),
    ).select(*keys, "price", "change.*")
    sold = lots.join(used, ["account_id", "refid"]).select(*keys, "price", "year", (-F.col("used")).cast("decimal(28,10)").alias("quantity"), F.lit(0).alias("lots"))
    priced = F.col("price").isNotNull()
    changes = bought.unionByName(sold).groupBy(*keys, "year").agg(
        F.sum(F.when(priced, F.col("quantity"))).cast("decimal(38,10)").alias("quantity"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("cost"),
        F.sum(F.when(priced, F.col("lots"))).alias("priced_lots"),
        F.sum(F.when(~priced, F.col("lots"))).alias("other_lots"),
    )

    last_year = tx.agg(F.max(F.year("time"))).scalar()
    calendar = changes.groupBy(*keys).agg(F.min("year").alias("first")).select(*keys, F.explode(F.sequence("first", last_year)).alias("year"))
    so_far = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    held = calendar.join(changes, [*keys, "year"], "left")
    held = held.select(*keys, "year", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("quantity", "cost", "priced_lots", "other_lots")])

    # The latest close at each year's end, also for years without a bar; one row per asset and year.
    closes = year_end_closes(bars)
    ends = calendar.select("asset", "year").distinct().join(closes, ["asset", "year"], "full")
    close = F.last("close", ignorenulls=True).over(Window.partitionBy("asset").orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    valued = held.join(ends.select("asset", "year", close.alias("close")), ["asset", "year"], "left")
    known = F.col("close").isNotNull() & (F.col("quantity") != 0)
    holdings = valued.groupBy("account_id", "year").agg(
        F.sum(F.when(known, F.col("cost"))).alias("holdings_cost"),
        F.sum(F.when(known, F.col("quantity").cast("double") * F.col("close"))).alias("holdings_value"),
        F.sum(F.col("other_lots") + F.when(F.col("close").isNull(), F.col("priced_lots")).otherwise(0)).alias("unpriced_lots"),
    )

    years = tx.groupBy("account_id").agg(F.min(F.year("time")).alias("first")).select("account_id", F.explode(F.sequence("first", last_year)).alias("year"))
    realised = yearly_gains.groupBy("account_id", "year").agg(F.sum("gain").alias("realised"))
    rows = years.join(realised, ["account_id", "year"], "left").join(holdings, ["account_id", "year"], "left")
    rows = rows.fillna(0.0, ["realised", "holdings_cost", "holdings_value"]).withColumn("unrealised", F.col("holdings_value") - F.col("holdings_cost"))
    before = F.lag("unrealised", 1, 0.0).over(Window.partitionBy("account_id").orderBy("year"))
    return rows.select(
        "account_id", "year", "realised", "holdings_cost", "holdings_value", "unrealised",
        (F.col("unrealised") - before).alias("unrealised_change"), F.coalesce("unpriced_lots", F.lit(0)).cast("long").alias("unpriced_lots"),
    )
