"""Staking income: rewards on staked assets valued in EUR.

Rewards are usable ledger rows of a staked asset (code ending in '.S') with
type 'staking'; a transaction id is not required. A reward takes the price of
its own leg from the price table, matched on (refid, asset, time), when those
rows carry exactly one distinct (price, time_nearest) with a non-null price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAKED_SUFFIX = ".S"
REWARD_TYPE = "staking"
REWARD_COLUMNS = [
    "account_id", "txid", "refid", "time", "type", "asset", "amount", "fee", "price",
    "time_nearest", "reward_price", "reward_price_total",
]


def rewards(usable: DataFrame) -> DataFrame:
    return usable.where(F.col("asset").endswith(STAKED_SUFFIX) & (F.col("type") == REWARD_TYPE))


def leg_prices(price_table: DataFrame) -> DataFrame:
    """One (price, time_nearest) per (refid, asset, time) when exactly one distinct priced pair exists."""
    pair = F.struct("price", "time_nearest")
    return (
        price_table.where(F.col("price").isNotNull())
        .groupBy("refid", "asset", "time")
        .agg(F.min(pair).alias("lo"), F.max(pair).alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("refid", "asset", "time", F.col("lo.price").alias("price"), F.col("lo.time_nearest").alias("time_nearest"))
    )


def valued_rewards(usable: DataFrame, price_table: DataFrame) -> DataFrame:
    r = rewards(usable).join(leg_prices(price_table), on=["refid", "asset", "time"], how="left")
    return r.withColumn("reward_price", F.col("amount").cast("double") * F.col("price"))


def staking_rewards(usable: DataFrame, price_table: DataFrame) -> DataFrame:
    """Each reward valued in EUR, with the total of all rewards of its account and asset."""
    v = valued_rewards(usable, price_table)
    totals = v.groupBy("account_id", "asset").agg(
        F.coalesce(F.sum("reward_price"), F.lit(0.0)).alias("reward_price_total")
    )
    return v.join(totals, on=["account_id", "asset"], how="left").select(*REWARD_COLUMNS)


def staking_totals(usable: DataFrame, price_table: DataFrame) -> DataFrame:
    """Staking income per account and staked asset."""
    return valued_rewards(usable, price_table).groupBy("account_id", "asset").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.sum("amount").cast("decimal(38,10)").alias("amount"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        F.coalesce(F.sum("reward_price"), F.lit(0.0)).alias("reward_price_total"),
    )


def staking_income_by_month(usable: DataFrame, price_table: DataFrame) -> DataFrame:
    """Staking income per account, staked asset and UTC calendar month of receipt."""
    v = valued_rewards(usable, price_table).withColumn("month", F.trunc(F.col("time").cast("date"), "month"))
    return v.groupBy("account_id", "asset", "month").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.sum("amount").cast("decimal(38,10)").alias("amount"),
        F.coalesce(F.sum("reward_price"), F.lit(0.0)).alias("reward_price_total"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )
