"""Price tables for ledger legs: pair lookup, minute requests and as-of pricing.

A price table has one row per ledger leg key (refid, asset, time) with
``price``, ``time_delta`` and ``time_nearest``. It can come from an earlier
run (saved prices), from archived market trades (forward as-of: the first
trade at or after the start of the leg's minute) or from one-minute bars
(nearest bar close). Reports read it through ``distinct_prices``, which keeps
one price per (asset, exact time) and rejects keys with conflicting prices.

Both as-of lookups are unions of requests and market rows sorted per pair or
asset, with the price carried along the order by ``ordered_scan``; requests
and trades are first reduced to one row per (pair, minute), so the sorted
input is bounded by pairs x minutes, not by ledger size.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.functions import epoch_micros, epoch_to_time, minute_key
from lotledger.operators.scan import RunningAgg, ordered_scan

_TICK = "struct<minute:bigint,time:double,id:bigint,price:double>"
PRICE_COLUMNS = ["refid", "time", "asset", "price", "time_delta", "time_nearest"]

# The fiat asset that one-minute bar pricing values at 1.0 with its own time.
FIAT = "ZEUR"
# The fixed bar that stands for fiat among the tagged bars: timestamp 1000, all values 1.
FIAT_BAR = (FIAT, 1000, 1.0, 1.0, 1.0, 1.0, 1.0, 1)


def pair_status(pair_map: DataFrame) -> DataFrame:
    """pair_map with a status: 'market' when the code has a pair, 'fiat' when its pair is null."""
    return pair_map.select(
        "asset", "pair", F.when(F.col("pair").isNull(), "fiat").otherwise("market").alias("status")
    )


def pair_lookup(ledger: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Each distinct ledger asset with its pair and status ('market', 'fiat' or 'unknown')."""
    codes = ledger.select("asset").where(F.col("asset").isNotNull()).distinct()
    return codes.join(pair_status(pair_map), on="asset", how="left").select(
        "asset", "pair", F.coalesce(F.col("status"), F.lit("unknown")).alias("status")
    )


def unknown_assets(ledger: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Ledger asset codes missing from the pair map, with row and account counts."""
    counts = ledger.groupBy("asset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts")
    )
    return counts.join(pair_map.select("asset"), on="asset", how="left_anti").select("asset", "rows", "accounts")


def price_requests(usable: DataFrame) -> DataFrame:
    """One request per distinct (refid, asset, time) with its minute key in epoch seconds; repeated rows do no harm."""
    return (
        usable.groupBy("refid", "asset", "time")
        .agg(F.min("account_id").alias("account_id"))
        .select("account_id", "refid", "asset", "time", minute_key(F.col("time")).alias("timestamp"))
    )


def audit_timestamps(requests: DataFrame) -> DataFrame:
    """Requests whose minute key, read back as a UTC time, differs from the floored ledger time."""
    t = F.col("time")
    # The floored minute rebuilt from the naive time's own fields: no time zone involved.
    floored = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))
    return requests.where(
        ~F.coalesce(epoch_to_time(F.col("timestamp")) == floored, F.lit(False))
    ).select("refid", "asset", "time", "timestamp")


def tick_minute(time_seconds) -> F.Column:
    """Epoch seconds of an epoch-seconds trade time floored to the minute."""
    return (F.floor(time_seconds / F.lit(60)) * F.lit(60)).cast("long")


def earliest_tick_per_minute(ticks: DataFrame, ties: Sequence[str] = ("id",)) -> DataFrame:
    """First trade of each pair and minute: smallest time, then smallest by the columns of ``ties``, the id among them."""
    first = F.min(F.struct("time", *ties, "price"))
    return (
        ticks.groupBy("pair", tick_minute(F.col("time")).alias("minute"))
        .agg(first.alias("f"))
        .select("pair", "minute", F.col("f.time").alias("time"), F.col("f.id").alias("id"), F.col("f.price").alias("price"))
    )


def _resolve_pairs(requests: DataFrame, pair_map: DataFrame) -> DataFrame:
    return requests.join(
        pair_map.select("asset", "pair", F.lit(True).alias("known")), on="asset", how="left"
    )


def forward_lookup(
    requests: DataFrame, pair_map: DataFrame, firsts: DataFrame, blocks: int | None = None
) -> DataFrame:
    """Requests with their pair, pair-map membership and the chosen first trade.

    ``firsts`` is the first trade per (pair, minute) (``earliest_tick_per_minute``).
    ``tick`` is the struct (minute, time, id, price) of the first trade at or
    after the request's minute, or null.
    """
    req = _resolve_pairs(requests, pair_map)
    needed = (
        req.where(F.col("pair").isNotNull())
        .select("pair", F.col("timestamp").alias("minute"))
        .distinct()
        .select("pair", "minute", F.lit(0).alias("kind"), F.lit(None).cast(_TICK).alias("tick"))
    )
    market = firsts.select(
        "pair", "minute", F.lit(1).alias("kind"), F.struct("minute", "time", "id", "price").alias("tick")
    )
    scanned = ordered_scan(
        needed.unionByName(market),
        ["pair"],
        ["minute", "kind"],
        [RunningAgg("next_tick", "last", F.col("tick"), reverse=True)],
        blocks,
    )
    found = scanned.where(F.col("kind") == 0).select(
        "pair", F.col("minute").alias("timestamp"), F.col("next_tick").alias("tick")
    )
    return req.join(found, on=["pair", "timestamp"], how="left")


def lookup_price() -> Column:
    """Price of a resolved request: 1.0 for fiat, null for unknown codes, else the chosen trade's."""
    return (
        F.when(F.col("known").isNull(), F.lit(None).cast("double"))
        .when(F.col("pair").isNull(), F.lit(1.0))
        .otherwise(F.col("tick.price"))
    )


def forward_prices(
    requests: DataFrame,
    pair_map: DataFrame,
    ticks: DataFrame | None = None,
    blocks: int | None = None,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Price each request with the first trade of its pair at or after its minute start.

    Fiat (a pair-map code with a null pair) is 1.0; codes missing from the pair
    map and requests with no later trade get a null price. Pass either the raw
    ``ticks`` or the precomputed first trade per minute as ``firsts``.
    """
    if firsts is None:
        firsts = earliest_tick_per_minute(ticks)
    priced = forward_lookup(requests, pair_map, firsts, blocks)
    return priced.select(
        "refid", "time", "asset", lookup_price().alias("price"),
        F.lit(None).cast("long").alias("time_delta"), F.col("time").alias("time_nearest"),
    )


def tagged_bars(spark: SparkSession, bars: DataFrame, bar_sources: DataFrame) -> DataFrame:
    """Distinct bars tagged with every asset their file serves, plus the fixed fiat bar."""
    distinct_bars = bars.dropDuplicates(["file_name", "timestamp"])
    tagged = distinct_bars.join(bar_sources, on="file_name", how="inner").select(
        "asset", "timestamp", "open", "high", "low", "close", "volume", "trades"
    )
    bar_schema = "asset string, timestamp bigint, open double, high double, low double, close double, volume double, trades bigint"
    fiat = spark.createDataFrame([FIAT_BAR], bar_schema)
    return tagged.unionByName(fiat)


def _seconds_from_bar(time: Column, bar: Column) -> Column:
    """Seconds from the bar's minute to the ledger time, truncated toward zero."""
    gap_us = epoch_micros(time) - bar * F.lit(1_000_000)
    return F.when(gap_us >= 0, F.floor(gap_us / F.lit(1_000_000))).otherwise(-F.floor(-gap_us / F.lit(1_000_000)))


def nearest_prices(requests: DataFrame, bars: DataFrame, blocks: int | None = None) -> DataFrame:
    """Price each request with the close of its asset's bar nearest the request minute.

    Ties go to the earlier bar and there is no distance limit. ``time_nearest``
    is the bar's minute and ``time_delta`` the whole seconds from it to the
    ledger time. The fiat asset is 1.0 at its own time; assets without bars get
    nulls.
    """
    bar_rows = bars.where(F.col("asset") != FIAT).select(
        "asset", F.col("timestamp").alias("ts"), F.lit(0).alias("kind"),
        F.struct(F.col("timestamp").alias("ts"), "close").alias("bar"),
    )
    needed = (
        requests.where(F.col("asset") != FIAT)
        .select("asset", F.col("timestamp").alias("ts"))
        .distinct()
        .select("asset", "ts", F.lit(1).alias("kind"), F.lit(None).cast("struct<ts:bigint,close:double>").alias("bar"))
    )
    scanned = ordered_scan(
        bar_rows.unionByName(needed),
        ["asset"],
        ["ts", "kind"],
        [
            RunningAgg("before", "last", F.col("bar")),
            RunningAgg("after", "last", F.col("bar"), reverse=True),
        ],
        blocks,
    )
    ts = F.col("ts")
    take_before = F.col("after").isNull() | (
        F.col("before").isNotNull() & ((ts - F.col("before.ts")) <= (F.col("after.ts") - ts))
    )
    chosen = scanned.where(F.col("kind") == 1).select(
        "asset", F.col("ts").alias("timestamp"),
        F.when(take_before, F.col("before")).otherwise(F.col("after")).alias("bar"),
    )
    priced = requests.join(chosen, on=["asset", "timestamp"], how="left")
    is_fiat = F.col("asset") == FIAT
    whole = _seconds_from_bar(F.col("time"), F.col("bar.ts"))
    return priced.select(
        "refid", "time", "asset",
        F.when(is_fiat, F.lit(1.0)).otherwise(F.col("bar.close")).alias("price"),
        F.when(is_fiat, F.lit(0)).otherwise(whole).cast("long").alias("time_delta"),
        F.when(is_fiat, F.col("time")).otherwise(epoch_to_time(F.col("bar.ts"))).alias("time_nearest"),
    )


def completed_prices(
    requests: DataFrame, saved: DataFrame, pair_map: DataFrame, ticks: DataFrame, bars: DataFrame, blocks: int | None = None
) -> DataFrame:
    """A price for every request, with the ``source`` it comes from, so that equal assets and times get equal prices.

    Fiat codes cost 1.0 ('fiat'), and saved prices without a conflict stay
    ('saved'). Each gap takes the nearer of two market records: the first trade
    from its minute on ('trade') and the nearest bar's close ('bar'); a tie goes to
    the trade. Both feeds are brought to asset codes and laid on one time axis with
    the open minutes, so a single ordered pass finds all three candidates.
    """
    pairs = F.broadcast(pair_map.select("asset", "pair", F.lit(True).alias("known")))
    known = distinct_prices(saved).withColumnRenamed("price", "saved_price")
    asked = requests.join(pairs, "asset", "left").join(known, ["asset", "time"], "left")
    fiat = F.coalesce(F.col("known") & F.col("pair").isNull(), F.lit(False))
    minutes = asked.where(~fiat & F.col("saved_price").isNull()).select("asset", F.col("timestamp").alias("ts")).distinct()

    trade_type, bar_type = "struct<time: double, price: double>", "struct<ts: bigint, close: double>"
    no_trade, no_bar = F.lit(None).cast(trade_type).alias("trade"), F.lit(None).cast(bar_type).alias("bar")
    trades = earliest_tick_per_minute(ticks).join(F.broadcast(pair_map.where("pair is not null").select("asset", "pair")), "pair")
    # Bars of a minute come before its requests and trades after them, so each pass meets its own records in time.
    axis = (
        bars.where(F.col("asset") != FIAT)
        .select("asset", F.col("timestamp").alias("ts"), F.lit(0).alias("kind"), no_trade, F.struct(F.col("timestamp").alias("ts"), "close").alias("bar"))
        .unionByName(minutes.select("asset", "ts", F.lit(1).alias("kind"), no_trade, no_bar))
        .unionByName(trades.select("asset", F.col("minute").alias("ts"), F.lit(2).alias("kind"), F.struct("time", "price").alias("trade"), no_bar))
    )
    aggs = [
        RunningAgg("before", "last", F.col("bar")),
        RunningAgg("after", "last", F.col("bar"), reverse=True),
        RunningAgg("next_trade", "last", F.col("trade"), reverse=True),
    ]
    scanned = ordered_scan(axis, ["asset"], ["ts", "kind"], aggs, blocks).where("kind = 1")
    earlier = F.col("after").isNull() | (F.col("ts") - F.col("before.ts") <= F.col("after.ts") - F.col("ts"))
    bar = F.when(earlier & F.col("before").isNotNull(), F.col("before")).otherwise(F.col("after"))
    found = scanned.select("asset", F.col("ts").alias("timestamp"), bar.alias("bar"), F.col("next_trade").alias("trade"))

    rows = asked.join(found, ["asset", "timestamp"], "left")
    bar_gap = F.abs(F.col("bar.ts") - F.col("timestamp"))
    trade_wins = F.col("trade").isNotNull() & (F.col("bar").isNull() | (F.col("trade.time") - F.col("timestamp") <= bar_gap))
    source = (
        F.when(fiat, "fiat").when(F.col("saved_price").isNotNull(), "saved").when(trade_wins, "trade").when(F.col("bar").isNotNull(), "bar")
    )
    price = (
        F.when(fiat, 1.0).when(F.col("saved_price").isNotNull(), F.col("saved_price")).when(trade_wins, F.col("trade.price")).otherwise(F.col("bar.close"))
    )
    from_bar = F.col("source") == "bar"
    return rows.withColumns({"source": source, "price": price}).select(
        "refid", "time", "asset", "price",
        F.when(from_bar, _seconds_from_bar(F.col("time"), F.col("bar.ts"))).cast("long").alias("time_delta"),
        F.when(from_bar, epoch_to_time(F.col("bar.ts"))).otherwise(F.col("time")).alias("time_nearest"),
        "source",
    )


def prices_from_own_trades(usable: DataFrame, tx: DataFrame, pair_map: DataFrame, fiat: str = FIAT, blocks: int | None = None) -> DataFrame:
    """Prices of assets without a market pair, from the accounts' own trades against euros.

    Each asset and ledger time takes the asset's euro trades at the nearest time, of
    any account and however far away; a tie goes to the earlier time. The price is
    all their euros over all their units. Staked codes share the trades of the
    asset itself. Assets without such trades get a null price.
    """
    plain = F.regexp_replace("asset", r"\.S$", "")
    asked = usable.select("asset", "time").distinct().join(F.broadcast(pair_map.select("asset")), "asset", "left_anti").withColumn("plain", plain)
    bought = F.col("asset_sell") == fiat
    euro = tx.where((bought != (F.col("asset_buy") == fiat)) & (F.col("amount_buy") != 0) & (F.col("amount_sell") != 0))
    euro = euro.select(
        F.when(bought, F.col("asset_buy")).otherwise(F.col("asset_sell")).alias("asset"), "time",
        F.abs(F.when(bought, F.col("amount_sell")).otherwise(F.col("amount_buy"))).alias("euros"),
        F.abs(F.when(bought, F.col("amount_buy")).otherwise(F.col("amount_sell"))).alias("units"),
    )
    sums = euro.groupBy(plain.alias("plain"), "time").agg(F.sum("euros").alias("euros"), F.sum("units").alias("units"), F.count("*").alias("trades"))
    price = F.col("euros").cast("double") / F.col("units").cast("double")
    trade = F.struct("time", price.alias("price"), "trades").alias("trade")
    times = asked.select("plain", "time").distinct().select("plain", "time", F.lit(1).alias("kind"))
    axis = sums.select("plain", "time", F.lit(0).alias("kind"), trade).unionByName(times, allowMissingColumns=True)
    aggs = [RunningAgg("before", "last", F.col("trade")), RunningAgg("after", "last", F.col("trade"), reverse=True)]
    found = ordered_scan(axis, ["plain"], ["time", "kind"], aggs, blocks).where("kind = 1")
    at, before, after = (epoch_micros(F.col(c)) for c in ("time", "before.time", "after.time"))
    nearest = F.when(F.col("after").isNull() | (at - before <= after - at), F.col("before")).otherwise(F.col("after"))
    rows = asked.join(found.select("plain", "time", nearest.alias("near")), ["plain", "time"])
    return rows.select("asset", "time", "near.price", F.col("near.time").alias("time_nearest"), F.coalesce("near.trades", F.lit(0)).alias("trades"))


def unpriced_minutes(requests: DataFrame, saved: DataFrame, pair_map: DataFrame) -> DataFrame:
    """Each (pair, since) whose trades could price requests without a saved price, with the number of those requests."""
    pairs = F.broadcast(pair_map.where("pair is not null").select("asset", "pair"))
    unpriced = requests.join(pairs, "asset").join(distinct_prices(saved), ["asset", "time"], "left_anti")
    return unpriced.groupBy("pair", F.col("timestamp").alias("since")).agg(F.count("*").alias("requests"))


def distinct_prices(price_table: DataFrame) -> DataFrame:
    """One price per (asset, exact time) whose rows carry exactly one distinct non-null price."""
    return (
        price_table.groupBy("asset", "time")
        .agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select("asset", "time", F.col("lo").alias("price"))
    )


def conflicting_prices(price_table: DataFrame) -> DataFrame:
    """(asset, time) keys with two or more distinct non-null prices.

    Only rows of such keys are counted apart; the rest of the table is reduced to its lowest and highest prices.
    """
    keys = ["asset", "time"]
    ends = price_table.groupBy(*keys).agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    found = ends.where(F.col("min_price") < F.col("max_price"))
    a, b = price_table.alias("a"), found.alias("b")
    same = F.col("a.asset").eqNullSafe(F.col("b.asset")) & F.col("a.time").eqNullSafe(F.col("b.time"))
    return a.join(b, same, "left_semi").groupBy(*keys).agg(
        F.count_distinct("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("refid").alias("refids"),
    )


def price_staleness(nearest: DataFrame) -> DataFrame:
    """Per asset: how far nearest-bar prices lie from the ledger times they price."""
    gap = F.abs(F.col("time_delta"))
    return nearest.groupBy("asset").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("price").alias("priced"),
        F.max(gap).cast("long").alias("max_abs_delta"),
        F.avg(gap).alias("mean_abs_delta"),
        F.count_if(gap > 3600).alias("over_hour"),
    )


def empty_price_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.PRICE_TABLE)
