"""Fixed schemas of the input tables and of the tables the jobs write."""

from pyspark.sql import types as T

QTY = T.DecimalType(28, 10)

LEDGER = T.StructType(
    [
        T.StructField("txid", T.StringType()),
        T.StructField("refid", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("aclass", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("amount", QTY),
        T.StructField("fee", QTY),
        T.StructField("balance", QTY),
        T.StructField("account_id", T.LongType()),
    ]
)

SAVED_PRICES = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("refid", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("asset", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("time_delta", T.LongType()),
        T.StructField("time_nearest", T.TimestampNTZType()),
    ]
)

# A price table as the pricing jobs write it and the report reads it.
PRICE_TABLE = T.StructType([f for f in SAVED_PRICES.fields if f.name != "row_index"])

# The cost report as the jobs write it.
COST_REPORT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("refid", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("asset_buy", T.StringType()),
        T.StructField("amount_buy", QTY),
        T.StructField("asset_sell", T.StringType()),
        T.StructField("amount_sell", QTY),
        T.StructField("refid_foundings", T.StringType()),
        T.StructField("quantity", QTY),
        T.StructField("time_founding", T.TimestampNTZType()),
        T.StructField("quantity_pct", T.DoubleType()),
        T.StructField("price_buy", T.DoubleType()),
        T.StructField("fee_price_buy", T.DoubleType()),
        T.StructField("fee_buy", QTY),
        T.StructField("price_sell", T.DoubleType()),
        T.StructField("fee_price_sell", T.DoubleType()),
        T.StructField("fee_sell", QTY),
        *[
            T.StructField(name, T.DoubleType())
            for name in ("buy_cost", "buy_fee_cost", "sell_cost", "sell_fee_cost", "sell_cost_agg", "sell_fee_cost_agg")
        ],
    ]
)

TRADE_TICKS = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("buy_sell", T.StringType()),
        T.StructField("market_limit", T.StringType()),
        T.StructField("misc", T.StringType()),
    ]
)

TICK_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("since", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

OHLC_BARS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
    ]
)

# The seven columns of a headerless one-minute bar file.
BAR_FILE = T.StructType([f for f in OHLC_BARS.fields if f.name != "file_name"])

PAIR_MAP = T.StructType([T.StructField("asset", T.StringType()), T.StructField("pair", T.StringType())])

BAR_SOURCES = T.StructType([T.StructField("asset", T.StringType()), T.StructField("file_name", T.StringType())])

TABLES = {
    "ledger_entries": LEDGER,
    "saved_prices": SAVED_PRICES,
    "trade_ticks": TRADE_TICKS,
    "tick_payloads": TICK_PAYLOADS,
    "ohlc_bars": OHLC_BARS,
    "pair_map": PAIR_MAP,
    "bar_sources": BAR_SOURCES,
}
