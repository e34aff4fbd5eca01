"""Last-in-first-out matching of disposals to acquisition lots.

Sales are served in order of (time, refid). Each takes the newest remaining lots
first, among those acquired strictly before it, and a shortfall stays unfilled.

Picture an asset's stock as a pile. A lot adds a layer on top, from the stock
before it to the stock after it, and a sale takes the top off again. At any height
of the pile, lots and sales therefore take turns, and a sale draws on the lot right
before it at that height. Heights do not depend on each other, so the pile can be
cut in two directions, and no task ever needs a whole account or asset:

1. A running sum and its running minimum give every lot's and sale's heights.
2. Each block of time is matched on its own with a stack. What stays open are
   sales that dig below the block's first stock, and lots that outlast the block.
   Within a block, these never overlap each other in height.
3. The open pieces of assets that span blocks are dealt by height instead of time,
   and each slice of the pile is matched with the same stack.

Results are the pairs of lot and sale with the height they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.fifo import ALLOCATION_COLUMNS, LOT, QTY, RUN_QTY, lot_events
from lotledger.operators.scan import RunningAgg, ordered_scan
from lotledger.session import scan_blocks

KEYS = ["account_id", "asset"]
_SALE_TYPE = f"struct<refid: string, time: timestamp_ntz, amount_sell: {QTY}>"
_LOT_TYPE = "struct<refid: string, time: timestamp_ntz>"
_PIECES = f"account_id bigint, asset string, kind int, sale {_SALE_TYPE}, lot {_LOT_TYPE}, low {RUN_QTY}, high {RUN_QTY}"


def layers(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """Every lot and sale with the heights of the stock it adds or takes, and its block of time."""
    is_lot = F.col("kind") == LOT
    net = F.when(is_lot, F.col("qty")).otherwise(-F.col("qty")).cast(RUN_QTY)
    aggs = [
        RunningAgg("net", "sum", net, cast=RUN_QTY),
        RunningAgg("least", "minsum", net, cast=RUN_QTY),
        RunningAgg("least_before", "minsum", net, inclusive=False, cast=RUN_QTY),
    ]
    scanned = ordered_scan(lot_events(tx), KEYS, ["time", "kind", "refid"], aggs, blocks, block_name="part")
    zero = F.lit(0).cast(RUN_QTY)
    after = (F.col("net") - F.least(zero, F.col("least"))).cast(RUN_QTY)
    before = (F.col("net") - net - F.least(zero, F.coalesce("least_before", zero))).cast(RUN_QTY)
    sale, lot = F.struct("refid", "time", "amount_sell"), F.struct("refid", "time")
    rows = scanned.select(
        *KEYS, "part", "time", "kind", "refid",
        F.when(~is_lot, sale).alias("sale"), F.when(is_lot, lot).alias("lot"),
        F.least(before, after).alias("low"), F.greatest(before, after).alias("high"),
    )
    return rows.where("high > low")


def match_layers(rows: Iterator[tuple[object, int, object, Decimal, Decimal]]) -> Iterator[tuple[object, int, object, object, Decimal, Decimal]]:
    """Match the lots and sales of each part with a stack.

    ``rows`` are (part, kind, lot or sale, low, high) in order of part and time.
    Yields (part, kind, sale, lot, low, high): pairs, then what stays open, with
    None for the missing side.
    """
    part, stack = None, []
    for now, kind, item, low, high in rows:
        if now != part:
            yield from ((part, LOT, None, lot, a, b) for lot, a, b in stack)
            part, stack = now, []
        if kind == LOT:
            stack.append((item, low, high))
            continue
        while stack and high > low:
            lot, bottom, top = stack.pop()
            if bottom < low:
                stack.append((lot, bottom, low))
                bottom = low
            yield part, kind, item, lot, bottom, top
            high = bottom
        if high > low:
            yield part, kind, item, None, low, high
    yield from ((part, LOT, None, lot, a, b) for lot, a, b in stack)


def _matched(rows: DataFrame) -> DataFrame:
    """The pairs and open pieces of every (account, asset, part)."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                accounts, assets, parts, kinds, sales, lots, lows, highs = (batch.column(i).to_pylist() for i in range(8))
                for key, kind, sale, lot, low, high in zip(zip(accounts, assets, parts), kinds, sales, lots, lows, highs):
                    yield key, kind, lot if kind == LOT else sale, low, high

        names = ["account_id", "asset", "kind", "sale", "lot", "low", "high"]
        found: list[tuple] = []
        for (account, asset, _), *rest in match_layers(read()):
            found.append((account, asset, *rest))
            if len(found) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    time, quantity = pa.timestamp("us"), pa.decimal128(32, 10)
    lot_type = [("refid", pa.string()), ("time", time)]
    sale_type = pa.struct([*lot_type, ("amount_sell", pa.decimal128(28, 10))])
    types = [pa.int64(), pa.string(), pa.int32(), sale_type, pa.struct(lot_type), quantity, quantity]
    order = [*KEYS, "part", "time", "kind", "refid"]
    dealt = rows.repartition(*KEYS, "part").sortWithinPartitions(*order)
    return dealt.select(*KEYS, "part", "kind", "sale", "lot", "low", "high").mapInArrow(match, _PIECES)


def _slices(open_pieces: DataFrame, slices: int) -> DataFrame:
    """The pieces cut at common heights, so that slices of the pile hold about the same number of pieces.

    At any one height a block leaves at most two pieces open, so no slice can grow
    large because heights repeat. Cuts are at most one per slice and asset.
    """
    dealt = open_pieces.repartitionByRange(slices, *KEYS, "low").groupBy(*KEYS, F.spark_partition_id().alias("slice"))
    cuts = dealt.agg(F.min("low").alias("cut")).groupBy(*KEYS).agg(F.array_sort(F.collect_set("cut")).alias("cuts"))
    cuts = cuts.checkpoint(eager=True)
    low, high = F.col("low"), F.col("high")
    inside = F.transform(
        "cuts",
        lambda cut, i: F.struct(
            i.alias("part"),
            F.when(i == 0, low).otherwise(F.greatest(low, cut)).alias("low"),
            F.least(high, F.coalesce(F.try_element_at("cuts", i + 2), high)).alias("high"),
        ),
    )
    rows = open_pieces.join(F.broadcast(cuts), KEYS)
    cells = rows.select(*KEYS, "kind", "sale", "lot", F.explode(F.filter(inside, lambda c: c["low"] < c["high"])).alias("cell"))
    event = F.when(F.col("kind") == LOT, F.struct("lot.refid", "lot.time")).otherwise(F.struct("sale.refid", "sale.time"))
    return cells.select(*KEYS, "cell.part", event["time"].alias("time"), "kind", event["refid"].alias("refid"), "sale", "lot", "cell.low", "cell.high")


def allocations_detail(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per (sale, lot) with a positive quantity taken last in, first out, and the sale's ``amount_sell``."""
    pieces = _matched(layers(tx, blocks)).checkpoint(eager=True)
    pairs = pieces.where("sale is not null and lot is not null")
    # Only assets with a sale that digs below its block have lots to find in earlier blocks.
    spanning = pieces.where("lot is null").select(*KEYS).distinct()
    left_open = pieces.where("sale is null or lot is null").join(spanning, KEYS, "left_semi")
    found = pairs.select(*KEYS, "sale", "lot", (F.col("high") - F.col("low")).cast(QTY).alias("quantity"))
    if not spanning.isEmpty():
        later = _matched(_slices(left_open, blocks or scan_blocks(tx.sparkSession)))
        later = later.where("sale is not null and lot is not null").groupBy(*KEYS, "sale", "lot")
        found = found.unionByName(later.agg(F.sum(F.col("high") - F.col("low")).cast(QTY).alias("quantity")))
    return found.select(
        *KEYS, F.col("sale.refid").alias("refid"), F.col("lot.refid").alias("refid_foundings"), "quantity",
        F.col("sale.time").alias("time"), F.col("lot.time").alias("time_founding"), F.col("sale.amount_sell").alias("amount_sell"),
    )


def lifo_allocations(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per (sale, lot) with a positive quantity taken last in, first out."""
    return allocations_detail(tx, blocks).select(*ALLOCATION_COLUMNS)
