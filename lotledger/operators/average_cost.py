"""Gains of disposals under average cost: one pool per account and asset.

A pool has a quantity and a cost. Acquisitions add to both. A sale takes the share
of the cost that it takes of the quantity. Seen from the cost alone, every step
multiplies it and then adds to it. Such steps can be combined before the cost they
start from is known, so each block of time is combined on its own, and a small
table of blocks then hands every block the cost it starts with.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.fifo import LOT, QTY, RUN_QTY, lot_events
from lotledger.operators.gains import EXEMPT
from lotledger.operators.scan import RunningAgg, ordered_scan

KEYS = ["account_id", "asset"]
_STEPS = f"account_id bigint, asset string, part int, refid string, kind int, time timestamp_ntz, taken {QTY}, worth double, basis_share double, added double, factor double, term double, place bigint"


def _combined(steps: DataFrame) -> DataFrame:
    """Add what the steps before each row of its block make of a starting cost: ``factor`` times it, plus ``term``."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, factor, term, place = None, 1.0, 0.0, 0
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            accounts, assets, parts, shares, added = (batch[name].to_pylist() for name in ("account_id", "asset", "part", "basis_share", "added"))
            for now, share, plus in zip(zip(accounts, assets, parts), shares, added):
                if now != part:
                    part, factor, term, place = now, 1.0, 0.0, 0
                for values, value in zip(found, (factor, term, place)):
                    values.append(value)
                factor, term, place = factor * (1 - share), term * (1 - share) + plus, place + 1
            new = [pa.array(values, t) for values, t in zip(found, (pa.float64(), pa.float64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(batch.columns + new, names=[*batch.schema.names, "factor", "term", "place"])

    dealt = steps.repartition(*KEYS, "part").sortWithinPartitions(*KEYS, "part", "time", "kind", "refid")
    return dealt.mapInArrow(combine, _STEPS)


def _starting_costs(local: DataFrame) -> DataFrame:
    """(account_id, asset, part, start): the cost each block starts with, for assets that span several.

    Each boundary between blocks is crossed by one asset at most, so this table has fewer rows than there are blocks.
    """
    spanning = local.groupBy(*KEYS).agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    kept = 1 - F.col("basis_share")
    end = F.struct((F.col("factor") * kept).alias("factor"), (F.col("term") * kept + F.col("added")).alias("term"))
    blocks = local.join(spanning.select(*KEYS), KEYS, "left_semi").groupBy(*KEYS, "part").agg(F.max_by(end, "place").alias("end"))

    def follow(done, block):
        cost = F.coalesce(F.try_element_at(done, F.lit(-1))["cost"], F.lit(0.0))
        after = cost * block["end"]["factor"] + block["end"]["term"]
        return F.concat(done, F.array(F.struct(block["part"].alias("part"), after.alias("cost"))))

    none = F.array().cast("array<struct<part: int, cost: double>>")
    ordered = F.array_sort(F.collect_list(F.struct("part", "end")))
    costs = blocks.groupBy(*KEYS).agg(F.aggregate(ordered, none, follow).alias("costs"))
    placed = costs.select(*KEYS, "costs", F.posexplode("costs").alias("at", "block")).where("at > 0")
    return placed.select(*KEYS, "block.part", F.expr("costs[at - 1].cost").alias("start"))


def average_cost_gains(tx: DataFrame, prices: DataFrame, exempt: tuple[str, ...] = EXEMPT, blocks: int | None = None) -> DataFrame:
    """One row per taxable sale: the ``quantity`` its pool could give, ``proceeds``, ``basis`` and ``gain``.

    Sales come before acquisitions of the same time. A shortfall stays unfilled
    and has no basis. Acquisitions without a price add quantity but no cost; sales
    whose bought asset has no price get null proceeds and gain. Fees are ignored.
    """
    bought = tx.select("account_id", "refid", F.col("asset_buy").alias("asset"), "time", "amount_buy")
    worth = F.col("amount_buy").cast("double") * F.col("price")
    valued = bought.join(prices, ["asset", "time"]).select("account_id", "refid", worth.alias("worth"))
    events = lot_events(tx).drop("amount_sell").join(valued, ["account_id", "refid"], "left")

    is_lot = F.col("kind") == LOT
    net = F.when(is_lot, F.col("qty")).otherwise(-F.col("qty")).cast(RUN_QTY)
    aggs = [
        RunningAgg("net", "sum", net, cast=RUN_QTY),
        RunningAgg("least_before", "minsum", net, inclusive=False, cast=RUN_QTY),
    ]
    scanned = ordered_scan(events, KEYS, ["time", "kind", "refid"], aggs, blocks, block_name="part")
    zero = F.lit(0).cast(RUN_QTY)
    held = (F.col("net") - net - F.least(zero, F.coalesce("least_before", zero))).cast(RUN_QTY)
    share = F.when(is_lot, 0.0).when(F.col("qty") >= held, 1.0).otherwise(F.col("qty").cast("double") / held.cast("double"))
    steps = scanned.select(
        *KEYS, "part", "refid", "kind", "time", F.when(~is_lot, F.least(F.col("qty"), held)).cast(QTY).alias("taken"), "worth",
        share.alias("basis_share"), F.when(is_lot, F.coalesce("worth", F.lit(0.0))).otherwise(0.0).alias("added"),
    )
    local = _combined(steps).checkpoint(eager=True)

    sales = local.where((F.col("kind") != LOT) & ~F.col("asset").isin(list(exempt)))
    rows = sales.join(F.broadcast(_starting_costs(local)), [*KEYS, "part"], "left")
    basis = F.col("basis_share") * (F.coalesce("start", F.lit(0.0)) * F.col("factor") + F.col("term"))
    return rows.select(
        "account_id", "refid", F.col("asset").alias("asset_sell"), "time", F.col("taken").alias("quantity"),
        F.col("worth").alias("proceeds"), basis.alias("basis"), (F.col("worth") - basis).alias("gain"),
    )
