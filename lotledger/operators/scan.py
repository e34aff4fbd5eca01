"""Ordered running aggregates that stay parallel on skewed groups.

Several jobs need a running value along an order inside a group: cumulative
lot supply and sale demand per (account, asset) for first-in-first-out
matching, or the last known price per market pair for as-of pricing. A window
partitioned by the group puts a whole group into one task, and one account or
one pair can hold a large share of all rows.

``ordered_scan`` removes that limit with a two-level scan:

1. Range-partition the rows on (group, order). Spark samples the keys, so every
   block is a contiguous slice of the global order with about the same number
   of rows, however the groups are skewed.
2. Run the window inside each (group, block) slice, and save the result with a
   reliable checkpoint, so the windows run once and every later step sees the
   same blocks (range sampling of shuffled input need not repeat exactly).
3. Summarise each block by its first and last group (the only ones that can
   cross a block boundary), scan that table of at most 2 x blocks rows per
   group to get what earlier (or later) blocks carry in, and broadcast it back
   onto the rows.

Supported running aggregates are associative: ``sum``, ``min``, ``max``,
``last`` (the last non-null value) and ``minsum`` (the minimum of the running
sum). Each can include or exclude the current row, and can run against the
order (``reverse``) to look forward instead of back.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.session import checkpoint_root, scan_blocks

_KINDS = ("sum", "min", "max", "last", "minsum")


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: output ``name``, ``kind`` over the column ``expr``.

    ``inclusive`` counts the current row; ``reverse`` scans from the end of the
    order towards its start. ``cast`` fixes the result type of sums, which
    keeps decimal scale from shrinking when partial sums are added.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True
    reverse: bool = False
    cast: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _frame(window, upto_current: bool = True):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow if upto_current else -1)


def _typed(col: Column, cast: str | None) -> Column:
    return col.cast(cast) if cast else col


def _local_agg(kind: str, col: Column, frame) -> Column:
    if kind == "sum":
        return F.sum(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(kind: str, carry: Column, local: Column, cast: str | None) -> Column:
    if kind == "sum":
        return _typed(F.coalesce(_typed(carry, cast), F.lit(0)), cast) + _typed(
            F.coalesce(_typed(local, cast), F.lit(0)), cast
        )
    if kind == "min":
        return F.least(carry, local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.coalesce(local, carry)


def grouped_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[RunningAgg]) -> DataFrame:
    """The columns of ``ordered_scan`` by plain windows: each group in one task.

    For groups that are small enough for that. Rows move once at most, and not at
    all if they are already placed by ``keys``, as after another such scan.
    """
    fwd, rev = (Window.partitionBy(*keys).orderBy(*[getattr(F.col(c), way)() for c in order]) for way in ("asc", "desc"))
    sums = {f"_ps_{a.name}": _typed(F.sum(a.expr).over(_frame(rev if a.reverse else fwd)), a.cast) for a in aggs if a.kind == "minsum"}
    rows = df.withColumns(sums) if sums else df
    outs = []
    for a in aggs:
        frame = _frame(rev if a.reverse else fwd, a.inclusive)
        if a.kind == "minsum":
            out = F.min(f"_ps_{a.name}").over(frame)
        else:
            out = _local_agg(a.kind, a.expr, frame)
        outs.append((_typed(F.coalesce(out, F.lit(0)), a.cast) if a.kind == "sum" else out).alias(a.name))
    return rows.select(*df.columns, *outs)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[RunningAgg],
    blocks: int | None = None,
    block_name: str | None = None,
) -> DataFrame:
    """Add one column per running aggregate, computed along ``order`` within ``keys``.

    ``order`` columns are ascending and must make the order total within a
    group (ties would make "current row" ambiguous). ``block_name`` adds the
    number of each row's block; blocks follow the order, and each is small
    enough for one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_blocks = blocks or scan_blocks(spark)
    keys = list(keys)
    order = list(order)
    cols = df.columns

    valued = df.select("*", *[a.expr.alias(f"_v_{a.name}") for a in aggs])
    ranged = valued.repartitionByRange(n_blocks, *[F.col(c) for c in keys + order]).withColumn(
        "_blk", F.spark_partition_id()
    )

    part = keys + ["_blk"]
    fwd = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order])
    rev = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])

    # Local running values inside each (group, block) slice: inclusive values
    # (needed for the block summary) and, where asked, exclusive ones.
    local = ranged
    for a in aggs:
        w = rev if a.reverse else fwd
        v = F.col(f"_v_{a.name}")
        if a.kind == "minsum":
            local = local.withColumn(f"_ps_{a.name}", _typed(F.sum(v).over(_frame(w)), a.cast))
            ps = F.col(f"_ps_{a.name}")
            local = local.withColumn(f"_li_{a.name}", F.min(ps).over(_frame(w)))
            if not a.inclusive:
                local = local.withColumn(f"_le_{a.name}", F.min(ps).over(_frame(w, False)))
        else:
            for suffix, upto in (("li", True), ("le", False)):
                if suffix == "le" and a.inclusive:
                    continue
                agg = _local_agg(a.kind, v, _frame(w, upto))
                local = local.withColumn(f"_{suffix}_{a.name}", _typed(agg, a.cast) if a.kind == "sum" else agg)
    helpers = [c for c in local.columns if c.startswith(("_li_", "_le_", "_ps_"))]
    # One materialisation: the range split and the local windows run once, and
    # every later step reads the same blocks.
    local = local.select(*cols, "_blk", *helpers).checkpoint(eager=True)

    # Only groups that cross a block boundary need values carried between
    # blocks, and each boundary is crossed by at most one group. Forward carries
    # leave a block through its last group, whose summary is the block's
    # greatest row by (group, order); backward carries leave through its first
    # group, the least row. One aggregate per block gives both, so the summary
    # and carry tables hold at most 2 x blocks rows at any data size, which is
    # what makes broadcasting the carries safe.
    key_struct = F.struct(*[F.col(c) for c in keys])
    row_key = F.struct(key_struct.alias("k"), F.struct(*[F.col(c) for c in order]).alias("o"))
    fwd_tot = [F.col(f"_li_{a.name}").alias(f"t_{a.name}") for a in aggs if not a.reverse]
    fwd_tot += [F.col(f"_ps_{a.name}").alias(f"tp_{a.name}") for a in aggs if not a.reverse and a.kind == "minsum"]
    rev_tot = [F.col(f"_li_{a.name}").alias(f"t_{a.name}") for a in aggs if a.reverse]
    rev_tot += [F.col(f"_ps_{a.name}").alias(f"tp_{a.name}") for a in aggs if a.reverse and a.kind == "minsum"]
    fwd_type = rev_type = None
    per_block = [F.min(key_struct).alias("_first_k"), F.max(key_struct).alias("_last_k")]
    if fwd_tot:
        per_block.append(F.max_by(F.struct(*fwd_tot), row_key).alias("_last_v"))
    if rev_tot:
        per_block.append(F.min_by(F.struct(*rev_tot), row_key).alias("_first_v"))
    blk = local.groupBy("_blk").agg(*per_block)
    if fwd_tot:
        fwd_type = blk.schema["_last_v"].dataType
    if rev_tot:
        rev_type = blk.schema["_first_v"].dataType

    def side(key_col: str, fwd_col: str | None, rev_col: str | None) -> DataFrame:
        cols = ["_blk", *[F.col(f"{key_col}.{c}").alias(c) for c in keys]]
        if fwd_type is not None:
            cols.append((F.col(fwd_col) if fwd_col else F.lit(None).cast(fwd_type)).alias("_fwd"))
        if rev_type is not None:
            cols.append((F.col(rev_col) if rev_col else F.lit(None).cast(rev_type)).alias("_rev"))
        return blk.select(*cols)

    # Rows for both edge groups of every block, so that each slice that
    # receives a carry has a row, whichever direction the carry runs.
    both = side("_last_k", "_last_v" if fwd_type else None, None).unionByName(
        side("_first_k", None, "_first_v" if rev_type else None)
    )
    merged = [F.max(c).alias(c) for c in ("_fwd", "_rev") if c in both.columns]
    summary = both.groupBy(*part).agg(*merged)

    # What earlier blocks carry into each block (later blocks for reverse scans).
    sfwd = Window.partitionBy(*keys).orderBy(F.col("_blk").asc())
    srev = Window.partitionBy(*keys).orderBy(F.col("_blk").desc())
    carry_cols = []
    for a in aggs:
        w = srev if a.reverse else sfwd
        src = "_rev" if a.reverse else "_fwd"
        tot = F.col(f"{src}.t_{a.name}")
        if a.kind == "minsum":
            totp = F.col(f"{src}.tp_{a.name}")
            summary = summary.withColumn(f"c_sum_{a.name}", _typed(F.sum(totp).over(_frame(w, False)), a.cast))
            summary = summary.withColumn(
                f"_y_{a.name}",
                _typed(F.coalesce(F.col(f"c_sum_{a.name}"), F.lit(0)), a.cast) + _typed(tot, a.cast),
            )
            summary = summary.withColumn(f"c_{a.name}", F.min(F.col(f"_y_{a.name}")).over(_frame(w, False)))
            carry_cols += [f"c_sum_{a.name}", f"c_{a.name}"]
        else:
            agg = _local_agg(a.kind, tot, _frame(w, False))
            summary = summary.withColumn(f"c_{a.name}", _typed(agg, a.cast) if a.kind == "sum" else agg)
            carry_cols.append(f"c_{a.name}")
    carried = F.lit(False)
    for c in carry_cols:
        carried = carried | F.col(c).isNotNull()
    carry = summary.select(*part, *carry_cols).where(carried)

    joined = local.join(F.broadcast(carry), on=part, how="left")
    outs = []
    for a in aggs:
        lv = F.col(f"_li_{a.name}") if a.inclusive else F.col(f"_le_{a.name}")
        c = F.col(f"c_{a.name}")
        if a.kind == "minsum":
            shifted = _typed(F.coalesce(F.col(f"c_sum_{a.name}"), F.lit(0)), a.cast) + _typed(lv, a.cast)
            outs.append(_typed(F.least(c, shifted), a.cast).alias(a.name))
        elif a.kind == "sum":
            outs.append(_typed(_combine("sum", c, lv, a.cast), a.cast).alias(a.name))
        else:
            outs.append(_combine(a.kind, c, lv, a.cast).alias(a.name))
    if block_name:
        outs.append(F.col("_blk").alias(block_name))
    return joined.select(*[F.col(c) for c in cols], *outs)
