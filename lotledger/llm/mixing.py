"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of documents in seeded random order. A document's
virtual finish time is the number of words its source has sent once the
document is through, divided by the source's target. Sorting all documents by
finish time interleaves the sources in proportion to their targets at every
point of the sequence, and the mix is the part of the sequence that fits the
budget. A source whose target exceeds its size is queued again, up to
``max_repeats`` times.

Both running sums (within a source, and over the whole sequence) run as ordered
scans over range partitions, so a source holding a third of all rows is spread
over as many tasks as its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.text import saved, word_count
from lotledger.operators.scan import RunningAgg, ordered_scan


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``max_repeats`` times its source's
    size and the excess goes to the others by weight. With sources ordered by
    how soon they reach that limit, the level of the unlimited ones is the
    greatest of (total - limits before) / (weights from here on), so one pass
    over the sources replaces repeated sharing.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    rows = sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everywhere = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    from_here = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = rows.withColumn("level", left / from_here)
    target = F.least("limit", F.max("level").over(everywhere) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def mix_plan(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of every document.

    One row per input row: id, ``source``, ``size`` (words; 0 for null text),
    ``source_size``, ``target`` and ``taken`` (size times the number of times
    the document is taken, 0 to ``max_repeats``). Rows with equal id, source and
    size are taken or left together, so reruns agree even with repeated rows.
    Empty documents are never taken; an empty table gives an empty plan.
    """
    items = saved(
        docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .groupBy("doc", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    words = F.col("size") * F.col("rows")
    targets = source_targets(items.groupBy("source").agg(F.sum(words).alias("source_size")), weights, max_repeats)
    targets = saved(targets.withColumn("key", _key(F.col("source"))).drop("source"))

    mixed = F.xxhash64(F.col("doc").cast("string"), F.lit(seed))
    queued = items.withColumns({"key": _key(F.col("source")), "place": mixed, "words": words}).join(targets, "key")
    sent = ordered_scan(queued, ["key"], ["place", "doc", "size"], [RunningAgg("sent", "sum", F.col("words"), cast="long")])

    lap = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("lap")
    finish = (F.col("lap") * F.col("source_size") + F.col("sent")) / F.col("target")
    line = sent.select("*", lap).withColumns({"finish": F.coalesce(finish, F.lit(0.0)), "all": F.lit(0)})
    total = RunningAgg("total", "sum", F.col("words"), cast="long")
    line = ordered_scan(line, ["all"], ["finish", "key", "lap", "place", "doc", "size"], [total])

    budget = targets.agg(F.sum("source_size").alias("budget"))
    taken = F.sum(F.when(F.col("total") <= F.col("budget"), F.col("size")).otherwise(0))
    return (
        line.join(F.broadcast(budget))
        .groupBy("doc", "source", "size", "rows", "source_size", "target")
        .agg(taken.alias("taken"))
        .select(F.col("doc").alias(id_col), "source", "size", "source_size", "target", "taken", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"))
        .drop("copy")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: every row as often as the plan takes it, with its own columns."""
    id_col, text_col, source_col = (options.get(f"{c}_col", d) for c, d in (("id", "doc_id"), ("text", "text"), ("source", "source")))
    plan = mix_plan(docs, **options).where("taken > 0")
    plan = plan.select(F.struct(F.col(id_col), "source", "size").alias("k"), (F.col("taken") / F.col("size")).cast("int").alias("times")).distinct()
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    key = F.struct(docs[id_col], docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"))
    rows = docs.select(row, key.alias("own"))
    same = F.xxhash64("own") == F.xxhash64("k")
    joined = rows.join(plan, same & F.col("own").eqNullSafe(F.col("k")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).select("row.*")
