"""Cut documents into shards that all have the mixture of the whole.

Rows are ranked in seeded random order within their source, and the rank is
divided by the source's row count. Sorting by that fraction spreads every source
evenly over the sequence, so equal cuts of it hold each source in proportion.
Ranks come from ordered scans over range partitions, which keeps a source that
holds a third of all rows parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import free_name, saved
from lotledger.operators.scan import RunningAgg, ordered_scan


def assign_shards(
    docs: DataFrame, shards: int = 24, seed: int = 29, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """Shard and slot of every row: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8 (null counts as empty) and shards
    differ by at most one row. Null sources form a source of their own. Rows
    that are equal in id, source, size and checksum may swap places between
    runs, which leaves the result the same. An empty table gives no rows.
    ``row_col`` names a column of unique row numbers to keep in the result.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")).alias("key"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("crc"),
            F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)).alias("place"),
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        )
    )
    one = F.lit(1).cast("long")
    ranked = ordered_scan(rows, ["key"], ["place", "doc", "size", "crc", "row"], [RunningAgg("rank", "sum", one, cast="long")])
    counts = rows.groupBy("key").agg(F.count("*").alias("rows"))
    spread = ranked.join(counts, "key").withColumns({"part": (F.col("rank") - 0.5) / F.col("rows"), "all": F.lit(0)})
    placed = ordered_scan(
        spread, ["all"], ["part", "key", "place", "doc", "size", "crc", "row"], [RunningAgg("position", "sum", one, cast="long")]
    )
    total = counts.agg(F.sum("rows").alias("total"))
    place = F.col("position") - 1
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (
        placed.join(F.broadcast(total))
        .withColumn("shard", F.expr(f"(position - 1) * {shards} div total").cast("int"))
        .select(
            F.col("doc").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (place - first).alias("slot"),
            *([F.col("row").alias(row_col)] if row_col else []),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 29, **columns) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` per shard, each in slot order, with all their columns.

    Every row is written once, repeated rows and rows without id too. A column of
    the documents named ``shard`` is written as ``shard_``. Every shard is cut into as
    many slot ranges as it takes to keep tasks small.
    """
    if "shard" in docs.columns:
        docs = docs.withColumnRenamed("shard", free_name(docs, "shard"))
    row, slot = free_name(docs, "row"), free_name(docs, "slot")
    # Saved, so that each row keeps its number when the texts are read again.
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    plan = assign_shards(numbered, shards, seed, row_col=row, **columns).select(row, "shard", F.col("slot").alias(slot))
    placed = numbered.join(plan, row).drop(row).repartitionByRange("shard", slot).sortWithinPartitions("shard", slot)
    placed.select(*docs.columns, "shard").write.partitionBy("shard").parquet(path)
