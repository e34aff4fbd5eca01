"""A Merkle manifest of a document table, with a version of the tree for every changed document.

Each row is hashed to a leaf, and the leaves of a source, in order of id, form a
tree whose nodes hash up to three children. The sources' roots form one more tree
above them. The trees are built and read in aligned blocks of 3^levels nodes, so a
source of any size is spread over many tasks, and no task holds more than a block.

The tree is persistent: a changed leaf never alters a node. Its version copies the
leaf's ancestors only and shares all other nodes. The copies are made within the
leaf's block first and continue along the block's own path, which the blocks above
hand down with the siblings it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm.text import saved
from lotledger.operators.scan import RunningAgg, ordered_scan

FAN_OUT = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: list[Column]) -> Column:
    """Hash of a row: each value as byte count, colon and text, or a dash where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(total: int, most: int) -> int:
    """Levels that ``total`` nodes need to become one, ``most`` at most."""
    levels = 0
    while total > 1 and levels < most:
        total, levels = -(-total // FAN_OUT), levels + 1
    return levels


def build_levels(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes, then every level above them."""
    built = [nodes]
    for _ in range(levels):
        below = built[-1]
        built.append([digest("".join(below[i : i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return built


def sibling_steps(level: list[str]) -> list[tuple[str, str]]:
    """For every node of a level, its siblings to the left and to the right."""
    runs = [level[i : i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
    return [("".join(run[:at]), "".join(run[at + 1 :])) for run in runs for at in range(len(run))]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` (from 0) within its ``key``, and the key's ``total``."""
    ranked = ordered_scan(rows, ["key"], order, [RunningAgg("place", "sum", F.lit(1).cast("long"), cast="long")])
    totals = rows.groupBy("key").agg(F.count("*").alias("total"))
    return ranked.join(totals, "key").withColumn("position", F.col("place") - 1).drop("place")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then the tops of their blocks, and so on until every key has one node left."""
    width = FAN_OUT**levels

    def top(block: pa.Table) -> pa.Table:
        total, at = block["total"][0].as_py(), block["position"][0].as_py() // width
        digests = block["digest"].take(np.argsort(block["position"].to_numpy())).to_pylist()
        found = build_levels(digests, levels_above(total, levels))[-1][0]
        return pa.table({"key": [block["key"][0].as_py()], "position": [at], "digest": [found], "total": [-(-total // width)]})

    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = tiers[-1].select("key", "position", "digest", "total", F.floor(F.col("position") / width).alias("block"))
        tiers.append(saved(blocks.groupBy("key", "block").applyInArrow(top, "key string, position long, digest string, total long")))
    return tiers


def _hand_down(levels: int, changed: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds to a block's nodes their paths to the root, given the path of the block's top."""

    def paths(block: pa.Table, parent: pa.Table) -> pa.Table:
        if not len(block):
            return block.append_column("path", pa.array([], pa.list_(_STEP)))
        order = np.argsort(block["position"].to_numpy())
        block = block.take(order)
        built = build_levels(block["digest"].to_pylist(), levels_above(block["total"][0].as_py(), levels))
        steps = [sibling_steps(level) for level in built[:-1]]
        above = [(s["left"], s["right"]) for s in parent["path"][0].as_py()]
        found = [[step[i // FAN_OUT**k] for k, step in enumerate(steps)] + above for i in range(len(block))]
        ends = np.cumsum([0, *map(len, found)])
        lefts, rights = ([step[side] for path in found for step in path] for side in (0, 1))
        flat = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], fields=list(_STEP))
        block = block.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([parent[name][0].as_py()] * len(block), pa.string()))
        if not changed:
            return block
        versions = [new and copied_path(new, path) for new, path in zip(block["changed"].to_pylist(), found)]
        return block.append_column("version", pa.array(versions, pa.list_(pa.string())))

    return paths


def copied_path(changed: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a changed leaf's version has of its own: the leaf, its ancestors, and last its root."""
    nodes = [changed]
    for left, right in path:
        nodes.append(digest(left + nodes[-1] + right))
    return nodes


def _descend(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The lowest tier's nodes with their ``path``, ``subroot`` and ``root``; ``tops`` has those of the highest."""
    paths = tops
    for tier in reversed(tiers[:-1]):
        changed = "changed" in tier.columns
        added = T.StructType.fromDDL(f"path {_PATH}, subroot string, root string" + ", version array<string>" * changed)
        nodes = tier.withColumn("block", F.floor(F.col("position") / FAN_OUT**levels))
        schema = T.StructType(nodes.schema.fields + added.fields)
        parents = paths.select("key", F.col("position").alias("block"), "path", "subroot", "root")
        grouped = nodes.groupBy("key", "block").cogroup(parents.groupBy("key", "block"))
        paths = grouped.applyInArrow(_hand_down(levels, changed), schema)
    return paths


def dataset_manifest(
    docs: DataFrame, received: Column | None = None, columns: tuple[str, ...] = COLUMNS, levels: int = 7, id_col: str = "doc_id",
    text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``leaf``, ``subroot`` (its source's), ``root``, ``path`` and ``version``.

    ``path`` has the siblings to the left and right at every level up to the root.
    Hashing left, node and right in a row from the leaf on gives the root again.
    ``received`` is another copy of the text. Where it makes another leaf,
    ``version`` has the nodes of the tree with that leaf which the first tree does
    not share, from the leaf to the version's own root; elsewhere it is null.

    Documents without a source form one that comes first, and null ids come first
    in theirs. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    values = {c: F.col(c) for c in columns}
    first = leaf(list(values.values()))
    second = first if received is None else leaf(list((values | {text_col: received}).values()))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("doc"), key.alias("key"), first.alias("digest"), second.alias("other"))
    hashed = hashed.withColumn("changed", F.when(F.col("other") != F.col("digest"), F.col("other"))).drop("other")
    rows = saved(hashed.withColumn("row", F.monotonically_increasing_id()))

    tiers = _climb(saved(_numbered(rows, ["doc", "row"])), levels)
    sources = tiers[-1].select(F.lit("").alias("key"), F.col("key").alias("name"), "digest")
    upper = _climb(saved(_numbered(sources, ["name"])), levels)
    no_steps = F.array().cast(_PATH).alias("path")
    top = upper[-1].select("key", "position", no_steps, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    subroots = saved(_descend(upper, top, levels))
    tops = subroots.select(F.col("name").alias("key"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    found = _descend(tiers, tops, levels)
    return found.select(F.col("doc").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path", "version")
