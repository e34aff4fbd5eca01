"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints that differ in at most ``distance`` of 64 bits are linked. Cut into
twice as many segments, two such fingerprints are equal in at least half of them.
Every choice of half the segments is therefore a key: 70 keys of 32 bits at the
usual distance of 4, and linked fingerprints share at least one. Keys this long
hardly ever meet by chance, so the work grows with the input.

Large groups of near copies share many keys, and comparing all their pairs would
grow with the square of the group. So each key first links its members to one
leader only, its most frequent fingerprint, which gathers most of a group into one
component. Links between components can only hide under keys with a member that is
neither near its leader nor in its component. For those few keys, members outside
the largest component are compared with the rest, each pair under the first key it
shares. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm.components import connected_components
from lotledger.llm.text import free_name, saved


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's 64-bit SimHash over XXH64 (seed 42) of its lower-cased word shingles, unsigned."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends[: len(words) - shingle + 1] - [len(w) + 1 for w in words[: len(words) - shingle + 1]]).tolist()
    parts = map(line.__getitem__, map(slice, starts, (ends[shingle - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), parts), ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, fp) for every row; ``fp`` holds the 64 bits as a signed long. Null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc", "fp"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).mapInArrow(hashed, schema)


def _segments(distance: int) -> list[int]:
    """Masks of the segments that fingerprints are cut into."""
    edges = [64 * i // (2 * distance) for i in range(2 * distance + 1)]
    return [_signed((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _key(bits: Column, mask: Column) -> Column:
    return F.xxhash64(mask, bits.bitwiseAND(mask))


def _index(nodes: DataFrame, distance: int) -> DataFrame:
    """The rows of ``nodes``, once for each choice of half the segments: their ``mask``, and the ``key`` of their bits."""
    masks = [_signed(sum(m % (1 << 64) for m in chosen)) for chosen in combinations(_segments(distance), distance)]
    spread = nodes.select("*", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    return spread.withColumn("key", _key(F.col("fp"), F.col("mask")))


def _first_mask(differing: Column, distance: int) -> Column:
    """The first ``distance`` segments without a differing bit."""
    equal = F.filter(F.array(*map(F.lit, _segments(distance))), lambda segment: differing.bitwiseAND(segment) == 0)
    return F.aggregate(F.slice(equal, 1, distance), F.lit(0).cast("long"), lambda mask, segment: mask.bitwiseOR(segment))


def link_fingerprints(nodes: DataFrame, distance: int = 4) -> DataFrame:
    """(fp, component) of every fingerprint with a link; those reachable over links share a component.

    ``nodes`` has every ``fp`` once, with the number of its ``rows``.
    """
    differing = F.col("fp").bitwiseXOR(F.col("leader"))
    near = F.bit_count(differing) <= distance
    if distance < 1:
        return nodes.select("fp", F.col("fp").alias("component")).limit(0)

    index = _index(nodes, distance)
    most = F.max(F.struct("rows", "fp"))["fp"].alias("leader")
    leaders = index.groupBy("key").agg(most, F.count("*").alias("members")).where("members > 1").drop("members")
    stars = saved(index.select("fp", "key").join(leaders, "key").where("fp <> leader").select("fp", "leader").distinct())
    first = saved(connected_components(stars.where(near).select(F.col("fp").alias("a"), F.col("leader").alias("b"))))

    own, others = first.toDF("fp", "own"), first.toDF("leader", "other")
    apart = F.coalesce("own", "fp") != F.coalesce("other", "leader")
    unsure = saved(stars.where(~near).join(own, "fp", "left").join(others, "leader", "left").where(apart).select("fp", "leader"))
    if unsure.isEmpty():
        return first.toDF("fp", "component")

    keys = _index(unsure, distance).where(differing.bitwiseAND(F.col("mask")) == 0).select("key").distinct()
    members = index.select("fp", "key").join(keys, "key").join(first.toDF("fp", "component"), "fp", "left")
    members = saved(members.select("key", "fp", F.coalesce("component", "fp").alias("component")))
    largest = members.groupBy("key", "component").agg(F.count("*").alias("size"))
    largest = largest.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    rest = members.join(largest, "key").where("component <> main")
    rest = rest.select(F.col("key").alias("shared"), F.col("fp").alias("leader"), F.col("component").alias("b"))
    mask = _first_mask(differing, distance)
    once = _key(F.col("fp"), mask) == F.col("key")
    links = members.join(rest, (F.col("key") == F.col("shared")) & (F.col("component") != F.col("b")) & near & once)
    second = connected_components(links.select(F.col("component").alias("a"), "b").distinct())
    lone = second.join(first, second["node"] == first["component"], "left_anti").select("node", F.col("node").alias("component"))
    grouped = first.unionByName(lone).withColumnRenamed("node", "fp")
    joined = grouped.join(second.toDF("component", "merged"), "component", "left")
    return joined.select("fp", F.coalesce("merged", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the least id it is linked to.

    Equal texts, repeated rows and texts without words (fingerprint zero) are
    linked like any other. An empty table gives no rows.
    """
    found = saved(fingerprints(docs, shingle, id_col, text_col))
    nodes = saved(found.groupBy("fp").agg(F.count("*").alias("rows"), F.min("doc").alias("first")))
    linked = saved(link_fingerprints(nodes.select("fp", "rows"), distance))
    names = nodes.join(linked, "fp").groupBy("component").agg(F.min("first").alias("name"))
    named = nodes.join(linked.join(names, "component"), "fp", "left")
    groups = named.select("fp", F.coalesce("name", "first").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return found.join(groups, "fp").select(F.col("doc").alias(id_col), hexed, "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group, with its own columns: the least by id, then by the text's hash.

    Ids may be null or shared by different texts; rows with an id go before rows
    without. Null and empty texts form one group. An empty table stays empty.
    """
    text_hash = F.xxhash64(docs[text_col].cast("string"))
    row = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), text_hash.alias("hash"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), docs[text_col].alias("text")), shingle, distance, "row", "text")
    firsts = groups.where(F.col("row") == F.col("component_id")).groupBy("row.id", "row.hash")
    firsts = saved(firsts.agg(F.count("*").alias("copies")))
    repeated = firsts.where("copies > 1")

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, docs[id_col].eqNullSafe(chosen["id"]) & (text_hash == chosen["hash"]), "left_semi")

    if repeated.isEmpty():
        return rows_of(firsts)
    mark = free_name(docs, "hash")
    again = rows_of(repeated).withColumn(mark, F.xxhash64(F.col(text_col).cast("string"))).dropDuplicates([id_col, mark])
    return rows_of(firsts.where("copies = 1")).unionByName(again.drop(mark))
