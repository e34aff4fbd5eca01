"""Rank all documents for each item of a query set by the inner product of term weights and impacts.

A document's vector holds one impact per term, which grows with the term's
occurrences and shrinks with the document's length. Only terms of the items count.
Every task orders its vectors by length and cuts them into buckets, the longest
first. It keeps the best documents of each item so far, and the worst of them is
the score to beat:

- By the Cauchy-Schwarz inequality no document of a bucket scores above the product
  of the item's length and the longest vector's, so whole buckets are passed over.
- Inside a bucket, items are added up term by term, from the heaviest on. The
  greatest impact of each term still to come bounds what a document can gain.
- Documents that may still win are scored again in whole numbers.

Bounds are compared with a small margin, so rounding never loses a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm.text import saved, terms

SCALE = 1_000_000_000
#: Bounds are raised by this share before they are compared.
MARGIN = 1 + 1e-9


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, n, terms, counts) of every document with a term: all its terms' number, and the known ones with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, known, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = terms(text.as_py())
                if not words:
                    continue
                ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(ids[ids >= 0], return_counts=True)
                rows.append(row)
                sizes.append(len(words))
                known.append(found)
                counts.append(times.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, known)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x) if x else [], pa.int32())) for x in (known, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists], names=["doc", "n", "terms", "counts"])

    kind = T.StructType([T.StructField("doc", docs.schema[id_col].dataType)])
    schema = T.StructType(kind.fields + T.StructType.fromDDL("n long, terms array<int>, counts array<int>").fields)
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(count, schema)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of the documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norms(sizes: list[int], documents: int, total: int, share: int = 90) -> np.ndarray:
    """How much longer each document is than the mean, in percent, ``share`` of it counted."""
    return np.array([100 - share + share * n * documents // total for n in sizes], np.int64)


def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (SCALE * counts) // (1000 * counts + 8 * norms)


class BestDocuments:
    """The ``k`` best documents of each item among those seen: highest score, then least id, nulls last."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, k: int, bucket: int = 2048) -> None:
        self.k, self.bucket, self.width = k, bucket, vocabulary
        #: Terms and weights of each item, the heaviest first.
        self.items = [(t[order], w[order]) for t, w in items for order in [np.argsort(-w, kind="stable")]]
        self.lengths = np.array([math.sqrt(float(w.astype(float) @ w)) for _, w in self.items])
        self.best: list[list[tuple[int, bool, object]]] = [[] for _ in items]
        self.least = np.zeros(len(items))

    def add(self, docs: list, starts: np.ndarray, terms_: np.ndarray, values: np.ndarray) -> None:
        """Look at documents given as rows of (term, impact) entries; ``starts`` has each row's first entry and the end."""
        rows = np.repeat(np.arange(len(docs)), np.diff(starts))
        lengths = np.sqrt(np.bincount(rows, values.astype(float) ** 2, len(docs)))
        order = np.argsort(-lengths, kind="stable")
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        rows = place[rows]
        by_bucket = np.lexsort((rows, terms_, rows // self.bucket))
        rows, terms_, values = rows[by_bucket], terms_[by_bucket], values[by_bucket]
        cuts = np.searchsorted(rows // self.bucket, np.arange(-(-len(docs) // self.bucket) + 1))
        for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
            first = number * self.bucket
            asked = np.flatnonzero(self.lengths * lengths[order[first]] * MARGIN >= self.least)
            if b > a and len(asked):
                self._search(asked.tolist(), docs, order[first : first + self.bucket], rows[a:b] - first, terms_[a:b], values[a:b])

    def _search(self, asked: list[int], docs: list, members: np.ndarray, rows: np.ndarray, terms_: np.ndarray, values: np.ndarray) -> None:
        edges = np.searchsorted(terms_, np.arange(self.width + 1))
        held = np.flatnonzero(np.diff(edges))
        most = np.zeros(self.width, np.int64)
        most[held] = np.maximum.reduceat(values, edges[held])
        for item in asked:
            terms_of, weights = self.items[item]
            #: What the terms from each place on can add at most.
            gains = np.append(np.cumsum((weights * most[terms_of])[::-1])[::-1], 0)
            if gains[0] < max(self.least[item], 1):
                continue
            scores, used = np.zeros(len(members), np.int64), 0
            for term, weight in zip(terms_of.tolist(), weights.tolist()):
                # From here on no document without one of the terms so far can win.
                if gains[used] < self.least[item]:
                    break
                a, b = edges[term], edges[term + 1]
                scores[rows[a:b]] += weight * values[a:b]
                used += 1
            alive = np.flatnonzero(scores + gains[used] >= max(self.least[item], 1))
            for term, weight in zip(terms_of[used:].tolist(), weights[used:].tolist()):
                if not len(alive):
                    break
                a, b = edges[term], edges[term + 1]
                at = np.searchsorted(rows[a:b], alive)
                inside = at < b - a
                inside[inside] = rows[a:b][at[inside]] == alive[inside]
                scores[alive[inside]] += weight * values[a:b][at[inside]]
                used += 1
                alive = alive[scores[alive] + gains[used] >= max(self.least[item], 1)]
            if len(alive):
                self._keep(item, scores[alive], [docs[i] for i in members[alive].tolist()])

    def _keep(self, item: int, scores: np.ndarray, docs: list) -> None:
        found = [(-s, d is None, 0 if d is None else d) for s, d in zip(scores.tolist(), docs)]
        self.best[item] = sorted(self.best[item] + found)[: self.k]
        if len(self.best[item]) == self.k:
            self.least[item] = -self.best[item][-1][0]


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, block_items: int = 5_000, item_col: str = "item_id", item_text_col: str = "text",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(item, rank, doc, score) of the ``k`` best documents of every item with a score above 0.

    Equal scores rank by id, null ids last. Repeated rows of a document rank one
    by one. Items that share an id count as one item with the terms of all. Items
    without terms, and documents with null or empty texts, never appear. Items are
    searched in blocks of about ``block_items``, which bounds what tasks hold.
    """
    named = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").cast("binary").alias("text"))
    blocks = 1 + named.count() // block_items
    found = None
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, [(r["item"], r["text"]) for r in rows], items.schema[item_col].dataType, k, id_col, text_col)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _search_block(docs: DataFrame, items: list[tuple[object, bytes | None]], item_type: T.DataType, k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of each item in every task."""
    vocabulary: dict[bytes, int] = {}
    asked: dict[object, set[int]] = {}
    for item, text in items:
        asked.setdefault(item, set()).update(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text))
    vectors = saved(term_vectors(docs, vocabulary, id_col, text_col))
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(vocabulary))], np.int64)
    names = [item for item, known in asked.items() if known]
    queries = [(t, weights[t]) for t in (np.array(sorted(asked[item]), np.int64) for item in names)]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = BestDocuments(queries, len(vocabulary), k)
        for batch in batches:
            if not len(batch) or not queries:
                continue
            known, counts = batch.column(2), batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.append(0, np.cumsum(known.value_lengths().to_numpy(zero_copy_only=False)))
            norms = np.repeat(length_norms(batch.column(1).to_pylist(), documents, total), np.diff(starts))
            seen.add(batch.column(0).to_pylist(), starts, known.flatten().to_numpy(zero_copy_only=False), impacts(counts, norms))
        rows = [(i, None if null else doc, -score) for i, found in enumerate(seen.best) for score, null, doc in found]
        columns = [pa.array([r[side] for r in rows], t) for side, t in ((0, pa.int32()), (1, doc_type), (2, pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["number", "doc", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(vectors.schema["doc"].dataType)
    schema = T.StructType([T.StructField("number", T.IntegerType()), vectors.schema["doc"], T.StructField("score", T.LongType())])
    numbers = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item", item_type)])
    named = docs.sparkSession.createDataFrame(list(enumerate(names)), numbers)
    return vectors.mapInArrow(best, schema).join(F.broadcast(named), "number").select("item", "doc", "score")
