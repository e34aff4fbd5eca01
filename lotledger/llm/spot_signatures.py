"""Fingerprint documents by the content words that follow common words.

Running text keeps placing common words (the, of, und, les) in front of its
content. Each common word is an anchor, and the chain of the next three content
words, continued over further common words, is one signature. The anchors are the
most frequent words that the corpus itself has in each script, so texts of every
language have them. A small edit changes only the signatures around it. A
document's fingerprint is the sorted set of its signatures' hashes, and two
documents are as alike as the Jaccard similarity of their sets.

All steps are SQL functions on whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import free_name, saved

#: An anchor makes up at least one in so many words of its script, which bounds the anchors of a script by this number.
RAREST = 1000
#: The anchors of a script together make up about this part of its words.
SHARE = 0.35
#: Characters of scripts without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese); each counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _words(text: Column) -> Column:
    """The text's words in lower case, without punctuation."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.array_remove(F.split(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "), " "), "")


def _script(word: Column) -> Column:
    """A number for the script of the word's first character: Latin, East Asian, or its block of 128 characters."""
    first = F.ascii(word)
    return F.when(first < 0x250, 0).when(first >= 0x2E80, 1).otherwise(F.shiftright(first, 7))


def common_words(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Hashes of the words that anchor signatures: in each script, the most frequent words of all texts.

    At most ``RAREST`` words of each script are gathered. Equally frequent words go by
    their hash, so the same texts always give the same anchors. Without words there are none.
    """
    word = F.explode(F.transform(_words(F.col(text_col)), lambda w: F.struct(_script(w).alias("script"), F.hash(w).alias("hash"))))
    counted = saved(docs.select(word.alias("word")).groupBy("word.script", "word.hash").agg(F.count("*").alias("n")))
    totals = {r["script"]: r["n"] for r in counted.groupBy("script").agg(F.sum("n").alias("n")).collect()}
    often = F.lit(False)
    for script, total in totals.items():
        often = often | ((F.col("script") == script) & (F.col("n") * RAREST >= total))
    anchors, taken = [], dict.fromkeys(totals, 0)
    for r in sorted(counted.where(often).collect(), key=lambda r: (-r["n"], r["hash"])):
        if taken[r["script"]] < SHARE * totals[r["script"]]:
            anchors.append(r["hash"])
            taken[r["script"]] += r["n"]
    return anchors


def with_signatures(docs: DataFrame, text_col: str, out: str, chain: int = 3, anchors: Sequence[int] | None = None) -> DataFrame:
    """Add ``out``, the sorted array of distinct signature hashes of the text.

    ``anchors`` are the ``common_words`` of a corpus, by default of these texts;
    only signatures made with the same anchors compare. The start of a text counts as an anchor, too.
    Equal texts get equal arrays. A text of common words alone has one signature, of all
    its words. Null texts and those without letters or digits have none.
    """
    known = common_words(docs, text_col) if anchors is None else anchors
    words, content = free_name(docs, f"{out}_words"), free_name(docs, f"{out}_content")

    def marked(word: Column, i: Column) -> Column:
        """Content words as twice their hash, plus one after an anchor; anchors as null."""
        return word.cast("long") * 2 + F.when((i == 0) | F.get(words, i - 1).isNull(), 1).otherwise(0)

    def chained(word: Column, i: Column) -> Column:
        following = [F.shiftright(F.get(content, i + k), 1) for k in range(1, chain)]
        return F.when(word.bitwiseAND(1) == 1, F.hash(F.shiftright(word, 1), *following))

    hashes = F.transform(_words(F.col(text_col)), lambda w: F.hash(w))
    found = docs.withColumn(words, F.transform(hashes, lambda h: F.when(~h.isin(list(known)), h)) if known else hashes)
    found = found.withColumn(content, F.array_compact(F.transform(words, marked)))
    signatures = F.sort_array(F.array_distinct(F.array_compact(F.transform(content, chained))))
    alone = F.when(F.size(words) > 0, F.array(F.hash(hashes))).otherwise(F.array().cast("array<int>"))
    return found.withColumn(out, F.when(F.size(content) > 0, signatures).otherwise(alone)).drop(words, content)


def as_text(signatures: Column) -> Column:
    """The signature set as one string, eight hex digits each."""
    return F.array_join(F.transform(signatures, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are equal.

    Sets whose lengths alone rule out ``at_least`` get 0 without being compared.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(long == 0, 1.0).when(short < long * at_least, 0.0).when(short == 0, 0.0).otherwise(shared / (short + long - shared))


def similar_documents(docs: DataFrame, queries: DataFrame, at_least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every query document, the documents at least so alike: (query_id, id, likeness).

    Sets are dealt to partitions of similar length, so a query meets its own
    partition and the two beside it. There, two sets that are alike must share
    one of their first few hashes, which turns the search into an equality join.
    Documents without signatures match nothing. Equal texts are compared once.
    """
    step, anchors = math.log(1 / at_least) + 1e-9, common_words(docs, text_col)

    def indexed(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        sets = with_signatures(rows.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), "text", "s", anchors=anchors)
        sets = saved(sets.where(F.size("s") > 0).select("doc", "s", F.xxhash64("s").alias("same")))
        kinds = sets.groupBy("same").agg(F.first("s").alias(f"{name}_set"))
        size = F.size(f"{name}_set")
        first = F.slice(f"{name}_set", F.lit(1), size - F.ceil(size * at_least).cast("int") + 1)
        part = F.floor(F.log(size) / step)
        return sets.select(F.col("doc").alias(f"{name}_id"), F.col("same").alias(name)), kinds.select(
            F.col("same").alias(name), f"{name}_set", part.alias(f"{name}_part"), F.explode(first).alias("hash")
        )

    query_rows, query_sets = indexed(queries, "query")
    doc_rows, doc_sets = indexed(docs, "doc")
    beside = query_sets.withColumn("doc_part", F.explode(F.array(*[F.col("query_part") + i for i in (-1, 0, 1)])))
    alike = likeness(F.col("query_set"), F.col("doc_set"), at_least)
    pairs = beside.join(doc_sets, ["doc_part", "hash"]).where(alike >= at_least).select("query", "doc", alike.alias("likeness")).distinct()
    return pairs.join(query_rows, "query").join(doc_rows, "doc").select("query_id", F.col("doc_id").alias("id"), "likeness")
