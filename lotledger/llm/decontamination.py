"""Find and remove passages of benchmark items in documents, with a suffix automaton of the items.

The automaton accepts every run of words of every item. A document's words stream
through it, and at each word it knows the longest run of the items that ends there.
Runs of at least ``window`` words are hits, and so are whole items that are shorter.

Most words of a document never reach the automaton: a run of two words or more is
made of word pairs of the items, so stretches without such pairs are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import free_name, saved, terms

_FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PAIR_BITS = 22


class ItemAutomaton:
    """A generalised suffix automaton of items' words, with the items that each window of words occurs in."""

    def __init__(self, items: Iterable[tuple[str, bytes | None]], window: int = 10) -> None:
        self.window, self.words = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, [self.words.setdefault(w, len(self.words) + 1) for w in terms(text)]) for name, text in items]
        texts = [(name, ids) for name, ids in texts if ids]
        for _, ids in texts:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        #: Items by the state of each of their windows, and shorter items by the state of all their words.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, ids in texts:
            state = 0
            for at, word in enumerate(ids):
                state = self._holding(self.next[state][word], min(at + 1, window))
                if at + 1 >= window:
                    self.windows.setdefault(state, set()).add(name)
            if len(ids) < window:
                self.short.setdefault(state, {}).setdefault(len(ids), set()).add(name)
        self.least = min([window] + [n for lengths in self.short.values() for n in lengths])
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for _, ids in texts:
            self.pairs[self._pair(np.array(ids, np.int64))] = True

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the runs of ``known`` that are as short as ``last`` and the word a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _pair(self, ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 0x9E3779B1 + ids[1:]) & ((1 << _PAIR_BITS) - 1)

    def _stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """First word and end of every stretch that may hold a hit."""
        linked = ids > 0 if self.least < 2 else (ids[:-1] > 0) & (ids[1:] > 0) & self.pairs[self._pair(ids)]
        edges = np.flatnonzero(np.diff(linked, prepend=False, append=False))
        more = 0 if self.least < 2 else 1
        starts, ends = edges[::2], edges[1::2] + more
        kept = ends - starts >= self.least
        return zip(starts[kept].tolist(), ends[kept].tolist())

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the hit words as spans (first, last) in order, and the items with a hit."""
        words = terms(text)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if len(words) < self.least or not self.words:
            return len(words), spans, items
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        for start, end in self._stretches(ids):
            state = run = 0
            for at, word in enumerate(ids[start:end].tolist(), start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    run = self.length[state]
                if word not in self.next[state]:
                    continue
                state, run = self.next[state][word], run + 1
                hit = run if run >= self.window else 0
                if hit:
                    items |= self.windows[self._holding(state, self.window)]
                if self.short:
                    hit = max(hit, self._short_items(state, run, items))
                if hit:
                    first = at - hit + 1
                    while spans and spans[-1][1] >= first - 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return len(words), spans, items

    def _short_items(self, state: int, run: int, items: set[str]) -> int:
        """Add the short items that end here; returns the length of the longest."""
        longest = 0
        while state > 0:
            for length, names in self.short.get(state, {}).items():
                if length <= run:
                    items |= names
                    longest = max(longest, length)
            state = self.link[state]
        return longest


def _automata(benchmark: DataFrame, window: int, most_words: int, id_col: str, text_col: str) -> Iterator[ItemAutomaton]:
    """Automata of about ``most_words`` words each that share out the items; this bounds what workers hold."""
    items = benchmark.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("string").cast("binary").alias("text"))
    items = items.where("name is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * most_words)
    for part in range(parts):
        yield ItemAutomaton(map(tuple, items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()), window)


def _find(text: Column, automaton: ItemAutomaton) -> Column:
    @F.arrow_udf(_FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [automaton.find(t.as_py()) for t in texts]
            ends = np.cumsum([0, *(len(r[1]) for r in rows)])
            firsts, lasts = (pa.array([s[side] for r in rows for s in r[1]], pa.int64()) for side in (0, 1))
            spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([firsts, lasts], ["first", "last"]))
            columns = [pa.array([r[0] for r in rows], pa.int64()), spans, pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    return found(text.cast("string").cast("binary"))


def _merged(spans: Column) -> Column:
    """Spans in order, with those that overlap or touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"] - 1)
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first: bigint, last: bigint>>"), add)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most_words: int = 1_000_000, item_col: str = "item_id",
    item_text_col: str = "text", text_col: str = "text", out: str = "found",
) -> DataFrame:
    """Add to every document a struct ``out``: ``n_words``, ``spans`` (first and last word of each hit) and ``items``.

    ``items`` are the ids, as sorted strings, of the items with a run of
    ``window`` words in the document, or with all their words if they have fewer.
    Null and empty texts have no words and no hits; items without words or id are
    never found. Items that share an id count as one.

    A benchmark of more than about ``most_words`` words is searched in parts, one
    after the other, so that no worker ever holds more than one part.
    """
    automata = list(_automata(benchmark, window, most_words, item_col, item_text_col))
    if len(automata) == 1:
        return docs.withColumn(out, _find(F.col(text_col), automata[0]))
    texts = docs.select(F.sha2(F.col(text_col).cast("string"), 256).alias("hash"), F.col(text_col).alias("text"))
    hits = None
    for automaton in automata:
        part = saved(texts.select("hash", _find(F.col("text"), automaton).alias("part")).where(F.size("part.items") > 0).dropDuplicates(["hash"]))
        hits = part if hits is None else hits.unionByName(part)
    spans, items = F.flatten(F.collect_list("part.spans")), F.array_distinct(F.flatten(F.collect_list("part.items")))
    merged = hits.groupBy("hash").agg(_merged(spans).alias("spans"), F.array_sort(items).alias("items"))
    columns = [docs[c] for c in docs.columns if c != out]
    joined = docs.join(merged, F.sha2(docs[text_col].cast("string"), 256) == merged["hash"], "left")
    no_spans = F.array().cast("array<struct<first: bigint, last: bigint>>")
    n_words = F.coalesce(F.regexp_count(docs[text_col], F.lit(_TERM.pattern)), F.lit(0)).cast("long")
    found = F.struct(
        n_words.alias("n_words"), F.coalesce(merged["spans"], no_spans).alias("spans"), F.coalesce(merged["items"], F.array().cast("array<string>")).alias("items")
    )
    return joined.select(*columns, found.alias(out))


def words_in(spans: Column) -> Column:
    """Number of words that the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first word to its last."""
    places = [m.span() for m in _TERM.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return "".join(kept) + text[at:]


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5, text_col: str = "text", **options) -> DataFrame:
    """The documents with benchmark passages cut out, without those that consist of them beyond ``most_share``.

    Columns stay as they are but for the text. Null and empty texts are kept.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([without_spans(t, [(s["first"], s["last"]) for s in found]) if found else t for t, found in pairs], pa.string())

    out = free_name(docs, "found")
    rows = benchmark_passages(docs, benchmark, window, text_col=text_col, out=out, **options)
    rows = rows.where(words_in(F.col(f"{out}.spans")) <= most_share * F.col(f"{out}.n_words"))
    return rows.withColumn(text_col, cut(F.col(text_col), F.col(f"{out}.spans"))).drop(out)
