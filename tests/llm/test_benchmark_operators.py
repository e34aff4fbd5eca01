"""The dataset manifest, benchmark passages and ranked search on small tables, held against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lotledger.llm import decontamination, lexical_search, manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, found string, row long, key string"
ITEMS = "item_id long, text string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts over few words, so that runs of items repeat; odd ones among them."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("aa bb Cc dd é1 ff".split()) for _ in range(rng.randrange(0, 60))) for _ in range(70)]
    texts += [None, "", " \n\t", "aa" * 5000, "bb, " * 3000, texts[5], texts[5], "aa\nbb\n\ncc-dd"]
    rows = [(i, [None, "big", "big", "a", "é"][i % 5], "en" if i % 3 else None, len(t or ""), t, "x", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[6], rows[6], (None, "big", None, None, "aa\nbb", None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice("aa bb cc dd é1 ff gg".split()) for _ in range(n))) for i, n in enumerate([1, 2, 3, 4, 5, 7, 12, 20, 30, 6, 9])]
    return spark.createDataFrame(rows + [(20, None), (21, ""), (7, rows[7][1]), (11, "zz"), (None, "aa bb cc")], ITEMS)


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _fold(leaves):
    """Root of the leaves, and each leaf's siblings level by level."""
    paths, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    paths[leaf].append(("".join(leaves[j] for j in run if j < at), "".join(leaves[j] for j in run if j > at)))
        groups = [sum((groups[j] for j in run), []) for run in runs]
        leaves = [_digest("".join(leaves[j] for j in run)) for run in runs]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_built_in_one_place(docs, levels):
    rows = docs.select("doc_id", "source", "lang", "n_chars", "text").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, _digest("".join(map(field, r))), r["text"]))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    folded = {s: _fold([leaf for _, _, leaf, _ in sorted(by_source[s], key=lambda x: x[:3])]) for s in sources}
    root, above = _fold([folded[s][0] for s in sources])
    expected = Counter()
    for s, upper in zip(sources, above):
        for (named, doc, leaf, text), path in zip(sorted(by_source[s], key=lambda x: x[:3]), folded[s][1]):
            expected[doc if named else None, leaf, folded[s][0], root, tuple(path + upper)] += 1

    received = F.replace("text", F.lit("\n"), F.lit(""))
    found = manifest.dataset_manifest(docs, received, levels=levels).collect()
    # Repeated rows may swap places, so their paths are compared as a set of all.
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in found) == expected
    texts = {r["doc_id"]: r for r in rows}
    for r in found:
        before = texts[r["doc_id"]]
        changed = _digest("".join(map(field, (*before[:4], before["text"] and before["text"].replace("\n", "")))))
        assert (r["version"] is None) == (changed == r["leaf"])
        node = changed
        for at, (left, right) in enumerate(r["path"]):
            assert r["version"] is None or r["version"][at] == node
            node = _digest(left + node + right)
        assert node == (r["version"][-1] if r["version"] else root)


def test_manifest_of_an_empty_table_and_of_one_row(spark, docs):
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0
    row = manifest.dataset_manifest(docs.where("doc_id = 3")).first()
    assert row["leaf"] == row["subroot"] == row["root"] and not row["path"] and row["version"] is None


def _hits(text, items, window):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        terms = _words(item)
        size = min(window, len(terms))
        wanted = {tuple(terms[i : i + size]) for i in range(len(terms) - size + 1)} if terms else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("least,most_words", [(0, 10_000), (5, 10_000), (5, 3), (7, 10_000)])
def test_passages_equal_a_search_of_every_window(docs, items, least, most_words):
    chosen = items.where(f"item_id >= {least}")
    known = [(r["item_id"], r["text"]) for r in chosen.collect()]
    found = decontamination.benchmark_passages(docs, chosen, window=6, most_words=most_words).collect()
    assert len(found) == docs.count()
    for r in found:
        n_words, hit, names = _hits(r["text"], known, 6)
        spans = r["found"]["spans"]
        assert (r["found"]["n_words"], r["found"]["items"]) == (n_words, names)
        assert [w for s in spans for w in range(s["first"], s["last"] + 1)] == sorted(hit)
        assert all(a["last"] + 1 < b["first"] for a, b in zip(spans, spans[1:]))


def test_passages_are_cut_out_and_copies_of_items_dropped(spark, items):
    item = "One two three, four five six seven eight nine ten eleven."
    texts = [None, "", item, "Before it: " + item + " And much more text after it than the passage has, so that it stays.", "clean text"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    got = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, spark.createDataFrame([(1, item)], ITEMS)).collect()}
    assert got == {0: None, 1: "", 3: "Before it: . And much more text after it than the passage has, so that it stays.", 4: "clean text"}
    assert decontamination.remove_passages(docs, spark.createDataFrame([], ITEMS)).collect() == docs.collect()
    assert decontamination.remove_passages(docs.limit(0), items).count() == 0


def _ranked(docs, items, k):
    counted = [(d, Counter(_words(t))) for d, t in docs if _words(t)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(_words(text))
    for item, terms in asked.items():
        scores = []
        for doc, counts in counted:
            m = 10 + 90 * sum(counts.values()) * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if t in counts)
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        out += [(item, rank, None if null else doc, -s) for rank, (s, null, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k,block_items", [(10, 1000), (3, 4)])
def test_search_equals_scoring_every_document(docs, items, k, block_items):
    expected = _ranked([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], k)
    found = lexical_search.search(docs, items, k, block_items).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_small_buckets_lose_no_document():
    import numpy as np

    rng = np.random.default_rng(1)
    items = [(np.unique(rng.integers(0, 50, 8)), None) for _ in range(30)]
    items = [(t, rng.integers(0, 9000, len(t))) for t, _ in items]
    best, rows = lexical_search.BestDocuments(items, 50, 5, bucket=16), []
    for batch in range(4):
        vectors = [np.unique(rng.integers(0, 50, rng.integers(0, 12))) for _ in range(200)]
        values = [rng.integers(1, 10**6, len(v)) for v in vectors]
        ids = [batch * 200 + i for i in range(200)]
        best.add(ids, np.append(0, np.cumsum([len(v) for v in vectors])), np.concatenate(vectors), np.concatenate(values))
        rows += zip(ids, vectors, values)
    for number, (terms, weights) in enumerate(items):
        known = dict(zip(terms.tolist(), weights.tolist()))
        scores = sorted((-sum(known.get(t, 0) * v for t, v in zip(vs.tolist(), xs.tolist())), doc) for doc, vs, xs in rows)
        assert [(s, d) for s, _, d in best.best[number]] == [x for x in scores if x[0]][:5]


def test_search_of_empty_tables(docs, items):
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
