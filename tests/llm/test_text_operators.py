"""The text operators on small tables with odd rows, held against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import (
    components, elias_fano, language_id, language_model, line_quality, mixing, near_duplicates, packing, quality_rules, sharding, spot_signatures, toxicity,
)
from lotledger.llm.components import connected_components
from lotledger.llm.text import saved

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, words string, fp long"
# Made-up texts: plain sentences, white space only, one very long text, repeats and symbols.
TEXTS = [
    None, "", " \t\n", "one", "The cat sat on the mat and looked at the old river.", "the the the the the the",
    "The cat sat on the mat and looked at the old river!", "word " * 60_000, "a\nb\na\n\nb", "#*$ <|endoftext|> don't ÉTÉ İstanbul Σας",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None, 7, "k", None, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int, quality int")


def _operators(spark):
    labels = _labels(spark, [(4, 1, 1), (5, 0, 0), (6, 0, 1), (6, 1, None)])
    return {
        "mix": mixing.mix_plan,
        "shards": sharding.assign_shards,
        "rules": quality_rules.judge_documents,
        "groups": near_duplicates.near_duplicate_groups,
        "language": lambda d: d.select("doc_id", language_id.language_of(d["text"], language_id.train(d))),
        "toxicity": lambda d: d.select("doc_id", toxicity.toxicity(d["text"], toxicity.train(d, labels))),
        "quality": lambda d: d.select("doc_id", line_quality.quality(d["text"], line_quality.train(d, labels))),
        "model": language_model.score,
        "spots": lambda d: spot_signatures.with_signatures(d, "text", "signatures"),
    }


@pytest.mark.parametrize("name", ["mix", "shards", "rules", "groups", "language", "toxicity", "quality", "model", "spots"])
def test_odd_and_empty_tables_give_one_result_per_row(spark, odd, empty, name):
    apply = _operators(spark)[name]
    assert Counter(r["doc_id"] for r in apply(odd).collect()) == Counter([*range(len(TEXTS)), 4, 4])
    assert apply(empty).count() == 0


def test_mix_takes_each_source_near_its_target(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 4 else "c") for i in range(900)], "doc_id long, text string, source string")
    rows = mixing.mix_plan(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 14
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.mix_documents(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in mixed} == {r["doc_id"]: r["taken"] // r["size"] for r in rows if r["taken"]}


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 66, "b": 132, "c": 3})


def test_shards_hold_equal_counts_and_every_source(spark):
    docs = spark.createDataFrame([(i, "x", "big" if i % 2 else f"s{i % 4}") for i in range(501)], "doc_id long, text string, source string")
    joined = sharding.assign_shards(docs, shards=10).join(docs, "doc_id").collect()
    shards = {s: [r for r in joined if r["shard"] == s] for s in range(10)}
    assert {len(x) for x in shards.values()} == {50, 51}
    for rows in shards.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert 24 <= sum(r["source"] == "big" for r in rows) <= 26


def test_text_statistics_match_a_plain_count(spark, odd):
    for r in quality_rules.text_statistics(odd).collect():
        text = TEXTS[r["doc"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines))
        )


def _plain_texts(count, lang="en", source="s"):
    """Made-up texts of 80 to 139 words in lines of ten, without symbols or repeats."""
    words = [[f"{chr(97 + i % 26)}{'word'[: 2 + (i + k) % 3]}{k}" for k in range(80 + i % 60)] for i in range(count)]
    return [(i, "\n".join(" ".join(w[k : k + 10]) for k in range(0, len(w), 10)), lang, source) for i, w in enumerate(words)]


def test_each_statistic_rejects_alone(spark):
    rows = _plain_texts(200)
    plain = rows[20][1]
    words = plain.split()
    odd = {
        1000: " ".join(f"{w}{k}" for k in range(100) for w in words),
        1001: plain.replace(" ", "stretched "),
        1002: plain.replace(" ", " | "),
        1003: " ".join(words + words[:25]),
        1004: "\n".join(x for w in words[::2] for x in (w, "-")),
    }
    docs = spark.createDataFrame(rows + [(i, t, "en", "s") for i, t in odd.items()], "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert not any(got[i]["base_failed"] or got[i]["kept"] for i in odd)
    assert all(got[i]["kept"] for i in range(200))


def test_rare_languages_are_judged_against_wider_groups(spark):
    rows = _plain_texts(120)
    plain = rows[20][1]
    rare = [(1000, plain, "it", "s"), (1001, plain.replace(" ", " | "), "it", "s"), (1002, plain, "pt", "t"), (1003, plain.replace(" ", " | "), "pt", "t")]
    docs = spark.createDataFrame(rows + rare, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == 124 and all(got[i]["distance"] is not None for i in got)
    assert [got[i]["kept"] for i in range(1000, 1004)] == [True, False, True, False]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_near_duplicate_links_match_all_pairs(spark, distance):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 40)]
    fps = {0, *base}
    for x in base[:10]:
        for _ in range(30):
            for bit in rng.integers(0, 63, 3):
                x ^= 1 << int(bit)
            fps.add(x)
    frame = spark.createDataFrame([(x, 1 + x % 3) for x in fps], "fp long, rows long")
    got = {}
    for r in near_duplicates.link_fingerprints(frame, distance).collect():
        got.setdefault(r["component"], set()).add(r["fp"])
    left, expected = set(fps), set()
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {y for x in edge for y in left if (x ^ y).bit_count() <= distance}
            left -= edge
        if len(group) > 1:
            expected.add(frozenset(group))
    assert {frozenset(g) for g in got.values()} == expected


def test_groups_equal_fingerprints_counted_bit_by_bit(spark, odd):
    from xxhash import xxh64_intdigest

    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()
        words = re.findall(rb"[^\x20\x09-\x0D]+", words)
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = odd.select("doc_id", "text").collect()
    prints = {r["doc_id"]: plain(r["text"]) for r in rows}
    for r in near_duplicates.near_duplicate_groups(odd).collect():
        group, edge = set(), {r["doc_id"]}
        while edge:
            group |= edge
            edge = {y for x in edge for y in prints if (prints[x] ^ prints[y]).bit_count() <= 4} - group
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", min(group))


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 3, 4), (1, "a b", 3, 4), (2, None, 5, 6)], "doc_id long, text string, hash int, id int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(kept.select("hash", "id").collect()) == [(3, 4), (5, 6)]


def test_one_document_of_each_group_stays(odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd.columns and len(ids) == len(set(ids)) and ids.count(0) == 1 and not {1, 2} & set(ids)


def test_groups_keep_one_row_with_null_and_shared_ids(spark):
    texts = [" ".join(f"{x}{k}" for k in range(30)) for x in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([rows[0], rows[1], rows[3], rows[4]])


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_rounds_of_components_read_few_edges(spark, monkeypatch):
    """Plans stay small: each saved step reads the edges for the minima and once more to join them."""
    reads = []

    def counted(df):
        reads.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return saved(df)

    monkeypatch.setattr(components, "saved", counted)
    connected_components(spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a long, b long")).collect()
    assert len(reads) > 2 and max(reads) <= 2


def test_shared_segments_are_found_by_a_short_expression(spark):
    segments = near_duplicates._segments(4)
    mask = near_duplicates._first_mask(F.col("differing"), 4)
    assert len(mask._jc.toString()) < 2_000
    rows = [(0, segments[:4]), (1, segments[1:5]), ((1 << 9) | (1 << 17) | (1 << 25), [segments[0], *segments[4:7]])]
    got = spark.createDataFrame([(d, sum(m)) for d, m in rows], "differing long, expected long").select("expected", mask.alias("mask"))
    assert all(r["mask"] == r["expected"] for r in got.collect())


def test_pieces_round_trip_to_the_tokenizers_ids(odd):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(odd, TOKENIZER, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc in set(range(len(TEXTS))) - {4}:
        ids = b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 2]
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096


def test_sorted_integers_are_found_where_they_are(tmp_path):
    values = np.unique(np.random.default_rng(2).integers(0, 10**9, 5000))
    elias_fano.write(str(tmp_path), [values[:7], values[7:4000], values[4000:]], len(values), 10**9)
    stored, asked = elias_fano.SortedInts(str(tmp_path)), np.arange(0, 10**9, 99_991)
    assert stored.find(values).tolist() == list(range(len(values)))
    assert stored.lower_bound(asked).tolist() == np.searchsorted(values, asked).tolist()
    assert (stored.find(asked) >= 0).tolist() == np.isin(asked, values).tolist()


def test_model_prefers_seen_word_sequences(spark):
    docs = spark.createDataFrame([(i, "red green blue grey") for i in range(9)] + [(9, "grey blue green red")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score(docs).collect()}
    assert got[0]["score"] > got[9]["score"] and got[0]["base_score"] == pytest.approx(got[9]["base_score"])
    assert got[0]["n_tokens"] == got[0]["n_known"] == 5 and got[0]["train_tokens"] == 50


def test_model_knows_sequences_seen_once(spark):
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 50}" for k in range(20))) for i in range(5)]
    copy, shuffled = rows[3][1], " ".join(sorted(rows[3][1].split()))
    docs = spark.createDataFrame([*rows, (11, copy), (12, shuffled)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") < 10).collect()}
    assert got[11]["base_score"] == pytest.approx(got[12]["base_score"])
    assert got[11]["score"] > got[12]["score"] + 5 and got[11]["score"] > got[11]["base_score"] / 2


def _expected_scores(learned, texts):
    """log10 probabilities by plain dictionaries: (by word counts alone, by words, pairs and triples)."""

    def discount(counts):
        once, twice = (sum(c == k for c in counts) for k in (1, 2))
        return (once + 8) / (once + 2 * twice + 10)

    def tokens(text):
        return [*(text or "").lower().split(), None]

    words = Counter(w for t in learned for w in tokens(t))
    pairs = Counter(p for t in learned for p in zip(tokens(t), tokens(t)[1:]))
    triples = Counter(p for t in learned for p in zip(["", *tokens(t)], tokens(t), tokens(t)[1:]))

    def smoothed(entries, key, below, d):
        after = [c for k, c in entries.items() if k[:-1] == key[:-1]]
        return (max(entries[key] - d, 0) + d * len(after) * below) / sum(after) if after else below

    results = []
    for text in texts:
        alone = whole = 0.0
        for u, v, w in zip(["", "", *tokens(text)], ["", *tokens(text)], tokens(text)):
            p = (words[w] + 1) / (words.total() + len(words) + 1)
            alone += math.log10(p)
            if v:
                p = smoothed(pairs, (v, w), p, discount([c for k, c in pairs.items() if k[0] == v]))
                p = smoothed(triples, (u, v, w), p, discount([c for k, c in triples.items() if k[1] == v]))
            whole += math.log10(p)
        results.append((alone, whole))
    return results


@pytest.mark.parametrize("part_tokens", [10**6, 150])
def test_probabilities_equal_plain_counts(spark, part_tokens):
    """A small ``part_tokens`` cuts the model into shards and splits the frequent word "a"."""
    draw = random.Random(4)
    learned = [" ".join(draw.choice(["a", "a", "A", *"bcdefgh"]) for _ in range(draw.randrange(40))) for _ in range(30)] + [None, ""]
    others = ["a b zz a c", "zz", "", "a a a a", "h g f e d c b a"]
    rows = [(i, t) for i, t in enumerate(learned + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") < len(learned), part_tokens).collect()}
    for (i, text), (alone, whole) in zip(rows, _expected_scores(learned, [t for _, t in rows])):
        assert got[i]["base_score"] == pytest.approx(alone)
        # Each stored probability is off by at most a sixtieth of a power of ten; split words estimate their discount by split.
        assert got[i]["score"] == pytest.approx(whole, abs=0.05 * got[i]["n_tokens"]), text


def test_shards_get_only_the_pairs_they_hold(spark, monkeypatch):
    """A frequent word that many others follow, each once, is split over shards without sending all pairs to each."""
    sent, frequent_pairs = [], language_model._frequent_pairs
    monkeypatch.setattr(language_model, "_frequent_pairs", lambda *args: sent.append(frequent_pairs(*args)) or sent[0])
    docs = spark.createDataFrame([(i, " ".join(f"a w{i}x{k}" for k in range(100))) for i in range(10)], "doc_id long, text string")
    tokens = sum(r["n_tokens"] for r in language_model.score(docs, part_tokens=100).collect())
    assert 1000 <= sent[0].count() <= tokens


@pytest.mark.parametrize(("repeats", "is_split"), [(8, False), (30, True)])
def test_only_words_too_frequent_for_a_shard_are_split(spark, monkeypatch, repeats, is_split):
    """The word "a" makes up most of a shard, or several; its splits may stay empty, since it mostly follows itself."""
    sent, frequent_pairs = [], language_model._frequent_pairs
    monkeypatch.setattr(language_model, "_frequent_pairs", lambda *args: sent.append(args) or frequent_pairs(*args))
    texts = ["a " * repeats + " ".join(f"w{i}x{k % 5}" for k in range(9)) for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score(docs, part_tokens=100).collect()}
    assert bool(sent) == is_split
    for i, (alone, whole) in enumerate(_expected_scores(texts, texts)):
        assert got[i]["base_score"] == pytest.approx(alone)
        assert got[i]["score"] == pytest.approx(whole, abs=0.05 * got[i]["n_tokens"])


def test_passages_are_the_maximal_ones():
    assert toxicity.best_passages([3, 5, 100], [4.0, 4.0, 4.0], 0.5) == [(3, 5, 7.5), (100, 100, 4.0)]


@pytest.mark.parametrize("name,module,column", [("toxic", toxicity, "toxic"), ("quality", line_quality, "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, name, module, column):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = module.train(docs, labels.where("doc_id % 4 > 0"))
    predict = toxicity.toxicity if name == "toxic" else line_quality.quality
    rows = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select(column, predict(docs["text"], model).alias("p")).collect()
    assert sum((r["p"] >= 0.5) == (r[column] == 1) for r in rows) > 0.93 * len(rows)


def test_spot_signatures_find_edited_copies(spark):
    text = " ".join(f"the {a}{b} of word{a} and thing{b}" for a in "abcdefgh" for b in "ijklm")
    docs = spark.createDataFrame([(1, text), (2, text + " and more"), (3, text.upper()), (4, "the other text of a kind")], "doc_id long, text string")
    found = spot_signatures.similar_documents(docs, docs.where("doc_id = 1"))
    assert {r["id"] for r in found.collect()} == {1, 2, 3}


def test_small_edits_keep_most_signatures_in_any_text(spark):
    # Made-up texts: a list with few common words, Russian words and Chinese characters in no order.
    entries = " ".join(f"{'aeiouk'[(i + k) % 6]}ntry{chr(97 + i)}{chr(97 + k)} line" for i in range(10) for k in range(26))
    few = (" ".join(f"the thing{i} part{i}" for i in range(10)) + " " + entries)[:3100]
    russian = " ".join(f"{'абвгдежзик'[i % 10]}{'лмнопрстуф'[i // 10 % 10]}ово{i % 7}" for i in range(200))
    chinese = "".join(chr(0x4E00 + i * i % 997) for i in range(400))
    rows = []
    for name, text in {"few": few, "russian": russian, "chinese": chinese}.items():
        rows += [(f"{name} {cut}", text, text[: len(text) * (100 - cut) // 100]) for cut in (1, 3, 5, 8)]
    docs = spark.createDataFrame(rows, "name string, text string, cut string")
    anchors = spot_signatures.common_words(docs)
    docs = spot_signatures.with_signatures(spot_signatures.with_signatures(docs, "text", "a", anchors=anchors), "cut", "b", anchors=anchors)
    got = {r["name"]: r["alike"] for r in docs.select("name", spot_signatures.likeness(docs["a"], docs["b"]).alias("alike")).collect()}
    assert min(got.values()) > 0.8, got


def _chains_by_definition(text, common):
    """Each three content words that follow a common word or the start, common words between them left out."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = [i for i, w in enumerate(words) if w not in common and (i == 0 or words[i - 1] in common)]
    chains = {tuple([w for w in words[i:] if w not in common][:3]) for i in starts}
    return chains or ({tuple(words)} if words else set())


def test_signatures_equal_chains_by_definition(spark):
    random.seed(4)
    names = [f"w{i}" for i in range(60)]
    texts = [" ".join(random.choice(["the", "of", "The", *random.sample(names, 5)]) for _ in range(random.choice([1, 5, 40, 90]))) for _ in range(60)]
    texts += [t + " of w3, w4!" for t in texts[:20]] + [None, "", "...", "the", "The of", "of the", "the of w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    anchors = spot_signatures.common_words(docs)
    hashed = spark.createDataFrame([(w,) for w in ["the", "of", *names]], "w string").select("w", F.hash("w").alias("h")).collect()
    assert {r["w"] for r in hashed if r["h"] in anchors} == {"the", "of"} and len(anchors) == 2
    # Columns that the operator might use for itself stay as they are.
    docs = docs.withColumn("s_words", F.lit(1)).withColumn("s_content", F.lit(2))
    rows = spot_signatures.with_signatures(docs, "text", "s", anchors=anchors).orderBy("doc_id").collect()
    assert {(r["s_words"], r["s_content"]) for r in rows} == {(1, 2)}
    chains = [_chains_by_definition(t, {"the", "of"}) for t in texts]
    for a, x in zip(rows, chains):
        assert len(a["s"]) == len(x)
        for b, y in zip(rows, chains):
            assert len(set(a["s"]) & set(b["s"])) == len(x & y)


def _best_by_definition(scores):
    """Maximal passages: the best-scoring run of words, then those of the rest on either side."""
    totals = [0.0]
    for x in scores:
        totals.append(totals[-1] + x)
    best = max(((totals[b] - totals[a], a - b, -a, a, b) for b in range(len(totals)) for a in range(b)), default=(0,))
    if best[0] <= 1e-9:
        return []
    a, b = best[3:]
    return _best_by_definition(scores[:a]) + [(a, b - 1, best[0])] + [(b + i, b + j, s) for i, j, s in _best_by_definition(scores[b:])]


def test_passages_equal_those_found_by_definition():
    rng = np.random.default_rng(8)
    for _ in range(150):
        gains = np.where(rng.random(40) < 0.4, rng.random(40) * 3, 0.0)
        places = np.flatnonzero(gains)
        found = toxicity.best_passages(places.tolist(), gains[places].tolist(), 0.7)
        expected = _best_by_definition(np.where(gains > 0, gains, -0.7).tolist())
        assert [p[:2] for p in found] == [p[:2] for p in expected]
        assert [p[2] for p in found] == pytest.approx([p[2] for p in expected])


def test_passage_search_takes_time_in_proportion_to_the_words():
    from time import process_time

    def seconds(count):
        start = process_time()
        toxicity.best_passages(list(range(0, 900 * count, 900)), [3.0] * count, 0.02)
        return process_time() - start

    assert seconds(200_000) < 60 * max(seconds(20_000), 0.01)


def test_tiers_give_full_sequences_of_shorter_contexts():
    lengths = np.random.default_rng(4).integers(1, 4097, 6000).tolist() + np.random.default_rng(5).integers(1, 300, 6000).tolist()
    for tiers in (1, 3, 4):
        packed = packing.fill_windows(lengths, 4096, tiers)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        totals = [sum(lengths[i] for i in s) for s in packed]
        shorter = [t for t in totals if t in (2048, 1024, 512)]
        assert max(totals) <= 4096 and (len(shorter) > 100) == (tiers > 1)
        assert sum(4096 - t for t in totals if t & (t - 1)) < 0.01 * sum(lengths)


def test_rare_languages_are_learned_among_many(spark):
    # Made-up languages, each with letters of its own; the last has two documents.
    def text(language, n):
        return " ".join("".join(chr(0x4E00 + 20 * language + (n + i * j) % 20) for j in range(5)) for i in range(30))

    rows = [(language * 10 + n, text(language, n), f"l{language}") for language in range(201) for n in range(2 if language == 200 else 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert len(model.languages) == 201
    assert model.predict(text(200, 7))[0] == "l200" and model.predict(text(3, 7))[0] == "l3"


def test_written_shards_hold_every_row_once(spark, odd, tmp_path):
    docs = odd.withColumnsRenamed({"size": "slot", "words": "shard"})
    sharding.write_shards(docs, str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.columns == [*(c if c != "shard" else "shard_" for c in docs.columns), "shard"]
    assert Counter(map(tuple, back.drop("shard").collect())) == Counter(map(tuple, docs.collect()))
    assert {r["count"] for r in back.groupBy("shard").count().collect()} == {4}
